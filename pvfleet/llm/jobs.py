"""Jobs over the text, page and vector tables of a folder: (spark, base) -> DataFrame."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.llm.language import fold, identify_language, learn_dictionaries
from pvfleet.llm.labelled_pages import labelled_pages
from pvfleet.llm.main_text import extract_main_text, train
from pvfleet.llm.merkle import prove_rows, row_digest
from pvfleet.llm.mixing import mix_sources
from pvfleet.llm.personal_data import KINDS, find_personal_data
from pvfleet.llm.pieces import encode_pieces, model_content
from pvfleet.llm.quality import judge_quality, learn_rules
from pvfleet.llm.sharding import reshard
from pvfleet.llm.shingle_join import jaccard_groups
from pvfleet.llm.toxicity import learn_toxicity, score_toxicity
from pvfleet.llm.vector_codes import compress_vectors
from pvfleet.llm.vector_links import link_vectors


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose sets of four-word shingles overlap by 85 % of their union."""
    return jaccard_groups(_table(spark, base, "documents"), width=4, percent=85)


def near_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Embeddings with a cosine of 0.93 or more to another one of the same label, and their groups."""
    return link_vectors(_table(spark, base, "embeddings"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of them.

    ``held_out`` marks the quarter whose language labels were not used.
    """
    docs = _table(spark, base, "documents")
    held_out = fold(F.col("doc_id"), 4) == 2
    found = identify_language(docs, learn_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document, learned from four fifths of the labels.

    ``held_out`` marks the fifth of the documents whose labels were not used.
    """
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = fold(F.col("doc_id"), 5) == 0
    found = score_toxicity(docs, learn_toxicity(docs, labels.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _count(kind: int) -> Column:
    # The function takes the span alone: a second parameter would get the span's place in the array.
    return F.size(F.filter("spans", lambda s: s.kind == kind))


def personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data, with counts and a digest of the fixed forms."""
    found = find_personal_data(_table(spark, base, "documents"))
    fixed = F.filter("spans", lambda s: s.kind < len(KINDS) - 1)
    counts = [_count(kind).cast("long").alias(f"n_{name}") for kind, name in enumerate(KINDS[:-1])]
    return found.select("doc_id", *counts, F.sha2(_listed(fixed), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts of every document's text and whether learned quality rules keep it."""
    docs = _table(spark, base, "documents")
    return judge_quality(docs, learn_rules(docs, _table(spark, base, "labels")))


def source_tree() -> dict[str, Column]:
    """Domains, languages and sources of the documents; sources are spread over four domains by hash."""
    domain = F.format_string("domain%d", F.pmod(F.crc32(F.coalesce("source", F.lit(""))), F.lit(4)))
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """How often each document is taken when half of all tokens are spread evenly over the source tree."""
    return mix_sources(_table(spark, base, "documents"), source_tree())


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(_table(spark, base, "pages"), train(labelled_pages()), ["page_id", "url"])


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Piece ids of every document, with a check that they give the text back."""
    return encode_pieces(_table(spark, base, "documents"), model_content())


def _listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s.kind], s.start, s.end)), ",")


def even_shards(spark: SparkSession, base: str) -> DataFrame:
    """The place of every document in 24 shards of near equal bytes, after moving as few bytes as possible."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    found = reshard(spark, f"{base}/documents.parquet", 24, size)
    return found.select(
        "row.doc_id",
        (F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long") + 8).alias("size"),
        F.crc32("row.text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def vector_codes(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding as four one-byte codes, with its error, that of its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(_table(spark, base, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    errors = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    hexed = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    return codes.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", hexed.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """A Merkle proof for every document, checked against documents of which one in seven was changed."""
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    changed = ["doc_id", "source", "lang", F.col("n_chars").cast("long") + 1, "text"]
    hit = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claim = F.when(hit, row_digest(*changed)).otherwise(row_digest(*columns))
    found = prove_rows(_table(spark, base, "documents"), row_digest(*columns), claim=claim)
    proof = F.sha2(F.array_join("proof", ""), 256)
    return found.select("doc_id", "leaf", "subroot", "root", proof.alias("proof_sha256"), "folded_root", "verified")
