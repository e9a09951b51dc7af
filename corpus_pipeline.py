"""Builds a training corpus from documents, in stages that are each written and read again.

Toxic documents go; one document of each group of near copies stays; personal
data is masked; sources are mixed to even weights; the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvfleet.llm.jobs import source_tree
from pvfleet.llm.mixing import mix_sources, take_mixed
from pvfleet.llm.personal_data import mask_personal_data
from pvfleet.llm.pieces import encode_pieces, model_content
from pvfleet.llm.shingle_join import jaccard_groups
from pvfleet.llm.staging import bit_words, split_by_bits, staged
from pvfleet.llm.toxicity import drop_toxic, learn_toxicity


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't score as toxic, by all labels of the folder."""
    return drop_toxic(docs, learn_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles: that with the smallest id.

    Texts are grouped, not ids: of rows that share an id, those with a text of
    their own stay. Rows without an id take part and come after all others; of
    rows with the same id and text one stays, the smallest by its other columns.
    A text without words is like no other.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    keyed = docs.withColumn("__row", F.xxhash64(*docs.columns))
    groups = jaccard_groups(keyed, "__row", width=5, percent=80).groupBy("__row").agg(F.min("component_id").alias("group"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", *others, "__row")
    rows = staged(keyed.select("__row", order.alias("order")).join(groups, "__row"), "near-copy-groups")
    first = staged(rows.groupBy("group").agg(F.min("order").getField("__row").alias("__row")).select("__row"), "near-copy-firsts")
    copies = rows.join(first, "__row", "left_anti").select("__row")
    repeated = rows.groupBy("__row").count().where("count > 1").select("__row")
    # Whole texts are shuffled only where a row that stays can't be told from the others by a few bits of its hash.
    dropped = staged(bit_words(copies.union(repeated), "__row"), "near-copy-bits")
    alike = staged(split_by_bits(first, "__row", dropped)[0], "near-copy-doubts")
    once = split_by_bits(keyed, "__row", staged(bit_words(alike, "__row"), "near-copy-doubt-bits"))[0]
    once = once.join(alike, "__row", "left_semi").dropDuplicates(["__row"])
    return split_by_bits(keyed, "__row", dropped)[1].unionByName(once).select(docs.columns)


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    return mask_personal_data(docs, length_col="n_chars")


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Four fifths of all tokens, spread evenly over domains, languages and sources; small ones come up to twice."""
    return take_mixed(docs, mix_sources(docs, source_tree(), share=0.8, epochs=2))


def encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids of every document."""
    return encode_pieces(docs, model_content())


STAGES = [
    ("toxicity", toxicity),
    ("near copies", near_copies),
    ("personal data", personal_data),
    ("mixing", mixing),
    ("encoding", encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages on the folder's documents; each stage's rows are kept in the work folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), "corpus-" + name.replace(" ", "-"))
    return docs
