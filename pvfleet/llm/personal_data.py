"""Personal data by fixed patterns and by contexts learned from what they find.

E-mail and IP addresses, card and phone numbers have fixed forms. Other
identifiers do not, but they stand in the same contexts: after "passport no" or
"token =". Seeds are the fixed forms and long random-looking strings, such as
keys. The words before them become lexical patterns, and a graph of patterns and
the values seen in them is scored in rounds: a pattern is as good as its values,
a value as good as its patterns. Patterns that end up reliable mark further
values, in every text.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvfleet.llm.staging import bit_words, split_by_bits, staged
from pvfleet.session import prepare

KINDS = ["email", "ip", "card", "phone", "context"]

LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
# A match never starts inside a run of digits: the start of the run would have matched or failed before.
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A token that can be an identifier if it has a digit; it may stand in quotes or brackets.
TOKEN = re.compile(r"(?<![\w.@/+-])[\w.@/+-]{5,}+")
DIGIT = re.compile(r"[0-9]")
#: A random-looking string, which is a seed although it isn't always personal.
SECRET = re.compile(r"(?=[^0-9]*+[0-9])(?=[^A-Za-z]*+[A-Za-z])[A-Za-z0-9+/_-]{32,}+")
OPENING = "\"'`([{<"

#: Least confidence of a pattern, and different known values that it must hold.
CONFIDENCE, KNOWN = 0.7, 5


def luhn(digits: str) -> bool:
    twice = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (twice + sum(int(d) for d in digits[-1::-2])) % 10 == 0


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the fixed forms, ends exclusive, by start and then kind."""
    found = []
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        match = DOMAIN.match(text, at + 1) if start < at else None
        if match:
            found.append((start, 0, match.end()))
            last = match.end()
        at = text.find("@", max(at + 1, last))
    for match in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in match[0].split(".")):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def short(text: str) -> str:
    """The text itself, or a digest of a long one: only used to tell texts apart."""
    return text if len(text) <= 64 else hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


def context(text: str, start: int) -> str | None:
    """The two words before a place, lower-cased; None if there are fewer."""
    while start and text[start - 1] in OPENING:
        start -= 1
    words = []
    for _ in range(2):
        end = start
        while end and text[end - 1].isspace():
            end -= 1
        if end == start or not end:
            return None
        start = end
        while start and not text[start - 1].isspace():
            start -= 1
        words.append(short(text[start:end].lower()))
    return f"{words[1]} {words[0]}"


def _tokens(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, str, str, bool, bool]]:
    """Fixed forms and possible identifiers: (start, end, context, value, seed, fixed)."""
    found = [(s, e, True, True) for s, _, e in spans]
    covered = iter(spans)
    span = next(covered, None)
    for match in TOKEN.finditer(text):
        while span and span[2] <= match.start():
            span = next(covered, None)
        if (not span or span[0] >= match.end()) and DIGIT.search(match[0]):
            found.append((*match.span(), bool(SECRET.fullmatch(match[0])), False))
    before = ((context(text, start), start, end, *kind) for start, end, *kind in found)
    return [(start, end, words, short(text[start:end]), *kind) for words, start, end, *kind in before if words]


SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
SEEN = pa.struct(
    [("start", pa.int32()), ("end", pa.int32()), ("context", pa.string()), ("value", pa.string()), ("seed", pa.bool_()), ("fixed", pa.bool_())]
)


def _find(batches):
    for batch in batches:
        spans, seen = [], []
        for text in batch.column(1):
            text = text.as_py() or ""
            own = fixed_spans(text)
            spans.append([dict(zip(("start", "kind", "end"), s)) for s in own])
            seen.append([dict(zip(SEEN.names, t)) for t in _tokens(text, own)])
        columns = [batch.column(0), pa.array(spans, pa.list_(SPAN)), pa.array(seen, pa.list_(SEEN))]
        yield pa.RecordBatch.from_arrays(columns, ["id", "spans", "seen"])


def reliable_contexts(seen: DataFrame) -> DataFrame:
    """Column ``context``: the contexts in which nearly every value is an identifier.

    ``seen`` has columns context, value and seed. Seeds keep a score of 1;
    other values get the best score of their contexts. A context's score is the
    mean score of its different values, with one value of score 0 added. It
    counts once it holds several known values: seeds, or values that scored
    high enough in an earlier round. Rounds go on until none adds a context.
    """
    edges = seen.groupBy("context", "value").agg(F.max(F.col("seed").cast("double")).alias("seed"))
    # A context with fewer values can't come to hold enough known ones.
    wide = edges.groupBy("context").count().where(F.col("count") >= KNOWN).select("context")
    edges = staged(edges.join(wide, "context"), "identifier-contexts")
    scored, found = edges.withColumn("score", F.col("seed")), -1
    while True:
        known = F.count_if(F.col("score") >= CONFIDENCE)
        contexts = scored.groupBy("context").agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"), known.alias("known"))
        contexts = staged(contexts.where(F.col("known") >= KNOWN).select("context", "confidence"), "identifier-scores")
        reliable = contexts.where(F.col("confidence") >= CONFIDENCE).select("context")
        before, found = found, reliable.count()
        if found == before or not found:
            return reliable
        values = edges.join(contexts, "context").groupBy("value").agg(F.max("confidence").alias("best"))
        scored = edges.join(values, "value", "left").withColumn("score", F.greatest("seed", "best")).drop("best")


def _search(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fixed spans of each row (id, text), and for some ids the further spans found by context."""
    spans = "array<struct<start int, kind int, end int>>"
    seen = "array<struct<start int, end int, context string, value string, seed boolean, fixed boolean>>"
    found = staged(rows.mapInArrow(_find, f"id long, spans {spans}, seen {seen}"), "personal-data")
    seen = found.select("id", F.explode("seen").alias("own")).select("id", "own.*")
    more = seen.where("not fixed").join(reliable_contexts(seen), "context").groupBy("id")
    return found.select("id", "spans"), more.agg(F.collect_set(F.struct("start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("more"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id and ``spans``, an array of (start, kind, end).

    Positions count code points and ends are exclusive; ``kind`` is a place in
    ``KINDS``. Spans are in order of start, then kind. Those of the fixed forms
    are all kept; spans found by context never overlap them. A null or empty
    text has no spans. Other columns are ignored. Ids should be unique: rows
    that share an id also share what is found by context.
    """
    prepare(docs.sparkSession)
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    found, more = _search(rows)
    both = F.array_sort(F.concat("spans", F.coalesce("more", F.array().cast("array<struct<start int, kind int, end int>>"))))
    return found.join(more, "id", "left").select(F.col("id").alias(id_col), both.alias("spans"))


def mask_personal_data(docs: DataFrame, text_col: str = "text", length_col: str | None = None) -> DataFrame:
    """The documents with each span replaced by its kind in brackets, such as ``[email]``.

    Columns stay as they are, but for the text and, if named, the column that
    holds its length. Where spans overlap, the first one's tag stands for all.
    Null and empty texts stay as they are. Ids play no part: equal texts are
    masked alike, so repeated rows, repeated ids and missing ids do no harm.
    """
    prepare(docs.sparkSession)
    text = F.col(f"`{text_col}`").cast("string")
    _, more = _search(docs.where(text.isNotNull()).select(F.xxhash64(text).alias("id"), text.alias("text")))
    more = staged(more.select(F.col("id").alias("__id"), F.col("more").alias("__more")), "personal-data-by-context")
    # Few texts have such spans; the others are not shuffled.
    some, others = split_by_bits(docs.withColumn("__id", F.xxhash64(text)), "__id", staged(bit_words(more, "__id"), "personal-data-bits"))
    rows = some.join(more, "__id", "left").unionByName(others, allowMissingColumns=True)
    rows = rows.select(*[F.col(f"`{c}`") for c in docs.columns], "__more")
    place = docs.columns.index(text_col)

    def mask(batches):
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for k, more in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                if texts[k]:
                    further = [(s["start"], s["kind"], s["end"]) for s in more or ()]
                    texts[k] = masked(texts[k], sorted(fixed_spans(texts[k]) + further))
            columns = batch.columns[:-1]
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    out = rows.mapInArrow(mask, docs.schema)
    return out.withColumn(length_col, F.length(text_col).cast(docs.schema[length_col].dataType)) if length_col else out


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    parts, last = [], 0
    for start, kind, end in spans:
        if start >= last:
            parts += [text[last:start], f"[{KINDS[kind]}]"]
        last = max(last, end)
    return "".join([*parts, text[last:]])
