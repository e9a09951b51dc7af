"""Language identification by compression against one dictionary per language.

A text is compressed with zstandard once for each language, primed with raw
text of that language. The language whose dictionary gives the fewest bytes has
the most in common with the text. Texts and dictionaries are reduced to
lower-case words first, and long texts are compressed block by block, so that
repetition within a text doesn't drown what it shares with a dictionary.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvfleet.session import prepare

OTHER = re.compile(r"[\W\d_]+")
UNKNOWN = "und"
#: A dictionary holds up to PIECES pieces of PIECE_CHARS characters of text.
PIECES, PIECE_CHARS = 64, 1500
LEVEL, BLOCK_BYTES = 6, 4000
#: Texts of up to so many bytes are matched more thoroughly, down to three bytes.
SHORT, SHORT_LEVEL = 400, 19
#: Bytes of difference that make one language e times as likely as another.
BYTES = 1.5
#: Scores below this are marked as not accepted: the margin is too narrow.
ACCEPT = 0.75


def learn_dictionaries(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id") -> dict[str, bytes]:
    """Raw dictionary content of each language, most frequent language first.

    Each language gives one piece of text for each of ``PIECES`` hash buckets,
    chosen by hash, so the driver receives at most about 100 KB a language from
    any number of rows. Rows without text or language are left out.
    """
    text, lang, key = (F.col(f"`{c}`") for c in (text_col, lang_col, id_col))
    order = F.xxhash64(key, F.lit(3))
    rows = docs.where(lang.isNotNull() & (F.length(F.trim(text)) > 0)).select(
        lang.cast("string").alias("lang"), F.pmod(order, F.lit(PIECES)).alias("bucket"), order.alias("order"),
        F.substring(text, 1, PIECE_CHARS).alias("piece"),
    )
    pieces = rows.groupBy("lang", "bucket").agg(F.min_by("piece", "order").alias("piece"), F.count("*").alias("rows"))
    found: dict[str, list] = {}
    for row in pieces.orderBy("lang", "bucket").toLocalIterator():
        found.setdefault(row.lang, []).append(row)
    ranked = sorted(found, key=lambda x: (-sum(r.rows for r in found[x]), x))
    return {x: " ".join(letters(r.piece) for r in found[x]).encode() for x in ranked}


def letters(text: str) -> str:
    """The text's lower-case words, without digits, signs and punctuation."""
    return OTHER.sub(" ", text.lower()).strip()


class Compressors:
    """Sizes of texts under each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.langs = list(dictionaries)
        self.packers = [self._packer(c, LEVEL) for c in dictionaries.values()]
        self.thorough = [self._packer(c, SHORT_LEVEL, min_match=3) for c in dictionaries.values()]

    @staticmethod
    def _packer(content: bytes, level: int, **more: int) -> zstandard.ZstdCompressor:
        prime = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        options = zstandard.ZstdCompressionParameters.from_level(
            level, window_log=18, write_content_size=False, write_checksum=False, write_dict_id=False, **more
        )
        prime.precompute_compress(compression_params=options)
        return zstandard.ZstdCompressor(dict_data=prime, compression_params=options)

    def guess(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the likelihood; ``und`` and 0 for a text without letters."""
        words = letters(text or "")
        # Signs such as a superscript two count as parts of words, but are no letters.
        if not self.packers or not any(map(str.isalpha, words)):
            return UNKNOWN, 0.0
        data = words.encode("utf-8", "replace")
        blocks = [data[k : k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]
        packers = self.packers if len(data) > SHORT else self.thorough
        sizes = np.array([sum(len(p.compress(b)) for b in blocks) for p in packers], float)
        best = int(sizes.argmin())
        return self.langs[best], float(1 / np.exp((sizes[best] - sizes) / BYTES).sum())


def identify_language(
    docs: DataFrame, dictionaries: dict[str, bytes], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` and ``accepted``.

    The whole text is compressed. ``score`` (0 to 1) falls to an equal share
    where dictionaries do equally well, and ``accepted`` is false when it is
    below the accepted margin. On a tie the language with more learned rows
    wins. A null text, or one without letters, gives ``und`` with score 0; so
    does every text if nothing was learned. Other columns are ignored and
    repeated rows each give a row.
    """
    prepare(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def guess(batches):
        known = Compressors(held.value)
        for batch in batches:
            found = [known.guess(t.as_py()) for t in batch.column(1)]
            score = np.array([s for _, s in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array(score, pa.float64()), pa.array(score >= ACCEPT)],
                [id_col, "lang_pred", "score", "accepted"],
            )

    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(guess, f"`{id_col}` {kind}, lang_pred string, score double, accepted boolean")


def fold(key: Column, parts: int) -> Column:
    """A fixed random part (0 to ``parts`` - 1) of a row, by its key."""
    return F.pmod(F.crc32(key.cast("string")), F.lit(parts))
