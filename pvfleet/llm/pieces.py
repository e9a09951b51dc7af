"""Encoding and decoding with a SentencePiece vocabulary as a weighted transducer.

The model's normaliser, its pieces and the byte fallback become one transducer.
It reads characters and writes piece ids, and its state is the piece written
last: a next piece costs nothing where the model would leave the two side by
side, and has infinite weight where it would merge them otherwise. The shortest
path through an input is then the model's own encoding. Weights are only zero
or infinite, so each prefix keeps a single best last piece.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from pvfleet.session import prepare

SPACE = "▁"
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = range(1, 7)
NEVER = float("-inf")
#: Beginnings of a part are remembered at every so many characters.
HEAD = 4
#: A word with the spaces before it; its parts are looked up only when the word is new.
WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words whose encodings a task keeps at hand, and then as many older ones.
REMEMBERED = 100_000


class Remembered(dict):
    """A function's results by argument; when there are too many, those not asked for lately go."""

    def __init__(self, function):
        self.function, self.older = function, {}

    def forget(self) -> None:
        self.older = {}
        self.clear()

    def __missing__(self, key):
        value = self.older.get(key)
        if value is None:
            value = self.function(key)
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


class PieceTransducer:
    """The transducer of a byte-pair model with byte fallback, compiled from the model file's content."""

    def __init__(self, model: bytes):
        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback are supported")
        if spec.normalizer_spec.precompiled_charsmap or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that keep their input's characters are supported")
        self.prefix = SPACE if spec.normalizer_spec.add_dummy_prefix else ""
        self.ids = {p.piece: k for k, p in enumerate(spec.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in spec.pieces if p.type == NORMAL}
        self.bytes = [0] * 256
        self.output = [b""] * len(spec.pieces)
        for k, p in enumerate(spec.pieces):
            if p.type == BYTE:
                self.bytes[int(p.piece[3:5], 16)] = k
                self.output[k] = bytes([int(p.piece[3:5], 16)])
            elif p.type == NORMAL:
                self.output[k] = p.piece.replace(SPACE, " ").encode()
        if any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.ids):
            raise ValueError("only models whose pieces stay inside words are supported")
        self.words = Remembered(self.word_ids)
        self.parts = Remembered(self.part_ids)
        self.codes = Remembered(self.code)
        self.heads = Remembered(self.last_pieces)
        self.beside = Remembered(self.allowed)
        self.split = re.compile(self._parts())
        self.words = Remembered(self.word_ids)
        self.parts = Remembered(self.part_ids)
        self.codes = Remembered(self.code)
        self.heads = Remembered(self.last_pieces)
        self.beside = Remembered(self.allowed)
        self.split = re.compile(self._parts())
        # Every beginning of a piece and whether it is one, so that a search for pieces can stop early.
        self.beginnings = {p[:k]: False for p in self.ids for k in range(1, len(p))} | dict.fromkeys(self.ids, True)
        self.words = Remembered(self.word_ids)
        self.parts = Remembered(self.part_ids)
        self.codes = Remembered(self.code)
        self.heads = Remembered(self.last_pieces)
        self.beside = Remembered(self.allowed)
        self.split = re.compile(self._parts())
        # Every ending of a piece and whether it is one, so that a search for pieces ending somewhere can stop early.
        self.endings = {p[k:]: False for p in self.ids for k in range(len(p))} | dict.fromkeys(self.ids, True)

    def _parts(self) -> str:
        """Pattern of the parts of a text that no piece reaches across.

        A part begins at a space, or at a sign that no piece has after a letter;
        most words then come without their punctuation. The few other
        characters that pieces have before such signs keep them in their part.
        """
        pairs = {pair for p in self.ids for pair in zip(p, p[1:])}
        signs = {c for p in self.ids for c in p if not c.isalnum() and c not in (SPACE, "\n")}
        signs -= {b for a, b in pairs if a.isalpha()}
        bonds = {a for a, b in pairs if b in signs} - signs - {SPACE}
        own, bond = ("".join(map(re.escape, sorted(c))) or "\n" for c in (signs, bonds))
        return f"\n|{SPACE}*[{own}]*(?:[^{SPACE}{own}{bond}\n]+|[{bond}]+[{own}]*)+|{SPACE}*[{own}]+|{SPACE}+"

    def merged(self, text: str) -> list[str]:
        """Pieces that repeated merging gives: always the best-scored pair, the leftmost of equals."""
        parts = list(text)
        score = self.scores.get
        while len(parts) > 1:
            scores = [score(a + b, NEVER) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == NEVER:
                break
            place = scores.index(best)
            parts[place : place + 2] = [parts[place] + parts[place + 1]]
        return parts

    def allowed(self, pair: tuple[str, str]) -> bool:
        """Whether the model leaves the two pieces side by side: weight zero, not infinite."""
        return self.merged("".join(pair)) == [p for p in pair if p]

    def last_pieces(self, part: str) -> list[str]:
        """For each length of the part's beginning, the last piece on the only path of finite weight through it.

        Many parts begin alike, so the pieces of their beginnings are remembered.
        """
        beside, ending = self.beside, self.endings.get
        cut = (len(part) - 1) // HEAD * HEAD
        last = self.heads[part[:cut]].copy() if 0 < cut < 64 else [""]
        for end in range(len(last), len(part) + 1):
            start = end - 1
            # Only one piece can end here, so the search stops at it; an unknown character stands alone.
            while start >= 0 and (whole := ending(piece := part[start:end])) is not None:
                if whole and beside[last[start], piece]:
                    break
                start -= 1
            else:
                piece = part[end - 1]
            last.append(piece)
        return last

    def shortest_path(self, part: str) -> list[str]:
        """The pieces along the only path of finite weight through a part."""
        last = self.last_pieces(part)
        path, end = [], len(part)
        while end:
            path.append(last[end])
            end -= len(path[-1])
        return path[::-1]

    def part_ids(self, part: str) -> bytes:
        return b"".join(map(self.codes.__getitem__, self.shortest_path(part)))

    def code(self, piece: str) -> bytes:
        """Piece ids as bytes; a character without a piece becomes those of its bytes."""
        ids = [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode()]
        return np.array(ids, np.int32).tobytes()

    def word_ids(self, word: str) -> bytes:
        return b"".join(map(self.parts.__getitem__, self.split.findall(word)))

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text; an empty text has none."""
        if not text:
            return np.zeros(0, np.int32)
        words = WORD.findall(self.prefix + text.replace(" ", SPACE))
        return np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32)

    def forget(self) -> None:
        """Free what was remembered and compiled; the transducer can't be used after that."""
        for memory in (self.words, self.parts, self.codes, self.heads, self.beside):
            memory.forget()
        self.endings.clear()

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.output.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.prefix and text.startswith(" ") else text


def model_content(path: str | None = None) -> bytes:
    """A model file's content; without a path, the only .model file in the folder ``TOKENIZER_DIR``."""
    if path is None:
        folder = os.environ["TOKENIZER_DIR"]
        (name,) = [f for f in os.listdir(folder) if f.endswith(".model")]
        path = os.path.join(folder, name)
    with open(path, "rb") as f:
        return f.read()


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_pieces``, ``pieces`` (ids) and ``exact``.

    Whole texts are encoded, then decoded again; ``exact`` says whether that
    gave the text back. Only a text that itself holds the model's space sign
    (U+2581) comes back changed. A null text gives null pieces and null
    ``exact``, an empty one no pieces. Other columns are ignored; repeated rows
    each give a row.
    """
    prepare(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches):
        encoder = PieceTransducer(held.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = part.column(1).to_pylist()
                ids = [None if t is None else encoder.encode(t) for t in texts]
                exact = [None if t is None else encoder.decode(i) == t for t, i in zip(texts, ids)]
                sizes = [0 if i is None else len(i) for i in ids]
                bounds = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                flat = np.concatenate([*(i for i in ids if i is not None), np.zeros(0, np.int32)])
                nulls = pa.array([i is None for i in ids])
                lists = pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat), mask=nulls)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), lists, pa.array(exact, pa.bool_())],
                    [id_col, "n_pieces", "pieces", "exact"],
                )
        # Its parts refer to each other, and an idle worker would keep them from other steps.
        encoder.forget()

    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_col}` {kind}, n_pieces long, pieces array<int>, exact boolean")
