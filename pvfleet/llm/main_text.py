"""Main text of web pages by a linear-chain conditional random field over text blocks.

Every block gets features of the tags it stands in and of its text, and a label:
main text or not. The chain also learns how labels follow each other. Viterbi
decoding picks the most likely labels of a whole page at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvfleet.llm.blocks import Block, blocks
from pvfleet.session import prepare


@dataclass
class BlockTagger:
    """Weights of each feature for main text (against other text), and of each step between labels."""

    weights: dict[str, float]
    steps: np.ndarray

    def decode(self, page: list[Block]) -> list[bool]:
        """Most likely labels of a page's blocks."""
        (stay, leave), (enter, go_on) = self.steps.tolist()
        get, other, main, back = self.weights.get, 0.0, 0.0, []
        for k, block in enumerate(page):
            score = sum(get(f, 0.0) for f in features(block))
            if k:
                from_main = other + stay < main + enter, other + leave < main + go_on
                other, main = max(other + stay, main + enter), max(other + leave, main + go_on) + score
                back.append(from_main)
            else:
                main = score
        labels = [main > other]
        for from_main in reversed(back):
            labels.append(from_main[labels[-1]])
        return labels[::-1] if page else []


def features(block: Block) -> list[str]:
    """Ancestor tags and names, and what kind of text the block is."""
    words = block.text.count(" ") + 1
    out = ["bias", "in " + block.tag, f"words {min(6, words.bit_length())}"]
    out += ["under " + a for a in block.ancestors]
    if block.linked * 2 > block.raw:
        out.append("linked")
    if block.text[-1] in ".!?…。\"'”»:;":
        out.append("sentence")
    return out


def train(pages: list[tuple[list[Block], list[bool]]], rounds: int = 100, ridge: float = 0.02) -> BlockTagger:
    """Weights that make the labels of the given pages likeliest, by gradient steps on the whole set."""
    names = sorted({f for page, _ in pages for b in page for f in features(b)})
    place = {f: k for k, f in enumerate(names)}
    rows = [[[place[f] for f in features(b)] for b in page] for page, _ in pages]
    flat = np.array([f for page in rows for b in page for f in b])
    owner = np.repeat(np.arange(sum(map(len, rows))), [len(b) for page in rows for b in page])
    truth = np.array([y for _, labels in pages for y in labels], int)
    bounds = np.cumsum([0, *(len(p) for p in rows)])
    weights, steps = np.zeros(len(names)), np.zeros((2, 2))
    speed, speed_steps = np.zeros(len(names)) + 1e-8, np.zeros((2, 2)) + 1e-8
    for _ in range(rounds):
        scores = np.bincount(owner, weights[flat], len(truth))
        slope, slope_steps = np.zeros(len(truth)), ridge * steps
        for start, end in zip(bounds[:-1], bounds[1:]):
            if end > start:
                chance, pairs = _marginals(scores[start:end], steps)
                slope[start:end] = chance - truth[start:end]
                slope_steps += pairs
                np.add.at(slope_steps, (truth[start : end - 1], truth[start + 1 : end]), -1)
        slope = np.bincount(flat, slope[owner], len(names)) + ridge * weights
        speed += slope**2
        speed_steps += slope_steps**2
        weights -= 0.5 * slope / np.sqrt(speed)
        steps -= 0.5 * slope_steps / np.sqrt(speed_steps)
    return BlockTagger(dict(zip(names, weights.tolist())), steps)


def _marginals(scores: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of main text for each block, and expected counts of each step, by forward and backward sums."""
    n = len(scores)
    own = np.stack([np.zeros(n), scores], 1)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = own[0]
    for k in range(1, n):
        ahead[k] = own[k] + np.logaddexp(ahead[k - 1, 0] + steps[0], ahead[k - 1, 1] + steps[1])
    for k in range(n - 2, -1, -1):
        later = own[k + 1] + behind[k + 1]
        behind[k] = np.logaddexp(steps[:, 0] + later[0], steps[:, 1] + later[1])
    total = np.logaddexp(*ahead[-1])
    pairs = ahead[:-1, :, None] + steps + (own + behind)[1:, None, :] - total
    return np.exp(ahead[:, 1] + behind[:, 1] - total), np.exp(pairs).sum(0)


def extract_main_text(pages: DataFrame, tagger: BlockTagger, keep: list[str], html_col: str = "html") -> DataFrame:
    """One row per page: the columns ``keep``, its main ``text`` and that text's length ``n_chars``.

    The whole page is read. References are decoded, white space in a block
    becomes one space, and blocks follow in page order with a space between
    them. A null or empty page, or one without main text, gives an empty text.
    Other columns are ignored; repeated rows each give a row.
    """
    prepare(pages.sparkSession)
    held = pages.sparkSession.sparkContext.broadcast(tagger)

    def extract(batches):
        for batch in batches:
            texts = []
            for html in batch.column(batch.num_columns - 1):
                page = blocks(html.as_py() or "")
                texts.append(" ".join(b.text for b, main in zip(page, held.value.decode(page)) if main))
            columns = [*batch.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*keep, "text", "n_chars"])

    rows = pages.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{html_col}`").cast("string").alias("__html"))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1]) if keep else ""
    return rows.mapInArrow(extract, f"{schema}{', ' * bool(keep)}text string, n_chars long")
