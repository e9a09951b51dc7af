"""Toxicity scores by weak supervision of word and word-beginning voters.

Voters are words (a lexicon) and word beginnings (patterns) that labelled toxic
texts use far more often than others. Each is a noisy voter: it fires on some
toxic texts and on a few harmless ones. A generative model of the votes
estimates how accurate each voter is and which voters merely repeat each other,
without being told the labels again. Its posterior for each sampled text is the
label that a small linear classifier learns, and that classifier scores all
texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pvfleet.llm.words import SPACES, slices, word_hashes
from pvfleet.session import prepare

#: Labelled texts, chosen by hash, from which voters and the classifier are learned.
SAMPLE = 12_000
VOTERS = 1024
#: Bytes of a word's beginning that pattern voters look at.
STEMS = 5, 8
#: Toxic texts a voter must occur in, and how many times likelier it must be there.
SUPPORT, LIFT = 4, 8.0

BREAKS = SPACES.copy()
BREAKS[:128] = [not chr(c).isalnum() for c in range(128)]


@dataclass
class Toxicity:
    """Voters by their hashes, with their weights, and the linear classifier over their votes."""

    voters: np.ndarray
    weights: np.ndarray
    coefficients: np.ndarray


def _tokens(column: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes of all words, then of their beginnings at each length, and the bounds of the rows."""
    words, bounds = word_hashes(column, breaks=BREAKS)
    stems = [word_hashes(column, breaks=BREAKS, head=n)[0] ^ np.uint64(n) for n in STEMS]
    return [words, *stems], bounds


def _distinct(batches):
    for batch in batches:
        for start, end in slices(batch.column(1)):
            part = batch.slice(start, end - start)
            tokens, bounds = _tokens(part.column(1))
            rows = [np.unique(np.concatenate([t[a:b] for t in tokens])) for a, b in zip(bounds[:-1], bounds[1:])]
            sizes = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
            flat = np.concatenate([*rows, np.zeros(0, np.uint64)]).astype(np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(pa.array(sizes), pa.array(flat))], ["toxic", "tokens"])


def _votes(column: pa.Array, voters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, voter and number of its votes, for each voter that fires in a row; and the words of each row."""
    kinds, bounds = _tokens(column)
    rows = np.repeat(np.arange(len(column)), np.diff(bounds))
    pairs = [np.zeros(0, np.int64)]
    for tokens in kinds if len(voters) else ():
        at = np.minimum(np.searchsorted(voters, tokens), len(voters) - 1)
        hit = np.flatnonzero(voters[at] == tokens)
        pairs.append(rows[hit] * len(voters) + at[hit])
    pair, count = np.unique(np.concatenate(pairs), return_counts=True)
    row, voter = np.divmod(pair, max(1, len(voters)))
    return row, voter, count, np.diff(bounds)


def _features(row: np.ndarray, voter: np.ndarray, count: np.ndarray, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Per row: weighted votes, their share of the words, the different voters that fired, and 1."""
    n = len(words)
    votes = np.bincount(row, weights[voter] * count, n) if len(row) else np.zeros(n)
    kinds = np.bincount(row, weights[voter], n) if len(row) else np.zeros(n)
    return np.stack([np.log1p(votes), np.sqrt(votes / np.maximum(1, words)), np.log1p(kinds), np.ones(n)], 1)


def label_model(
    votes: np.ndarray, words: np.ndarray, toxic: np.ndarray, clean: np.ndarray, prior: float, rounds: int = 25
) -> tuple[np.ndarray, np.ndarray]:
    """Posterior toxicity of each text and the independent weight of each voter.

    ``votes`` is texts by voters; ``toxic`` and ``clean`` are first guesses of
    how often each voter fires on either kind. Expectation maximisation refines
    them together with the prior. Voters whose votes correlate beyond what the
    class explains share one weight between them. A voter that stays silent says
    little about a text of few ``words``.
    """
    exposure = np.minimum(1, words / max(1, np.median(words)))
    share = np.ones(votes.shape[1])
    posterior = np.zeros(len(votes))
    for step in range(rounds):
        odds = share * np.log(toxic / clean)
        miss = share * np.log((1 - toxic) / (1 - clean))
        score = np.log(prior / (1 - prior)) + votes @ odds + exposure * miss.sum()
        posterior = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        total = posterior.sum()
        toxic = np.clip((posterior @ votes + 0.5) / (total + 1), 1e-4, 0.99)
        clean = np.clip(((1 - posterior) @ votes + 0.05) / (len(votes) - total + 1), 1e-5, 0.9)
        prior = float(np.clip(total / len(votes), 0.005, 0.5))
        if step == 2:
            rest = votes - np.outer(posterior, toxic) - np.outer(1 - posterior, clean)
            spread = np.sqrt((rest * rest).sum(0)) + 1e-9
            alike = (rest.T @ rest) / np.outer(spread, spread)
            share = 1 / (alike > 0.5).sum(0).clip(1)
    return posterior, np.clip(share * np.log(toxic / clean), 0, None)


def _fit(x: np.ndarray, y: np.ndarray, rounds: int = 60, ridge: float = 1e-2) -> np.ndarray:
    """Logistic regression on soft labels by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - y) + ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w -= step * min(1, 5 / max(1e-9, np.abs(step).max()))
    return w


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic"
) -> Toxicity:
    """Voters, their weights and the classifier, from labelled texts.

    Up to ``SAMPLE`` labelled texts are used, chosen by the hash of their ids;
    rows without a label or text are left out. Without toxic examples there
    are no voters, and every text scores near 0.
    """
    prepare(docs.sparkSession)
    key, label = F.col(f"`{id_col}`"), F.col(f"`{label_col}`")
    chosen = labels.where(label.isNotNull() & key.isNotNull()).select(key.alias("key"), (label > 0).cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("key"), "toxic").limit(SAMPLE)
    texts = docs.select(key.alias("key"), F.col(f"`{text_col}`").cast("string").alias("text")).where("text is not null")
    # At most SAMPLE ids and labels are broadcast.
    texts = texts.join(F.broadcast(chosen), "key").select("toxic", "text")
    tokens = texts.mapInArrow(_distinct, "toxic int, tokens array<long>").persist()
    try:
        size = tokens.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
        bad, good = int(size[1]), int(size[0] - size[1])
        counts = tokens.select("toxic", F.explode("tokens").alias("token")).groupBy("token")
        counts = counts.agg(F.sum("toxic").alias("bad"), F.count("*").alias("all"))
        lift = (F.col("bad") / max(1, bad)) / ((F.col("all") - F.col("bad") + 0.5) / max(1, good))
        best = counts.where((F.col("bad") >= SUPPORT) & (lift >= LIFT))
        best = best.orderBy((F.col("bad") * F.log(lift)).desc(), "token").limit(VOTERS).toArrow()
        voters = best["token"].to_numpy().astype(np.int64).view(np.uint64)
        order = np.argsort(voters)
        voters = voters[order]
        if not len(voters):
            return Toxicity(voters, np.zeros(0), np.array([0, 0, 0, -5.0]))
        fires = best["bad"].to_numpy()[order], (best["all"].to_numpy() - best["bad"].to_numpy())[order]
    finally:
        tokens.unpersist()
    row, voter, count, words = _sampled_votes(texts, voters)
    votes = np.zeros((len(words), len(voters)))
    votes[row, voter] = 1
    toxic, clean = (fires[0] + 0.5) / (bad + 1), (fires[1] + 0.05) / (good + 1)
    posterior, weights = label_model(votes, words, toxic, clean, min(0.5, max(0.005, bad / len(votes))))
    return Toxicity(voters, weights, _fit(_features(row, voter, count, words, weights), posterior))


def _sampled_votes(texts: DataFrame, voters: np.ndarray):
    """The votes on the sampled texts: a few numbers for each of at most ``SAMPLE`` texts."""

    def cast(batches):
        for batch in batches:
            for start, end in slices(batch.column(0)):
                row, voter, count, words = _votes(batch.column(0).slice(start, end - start), voters)
                cuts = np.searchsorted(row, np.arange(len(words) + 1)).astype(np.int32)
                lists = [pa.ListArray.from_arrays(pa.array(cuts), pa.array(x.astype(np.int64))) for x in (voter, count)]
                yield pa.RecordBatch.from_arrays([*lists, pa.array(words)], ["voter", "count", "words"])

    rows = texts.select("text").mapInArrow(cast, "voter array<long>, count array<long>, words long").toArrow()
    lists = [rows[c].combine_chunks() for c in ("voter", "count")]
    voter, count = (np.concatenate([x.flatten().to_numpy() for x in (c.chunks if isinstance(c, pa.ChunkedArray) else [c])]) for c in lists)
    sizes = np.array([len(v) for v in rows["voter"].to_pylist()], np.int64)
    return np.repeat(np.arange(len(sizes)), sizes), voter, count, rows["words"].to_numpy()


def _scores(column: pa.Array, model: Toxicity) -> np.ndarray:
    out = [np.zeros(0)]
    for start, end in slices(column):
        x = _features(*_votes(column.slice(start, end - start), model.voters), model.weights)
        out.append(1 / (1 + np.exp(-np.clip(x @ model.coefficients, -30, 30))))
    return np.concatenate(out)


def score_toxicity(docs: DataFrame, model: Toxicity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on).

    The whole text counts. A null or empty text has no votes and gets the
    lowest score. Other columns are ignored; repeated rows each give a row.
    """
    prepare(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        for batch in batches:
            found = _scores(batch.column(1), held.value)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(found), pa.array((found >= 0.5).astype(np.int32))], [id_col, "score", "predicted"]
            )

    rows = docs.select(F.col(f"`{id_col}`"), F.col(f"`{text_col}`").cast("string").alias("text"))
    return rows.mapInArrow(score, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double, predicted int")


def drop_toxic(docs: DataFrame, model: Toxicity, text_col: str = "text") -> DataFrame:
    """The documents that score below 0.5, with all their columns, in one pass without a shuffle."""
    prepare(docs.sparkSession)
    held = docs.sparkSession.sparkContext.broadcast(model)
    place = docs.columns.index(text_col)

    def keep(batches):
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(place), held.value) < 0.5))

    return docs.mapInArrow(keep, docs.schema)
