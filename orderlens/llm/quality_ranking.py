"""A document quality score learned from preference pairs (Bradley-Terry).

Every labelled good document is preferred to labelled bad ones.  A linear score
of text features is fitted so that the difference of two scores is the log odds
of the preference: logistic loss on feature differences.  Documents are then
accepted above a quantile of the training scores, placed so that the share
below it is the share of bad labels.

All labelled documents take part.  They are dealt to blocks by a hash of their
id, and each is compared with every document of the other label in its block.
A fitting step adds up what the blocks contribute where they are stored; only
sums with a size bounded by the number of features come back.

Only the text is scored.  The features are shares and rates that do not depend
on a language: letter case, punctuation, digits, symbols, repeated words and
lines, word lengths and document length.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import tables
from orderlens.llm.word_arrays import text_buffers, word_slices
from orderlens.sources.tables import read_table

ACCEPT = 0.3
BLOCK_DOCUMENTS = 1_000
SYMBOLS = b"!?.,;:|#$%&*+-=/\\<>()[]{}\"'@_~^`"
FEATURES = len(SYMBOLS) + 13


def _byte_classes() -> np.ndarray:
    """256 x classes: upper, lower, digit, space, line feed, other script, then each symbol."""
    table = np.zeros((256, 6 + len(SYMBOLS)))
    table[65:91, 0] = table[97:123, 1] = table[48:58, 2] = 1
    table[[9, 11, 12, 13, 32], 3] = table[10, 4] = 1
    table[128:, 5] = 1
    for i, symbol in enumerate(SYMBOLS):
        table[symbol, 6 + i] = 1
    return table


_CLASSES = _byte_classes()


def text_features(column: pa.Array) -> np.ndarray:
    """One row of features per text; null and empty texts have the same row."""
    offsets, data = text_buffers(column)
    rows = []
    for first, word_offsets, hashes in word_slices(column):
        for i in range(len(word_offsets) - 1):
            begin, end = offsets[first + i], offsets[first + i + 1]
            counts = np.bincount(data[begin:end], minlength=256) @ _CLASSES
            own = hashes[word_offsets[i] : word_offsets[i + 1]]
            n, size = len(own), int(end - begin)
            upper, lower, digit, _, breaks, other = counts[:6]
            distinct = len(np.unique(own))
            again = float((own[1:] == own[:-1]).mean()) if n > 1 else 0.0
            per_word = counts[6:] / (n + 1)
            words = n + 1
            rows.append(
                np.concatenate(
                    (
                        np.sqrt(np.minimum(per_word, 4)),
                        [
                            upper / (upper + lower + 1),
                            np.sqrt(digit / (size + 1)),
                            other / (size + 1),
                            breaks / words,
                            size / words / 10,
                            distinct / words,
                            np.log1p(n) / 10,
                            (np.log1p(n) / 10) ** 2,
                            again,
                            np.sqrt(again),
                            np.log(words / (distinct + 1)),
                            per_word.sum(),
                            float(n == 0),
                        ],
                    )
                )
            )
    return np.array(rows) if rows else np.zeros((0, FEATURES))


def block_sums(blocks: DataFrame, of: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of what ``of`` makes of a block's features and labels (1 good, 0 bad)."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for features, good in zip(*batch.columns):
                total = total + of(np.frombuffer(features.as_py()).reshape(-1, FEATURES), np.frombuffer(good.as_py(), np.int32))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array([total], pa.list_(pa.float64()))], ["sums"])

    rows = blocks.select("features", "good").mapInArrow(add, "sums array<double>").collect()
    return np.sum([r.sums for r in rows], axis=0)


def standardized(features: np.ndarray, mean: np.ndarray, scale: np.ndarray) -> np.ndarray:
    return np.clip((features - mean) / scale, -8, 8)


def preference_slopes(x: np.ndarray, good: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Number, gradient and curvature of the logistic loss over all pairs of a good and a bad document."""
    better, worse = x[good == 1], x[good == 0]
    wrong = 1 / (1 + np.exp(np.clip((better @ weights)[:, None] - worse @ weights, -30, 30)))
    curve = wrong * (1 - wrong)
    gradient = worse.T @ wrong.sum(0) - better.T @ wrong.sum(1)
    across = better.T @ curve @ worse
    bend = (better.T * curve.sum(1)) @ better + (worse.T * curve.sum(0)) @ worse - across - across.T
    return np.concatenate(([wrong.size], gradient, bend.ravel()))


def score_cut(blocks: DataFrame, score: Callable[[np.ndarray], np.ndarray], below: int, low: float, high: float) -> float:
    """A value with ``below`` of all scores under it, found in ever finer histograms between ``low`` and ``high``."""
    for _ in range(5):
        edges = np.linspace(low, high, 1001)
        under = block_sums(blocks, lambda f, _: np.searchsorted(np.sort(score(f)), edges).astype(float))
        at = int(np.searchsorted(under, below, "right")) - 1
        if under[at] == below:
            # Between equal counts there is no score: take the middle of the gap.
            return float(edges[under == below].mean())
        low, high = edges[at], edges[min(at + 1, 1000)]
    return float(low)


def fit_preferences(blocks: DataFrame, steps: int = 60, ridge: float = 1e-3) -> dict[str, np.ndarray]:
    """Fit the Bradley-Terry score by Newton steps on the logistic loss of feature differences.

    Without both labels there is no preference to learn, and every document is accepted.
    """
    moments = block_sums(blocks, lambda f, good: np.concatenate(([len(f), good.sum()], f.sum(0))))
    size, better, mean = (int(moments[0]), int(moments[1]), moments[2:] / moments[0]) if np.ndim(moments) else (0, 0, np.zeros(FEATURES))
    weights = np.zeros(FEATURES)
    if better in (0, size):
        return {"mean": mean, "scale": np.ones(FEATURES), "weights": weights, "cut": np.array(-1.0), "slope": np.array(1.0)}
    scale = np.sqrt(block_sums(blocks, lambda f, _: ((f - mean) ** 2).sum(0)) / size) + 1e-6
    for _ in range(steps):
        pairs, *sums = block_sums(blocks, lambda f, good: preference_slopes(standardized(f, mean, scale), good, weights))
        gradient = np.array(sums[:FEATURES]) / max(pairs, 1) + ridge * weights
        curve = np.reshape(sums[FEATURES:], (FEATURES, FEATURES)) / max(pairs, 1) + (ridge + 1e-6) * np.eye(FEATURES)
        step = np.linalg.solve(curve, gradient)
        weights = weights - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-4:
            break

    def score(features: np.ndarray) -> np.ndarray:
        return standardized(features, mean, scale) @ weights

    total, squares = block_sums(blocks, lambda f, _: np.array([score(f).sum(), (score(f) ** 2).sum()])) / size
    reach = 8 * np.abs(weights).sum() + 1e-9
    cut = score_cut(blocks, score, size - better, -reach, reach)
    return {"mean": mean, "scale": scale, "weights": weights, "cut": cut, "slope": 4 / (np.sqrt(max(squares - total**2, 0)) + 1e-9)}


def score_features(features: np.ndarray, model: dict[str, np.ndarray]) -> np.ndarray:
    """Scores from 0 to 1; ACCEPT at the model's cut."""
    raw = standardized(features, model["mean"], model["scale"]) @ model["weights"]
    odds = model["slope"] * (raw - model["cut"]) + np.log(ACCEPT / (1 - ACCEPT))
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features = pa.array(list(text_features(batch.column(2))), pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), features], ["place", "quality", "features"])


def labelled_blocks(labelled: DataFrame) -> DataFrame:
    """Stored blocks of about BLOCK_DOCUMENTS labelled documents: their features and labels.

    Texts become features where they are read; only features are sent on.
    """
    known = labelled.where("quality IN (0, 1)").select(F.xxhash64("doc_id").alias("place"), F.col("quality").cast("int"), "text")
    described = tables.keep(known.mapInArrow(_described, "place long, quality int, features array<double>"), "quality-features")
    blocks = max(1, math.ceil(described.count() / BLOCK_DOCUMENTS))

    def pack(group: pa.Table) -> pa.Table:
        features = np.array(group["features"].to_pylist())
        good = group["quality"].to_numpy().astype(np.int32)
        order = np.lexsort((*features.T, good, group["place"].to_numpy()))
        return pa.table({"features": [features[order].tobytes()], "good": [good[order].tobytes()]})

    return tables.keep(described.groupBy(F.pmod("place", F.lit(blocks))).applyInArrow(pack, "features binary, good binary"), "quality-blocks")


def learn_quality(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Learn from all of ``labelled`` (doc_id, text, quality: 1 good, 0 bad; other values are ignored)."""
    return fit_preferences(labelled_blocks(labelled))


def quality_score(text: F.Column, model: dict[str, np.ndarray]) -> F.Column:
    """Score column of a text column: 0 to 1, higher for texts that are likelier good."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(score_features(text_features(texts), model))

    return score(text.cast("string"))


def score_quality(documents: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """doc_id, score and predicted (1 for a score of ACCEPT or more, else 0) of each document.

    Null and empty texts are scored alike, as texts without words.
    """
    scored = documents.select("doc_id", quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT).cast("int"))


def accepted_documents(documents: DataFrame, model: dict[str, np.ndarray]) -> DataFrame:
    """The documents that the model accepts, with all their columns."""
    return documents.where(quality_score(documents["text"], model) >= ACCEPT)


def held_out(doc_id: str = "doc_id") -> F.Column:
    """The fifth of the documents, by a checksum of their id, that no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def labelled_documents(documents: DataFrame, labels: DataFrame, at_most: int | None = None) -> DataFrame:
    """The labelled documents outside the held-out fifth, all of them unless ``at_most`` is given.

    Their ids are chosen from ``labels`` alone; while they are few enough to be
    sent to the documents, no text moves to meet its label.
    """
    known = labels.select("doc_id", "quality").where(~held_out() & F.col("quality").isin(0, 1))
    if at_most is not None:
        known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(at_most)
    return documents.select("doc_id", "text").join(tables.small(known), "doc_id")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, with the fifth that the model did not learn from marked."""
    corpus = tables.documents(spark, data_dir)
    model = learn_quality(labelled_documents(corpus, read_table(spark, data_dir, "labels")))
    return score_quality(corpus, model).select("doc_id", held_out().alias("held_out"), "score", "predicted")
