"""A text quality classifier: a support vector machine on naive Bayes features.

Every document is a set of word n-grams and of n-grams over the words' shapes
(capitals, punctuation, whether a word repeats the one before it).  Each n-gram
is hashed to one of :data:`FEATURES` numbers and weighted by the log ratio of
how often documents of either class have it.  A linear hinge-loss model is
fitted to these weighted indicators by dual coordinate descent, and its margins
are turned into probabilities by a logistic curve, fitted to documents that the
model hasn't seen.

The ratios come from a large sample of each class, counted by Spark, and the
linear model from a smaller one.  Both have a fixed size, so their ids can be
sent to every task and no text is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.llm.text_arrays import lower_ascii, mix, runs, slices, span_hashes, window_hashes

FEATURES = 1 << 18
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def _kinds() -> np.ndarray:
    """Small letter, capital, digit or other character; each ASCII mark is a kind of its own."""
    kind = np.arange(256, dtype=np.uint64)
    for first, last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
        kind[first : last + 1] = first
    return kind


_KIND = _kinds()


def features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: feature numbers, and where each text's begin."""
    starts, ends = runs(~_SPACE[data], at)
    n_texts = len(at) - 1
    if not len(starts):
        return np.zeros(0, dtype=np.int64), np.zeros(n_texts + 1, dtype=np.int64)
    row = np.searchsorted(at, starts, side="right") - 1
    words = span_hashes(lower_ascii(data), starts, ends)
    same = np.concatenate(([False], (words[1:] == words[:-1]) & (row[1:] == row[:-1])))
    second = np.minimum(starts + 1, ends - 1)
    ends_of_word = (_KIND[data[starts]], _KIND[data[second]], _KIND[data[ends - 1]])
    shapes = ends_of_word[0] | ends_of_word[1] << np.uint64(8) | ends_of_word[2] << np.uint64(16)
    shapes = mix(np.where(same, np.uint64(1 << 24), shapes))
    keys = []
    for values, width in ((words, 1), (words, 2), (shapes, 1), (shapes, 3)):
        grams = window_hashes(values ^ np.uint64(width), width)
        inside = row[: len(grams)] == row[width - 1 :]
        keys.append(row[: len(grams)][inside] * FEATURES + (grams[inside] >> np.uint64(46)).astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return keys % FEATURES, np.searchsorted(keys, np.arange(n_texts + 1) * FEATURES)


@dataclass(frozen=True)
class Model:
    """Weights of the features, and the logistic curve that maps a margin to a probability."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: Column) -> Column:
        """The probability that a text has label 1; null and empty texts are scored like wordless ones."""
        weights, slope, offset = self.weights, self.slope, self.offset

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            out = np.zeros(len(texts))
            for first, end, data, at in slices(texts):
                found, begin = features(data, at)
                total = np.concatenate(([0.0], np.cumsum(weights[found])))
                size = np.maximum(1, np.diff(begin))
                margin = (total[begin[1:]] - total[begin[:-1]]) / np.sqrt(size)
                out[first:end] = 1 / (1 + np.exp(-np.clip(slope * margin + offset, -50, 50)))
            return pa.array(out)

        return scored(text)


def _class_counts(labelled: DataFrame) -> np.ndarray:
    """For both labels, the number of documents with each feature."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, FEATURES), dtype=np.int64)
        for batch in batches:
            label = batch.column(1).to_numpy()
            for first, end, data, at in slices(batch.column(0)):
                found, begin = features(data, at)
                of = np.repeat(label[first:end], np.diff(begin))
                for k in (0, 1):
                    total[k] += np.bincount(found[of == k], minlength=FEATURES)
        seen = np.flatnonzero(total.any(axis=0))
        yield pa.record_batch({"feature": pa.array(seen), "zeros": pa.array(total[0, seen]), "ones": pa.array(total[1, seen])})

    counted = labelled.select("text", "label").mapInArrow(count, "feature long, zeros long, ones long")
    # At most FEATURES rows, whatever the size of the corpus.
    rows = counted.groupBy("feature").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")).toArrow()
    out = np.zeros((2, FEATURES))
    out[0, rows["feature"].to_numpy()] = rows["zeros"].to_numpy()
    out[1, rows["feature"].to_numpy()] = rows["ones"].to_numpy()
    return out


def fit_hinge(
    examples: list[np.ndarray], labels: np.ndarray, ratio: np.ndarray, cost: float = 1.0, passes: int = 12, seed: int = 7
) -> np.ndarray:
    """Weights of a linear hinge-loss model on ``ratio``-scaled indicators, by dual coordinate descent.

    ``examples`` hold the feature numbers of each document, ``labels`` are -1 or 1.
    """
    rng = np.random.default_rng(seed)
    weights = np.zeros(len(ratio))
    dual = np.zeros(len(examples))
    scaled = [ratio[x] / np.sqrt(max(1, len(x))) for x in examples]
    norm = np.array([max(1e-12, float(v @ v)) for v in scaled])
    for _ in range(passes):
        for i in rng.permutation(len(examples)):
            x, v, y = examples[i], scaled[i], labels[i]
            gradient = y * float(weights[x] @ v) - 1
            updated = min(max(dual[i] - gradient / norm[i], 0.0), cost)
            if updated != dual[i]:
                weights[x] += (updated - dual[i]) * y * v
                dual[i] = updated
    return weights * ratio


def _fit_curve(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through margins and labels, by Newton's method."""
    n1, n0 = positive.sum(), (~positive).sum()
    target = np.where(positive, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack((margins, np.ones(len(margins))))
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (p - target) + 1e-3 * at * [1, 0]
        curve = (x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2)
        at = at - np.linalg.solve(curve, slope)
    return float(at[0]), float(at[1])


def _picked(labels: DataFrame, sizes: dict[int, int], rows: int) -> DataFrame:
    """At most ``rows`` labels of each class, by a hash of their doc_id."""

    def of(k: int) -> DataFrame:
        # The hash leaves little more than ``rows`` to be sorted, however many labels there are.
        share = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(1 << 30)
        some = labels.where((F.col("label") == k) & (share <= 1.2 * rows / max(1, sizes.get(k, 0))))
        return some.orderBy(share, "doc_id").limit(rows)

    return of(0).union(of(1))


def fit(docs: DataFrame, labels: DataFrame, sample: int = 2000, counted: int = 20_000) -> Model:
    """Learn ``label`` (0 or 1) from the texts of ``docs``.

    ``labels`` has ``doc_id`` and ``label``; null ids and labels are ignored,
    and of several labels of one document the lowest counts.  The log ratios
    use ``counted`` documents of each class at most, the linear model
    ``sample`` of them, picked by a hash of their doc_id.  A quarter of the
    latter is kept back for the probability curve, which then follows the
    classes' shares among all labelled documents.

    Without labelled documents of both classes nothing can be learned: the
    model then gives every text the share of label 1, or 0.5 without labels.
    """
    labels = labels.where("doc_id is not null and label in (0, 1)").groupBy("doc_id").agg(F.min("label").cast("int").alias("label"))
    sizes = {row["label"]: row["n"] for row in labels.groupBy("label").agg(F.count("*").alias("n")).collect()}
    zeros, ones = sizes.get(0, 0), sizes.get(1, 0)
    texts = docs.select("doc_id", "text")
    # Two times ``sample`` rows at most, so that side is small enough to broadcast.
    chosen = texts.join(F.broadcast(_picked(labels, sizes, sample)), "doc_id").select(
        "label", F.xxhash64("doc_id").alias("at"), _feature_set(F.col("text")).alias("features")
    )
    # One row per document, even if the corpus repeats it many times.
    rows = chosen.groupBy("label", "at").agg(F.min("features").alias("features")).toArrow() if zeros and ones else None
    label = rows["label"].to_numpy() if rows else np.zeros(0)
    if not (label == 0).any() or not (label == 1).any():
        share = (ones + 1) / (zeros + ones + 2)
        return Model(np.zeros(FEATURES), 1.0, float(np.log(share / (1 - share))))
    # This side, too, has a fixed size: two times ``counted`` ids.
    counts = _class_counts(texts.join(F.broadcast(_picked(labels, sizes, counted)), "doc_id")) + 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    order = np.argsort(rows["at"].to_numpy(), kind="stable")
    examples = [np.frombuffer(rows["features"][int(i)].as_py(), dtype=np.int32) for i in order]
    side = np.where(label[order] == 1, 1, -1)
    aside = np.arange(len(side)) % 4 == 3
    if len(set(side[aside])) < 2 or len(set(side[~aside])) < 2:
        aside[:] = False
    train = np.flatnonzero(~aside)
    weights = fit_hinge([examples[i] for i in train], side[train], ratio)
    held = np.flatnonzero(aside) if aside.any() else train
    margins = np.array([weights[examples[i]].sum() / np.sqrt(max(1, len(examples[i]))) for i in held])
    slope, offset = _fit_curve(margins, side[held] == 1)
    sampled = (side[held] == 1).sum() / (side[held] == -1).sum()
    return Model(weights, slope, offset + float(np.log(ones / zeros / sampled)))


def _feature_set(text: Column) -> Column:
    """The distinct feature numbers of a text, four bytes each."""

    @F.arrow_udf("binary")
    def found(texts: pa.Array) -> pa.Array:
        out: list[bytes] = []
        for _, _, data, at in slices(texts):
            numbers, begin = features(data, at)
            numbers = numbers.astype(np.int32)
            out += [numbers[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)]
        return pa.array(out, pa.binary())

    return found(text)
