"""A quality score per document: pooled word vectors through a small calibrated network."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewatch.llm.samples import sample_by_label
from slopewatch.llm.text_blocks import sums_between, text_blocks, word_hashes

# Words are hashed into so many rows of the vector table, and their shapes into so many more.
WORD_ROWS, SHAPE_ROWS = 1 << 15, 1 << 10
DIMENSIONS, NONZERO, NEIGHBOURS = 32, 4, 2
HIDDEN = 32


def _shape_classes() -> np.ndarray:
    """Small letters, capitals and digits as one class each; every other byte is its own."""
    classes = np.arange(256)
    for low, high in ("az", "AZ", "09"):
        classes[ord(low) : ord(high) + 1] = ord(low)
    classes[128:] = ord("a")
    return classes.astype(np.uint64)


_CLASSES = _shape_classes()


def _words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Table rows of each word and of its shape, whether it repeats the word before it, and the texts' edges.

    The shape is what the first two and last two characters of a word are:
    letters of either case, digits or marks.
    """
    hashes, starts, ends, cuts = word_hashes(data, edges)
    rows = (hashes >> np.uint64(64 - 15)).astype(np.int64)
    shape = np.zeros(hashes.size, np.uint64)
    for at in (starts, np.minimum(starts + 1, ends - 1), np.maximum(ends - 2, starts), ends - 1):
        shape = (shape + _CLASSES[data[at]] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    repeated = np.zeros(hashes.size, np.float32)
    repeated[1:] = hashes[1:] == hashes[:-1]
    repeated[cuts[:-1][np.diff(cuts) > 0]] = 0
    return rows, WORD_ROWS + (shape >> np.uint64(64 - 10)).astype(np.int64), repeated, cuts


def index_vectors(seed: int = 11) -> np.ndarray:
    """A sparse random vector of plus and minus ones for every row of the table."""
    rng = np.random.default_rng(seed)
    rows = WORD_ROWS + SHAPE_ROWS
    vectors = np.zeros((rows, DIMENSIONS), np.float32)
    places = rng.random((rows, DIMENSIONS)).argpartition(NONZERO, axis=1)[:, :NONZERO]
    np.put_along_axis(vectors, places, rng.choice(np.float32([-1, 1]), (rows, NONZERO)), axis=1)
    return vectors


def word_vectors(texts: pa.Array) -> np.ndarray:
    """The vector of each word: its own index vector plus the mean index vector of its neighbours in ``texts``."""
    index = index_vectors()
    context, seen = np.zeros(index.shape), np.zeros(len(index))
    for data, edges in text_blocks(texts):
        rows, _, _, cuts = _words(data, edges)
        text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
        for step in range(1, NEIGHBOURS + 1):
            near = np.flatnonzero(text[step:] == text[:-step])
            for word, other in ((near, near + step), (near + step, near)):
                seen += np.bincount(rows[word], minlength=len(index))
                for d in range(DIMENSIONS):
                    context[:, d] += np.bincount(rows[word], index[rows[other], d], minlength=len(index))
    return (index + context / np.maximum(seen, 1)[:, None]).astype(np.float32)


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text: the means of its word and shape vectors, the share of repeated words and the log of its length."""
    out = []
    for data, edges in text_blocks(texts):
        rows, shapes, repeated, cuts = _words(data, edges)
        n = np.diff(cuts)[:, None]
        sums = [sums_between(v, cuts) for v in (vectors[rows], vectors[shapes], repeated[:, None])]
        out.append(np.column_stack([*[s / np.maximum(n, 1) for s in sums], np.log1p(n)]))
    return np.concatenate(out) if out else np.empty((0, 2 * DIMENSIONS + 2))


@dataclass
class QualityModel:
    """Word vectors and a two-layer network whose output is divided by a temperature."""

    vectors: np.ndarray
    mean: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inner, inner_offset, outer, outer_offset = self.layers
        hidden = np.tanh((features - self.mean) / self.spread @ inner + inner_offset)
        return hidden @ outer + outer_offset

    def predict(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled(texts, self.vectors)) / self.temperature, -50, 50)))


def fit_quality(texts: pa.Array, good: np.ndarray, epochs: int = 80, seed: int = 7) -> QualityModel:
    """Fit the network on four fifths of the labelled texts and its temperature on the rest."""
    vectors = word_vectors(texts)
    x, y = pooled(texts, vectors), good.astype(float)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(y))
    fit, check = order[len(y) // 5 :], order[: len(y) // 5]
    mean, spread = x[fit].mean(axis=0), x[fit].std(axis=0) + 1e-3
    width = x.shape[1]
    layers = [
        rng.normal(0, width**-0.5, (width, HIDDEN)),
        np.zeros(HIDDEN),
        rng.normal(0, HIDDEN**-0.5, HIDDEN),
        np.zeros(1),
    ]
    model = QualityModel(vectors, mean, spread, layers)
    first, second = [np.zeros_like(p) for p in layers], [np.zeros_like(p) for p in layers]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(fit), max(1, len(fit) // 64)):
            scaled = (x[batch] - mean) / spread
            hidden = np.tanh(scaled @ layers[0] + layers[1])
            off = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3]))) - y[batch]) / max(1, len(batch))
            back = np.outer(off, layers[2]) * (1 - hidden**2)
            step += 1
            for i, slope in enumerate([scaled.T @ back, back.sum(axis=0), hidden.T @ off, off.sum(keepdims=True)]):
                slope = slope + 1e-4 * layers[i]
                first[i] = 0.9 * first[i] + 0.1 * slope
                second[i] = 0.999 * second[i] + 0.001 * slope**2
                layers[i] -= 3e-3 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if len(check):
        logits, sign = model.logits(x[check]), np.where(good[check], 1, -1)
        tried = np.geomspace(1, 10, 60)
        model.temperature = float(min(tried, key=lambda t: np.logaddexp(0, -sign * logits / t).mean()))
    return model


def quality_column(
    df: DataFrame,
    labels: DataFrame,
    text: str = "text",
    row_id: str = "doc_id",
    label: str = "quality",
    learn: Column | None = None,
    per_label: int = 2500,
) -> Column:
    """The probability (0 to 1) that a row's label would be 1, as a column of ``df``.

    ``labels`` has the id and the label, 0 or 1. The model is fitted on about
    ``per_label`` rows of each label among those that satisfy ``learn``, with
    the labels weighed back to their true shares, and then reads every whole
    text. Null counts as empty; empty texts get a score like any other. Without
    labelled rows every score is 0.5. Other columns are ignored.
    """
    labels = labels.where(learn) if learn is not None else labels
    labels = labels.where(F.col(label).isin(0, 1)).select(row_id, F.col(label).cast("int").alias("is_good"))
    sample = sample_by_label(labels, row_id, "is_good", per_label).withColumnRenamed(row_id, "labelled_id")
    texts = df.select(F.col(row_id).alias("labelled_id"), F.col(text).alias("labelled_text"))
    rows = texts.join(F.broadcast(sample), "labelled_id").toArrow()
    if not rows.num_rows:
        return F.lit(0.5)
    rows = rows.sort_by("labelled_id")
    good = rows["is_good"].to_numpy() == 1
    model = fit_quality(rows["labelled_text"].combine_chunks(), good)
    # The sample holds the labels in other shares than the table does.
    counts = dict(labels.groupBy("is_good").count().collect())
    prior = np.log((counts.get(1, 0) + 1) / (counts.get(0, 0) + 1)) - np.log((good.sum() + 1) / ((~good).sum() + 1))
    model.layers[3] = model.layers[3] + prior * model.temperature

    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.predict(batch), pa.float64())

    return predict(F.col(text))
