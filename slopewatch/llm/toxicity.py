"""A toxicity score per document: the mean of its subword vectors through a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewatch.llm.samples import labelled_texts
from slopewatch.llm.text_blocks import FOLDED, GAP, text_blocks

# Character n-grams of these lengths are hashed into the rows of one vector table.
SHORTEST, LONGEST = 3, 6
ROW_BITS = 18
DIMENSIONS = 4


def subwords(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The table row of every n-gram, in no particular order, and the text that it stands in.

    An n-gram lies within one word, but may begin or end with the gap beside
    it, so that the starts and ends of words differ from their middles.
    """
    size = data.size
    folded = np.concatenate([FOLDED[data], np.full(LONGEST, GAP, np.uint8)])
    places = np.arange(size, dtype=np.int32)
    gaps = np.where(folded == GAP, np.arange(folded.size, dtype=np.int32), np.int32(folded.size))
    next_gap = np.minimum.accumulate(gaps[::-1])[::-1]
    text = np.repeat(np.arange(len(edges) - 1, dtype=np.int32), np.diff(edges))
    # How long an n-gram from each place can be: up to the gap after its word, but not past its text.
    room = np.minimum(next_gap[1 : size + 1] + 1, edges[1:].astype(np.int32)[text]) - places
    hashes, rows, texts = np.zeros(size, np.uint32), [], []
    for n in range(1, LONGEST + 1):
        hashes = (hashes + folded[n - 1 : n - 1 + size] + np.uint32(n)) * np.uint32(0x9E3779B1)
        hashes ^= hashes >> np.uint32(15)
        if n >= SHORTEST:
            whole = np.flatnonzero(room >= n)
            rows.append((hashes[whole] * np.uint32(2246822519)) >> np.uint32(32 - ROW_BITS))
            texts.append(text[whole])
    return np.concatenate(rows), np.concatenate(texts)


def subword_shares(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct subwords of each text: their table rows, their shares of the text, and where each text's begin."""
    rows, shares, counts = [], [], []
    for data, edges in text_blocks(texts):
        found, text = subwords(data, edges)
        cells, times = np.unique(text.astype(np.int64) << ROW_BITS | found, return_counts=True)
        per_text = np.bincount(text, minlength=len(edges) - 1)
        rows.append((cells & ((1 << ROW_BITS) - 1)).astype(np.int32))
        shares.append((times / per_text[cells >> ROW_BITS]).astype(np.float32))
        counts.append(np.bincount(cells >> ROW_BITS, minlength=len(edges) - 1))
    starts = np.concatenate([[0], np.cumsum(np.concatenate(counts))])
    return np.concatenate(rows), np.concatenate(shares), starts


def fit_toxicity(
    texts: pa.Array, toxic: np.ndarray, steps: int = 600, batch: int = 64, fewest_texts: int = 5, seed: int = 3
) -> tuple[np.ndarray, float]:
    """What each subword adds to the log odds of a text that holds nothing else, and the offset.

    Subword vectors and the softmax over their mean are fitted together by
    gradient steps, scaled for each vector by how often it was moved before.
    With two classes only the difference of the softmax's two weight vectors
    matters, so that is what is kept, and the product of each vector with it is
    all that scoring needs. Subwords of fewer than ``fewest_texts`` texts tell
    one text from another rather than the labels, and add nothing.
    """
    rng = np.random.default_rng(seed)
    rows, shares, starts = subword_shares(texts)
    common = np.bincount(rows, minlength=1 << ROW_BITS) >= fewest_texts
    kept = np.flatnonzero(common[rows])
    rows, shares, starts = rows[kept], shares[kept], np.searchsorted(kept, starts)
    vectors = ((rng.random((DIMENSIONS, 1 << ROW_BITS)) - 0.5) / DIMENSIONS).astype(np.float32)
    weights, offset = rng.normal(0, 1, DIMENSIONS).astype(np.float32), 0.0
    moved = np.full(1 << ROW_BITS, 1e-8, np.float32)
    batches = max(1, len(toxic) // batch)
    epochs = -(-steps // batches)
    for epoch in range(epochs):
        rate = 3 - 3 * epoch / epochs
        for chosen in np.array_split(rng.permutation(len(toxic)), batches):
            places = np.concatenate([np.arange(starts[i], starts[i + 1]) for i in chosen])
            text = np.repeat(np.arange(len(chosen)), np.diff(starts)[chosen])
            own, share = rows[places], shares[places]
            means = np.stack([np.bincount(text, v[own] * share, minlength=len(chosen)) for v in vectors])
            off = 1 / (1 + np.exp(-np.clip(weights @ means + offset, -30, 30))) - toxic[chosen]
            slope = np.bincount(own, off[text] * share, minlength=moved.size).astype(np.float32)
            touched = np.flatnonzero(slope)
            slope = slope[touched]
            moved[touched] += slope**2
            vectors[:, touched] -= np.outer(weights, rate * slope / np.sqrt(moved[touched]))
            weights -= (0.1 * rate * (means @ off) / len(chosen)).astype(np.float32)
            offset -= 0.1 * rate * off.mean()
    return np.where(common, weights @ vectors, 0), offset


def predict_toxicity(texts: pa.Array, added: np.ndarray, offset: float) -> np.ndarray:
    """The probability that each text is toxic; texts without subwords get what the offset gives."""
    logits = []
    for data, edges in text_blocks(texts):
        rows, text = subwords(data, edges)
        n = np.maximum(np.bincount(text, minlength=len(edges) - 1), 1)
        logits.append(np.bincount(text, added[rows], minlength=len(edges) - 1) / n + offset)
    return 1 / (1 + np.exp(-np.clip(np.concatenate([[], *logits]), -50, 50)))


def toxicity_column(
    df: DataFrame,
    labels: DataFrame,
    text: str = "text",
    row_id: str = "doc_id",
    label: str = "toxic",
    learn: Column | None = None,
    per_label: int = 2500,
) -> Column:
    """The probability (0 to 1) that a row is toxic, as a column of ``df``.

    ``labels`` has the id and the label, 0 or 1; both labels count as equally
    likely. The model is fitted on about ``per_label`` rows of each among those
    that satisfy ``learn`` and then reads every whole text. Null counts as
    empty; texts without a letter or digit get the same score as empty ones, and
    equal texts equal scores. Unless both labels occur, every score is the
    share of the one that does, or 0.5 without any. Other columns are ignored.
    """
    texts, toxic = labelled_texts(df, labels.where(learn) if learn is not None else labels, text, row_id, label, per_label)
    if len(set(toxic)) < 2:
        return F.lit(float(toxic[0]) if len(toxic) else 0.5)
    added, offset = fit_toxicity(texts, toxic)

    @F.arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(predict_toxicity(batch, added, offset), pa.float64())

    return predict(F.col(text))
