"""Language identification in two steps: the family first, then the languages within it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slopewatch.llm.samples import sample_by_label
from slopewatch.llm.text_blocks import sums_between, text_blocks

FAMILIES = {
    "germanic": ["en", "de", "nl", "sv", "da", "no", "is", "af"],
    "romance": ["fr", "es", "it", "pt", "ro", "ca", "gl"],
    "slavic": ["ru", "uk", "pl", "cs", "sk", "bg", "sr", "hr", "sl"],
}
UNDETERMINED = "und"
# Three-byte windows are hashed into so many features.
FEATURES = 1 << 12
# ASCII letters in lower case and all bytes of other scripts as they are; anything else is a gap.
_LETTERS = np.array([b | 32 if chr(b).isascii() and chr(b).isalpha() else b if b > 127 else 32 for b in range(256)], np.uint32)


def _features(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The feature of each three-byte window within a text, and the edges of the texts counted in windows."""
    letters = _LETTERS[data]
    codes = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    inside = np.ones(data.size, bool)
    for back in (1, 2):
        inside[np.maximum(edges[1:] - back, 0)] = False
    inside[edges[1:][np.diff(edges) == 0] - 1] = False
    keep = np.flatnonzero(inside[: codes.size]) if codes.size else np.empty(0, np.int64)
    return (codes[keep] * np.uint32(2654435761)) >> np.uint32(32 - 12), np.searchsorted(keep, edges)


def _shares(texts: pa.Array) -> np.ndarray:
    """Per text, how its windows are distributed over the features."""
    rows = []
    for data, edges in text_blocks(texts):
        features, cuts = _features(data, edges)
        rows += [np.bincount(features[a:b], minlength=FEATURES) / max(1, b - a) for a, b in zip(cuts, cuts[1:])]
    return np.array(rows).reshape(-1, FEATURES)


def fit_svm(x: np.ndarray, positive: np.ndarray, penalty: float = 1e-3, steps: int = 300) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss; the last one is the offset.

    Both classes count equally, however many rows they have. Accelerated
    gradient steps over all rows, so the result is the same in every run.
    """
    scale = 1 / np.sqrt((x**2).sum(axis=1).mean())
    x = np.column_stack([x * scale, np.ones(len(x))])
    sign = np.where(positive, 1.0, -1.0)
    share = np.where(positive, 0.5 / max(1, positive.sum()), 0.5 / max(1, (~positive).sum()))
    w = ahead = np.zeros(x.shape[1])
    rate = 1 / (2 * (2.0 + penalty))
    for step in range(steps):
        short = np.maximum(0, 1 - sign * (x @ ahead))
        moved = ahead - rate * (penalty * ahead - 2 * x.T @ (share * sign * short))
        ahead = moved + step / (step + 3) * (moved - w)
        w = moved
    w[:-1] *= scale
    return w


@dataclass
class LanguageModel:
    """Groups of labels, each with one weight vector per pair of its members.

    The first group holds the families; the others hold the languages of one
    family each.
    """

    groups: list[list[str]]
    weights: np.ndarray  # one row per pair, over all groups in turn

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        margins = []
        table = np.ascontiguousarray(self.weights[:, :-1].T, np.float32)
        for data, edges in text_blocks(texts):
            features, cuts = _features(data, edges)
            windows = np.maximum(np.diff(cuts), 1)[:, None]
            margins.append(sums_between(table[features], cuts) / windows + self.weights[:, -1])
        margins = np.concatenate(margins) if margins else np.empty((0, len(self.weights)))
        chances, at = [], 0
        for group in self.groups:
            wins = np.ones((len(margins), len(group)))
            for a, b in combinations(range(len(group)), 2):
                ahead = 1 / (1 + np.exp(-np.clip(4 * margins[:, at], -50, 50)))
                wins[:, a] *= ahead
                wins[:, b] *= 1 - ahead
                at += 1
            chances.append(wins / wins.sum(axis=1, keepdims=True))
        family = chances[0].argmax(axis=1)
        labels, scores = np.empty(len(margins), object), chances[0].max(axis=1)
        for i, group in enumerate(self.groups[1:]):
            own = np.flatnonzero(family == i)
            best = chances[i + 1][own].argmax(axis=1)
            labels[own] = np.array(group, object)[best]
            scores[own] *= chances[i + 1][own, best]
        return list(labels), scores


def fit_languages(texts: pa.Array, langs: list[str]) -> LanguageModel:
    """Fit the family step and the steps within families to labelled texts."""
    known = {lang: family for family, members in FAMILIES.items() for lang in members}
    families: dict[str, list[str]] = {}
    for lang in sorted(set(langs)):
        families.setdefault(known.get(lang, lang), []).append(lang)
    shares, langs = _shares(texts), np.array(langs)
    members = list(families.values())
    steps = [members, *[[[lang] for lang in group] for group in members]]
    weights = [
        fit_svm(shares[rows], np.isin(langs[rows], a))
        for step in steps
        for a, b in combinations(step, 2)
        for rows in [np.flatnonzero(np.isin(langs, [*a, *b]))]
    ]
    return LanguageModel([list(families), *members], np.array(weights).reshape(-1, FEATURES + 1))


def language_column(
    df: DataFrame,
    text: str = "text",
    row_id: str = "doc_id",
    lang: str = "lang",
    learn: Column | None = None,
    per_language: int = 600,
) -> Column:
    """A column of ``df`` with the predicted ``lang`` of each row and its ``score`` (0 to 1).

    The model is fitted on about ``per_language`` rows of each value of
    ``lang`` among the rows that satisfy ``learn``, and then reads every whole
    text. Texts that are null or have no letter are ``und`` with score 0. When
    nothing is labelled, ``lang`` is null for all others. Equal texts get equal
    results; of equally likely languages the first in order is taken. Other
    columns are ignored.
    """
    readable = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    labelled = df.where(learn & readable if learn is not None else readable).select(
        F.col(row_id).alias("labelled_id"), F.col(lang).alias("lang"), F.col(text).alias("labelled_text")
    )
    sample = sample_by_label(labelled.select("labelled_id", "lang"), "labelled_id", "lang", per_language)
    chosen = F.broadcast(sample.select("labelled_id"))
    rows = labelled.where("lang is not null").join(chosen, "labelled_id", "left_semi").toArrow()
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not rows.num_rows:
        return F.when(~readable, unknown).otherwise(F.struct(F.lit(None).cast("string").alias("lang"), F.lit(0.0).alias("score")))
    rows = rows.sort_by("labelled_id")
    model = fit_languages(rows["labelled_text"].combine_chunks(), rows["lang"].to_pylist())

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            labels, scores = model.predict(texts)
            yield pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(scores)], ["lang", "score"])

    return F.when(readable, predict(F.col(text))).otherwise(unknown)
