"""Ranked lexical search: the best documents for each of many search texts.

Every task reads a share of the documents once and answers all searches on it,
one term at a time and the rarest first. A document gets an accumulator when a
term finds it, until the terms that are left could not lift a new one into the
best ``k``; after that only existing accumulators grow. Each task sends on its
best ``k`` per search, so what is exchanged does not grow with how common the
terms are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slopewatch.llm.text_blocks import FOLDED, text_blocks, word_hashes

# What is collected before the searches run over it: so many documents or occurrences of search terms.
BLOCK_DOCUMENTS, BLOCK_POSTINGS = 1 << 16, 1 << 21
# Searches are answered together up to so many terms in all.
TERMS_AT_ONCE = 1 << 20
NO_ID = np.iinfo(np.int64).min
DOCUMENTS, LENGTHS = -1, -2


def postings(texts: pa.Array, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where ``terms`` (sorted hashes) occur in ``texts``, and the number of terms of each text.

    The first three arrays have one entry per text and term in it: the text's
    position, the term's position in ``terms`` and how often it occurs.
    """
    found, counts, lengths, at = [], [], [], 0
    for data, edges in text_blocks(texts):
        hashes, _, _, cuts = word_hashes(FOLDED[data], edges)
        place = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
        known = np.flatnonzero(terms[place] == hashes)
        text = np.repeat(np.arange(at, at + len(cuts) - 1), np.diff(cuts))
        cells, times = np.unique(text[known] * len(terms) + place[known], return_counts=True)
        found.append(cells)
        counts.append(times)
        lengths.append(np.diff(cuts))
        at += len(cuts) - 1
    none = np.empty(0, np.int64)
    cells = np.concatenate([none, *found])
    return cells // len(terms), cells % len(terms), np.concatenate([none, *counts]), np.concatenate([none, *lengths])


def best_of_block(
    search: np.ndarray, starts: np.ndarray, docs: np.ndarray, gains: np.ndarray, most: np.ndarray, scores: np.ndarray, k: int, floor: int
) -> np.ndarray:
    """The documents of a block that may be among the best ``k`` for one search; ``scores`` gets their scores.

    ``search`` lists its terms, the rarest first. Term t is in the documents
    ``docs[starts[t]:starts[t + 1]]``, adds ``gains`` to their scores and at most
    ``most[t]``. ``scores`` holds zeros. ``floor`` is a score that ``k``
    documents of earlier blocks have reached. Documents below the best ``k`` may
    be returned as well, but none of the best is left out.
    """
    left = np.cumsum(most[search][::-1])[::-1]
    opened = np.empty(0, np.int64)
    opening = True
    for at, term in enumerate(search):
        own, gain = docs[starts[term] : starts[term + 1]], gains[starts[term] : starts[term + 1]]
        if opening and left[at] < floor:
            opening = False
        if opening:
            opened = np.concatenate([opened, own[(scores[own] == 0) & (gain > 0)]])
            scores[own] += gain
            # The k-th partial score can only stop new accumulators once it may exceed what is left.
            if at + 1 < len(search) and len(opened) >= k and left[at + 1] < scores[opened].max():
                floor = max(floor, int(np.partition(scores[opened], -k)[-k]))
        else:
            kept = scores[own] > 0
            scores[own[kept]] += gain[kept]
    return opened


class Searches:
    """The searches on one share of the documents, with the best ``k`` found so far for each."""

    def __init__(self, searches: list[np.ndarray], weights: np.ndarray, documents: int, length: int, k: int):
        self.searches, self.weights, self.documents, self.length, self.k = searches, weights, documents, length, k
        self.best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in searches]

    def add(self, ids: np.ndarray, text: np.ndarray, term: np.ndarray, times: np.ndarray, lengths: np.ndarray) -> None:
        order = np.argsort(term, kind="stable")
        text, term, times = text[order], term[order], times[order]
        size = 50 + 50 * lengths * self.documents // max(1, self.length)
        gains = self.weights[term] * (1_000_000_000 * times // (1000 * times + 20 * size[text]))
        starts = np.searchsorted(term, np.arange(len(self.weights) + 1))
        most = np.zeros(len(self.weights), np.int64)
        np.maximum.at(most, term, gains)
        scores = np.zeros(len(ids), np.int64)
        for i, search in enumerate(self.searches):
            old_scores, old_ids = self.best[i]
            floor = int(old_scores[-1]) if len(old_scores) == self.k else 0
            opened = best_of_block(search, starts, text, gains, most, scores, self.k, floor)
            reached = np.concatenate([old_scores, scores[opened]])
            found = np.concatenate([old_ids, ids[opened]])
            scores[opened] = 0
            if len(reached) > self.k:
                near = np.flatnonzero(reached >= np.partition(reached, -self.k)[-self.k])
                reached, found = reached[near], found[near]
            order = np.lexsort((found, -reached))[: self.k]
            self.best[i] = reached[order], found[order]


def _search_terms(searches: DataFrame, search_id: str, text: str) -> DataFrame:
    """One row per search with the distinct hashes of its terms."""

    @F.arrow_udf("array<bigint>")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = []
            for data, edges in text_blocks(texts):
                hashes, _, _, cuts = word_hashes(FOLDED[data], edges)
                out += [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(cuts, cuts[1:])]
            yield pa.array(out, pa.list_(pa.int64()))

    terms = searches.select(F.col(search_id).alias("search"), hashed(F.col(text)).alias("terms"))
    return terms.groupBy("search").agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def _answer(docs: DataFrame, asked: pa.Table, k: int) -> DataFrame:
    """The best documents for the searches of one bounded set: place (of the search in ``asked``), id, score."""
    searches = [np.array(t, np.int64).view(np.uint64) for t in asked["terms"].to_pylist()]
    terms = np.unique(np.concatenate([np.empty(0, np.uint64), *searches]))
    if not len(terms):
        terms = np.zeros(1, np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(terms), np.int64), 0, 0
        for batch in batches:
            _, term, _, lengths = postings(batch["text"], terms)
            holding += np.bincount(term, minlength=len(terms))
            documents, length = documents + int((lengths > 0).sum()), length + int(lengths.sum())
        seen = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.r_[seen, DOCUMENTS, LENGTHS]), pa.array(np.r_[holding[seen], documents, length])], ["term", "n"]
        )

    counted = docs.select("text").mapInArrow(count, "term bigint, n bigint").groupBy("term").agg(F.sum("n"))
    totals = dict(counted.toArrow().to_pandas().itertuples(index=False))
    documents, length = totals.pop(DOCUMENTS, 0), totals.pop(LENGTHS, 0)
    holding = np.array([totals.get(t, 0) for t in range(len(terms))])
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * int(n) + 1))) for n in holding])
    places = [np.searchsorted(terms, s) for s in searches]
    places = [p[np.argsort(holding[p], kind="stable")] for p in places]

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting, rows, size = Searches(places, weights, documents, length, k), [], 0, 0

        def flush() -> None:
            if waiting:
                found.add(*[np.concatenate(part) for part in zip(*waiting)])

        for batch in batches:
            text, term, times, lengths = postings(batch["text"], terms)
            ids = batch["id"].fill_null(NO_ID).to_numpy(zero_copy_only=False)
            waiting.append((ids, text + rows, term, times, lengths))
            rows, size = rows + len(ids), size + len(term)
            if rows >= BLOCK_DOCUMENTS or size >= BLOCK_POSTINGS:
                flush()
                waiting, rows, size = [], 0, 0
        flush()
        for at, (scores, ids) in enumerate(found.best):
            if len(ids):
                columns = [pa.array(np.full(len(ids), at)), pa.array(ids, mask=ids == NO_ID), pa.array(scores)]
                yield pa.RecordBatch.from_arrays(columns, ["place", "id", "score"])

    return docs.mapInArrow(rank, "place bigint, id bigint, score bigint")


def rank_documents(
    docs: DataFrame,
    searches: DataFrame,
    k: int = 50,
    text: str = "text",
    row_id: str = "doc_id",
    search_text: str = "text",
    search_id: str = "item_id",
) -> DataFrame:
    """The ``k`` highest-scoring documents for each search: its id, rank (from 1), the document's id and score.

    Terms are runs of letters and digits, where only A to Z are lower-cased. A
    term counts more the fewer documents hold it and the more often it occurs in
    one, and less in a long document. Scores are whole numbers, so they do not
    depend on how the rows are split. Documents without any term of a search are
    not returned, and equal scores rank by the smaller id, a null id first.

    Null and empty texts have no terms. Documents that repeat are ranked one by
    one. Searches of the same id, null included, are one search for all their
    terms. Ids of documents are whole numbers. The documents are read twice for
    every ``TERMS_AT_ONCE`` terms of the searches; two different words count as
    one if their 64-bit hashes are equal.
    """
    docs = docs.select(F.col(row_id).cast("bigint").alias("id"), F.col(text).alias("text"))
    asked = _search_terms(searches, search_id, search_text)
    total = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    parts = -(-total // TERMS_AT_ONCE) or 1
    answers = None
    for part in range(parts):
        some = asked.where(F.pmod(F.xxhash64("search"), F.lit(parts)) == part).toArrow().sort_by("search")
        found = _answer(docs, some, k)
        names = docs.sparkSession.createDataFrame(
            some.select(["search"]).append_column("place", pa.array(range(len(some)), pa.int64()))
        )
        found = found.join(F.broadcast(names), "place").drop("place")
        answers = found if answers is None else answers.unionByName(found)
    order = Window.partitionBy("search").orderBy(F.desc("score"), F.asc_nulls_first("id"))
    ranked = answers.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("search").alias(search_id), "rank", F.col("id").alias(row_id), "score")
