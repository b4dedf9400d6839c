"""Cross-entropy difference: is a document more like the target texts than like the corpus at large?"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from slopewatch.llm.text_blocks import spans_hashed, sums_between, text_blocks

# Texts are dealt into groups of about so many bytes; a group's n-grams are counted before they are sent.
GROUP_BYTES = 8 << 20
# The first two rows of every count table: all words, and the starts of texts.
TOTAL, START = 0, 1
GAP, LETTER, ALONE = 0, 1, 2
# Single words count as much in the background model as so many occurrences of the word before.
TRUST = 5.0


def _kinds() -> np.ndarray:
    """Per first byte of a character: white space, part of a word, or a word of its own (marks, and U+2000 onwards)."""
    kinds = np.full(256, LETTER, np.int8)
    kinds[:128] = [GAP if b <= 32 else LETTER if chr(b).isalnum() else ALONE for b in range(128)]
    kinds[0xE2:] = ALONE
    return kinds


KINDS = _kinds()


def split_words(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of the texts start and end.

    A run of letters and digits is a word, and so is every other mark. Scripts
    written without spaces (Chinese, Japanese, Thai, Lao, Khmer, Burmese) have
    one word per character.
    """
    chars = np.flatnonzero((data & 0xC0) != 0x80)
    if not chars.size:
        return chars, chars
    first, second = data[chars], data[np.minimum(chars + 1, data.size - 1)]
    kinds = KINDS[first]
    kinds[(first == 0xE0) & (second >= 0xB8) & (second <= 0xBB)] = ALONE
    kinds[(first == 0xE1) & ((second <= 0x82) | (second == 0x9E) | (second == 0x9F))] = ALONE
    goes_on = np.zeros(chars.size + 1, bool)
    goes_on[1:-1] = (kinds[1:] == LETTER) & (kinds[:-1] == LETTER)
    goes_on[np.searchsorted(chars, edges)] = False
    after = np.r_[chars[1:], data.size]
    return chars[(kinds != GAP) & ~goes_on[:-1]], after[(kinds != GAP) & ~goes_on[1:]]


class Grams(NamedTuple):
    """The distinct words and word pairs of some texts, and which of them stand at each word."""

    hashes: np.ndarray  # in ascending order, after the rows TOTAL and START
    word: np.ndarray
    before: np.ndarray
    pair: np.ndarray
    edges: np.ndarray  # of the texts, counted in words


def find_grams(texts: pa.ChunkedArray) -> Grams:
    words, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for chunk in texts.chunks:
        for data, edges in text_blocks(pc.utf8_lower(chunk)):
            starts, ends = split_words(data, edges)
            words.append(spans_hashed(data, starts, ends))
            sizes.append(np.diff(np.searchsorted(starts, edges)))
    words, edges = np.concatenate(words), np.r_[0, np.cumsum(np.concatenate(sizes))]
    opening = edges[:-1][np.diff(edges) > 0]
    before = np.roll(words, 1)
    before[opening] = START
    pairs = (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + words
    pairs = (pairs ^ (pairs >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    hashes, at = np.unique(np.r_[words, pairs ^ (pairs >> np.uint64(29))], return_inverse=True)
    word, pair = at[: words.size] + 2, at[words.size :] + 2
    before = np.roll(word, 1)
    before[opening] = START
    return Grams(np.r_[np.uint64([TOTAL, START]), hashes], word, before, pair, edges)


def count_grams(grams: Grams, chosen: np.ndarray) -> np.ndarray:
    """How often each n-gram occurs in the texts that are ``chosen``."""
    sizes = np.diff(grams.edges)
    words = np.repeat(chosen, sizes)
    counts = np.bincount(np.r_[grams.word[words], grams.pair[words]], minlength=len(grams.hashes))
    counts[TOTAL], counts[START] = words.sum(), (chosen & (sizes > 0)).sum()
    return counts


def own_counts(grams: Grams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often the word, the word before and the pair at each place occur in the same text."""
    n, text = len(grams.hashes), np.repeat(np.arange(len(grams.edges) - 1), np.diff(grams.edges))
    _, at, times = np.unique(np.r_[text * n + grams.word, text * n + grams.pair], return_inverse=True, return_counts=True)
    word, pair = times[at[: text.size]], times[at[text.size :]]
    return word, np.where(grams.before == START, 1, np.roll(word, 1)), pair


def losses(word, total, before, pair, usual, trust: np.ndarray | float, spare: float = 0.1) -> np.ndarray:
    """Minus the log probability of each word after the word before it, from how often these occur.

    A share ``spare`` of the single words' probability goes by their ``usual``
    frequency, and single words count as much as ``trust`` occurrences of the
    word before.
    """
    alone = np.where(total > 0, (1 - spare) * word / np.maximum(total, 1e-9) + spare * usual, usual)
    return -np.log((pair + trust * alone) / (before + trust))


def pack_bytes(values: np.ndarray) -> bytes:
    """Whole numbers as bytes that compress well: first all lowest bytes, then all second ones, and so on.

    Most counts are small and most steps between sorted hashes leave the high
    bytes empty, so what is sent is little more than the bytes that differ.
    """
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack_bytes(packed: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(size, -1).T).view(kind).ravel()


def loss_differences(df: DataFrame, target: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """``row_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``difference`` of each row of ``df``.

    One model is fitted on the rows whose id is in ``target`` and one on all
    rows, with the same words and order. The target's model trusts single words
    less in proportion to its size, so that both are smoothed alike. The
    models know every word and word pair of the corpus. A text is scored by what
    the other texts hold: its own occurrences are taken off first, or texts of
    the target would be close to it only for being in it. Losses are means per
    word; a negative difference means that the text is closer to the target.
    Null and empty texts have no tokens and losses of zero.

    The n-grams of a group of texts are sent, counted, to the task that adds up
    their range of hashes, and the totals come back to the group. So no task
    holds the whole table, and a frequent n-gram is sent once per group.
    """
    size = df.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = math.ceil(size / GROUP_BYTES) or 1
    shift = np.uint64(64 - max(1, (groups - 1).bit_length()))
    group = F.pmod(F.xxhash64("row_id"), F.lit(groups)).cast("int").alias("part")
    rows = df.select(F.col(row_id).alias("row_id"), F.col(text).alias("text")).select("row_id", "text", group)
    wanted_ids = target.select(F.col(row_id).cast(df.schema[row_id].dataType).alias("row_id")).select("row_id", group)

    def count(texts: pa.Table, wanted: pa.Table) -> pa.Table:
        grams = find_grams(texts["text"])
        chosen = pc.is_in(texts["row_id"], wanted["row_id"].combine_chunks()).to_numpy()
        both = count_grams(grams, chosen), count_grams(grams, np.ones(len(chosen), bool))
        ranges = (grams.hashes >> shift).astype(np.int64)
        cuts = np.r_[np.flatnonzero(np.r_[True, ranges[1:] != ranges[:-1]]), len(ranges)]
        steps = np.diff(grams.hashes, prepend=np.uint64(0))
        steps[cuts[:-1]] = grams.hashes[cuts[:-1]]
        columns = [[pack_bytes(a[i:j]) for i, j in zip(cuts, cuts[1:])] for a in (steps, *(c.astype(np.int32) for c in both))]
        part = np.full(len(cuts) - 1, texts["part"][0].as_py() if len(texts) else 0, np.int32)
        kept = slice(None) if len(texts) else slice(0)
        arrays = [pa.array(part[kept]), pa.array(ranges[cuts[:-1]][kept]), *(pa.array(c[kept], pa.binary()) for c in columns)]
        return pa.table(arrays, ["part", "range", "hashes", "wanted", "everything"])

    def add_up(counted: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpack_bytes(b.as_buffer(), np.uint64)) for b in counted["hashes"]]
        cuts = np.cumsum([len(h) for h in hashes])[:-1]
        _, at = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = []
        for name in ("wanted", "everything"):
            counts = np.concatenate([unpack_bytes(b.as_buffer(), np.int32) for b in counted[name]])
            summed = np.bincount(at, counts).astype(np.int64)[at]
            totals.append(pa.array([pack_bytes(part) for part in np.split(summed, cuts)], pa.binary()))
        return pa.table([counted["part"], counted["range"], *totals], ["part", "range", "wanted", "everything"])

    def score(texts: pa.Table, known: pa.Table) -> pa.Table:
        grams = find_grams(texts["text"])
        chosen = pc.is_in(texts["row_id"], known["row_id"].combine_chunks().drop_null()).to_numpy()
        totals = known.filter(pc.is_valid(known["range"])).sort_by("range")
        wanted, everything = [
            np.concatenate([np.empty(0, np.int64), *[unpack_bytes(b.as_buffer(), np.int64) for b in totals[name]]])
            for name in ("wanted", "everything")
        ]
        sizes = np.diff(grams.edges)
        means = np.zeros((2, len(sizes)))
        if len(grams.word):
            own = own_counts(grams)
            own = own[0], np.repeat(sizes, sizes), *own[1:]
            places = grams.word, TOTAL, grams.before, grams.pair
            usual = everything[grams.word] / everything[TOTAL]
            inside = np.repeat(chosen, sizes)
            near = [wanted[at] - inside * mine for at, mine in zip(places, own)]
            far = [everything[at] - mine for at, mine in zip(places, own)]
            learnt = near[1] > 0
            trust = np.where(learnt, TRUST * near[1] / np.maximum(far[1], 1), TRUST)
            for i, (counts, weight) in enumerate(((near, trust), ([c * learnt for c in far], TRUST))):
                means[i] = sums_between(losses(*counts, usual, weight), grams.edges) / np.maximum(sizes, 1)
        columns = [texts["row_id"], pa.array(sizes), *(pa.array(m) for m in (*means, means[0] - means[1]))]
        return pa.table(columns, [row_id, *names])

    names = ["n_tokens", "target_loss", "background_loss", "difference"]
    kinds = [df.schema[row_id].dataType, LongType(), DoubleType(), DoubleType(), DoubleType()]
    counted = (
        rows.groupBy("part")
        .cogroup(wanted_ids.groupBy("part"))
        .applyInArrow(count, "part int, range bigint, hashes binary, wanted binary, everything binary")
    )
    totals = counted.groupBy("range").applyInArrow(add_up, "part int, range bigint, wanted binary, everything binary")
    known = totals.unionByName(wanted_ids, allowMissingColumns=True)
    result = StructType([StructField(name, kind) for name, kind in zip([row_id, *names], kinds)])
    return rows.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(score, result)
