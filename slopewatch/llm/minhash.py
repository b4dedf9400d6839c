"""Document fingerprints by one-permutation MinHash, as column expressions only.

A fingerprint is a string of hexadecimal digits, two for each bin. The share of
equal bins estimates the Jaccard similarity of two texts' sets of five-word
shingles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHINGLE_WORDS = 5
BINS = 128
# Bits of a hash that name its bin, out of 63; bits of a bin's minimum that are stored; random tries to fill an empty bin.
BIN_BITS, LOW_BITS = 7, 8
TRIES = 6
LOW_MASK = (1 << LOW_BITS) - 1
SPACE = " \t\n\x0b\f\r"


def _bin(hashed: Column) -> Column:
    return F.shiftright(hashed, 63 - BIN_BITS)


def shingle_hashes(text: Column) -> Column:
    """A 63-bit hash of every run of five words; a shorter or empty text is one shingle."""
    words = F.transform(F.split(F.trim(text, F.lit(SPACE)), r"[ \t\n\x0B\f\r]+"), lambda w: F.xxhash64(w))

    def runs(hashes: Column) -> Column:
        first = F.sequence(F.lit(0), F.size(hashes) - SHINGLE_WORDS)
        return F.transform(first, lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(SHINGLE_WORDS)]))

    return _let(
        words,
        lambda w: F.transform(
            F.when(F.size(w) < SHINGLE_WORDS, F.array(F.xxhash64(w))).otherwise(runs(w)),
            lambda h: F.shiftrightunsigned(h, 1),
        ),
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), 0)


def _minima(hashes: Column) -> Column:
    """The smallest hash of each bin that has one, in the order of the bins."""
    return _let(
        F.sort_array(hashes),
        lambda s: F.filter(s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))),
    )


def _slots(minima: Column) -> Column:
    """The stored bits of every bin, in order; null for a bin without a hash."""
    empty = 1 << LOW_BITS
    numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint"))

    def entry(number: Column, value: Column | int) -> Column:
        return F.shiftleft(number, LOW_BITS + 1).bitwiseOR(value)

    filled = F.transform(minima, lambda h: entry(_bin(h), h.bitwiseAND(LOW_MASK)))
    missing = F.transform(F.array_except(numbers, F.transform(minima, _bin)), lambda i: entry(i, F.lit(empty)))
    return F.transform(
        F.sort_array(F.concat(filled, missing)),
        lambda e: F.when(e.bitwiseAND(empty) == 0, e.bitwiseAND(LOW_MASK).cast("int")),
    )


def _densified(slots: Column, minima: Column) -> Column:
    """``slots`` with each empty bin copying a filled one.

    Each bin has its own fixed random order of all bins and takes the first
    filled one in it: a few random tries, then the lowest random rank. The
    choice depends only on which bins are filled, so the copies of two texts
    agree as often as their filled bins do.
    """

    def fill(value: Column, i: Column) -> Column:
        tries = [F.get(slots, F.xxhash64(i, F.lit(n)).bitwiseAND(BINS - 1).cast("int")) for n in range(TRIES)]
        ranked = F.transform(
            minima,
            lambda h: F.shiftleft(F.shiftrightunsigned(F.xxhash64(i, _bin(h)), LOW_BITS + 1), LOW_BITS).bitwiseOR(
                h.bitwiseAND(LOW_MASK)
            ),
        )
        return F.coalesce(value, *tries, F.array_min(ranked).bitwiseAND(LOW_MASK).cast("int"))

    return F.transform(slots, fill)


def fingerprint(text: Column) -> Column:
    """The fingerprint of the whole text; equal texts have equal ones, and null counts as empty."""
    hashes = shingle_hashes(F.coalesce(text, F.lit("")))
    bins = _let(_minima(hashes), lambda m: _let(_slots(m), lambda slots: _densified(slots, m)))
    digits = F.array(*[F.lit(f"{v:02x}") for v in range(1 << LOW_BITS)])
    return F.array_join(F.transform(bins, lambda b: F.get(digits, b)), "")


def likeness(left: Column, right: Column) -> Column:
    """The estimated Jaccard similarity, 0 to 1, of the texts behind two fingerprints.

    Bins of unlike texts agree by chance once in 2^8 times, which is taken off.
    """
    chance = 2.0**-LOW_BITS
    width = LOW_BITS // 4
    same = F.filter(
        F.sequence(F.lit(1), F.lit(BINS * width), F.lit(width)),
        lambda at: F.substring(left, at, F.lit(width)) == F.substring(right, at, F.lit(width)),
    )
    return F.greatest(F.lit(0.0), (F.size(same) / BINS - chance) / (1 - chance))
