"""Encoding and decoding with SentencePiece BPE models, many words at once in numpy.

Words of equal length advance together. Hashes of their substrings are looked
up among the sorted hashes of all pieces, and in each step every word makes the
merge with the best score, as the model prescribes. Taking the segmentation
with the best total score instead (Viterbi) is right for unigram models only.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"
# A word with the space marks before it. No piece has a mark after another character, so words merge on their own.
_WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
# Longer words are merged one by one; this many words are remembered per process.
LONG, REMEMBERED = 48, 1 << 16
NONE = -np.inf


class PieceBpe:
    """The encoder of one serialised model."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        special = (self.model.is_control, self.model.is_unknown, self.model.is_unused, self.model.is_byte)
        ids = range(self.model.get_piece_size())
        self.ids = {self.model.id_to_piece(i): i for i in ids if not any(kind(i) for kind in special)}
        if any(SPACE in p.lstrip(SPACE) for p in self.ids):
            raise ValueError("pieces of this model cross word boundaries")
        self.scores = {p: self.model.get_score(i) for p, i in self.ids.items()}
        self.bytes = {int(self.model.id_to_piece(i)[3:-1], 16): i for i in ids if self.model.is_byte(i)}
        self.unknown = self.model.unk_id()
        self.ascii = np.array([self.bytes.get(b, self.unknown) for b in range(128)])
        pieces = list(self.ids)
        hashes = np.concatenate([self._prefixes(np.array([[ord(c) for c in p]]))[0, -1:] for p in pieces])
        order = np.argsort(hashes)
        self.keys = hashes[order]
        self.key_ids = np.array([self.ids[pieces[i]] for i in order], np.int64)
        self.key_scores = np.array([self.scores[pieces[i]] for i in order])
        self.powers = np.multiply.accumulate(np.r_[np.uint64(1), np.full(LONG, BASE)])
        self.words: dict[str, bytes] = {}

    @staticmethod
    def _prefixes(codes: np.ndarray) -> np.ndarray:
        """Polynomial hashes of the first 0, 1, 2... characters of each row."""
        out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
        for i in range(codes.shape[1]):
            out[:, i + 1] = out[:, i] * BASE + codes[:, i].astype(np.uint64) + np.uint64(1)
        return out

    def _find(self, prefixes: np.ndarray, rows: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces equal to these substrings are among the keys, and whether there are any."""
        wanted = prefixes[rows, end] - prefixes[rows, start] * self.powers[end - start]
        at = np.minimum(np.searchsorted(self.keys, wanted), self.keys.size - 1)
        return at, self.keys[at] == wanted

    def _merge_together(self, words: list[str]) -> Iterator[bytes]:
        """The ids of words of one length."""
        n, size = len(words), len(words[0])
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(n, size)
        prefixes = self._prefixes(codes)
        every = np.arange(n)
        # Per position: whether a symbol starts there, where it ends, where the one before starts, the score of merging it with the next.
        live = np.ones((n, size), bool)
        end = np.tile(np.arange(1, size + 1), (n, 1))
        before = np.tile(np.arange(-1, size), (n, 1))
        merge = np.full((n, size), NONE)

        def rate(rows: np.ndarray, start: np.ndarray, stop: np.ndarray) -> None:
            at, found = self._find(prefixes, rows, start, stop)
            merge[rows, start] = np.where(found, self.key_scores[at], NONE)

        for i in range(size - 1):
            rate(every, np.full(n, i), np.full(n, i + 2))
        rows = every
        while rows.size:
            first = merge[rows].argmax(axis=1)
            going = merge[rows, first] > NONE
            rows, first = rows[going], first[going]
            second = end[rows, first]
            stop = end[rows, second]
            live[rows, second] = False
            merge[rows, second] = NONE
            merge[rows, first] = NONE
            end[rows, first] = stop
            before[rows, stop] = first
            more = stop < size
            rate(rows[more], first[more], end[rows[more], stop[more]])
            more = first > 0
            rate(rows[more], before[rows[more], first[more]], stop[more])
        word, start = np.nonzero(live)
        at, found = self._find(prefixes, word, start, end[word, start])
        letters = codes[word, start]
        ids = np.where(found, self.key_ids[at], np.where(letters < 128, self.ascii[np.minimum(letters, 127)], -1))
        cuts = np.r_[np.searchsorted(word, every), word.size]
        spelled = np.zeros(n, bool)
        spelled[word[ids < 0]] = True
        data = ids.astype("<u4").tobytes()
        for w, odd, a, b in zip(words, spelled.tolist(), cuts.tolist(), cuts[1:].tolist()):
            if odd:
                parts = [self._spelled(w[start[i]]) if ids[i] < 0 else [ids[i]] for i in range(a, b)]
                yield np.array([i for part in parts for i in part], "<u4").tobytes()
            else:
                yield data[4 * a : 4 * b]

    def _spelled(self, letter: str) -> list[int]:
        """A character that is no piece, as the ids of its UTF-8 bytes."""
        return [self.bytes.get(b, self.unknown) for b in letter.encode()] if self.bytes else [self.unknown]

    def _merge_alone(self, word: str) -> bytes:
        """The ids of one long word, with its possible merges in a heap."""
        end = list(range(1, len(word) + 1)) + [0]
        before = list(range(-1, len(word)))

        def candidate(start: int, stop: int) -> list[tuple[float, int, int]]:
            score = self.scores.get(word[start:stop]) if stop - start <= LONG else None
            return [] if score is None else [(-score, start, stop)]

        heap = [c for i in range(len(word) - 1) for c in candidate(i, i + 2)]
        heapify(heap)
        while heap:
            _, first, stop = heappop(heap)
            second = end[first]
            if second == 0 or second >= len(word) or end[second] != stop:
                continue  # one of the two symbols has changed since
            end[first], end[second], before[stop] = stop, 0, first
            if stop < len(word):
                for c in candidate(first, end[stop]):
                    heappush(heap, c)
            if first:
                for c in candidate(before[first], stop):
                    heappush(heap, c)
        parts = [word[i : end[i]] for i in range(len(word)) if end[i]]
        return np.array([i for p in parts for i in ([self.ids[p]] if p in self.ids else self._spelled(p))], "<u4").tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        split = [_WORDS.findall(self.model.normalize(t)) if t else [] for t in texts]
        needed = set().union(*split)
        if len(self.words) > REMEMBERED:  # frequent words are in most calls and so are not merged again
            self.words = {w: self.words[w] for w in needed & self.words.keys()}
        by_length: dict[int, list[str]] = {}
        for word in needed - self.words.keys():
            by_length.setdefault(len(word), []).append(word)
        for length, words in by_length.items():
            merged = self._merge_together(words) if length <= LONG else map(self._merge_alone, words)
            self.words.update(zip(words, merged))
        return [b"".join(map(self.words.__getitem__, words)) for words in split]


@cache
def piece_texts(model: bytes) -> list[bytes]:
    """What each id of a serialised model stands for, in UTF-8; control pieces stand for nothing."""
    pieces = sentencepiece.SentencePieceProcessor(model_proto=model)

    def text(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if pieces.is_control(i) or pieces.is_unknown(i) else piece.replace(SPACE, " ").encode()

    return [text(i) for i in range(pieces.get_piece_size())]


def decode(ids: bytes, texts: list[bytes]) -> str:
    """The text of encoded ids, without the space that encoding puts in front."""
    data = b"".join(map(texts.__getitem__, np.frombuffer(ids, "<u4").tolist()))
    return data.removeprefix(b" ").decode("utf-8", "replace")


@cache
def loaded(model: bytes) -> PieceBpe:
    """The encoder of a serialised model, built once per Python process."""
    return PieceBpe(model)


def encode_column(text: Column, model: bytes, texts_at_once: int = 250) -> Column:
    """``ids`` of the whole text (binary, little-endian unsigned 32-bit numbers), ``n_tokens`` and ``ids_crc32``.

    The ids are those of the model's own encoder. Null counts as empty and has
    no ids.
    """

    @F.pandas_udf("struct<ids: binary, n_tokens: int, ids_crc32: bigint>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = loaded(model)
        for batch in batches:
            for at in range(0, len(batch), texts_at_once):
                ids = encoder.encode(batch.iloc[at : at + texts_at_once].tolist())
                sizes, sums = [len(i) // 4 for i in ids], [zlib.crc32(i) for i in ids]
                yield pd.DataFrame({"ids": ids, "n_tokens": sizes, "ids_crc32": sums})

    return encode(F.coalesce(text, F.lit("")))


def decode_column(ids: Column, model: bytes) -> Column:
    """The text of each row's ids; null stays null."""

    @F.pandas_udf("string")
    def decoded(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        texts = piece_texts(model)
        for batch in batches:
            yield batch.map(lambda i: decode(i, texts), na_action="ignore")

    return decoded(ids)
