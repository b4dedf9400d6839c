"""Fast encoding with the byte-level BPE vocabularies that the ``tokenizers`` library stores as JSON."""

from __future__ import annotations

import json
from array import array
from functools import cache

import tiktoken

# How byte-level vocabularies split a text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_of_letter() -> dict[str, int]:
    """Vocabularies write printable bytes as themselves and the others as letters from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """Encodes texts to the ids that ``tokenizers`` gives with ``add_special_tokens=False``.

    Ids of such a vocabulary rise in the order of its merges, so they serve as
    merge ranks. The strings of special tokens are recognised within a text.
    """

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        letters = _byte_of_letter()
        self.special = {t["content"]: t["id"] for t in model["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in piece): i
            for piece, i in model["model"]["vocab"].items()
            if piece not in self.special
        }
        self.encoding = tiktoken.Encoding("byte-bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=self.special)

    def encode(self, text: str) -> array:
        if any(s in text for s in self.special):
            return array("I", self.encoding.encode(text, allowed_special="all"))
        return array("I", self.encoding.encode_ordinary(text))


@cache
def loaded(vocabulary: str) -> ByteBpe:
    """The encoder of a vocabulary, built once per Python process."""
    return ByteBpe(vocabulary)
