"""Packing: every token once, in order, within all limits, and with the ids of the ``tokenizers`` library."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from slopewatch.llm.packing import Limits, fill_sequences, pack_documents
from slopewatch.llm.queries import byte_vocabulary


@pytest.mark.parametrize("limits", [Limits(), Limits(64, 3, 40, None), Limits(64, 5, 20, 8), Limits(16, 1, 16, 1)])
def test_sequences_keep_to_every_limit(limits):
    rng = np.random.default_rng(2)
    sizes = rng.integers(0, 150, 400)
    loss_from = np.minimum(sizes, rng.integers(0, 60, 400))
    taken = defaultdict(list)
    for sequence in fill_sequences(sizes, loss_from, limits):
        assert sequence and len(sequence) <= limits.segments
        assert sum(n for *_, n in sequence) <= limits.tokens
        assert sum(max(0, at + n - max(at, loss_from[i])) for i, at, n in sequence) <= limits.loss_tokens
        for i, at, n in sequence:
            taken[i].append((at, n))
    for i, size in enumerate(sizes):
        at = 0
        for start, n in sorted(taken[i]):
            assert start == at and n > 0
            at += n
        assert at == size


def test_documents_come_back_from_their_pieces(docs, odd_texts):
    rows = list(enumerate(odd_texts))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = pack_documents(docs(rows), byte_vocabulary()).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
        assert p.ids_crc32 == zlib.crc32(np.array(p.ids, "<u4").tobytes())
    for i, text in rows:
        ids = [t for p in sorted(by_doc[i], key=lambda p: p.start) for t in p.ids]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert {p.doc_tokens for p in by_doc[i]} == {len(ids)}
    for members in by_sequence.values():
        at = 0
        for p in sorted(members, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 2048


def test_prompts_bear_no_loss_and_empty_tables_give_nothing(spark, docs):
    # Made-up instruction pairs.
    pairs = spark.createDataFrame([(i, "say it " * 30, "done " * 9, "x") for i in range(50)], "doc_id int, ask string, text string, ids string")
    limits = Limits(tokens=500, segments=9, loss_tokens=25, cut_from=None)
    packed = pack_documents(pairs.repartition(1), byte_vocabulary(), prompt="ask", limits=limits)
    per_sequence = packed.groupBy("sequence_id").count().collect()
    assert {r["count"] for r in per_sequence} == {2}
    assert pack_documents(docs([]), byte_vocabulary()).collect() == []
