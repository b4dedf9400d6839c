"""Ids equal to the model's own encoder, and exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import sentencepiece
from pyspark.sql import functions as F

from slopewatch.llm.piece_bpe import decode_column, encode_column, loaded

MODEL = Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def test_ids_match_the_model(odd_texts):
    rng = random.Random(1)
    letters = [" ", "  ", "a", "b", "the", "in", "\n", "é", "雨", "😀", "1", "▁", ".", "ing", "T", "\t", "\0"]
    texts = ["".join(rng.choices(letters, k=rng.randrange(120))) for _ in range(1500)]
    texts += [" " * n for n in range(1, 60)] + ["a" * n for n in (47, 48, 49, 400)]
    texts += ["".join(rng.choices("abcdeins雨", k=3000)), *[t for t in odd_texts if t]]
    model = sentencepiece.SentencePieceProcessor(model_proto=MODEL)
    assert [np.frombuffer(i, "<u4").tolist() for i in loaded(MODEL).encode(texts)] == model.encode(texts)


def test_texts_come_back(docs, odd_texts):
    rows = list(enumerate(odd_texts))
    encoded = docs(rows).select("doc_id", encode_column(F.col("text"), MODEL).alias("p"))
    for r in encoded.select("doc_id", "p.*", decode_column(F.col("p.ids"), MODEL).alias("back")).collect():
        assert r.back == (odd_texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_crc32) == (len(r.ids) // 4, zlib.crc32(r.ids))
    assert docs([]).select(encode_column(F.col("text"), MODEL)).collect() == []
