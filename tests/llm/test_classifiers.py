"""The classifiers on made-up texts of their own: held-out accuracy, odd rows and empty tables."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slopewatch.llm import language, quality
from slopewatch.llm.text_blocks import text_blocks, word_hashes

WORDS = {
    "en": "the water level of this slope is rising and they will have to watch it through the night",
    "de": "der hang bewegt sich nicht mehr und die messung wird heute noch einmal durch uns geprüft",
    "fr": "le niveau de la nappe est élevé et nous devons encore surveiller les pentes cette nuit",
    "es": "el nivel del agua está subiendo y tenemos que vigilar la ladera durante toda la noche",
}


def prose(lang, rng, n=40):
    return " ".join(rng.choice(WORDS[lang].split()) for _ in range(n))


def test_word_hashes_tell_words_apart(odd_texts):
    seen = {}
    for data, edges in text_blocks(pa.array(odd_texts)):
        hashes, starts, ends, cuts = word_hashes(data, edges)
        for h, a, b in zip(hashes.tolist(), starts, ends):
            assert seen.setdefault(h, bytes(data[a:b])) == bytes(data[a:b])
        assert cuts[-1] == len(hashes)
    words = {w for t in odd_texts for w in (t or "").encode().split()}
    assert set(seen.values()) == words


def test_languages_of_held_out_texts(spark, odd_texts):
    rng = random.Random(1)
    rows = [(i, prose(lang, rng), lang) for i, lang in enumerate(list(WORDS) * 60)]
    rows += [(1000 + i, t, None) for i, t in enumerate(odd_texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string, lang string").withColumn("score", F.lit("clash"))
    found = language.language_column(df, learn=F.col("doc_id") % 5 > 0, per_language=30)
    got = {r.doc_id: r.found for r in df.select("doc_id", found.alias("found")).collect()}
    held = [(i, lang) for i, _, lang in rows if lang and i % 5 == 0]
    assert np.mean([got[i].lang == lang for i, lang in held]) > 0.97
    for i, text, _ in rows[240:]:
        assert (got[i].lang == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= got[i].score <= 1
    assert df.where("false").select(language.language_column(df.where("false"))).collect() == []


def test_quality_of_held_out_texts(spark, odd_texts):
    rng = random.Random(2)
    texts = [prose("en", rng, 30) for _ in range(600)]
    good = [i % 4 > 0 for i in range(600)]
    texts = [t if g else " ".join(f"{w.upper()}!!" for w in t.split()) for t, g in zip(texts, good)]
    rows = list(enumerate(texts)) + [(1000 + i, t) for i, t in enumerate(odd_texts)]
    df = spark.createDataFrame(rows, "doc_id int, text string").withColumn("quality", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(g)) for i, g in enumerate(good)] + [(7000, None)], "doc_id int, quality int")
    score = quality.quality_column(df, labels, learn=F.col("doc_id") % 5 != 0, per_label=200)
    got = {r.doc_id: r.score for r in df.select("doc_id", score.alias("score")).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    assert np.mean([(got[i] >= 0.5) == good[i] for i in range(0, 600, 5)]) > 0.97
    assert {r[0] for r in df.select(quality.quality_column(df, labels.where("false"))).collect()} == {0.5}
