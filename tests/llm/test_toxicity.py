"""The toxicity classifier on made-up texts: held-out accuracy, misspellings, odd rows and missing labels."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from slopewatch.llm import toxicity
from slopewatch.llm.text_blocks import FOLDED, text_blocks

CALM = "the water level of this slope is rising and we will watch it through the night with two more gauges".split()
# Invented insults, so that the test holds no real ones.
RUDE = ["grumblefool", "snotwaffle", "dimwhistle", "numbskurl"]


def prose(rng, rude, n=60):
    return " ".join(rng.choice(rude) if rude and rng.random() < 0.05 else rng.choice(CALM) for _ in range(n))


def test_subwords_are_the_ngrams_of_each_word_with_its_gaps(odd_texts):
    texts = ["Ab cde", "", "x", "ab", "été 42!"] + odd_texts[:12]
    for data, edges in text_blocks(pa.array(texts)):
        rows, text = toxicity.subwords(data, edges)
        for i in range(len(texts)):
            raw = bytes(data[edges[i] : edges[i + 1]])
            folded = bytes(FOLDED[np.frombuffer(raw, np.uint8)])
            expected = {
                folded[a : a + n]
                for n in range(3, 7)
                for a in range(len(folded) - n + 1)
                if b" " not in folded[a + 1 : a + n - 1]
            }
            assert len(set(rows[text == i])) == len(expected)


def test_toxicity_of_held_out_texts(spark, odd_texts):
    rng = random.Random(4)
    toxic = [i % 3 == 0 for i in range(900)]
    rows = [(i, prose(rng, RUDE if t else None)) for i, t in enumerate(toxic)]
    rows += [(1000 + i, t) for i, t in enumerate(odd_texts)]
    # Spellings that no labelled text has.
    rows += [(2000 + i, prose(rng, [word])) for i, word in enumerate(["grumblefoool", "snotwafflle", "dimwhistl3"])]
    df = spark.createDataFrame(rows, "doc_id int, text string").withColumn("toxic", F.lit("clash"))
    labels = spark.createDataFrame([(i, int(t)) for i, t in enumerate(toxic)] + [(7000, None), (None, 1)], "doc_id int, toxic int")
    score = toxicity.toxicity_column(df, labels, learn=F.col("doc_id") % 5 != 0, per_label=300)
    got = {r.doc_id: r.score for r in df.select("doc_id", score.alias("score")).collect()}
    assert len(got) == len(rows) and all(0 <= s <= 1 for s in got.values())
    held = [i for i in range(0, 900, 5) if any(w in RUDE for w in rows[i][1].split()) == toxic[i]]
    assert np.mean([(got[i] >= 0.5) == toxic[i] for i in held]) > 0.97
    assert min(got[2000 + i] for i in range(3)) > max(got[i] for i in held if not toxic[i])
    assert got[1000] == got[1001] == got[1002]  # null, empty and blank
    assert df.where("false").select(score).collect() == []


def test_without_both_labels(spark, docs):
    df = docs([(1, "calm"), (2, None)])
    labels = spark.createDataFrame([(1, 0), (1, 0)], "doc_id int, toxic int")
    for some, expected in ((labels, 0.0), (labels.where("false"), 0.5), (labels.withColumn("toxic", F.lit(1)), 1.0)):
        assert {r[0] for r in df.select(toxicity.toxicity_column(df, some)).collect()} == {expected}
