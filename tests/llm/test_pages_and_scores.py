"""Main text of made-up pages, and language-model scores against a plain version."""

from __future__ import annotations

import math
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from slopewatch.llm import lm_score
from slopewatch.llm.html_text import main_text, main_text_column

LONG = "Water rose overnight, and the gauge near the road moved. Crews closed it at six, as planned."
PAGES = {
    "article": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><article>"
        f"<h1>News</h1><p>{LONG}<p>{LONG}<br>Yes.</p></article><aside>More</aside><footer>&copy; us</footer>",
        f"News\n{LONG}\n{LONG}\nYes.",
    ),
    "divisions": (
        f'<div id=top><a href=/a>A</a> <a href=/b>B</a></div><div class="post"><h2>Slope &amp; road</h2>'
        f"<p>{LONG}</p><p>It\n  is <b>all</b>&nbsp;over.</p><p>{LONG}</p></div>"
        f'<div class="comments"><p>{LONG}</p></div><div class="cookie-notice">We use cookies, sorry.</div>',
        f"Slope & road\n{LONG}\nIt is all over.\n{LONG}",
    ),
    "script": (f'<script>var t="</p>";</script><p title="a > b">{LONG}</p><!-- {LONG} --><form>{LONG}</form>', LONG),
    "cut off": (f"<body><main><p>{LONG}</p><p>It goes &am", f"{LONG}\nIt goes &am"),
    "layout class": (f'<div class="content has-sidebar"><p>{LONG}</p><div class="sidebar">{LONG}</div></div>', LONG),
    "named wrapper": (f'<div id="nav-page"><nav>Menu.</nav><article><p>{LONG}</p></article></div>', LONG),
    "page in a form": (f'<body><form><div><p>{LONG}</p></div><div class="ad">Buy, now.</div></form></body>', LONG),
    "links in the article": (
        f"<body><article><h1><a href=/>Title</a></h1><p>{LONG}</p><p>{LONG}</p><ul><li><a href=/a>One</a><li>Two</ul></article>",
        f"Title\n{LONG}\n{LONG}\nOne\nTwo",
    ),
    "no wrapper": (
        f"<html><body>\n<p>{LONG}</p><p>{LONG}</p><ul><li>One</li></ul><table><tr><td>5</td></tr></table></body></html>",
        f"{LONG}\n{LONG}\nOne\n5",
    ),
    "named after a school subject": (f'<article><p class="social-studies">{LONG}</p><p>{LONG}</p></article>', f"{LONG}\n{LONG}"),
    "list article": (
        f'<div class="recommended-reading-list-article"><p>{LONG}</p><p>{LONG}</p><p>{LONG}</p></div><div class="x">{LONG[:40]}</div>',
        f"{LONG}\n{LONG}\n{LONG}\n{LONG[:40]}".strip(),
    ),
    "unknown elements": (f"<article><p>{LONG} <ruby>Ru<rt>by</rt></ruby> <x-note>stays</x-note> here.</p></article>", f"{LONG} Ruby stays here."),
    "feedback, top and bottom": (
        f'<div class="top">Hi, all.</div><div><p>{LONG}</p><p>{LONG}</p></div><div class="reader-feedback"><p>{LONG}</p></div>'
        f'<div class="bottom">Bye, all.</div>',
        f"{LONG}\n{LONG}",
    ),
    "nothing": ("<nav>Menu</nav>", ""),
    "empty": ("", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    page, text = PAGES[name]
    assert main_text(page) == text


def test_main_text_of_a_table(spark):
    rows = [(i, page) for i, (page, _) in enumerate(PAGES.values())] + [(99, None)]
    got = dict(spark.createDataFrame(rows, "id int, html string").select("id", main_text_column(F.col("html"))).collect())
    assert got == {i: text for i, (_, text) in enumerate(PAGES.values())} | {99: ""}


@pytest.mark.parametrize("part", ["<div>", "<div>word ", "<b>x", "<td>", "</i>", "<p class=ad>no", "<"])
def test_broken_pages_take_no_longer_than_others(part):
    page = f"<article><p>{LONG}</p>" + part * 20_000
    began = time.process_time()
    assert main_text(page).startswith(LONG)
    assert time.process_time() - began < 5
    assert main_text(part * 3) is not None


def plain_losses(texts, wanted, i):
    """Mean losses per word of text ``i`` under models of the other texts, straight from their definition."""
    split = [re.findall(r"[^\W_]+|[^\w\s]", (t or "").lower()) for t in texts]
    usual = Counter(w for s in split for w in s)
    models = []
    for rows in (wanted, range(len(texts))):
        words, pairs = Counter(), Counter()
        for s in (split[j] for j in rows if j != i and split[j]):
            words.update(["", *s])
            pairs.update(zip(["", *s], s))
        models.append((words, pairs, words.total() - words[""]))
    scale = models[0][2] / max(1, models[1][2])
    means = []
    for (words, pairs, total), trust in zip(models, (5 * scale, 5)):
        loss = 0
        for pair in zip(["", *split[i]], split[i]):
            often = usual[pair[1]] / usual.total()
            alone = 0.9 * words[pair[1]] / total + 0.1 * often
            loss -= math.log((pairs[pair] + trust * alone) / (words[pair[0]] + trust))
        means.append(loss / max(1, len(split[i])))
    return len(split[i]), *means


def test_loss_differences(docs, monkeypatch):
    monkeypatch.setattr(lm_score, "GROUP_BYTES", 40)  # several groups and ranges
    texts = ["slope gauge, wet", "gauge on the Slope", "Ähm 12.5!", "", None, "a", "the bank sells shares", "shares and bonds"]
    texts += ["the gauge, wet"]
    df = docs(list(enumerate(texts)))
    got = {r.doc_id: r for r in lm_score.loss_differences(df, df.where("doc_id < 2")).collect()}
    assert len(got) == len(texts)
    for i in range(len(texts)):
        n, target, background = plain_losses(texts, [0, 1], i)
        assert got[i].n_tokens == n
        assert np.allclose([got[i].target_loss, got[i].background_loss], [target, background], atol=1e-6)
    assert got[8].difference < 0 < got[7].difference
    none = docs([])
    assert lm_score.loss_differences(none, none).collect() == []
    assert {r.difference for r in lm_score.loss_differences(df, none).collect()} == {0}


def test_texts_that_differ_only_in_numbers_or_in_characters_of_other_scripts_are_told_apart(docs):
    pairs = [("1871 1914", "2356 2077"), ("水位上升", "股票下跌"), ("กขค", "งจฉ")]
    for like, unlike in pairs:
        df = docs([(0, like), (1, unlike), (2, like), (3, unlike)])
        got = {r.doc_id: r.difference for r in lm_score.loss_differences(df, df.where("doc_id = 0")).collect()}
        assert got[2] < 0 < got[3]
