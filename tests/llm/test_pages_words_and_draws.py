"""Page texts, spelling variants and resampling against brute force; all inputs are made up here."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from sluice.llm import page_text, resampling, spelling

LONG = "A sentence of an article that is long enough to count as the main text of a page, if two stand together."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<html><body></body></html>", ""), ("no markup &amp; no lines", "no markup & no lines"),
    ("<nav><a href=1>Home</a></nav><div class='ad'>Buy</div><article><h1>Caf&eacute;</h1><p><b>One<br>two<p>three \n\t four</article><footer>&copy;</footer>",
     "Café\nOne two\nthree four"),
    # Surroundings inside the article, comments as articles, and a page within a form.
    ("<form><header>Site</header><main><article><header><h1>T</h1></header><p>a</p><div class='cookie-notice'>We care</div><p>b <a>c</a></p>"
     "<section id=comments><article class=comment>Nice</article></section></article></main></form><aside>More</aside>", "T\na\nb c"),
    # No marked article: text piles up between link lists.
    (f"<div><a>Home</a></div><ul><li><a>a</a><li><a>b</a><li><a>c</a></ul><h2>Title</h2><p>{LONG}<p>{LONG}<p>End.<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul><div>Imprint</div>",
     f"Title\n{LONG}\n{LONG}\nEnd."),
    ("<article>a<script>var t='</p>'; if (a<b) {}</script>b<style>p{}</style><!-- <p>c --> d</article>", "ab d"),
    ("<article><p>cut off<script>never ends", "cut off"), ("<article><p title='a > b'>x < y</article>", "x < y"),
])
def test_page_text(html, text):
    assert page_text.main_text(html) == text


def test_page_text_column_keeps_others(spark):
    pages = spark.createDataFrame([(1, None, "x"), (2, "<p>" + "word " * 200_000, "y"), (2, "<p>a", "y")], "page_id int, html string, Text string")
    found = page_text.add_main_text(pages, into="main").orderBy("page_id", "main").collect()
    assert [(r.Text, r.main) for r in found] == [("x", ""), ("y", "a"), ("y", ("word " * 200_000).strip())]
    assert page_text.add_main_text(pages.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    rng = random.Random(5)
    base = ["".join(rng.choices("abé", k=rng.randint(5, 9))) for _ in range(200)] + ["straße", "strasse", "strase", "aaaaa", "aaaaaa", "aaaaaaa"]
    counts = {word: rng.choice([1, 3, 3, 6, 12, 24, 50]) for word in base}
    texts = [f"{word.upper() if word.isascii() else word}, 12" for word, n in counts.items() for _ in range(n)] + [None, "", "...", "abcd " * 9]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    kept = {word: n for word, n in counts.items() if n >= 3}
    near = {a: [b for b in kept if one_edit(a, b)] for a in kept}
    form = {a: min(found, key=lambda b: (-kept[b], b)) for a, found in near.items() if found}
    form = {a: b for a, b in form.items() if kept[b] >= 2 * kept[a]}

    def root(word):
        return root(form[word]) if word in form else word

    found = spelling.group_variants(spelling.count_words(spelling.words(documents)))
    assert sorted(map(tuple, found.collect())) == sorted((w, form.get(w), root(w), n, len(near[w]), kept.get(form.get(w))) for w, n in kept.items())
    assert len(form) > 20 and any(root(w) != form[w] for w in form)
    assert spelling.group_variants(spelling.count_words(spelling.words(documents.limit(0)))).count() == 0


def test_roots_end_long_chains(spark):
    links = spark.createDataFrame([(f"w{i:03}", f"w{i + 1:03}") for i in range(100)], "word string, form string")
    assert {r.root for r in spelling.follow_forms(links).collect()} == {"w100"}


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) % 50 for n in (1, 2) for i in range(len(words) - n + 1)]


def test_draws_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(resampling, "PART", 40)
    rng = random.Random(9)
    words = ["Ähre", "b", "c3", "日本", "É", "f_g", "h i", "X"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 40))).replace("b c3", "b,\n\0c3") for _ in range(60)] + [None, "", "?!", "b " * 3000] + ["b X b X b"] * 5
    target = ["X b X b", None, "c3 " * 30]
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, Score int")
    goal = spark.createDataFrame([(t,) for t in target], "text string")
    have, want = (Counter(x for t in side for x in features(t)) for side in (texts, target))
    above, below = sum(have.values()) + 50, sum(want.values()) + 50
    gain = {b: math.floor(1000 * math.log((want[b] + 1) * above / ((have[b] + 1) * below))) for b in range(50)}
    rows = []
    for i, t in enumerate(texts):
        found = features(t)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r in rows if r[1] >= 9), key=lambda r: (-r[3], r[0]))  # five words have nine features
    for rank, row in enumerate(able[:30 * len(able) // 100], 1):
        row[4] = rank
    options = dict(percent=30, buckets=50, least_words=5)
    assert sorted(map(list, resampling.draw(documents, goal, **options).collect())) == rows
    drawn = resampling.resample(documents, goal, **options)
    assert drawn.columns == documents.columns and {r.doc_id for r in drawn.collect()} == {r[0] for r in rows if r[4]}
    assert resampling.draw(documents.limit(0), goal).count() == 0
    assert resampling.draw(documents, goal.limit(0)).count() == len(texts)


def test_ranks_of_equal_scores_follow_the_key(spark):
    scored = spark.createDataFrame([(i, 5 if i % 2 else 7) for i in range(10)], "doc_id int, score long")
    found = resampling.rank_scores(scored, "doc_id", scored.score > 0, 70).orderBy("doc_id").collect()
    assert [r.rank for r in found] == [1, 6, 2, 7, 3, None, 4, None, 5, None]


def test_only_sixteen_bit_buckets():
    assert np.frombuffer(resampling.FeatureBuckets(1 << 16, 1).features("a"), "<u2")[0] == zlib.crc32(b"a") % (1 << 16)
    with pytest.raises(ValueError):
        resampling.FeatureBuckets((1 << 16) + 1, 1)


def test_keys_of_words_are_not_broadcast(spark):
    counted = spark.createDataFrame([("letter", 9), ("better", 8), ("leter", 3), ("other", 5)], "word string, n long")
    pairs = spelling.near_words(counted)
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert sorted((r.word, r.near) for r in pairs.collect()) == [("better", "letter"), ("leter", "letter"), ("letter", "better"), ("letter", "leter")]
