"""Corpus operators against brute force on small rows made up for these tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import fingerprints, language, mixing, near_duplicates, packing, passages, quality, secrets, toxicity, vector_search
from sluice.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, Score string"


def make_documents(spark, texts):
    """Rows with the given texts and a column whose name clashes with results."""
    return spark.createDataFrame([(i, t, "en", f"s{i % 4}" if i % 5 else None, "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Invented words with copies, edited copies, a shared passage, and odd rows."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=5)) for _ in range(400)]
    line = lambda n: " ".join(rng.choices(words, k=n))
    shared, base = line(45), line(120)
    out = [line(rng.randint(1, 200)) for _ in range(40)]
    out += [f"{line(30)} {shared}\n{line(20)}" for _ in range(6)] + [base] * 5
    out += [" ".join(w if rng.random() > 0.02 else "edit" for w in base.split()) for _ in range(8)]
    return out + [None, "", " \n\t", "one", "one", "a b c d", "A B c d", "x " * 300, line(30_000)]


def test_near_duplicates_match_all_pairs(spark, texts):
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    least = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 4 * len(a & b) >= 3 * len(a | b):
                    least[i] = least[j] = min(least[i], least[j])
        if all(least[x] == x for x in least):
            break
    found = near_duplicates.near_duplicates(make_documents(spark, texts)).collect()
    assert sorted(tuple(r) for r in found) == [(i, len(s), c) for i, (s, c) in enumerate(zip(sets, least))]


def test_long_documents_are_compared_by_finer_counts(spark):
    rng = random.Random(8)
    line = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    base = line(9000)
    edited = [w if i % 60 else "edit" for i, w in enumerate(base)]  # 0.85 alike
    half = base[:4500] + line(4500)
    found = near_duplicates.near_duplicates(make_documents(spark, [" ".join(w) for w in (base, half, edited, base[:6900], line(9000))]))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == [0, 1, 0, 0, 4]
    numbers, count = np.random.default_rng(1), near_duplicates.part_counts
    for size in (4000, 4200, 90_000):
        whole, other = (np.sort(numbers.integers(0, 2**64, size, dtype=np.uint64)) for _ in range(2))
        assert near_duplicates.possible_in_fine(count(whole), count(np.delete(whole, np.s_[::4])))
        assert not near_duplicates.possible_in_fine(count(whole), count(other))


def test_repeated_passages_match_brute_force(spark, texts):
    size, seen = 35, {}
    words = [(t or "").split() for t in texts]
    for w in words:
        for i in range(len(w) - size + 1):
            seen[tuple(w[i:i + size])] = seen.get(tuple(w[i:i + size]), 0) + 1
    expected = []
    for i, w in enumerate(words):
        gone = {k for s in range(len(w) - size + 1) if seen[tuple(w[s:s + size])] > 1 for k in range(s, s + size)}
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    found = passages.remove_repeats(make_documents(spark, texts)).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert sorted(map(tuple, found)) == expected


def test_automaton_gives_longest_matches():
    rng = random.Random(1)
    refs, text = [[rng.randint(0, 3) for _ in range(40)] for _ in range(3)], [rng.randint(0, 3) for _ in range(80)]
    within = lambda part: any(part == r[i:i + len(part)] for r in refs for i in range(len(r)))
    longest = [max(n for n in range(i + 2) if not n or within(text[i + 1 - n:i + 1])) for i in range(len(text))]
    assert passages.SuffixAutomaton(refs).matching(text).tolist() == longest


def test_secrets_follow_the_patterns(spark):
    body = "z" * 30
    # Invented credentials.
    texts = ["password = hunter22 and Token:'abc' api_key: abcdef1", "AKIA" + "B" * 16 + " AKIA123", "x" + "0a" * 13 + " é " + "f" * 24,
             f"ghp_{body}{secrets.checksum(body)} ghp_{"y" * 36}", None, "", "token=secret=abcdefgh"]
    rows = secrets.find_secrets(make_documents(spark, texts), redact=True).orderBy("doc_id").collect()
    kinds = [[(s.kind, s.start, s.end) for s in r.secrets] for r in rows]
    assert kinds[0] == [("assign", 0, 19), ("assign", 36, 52)]
    assert kinds[1] == [("access", 0, 20)] and kinds[2] == [("hex", 1, 27), ("hex", 30, 54)]
    assert kinds[3] == [("platform", 0, 40)] and kinds[4] == kinds[5] == [] and kinds[6] == [("assign", 0, 21)]
    assert rows[0].redacted == "[SECRET] and Token:'abc' [SECRET]" and rows[4].redacted is None


def test_mixing_reaches_targets_and_repeats_itself(spark):
    texts = ["w " * (i % 7 + 1) for i in range(4000)] + [None, ""]
    planned = mixing.plan_mix(make_documents(spark, texts))
    rows = planned.groupBy("source").agg(F.sum("size"), F.max("source_size"), F.max("target"), F.sum(F.col("size") * F.col("copies"))).collect()
    assert sum(r[3] for r in rows) == pytest.approx(sum(r[1] for r in rows))
    assert all(r[1] == r[2] and abs(r[4] - r[3]) < 0.15 * r[3] <= 0.45 * r[1] + 1e-6 for r in rows)
    once, again = (sorted(mixing.mix(make_documents(spark, texts)).collect(), key=str) for _ in range(2))
    assert once == again and len(once) == planned.agg(F.sum("copies")).first()[0]


def test_full_sources_pass_their_share_on(spark):
    rates = mixing.mixing_rates(spark.createDataFrame([("a", 1000), ("b", 10), (None, 0)], "source string, source_size long"))
    assert {r.source: r.target for r in rates.collect()} == {"a": 980.0, "b": 30.0, None: 0.0}


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as file:
        return file.read()


def test_packing_keeps_every_token_once(spark, texts, vocabulary):
    from tokenizers import Tokenizer

    texts = [*texts, "Don't STOP—it's 12.5% naïve! Ünïcode:Σίσυφος", "éa b"]
    # Made-up quotes of the vocabulary's own marks.
    texts += ["It ends with<|endoftext|>, they say. " * 3, "<|startoftext|>", "not <|ENDOFTEXT|> nor <| endoftext |>"]
    tokenizer = Tokenizer.from_str(vocabulary)
    rows = packing.pack(make_documents(spark, texts), vocabulary, with_ids=True, group_size=16, room=512).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert sum((r.ids for r in pieces), []) == tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert [r.start for r in pieces] == [sum(p.length for p in pieces[:k]) for k in range(len(pieces))]
    for one in {r.sequence_id for r in rows}:
        inside = sorted((r.offset, r.length) for r in rows if r.sequence_id == one)
        assert [o for o, _ in inside] == [sum(n for _, n in inside[:k]) for k in range(len(inside))] and sum(n for _, n in inside) <= 512


def test_first_fit_decreasing():
    rng = np.random.default_rng(0)
    lengths, free = rng.integers(1, 100, 300), []
    sequence, _ = packing.first_fit_decreasing(lengths, 100)
    for piece in np.argsort(-lengths, kind="stable"):
        at = next((k for k, room in enumerate(free) if room >= lengths[piece]), len(free))
        free += [100] * (at == len(free))
        free[at] -= lengths[piece]
        assert sequence[piece] == at


def test_vector_search_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = [rng.normal(size=8).round(1).tolist() for _ in range(400)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(400, None), (401, [1.0, None]), (420, [float("nan")] * 8), (None, vectors[0])]
    found = vector_search.search(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=5).collect()
    x = np.floor(64 * np.array(vectors)).astype(int)
    expected = []
    for q in range(0, 400, 20):
        order = [i for i in np.lexsort((np.arange(400), -(x @ x[q]))) if i != q][:5]
        expected += [(q, k + 1, i, x[i] @ x[q]) for k, i in enumerate(order)]
    assert sorted(map(tuple, found)) == expected


def test_vector_search_over_several_blocks_with_repeated_ids(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 70)
    rng = np.random.default_rng(4)
    vectors = [rng.integers(-3, 4, size=rng.choice([5, 5, 3])).astype(float).tolist() for _ in range(300)] + [[], [900.0, -7.0], [1.0, 2.0], [1.0, 2.0]]
    ids = [*range(280), *range(20), 300, 301, 320, 320]
    found = vector_search.search(spark.createDataFrame(list(zip(ids, vectors)), "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=7, scale=1.0).collect()
    x = np.array([np.pad(v, (0, 5 - len(v))) for v in vectors]).astype(int)
    expected = []
    for own in (i for i, one in enumerate(ids) if one % 20 == 0):
        ranked = sorted((-(x[i] @ x[own]), ids[i]) for i in range(len(ids)) if i != own)[:7]
        expected += [(ids[own], place + 1, one, -score) for place, (score, one) in enumerate(ranked)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_added_bitmaps_are_sums_and_the_largest_rows_come_from_the_top():
    rng = np.random.default_rng(8)
    x, weights = rng.integers(-40, 60, (500, 9)), rng.integers(-9, 9, 9)
    maps = rng.integers(0, 2 ** 63, (3, 4, 2)).astype(np.uint64)
    total = vector_search.added({0: [maps[0]], 1: [maps[1]], 3: [maps[2]]}, 2)
    bits = lambda words: np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little").astype(int)
    summed = (bits(total) << np.arange(len(total))[:, None]).sum(0)
    assert (summed == (bits(maps).sum(1) * [[1], [2], [8]]).sum(0)).all()
    for k in (1, 17, 128, 200):
        assert sorted(vector_search.largest(total, 120, k)) == sorted(np.lexsort((np.arange(120), -summed[:120]))[:k])
    near, score = vector_search.Block.of(np.arange(500), x).best(weights, 30)
    assert sorted(score) == sorted(x @ weights)[-30:] and (x[near] @ weights == score).all()


def test_fingerprints_and_next_document(spark, texts):
    marked = fingerprints.add_fingerprint(make_documents(spark, texts), "text", "mark").select("doc_id", "text", "mark")
    paired = {r.doc_id: r for r in fingerprints.with_next(marked, "doc_id", ["text"]).collect()}
    assert all(paired[i].next_text == texts[i - 1] for i in range(len(texts)))
    marks = [tuple(paired[i].mark) for i in range(len(texts))]
    assert all((marks[i] == marks[j]) for i in range(len(texts)) for j in range(i) if texts[i] == texts[j])
    assert [i for i, m in enumerate(marks) if not m] == [i for i, t in enumerate(texts) if not (t or "").split()]


def test_fingerprints_measure_short_texts(spark):
    rng = random.Random(12)
    line = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    shingles = lambda w: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))}
    pairs = []
    for n in (1, 5, 9, 14, 40, 100):
        for _ in range(10):
            inner = line(n)
            pairs += [(inner, line(30) + inner + line(20)), (inner, inner[:n // 2] + line(9)), (inner, line(2000) + inner + line(2000))]
    pairs += [(x := line(3000), x[:1500] + line(1500)), (x, line(500) + x + line(9000))]
    rows = spark.createDataFrame([(i, " ".join(a), " ".join(b)) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    marked = fingerprints.add_fingerprint(fingerprints.add_fingerprint(rows, "a", "x"), "b", "y")
    found = marked.select("i", fingerprints.likeness("x", "y").alias("alike"), fingerprints.containment("x", "y").alias("inside")).orderBy("i").collect()
    unknown = 0
    for (a, b), r in zip(pairs, found):
        a, b = shingles(a), shingles(b)
        alike, inside = len(a & b) / len(a | b), len(a & b) / len(a)
        if len(b) < 128:
            assert (r.alike, r.inside) == pytest.approx((alike, inside))
        else:
            assert r.alike == pytest.approx(alike, abs=0.06) and (r.inside is None or r.inside == pytest.approx(inside, abs=0.06))
            unknown += r.inside is None and len(a) > 9
    assert not unknown


def test_merged_fingerprints_are_those_of_all_shingles(spark):
    rng = random.Random(13)
    line = lambda n: " ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(n))
    rows = [(a, b, f"{a} {b}") for a, b in ((line(m), line(n)) for m in (1, 20, 150, 3000) for n in (2, 90, 700))]
    marked = spark.createDataFrame(rows, "a string, b string, c string")
    for text in "abc":
        marked = fingerprints.add_fingerprint(marked, text, f"{text}_mark", size=1)
    assert all(r.both == r.c_mark for r in marked.select("c_mark", fingerprints.merged("a_mark", "b_mark").alias("both")).collect())


def sample(kinds, n=60):
    rng = random.Random(5)
    rows = [(" ".join(rng.choices(words, k=30)), label) for label, words in kinds.items() for _ in range(n)]
    return pa.table({"text": [r[0] for r in rows], "label": [r[1] for r in rows]})


def test_language_separates_alphabets_of_habit(spark):
    model = language.fit(sample({"aa": ["tano", "rita", "sole", "mare"], "bb": ["kwyx", "zrrk", "qvud", "wyrd"]}))
    rows = language.identify(make_documents(spark, ["sole mare tano", "kwyx wyrd", None, "", "12 34 !", "語"]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows][:5] == ["aa", "bb", "und", "und", "und"] and rows[5].lang_pred in ("aa", "bb")
    assert all(0 <= r.score <= 1 for r in rows) and "Score" not in rows[0]
    assert language.identify(make_documents(spark, ["a"]), None).first().lang_pred == "und"


def test_short_texts_and_close_languages_stay(spark):
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=5))
    shared = [word() for _ in range(30)]
    languages = {f"l{i}": [*shared, *(word() for _ in range(2 if i < 3 else 30))] for i in range(12)}  # the first three are close
    rows = [(" ".join(rng.choices(words, k=40)), name) for name, words in languages.items() for _ in range(30)]
    rows += [(words[-1], None) for words in languages.values()] + [(" ".join(shared[:9]), None)]
    gone = [None, "", "12 34", "?!"]
    documents = spark.createDataFrame([(i, *r) for i, r in enumerate([*rows, *((t, None) for t in gone)])], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_identified(spark, documents, "")
    assert sorted(r.doc_id for r in kept.collect()) == list(range(len(rows)))


def test_toxicity_tolerates_inserted_characters(spark):
    plain = ["river", "cloud", "table", "garden", "window", "paper"]
    table = sample({"0": plain})
    # Made-up insults.
    insulted = [f"{t} {('blorg', 'snarvik')[i % 2]} {t}" for i, t in enumerate(table["text"].to_pylist())]
    model = toxicity.fit(pa.table({"text": [*table["text"].to_pylist(), *insulted], "label": ["0"] * 60 + ["1"] * 60}))
    texts = ["you blorg", "you bl*org", "s n a r v i k", "a river table", None, "", "x " * 100]
    scores = [r.score for r in toxicity.score_toxicity(make_documents(spark, texts), model).orderBy("doc_id").collect()]
    assert min(scores[:3]) >= 0.5 > max(scores[3:]) and all(0 <= s <= 1 for s in scores)


def test_quality_marginals_match_enumeration():
    rng = np.random.default_rng(4)
    emission, change, bounds = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([0, 3, 3, 7])
    good, _ = quality.marginals(emission, bounds, change)
    for a, b in zip(bounds, bounds[1:]):
        total = np.zeros((b - a, 2))
        for code in range(2 ** (b - a)):
            y = [code >> k & 1 for k in range(b - a)]
            p = np.exp(sum(e * v for e, v in zip(emission[a:b], y)) + sum(change[u, v] for u, v in zip(y, y[1:])))
            for k, v in enumerate(y):
                total[k, v] += p
        if b > a:
            assert good[a:b] == pytest.approx(total[:, 1] / total.sum(1))


def test_quality_learns_from_lines(spark):
    rng = random.Random(6)
    good = ["\n".join(f"The {rng.choice(['cat', 'dog'])} went to the old house." for _ in range(4)) for _ in range(50)]
    bad = ["\n".join("$$$ ### BUY!! ### 99" for _ in range(rng.randint(2, 5))) for _ in range(50)]
    model = quality.fit(pa.table({"text": good + bad, "label": ["1"] * 50 + ["0"] * 50}))
    scores = [r.score for r in quality.score_quality(make_documents(spark, [good[0], bad[0], None, "", "\n\n"]), model).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 > scores[1] and scores[2:] == [0, 0, 0]


def test_components_follow_long_paths(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, 101), (103, 101), (7, 7)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 100: 100, 101: 100, 103: 100}


def test_empty_tables(spark, vocabulary):
    none = make_documents(spark, ["x"]).where("doc_id < 0")
    for result in (near_duplicates.near_duplicates(none), passages.remove_repeats(none), mixing.plan_mix(none), secrets.find_secrets(none),
                   fingerprints.with_next(none, "doc_id", ["text"]), language.identify(none, None)):
        assert result.count() == 0
    assert packing.pack(none, vocabulary).count() == 0


def test_queries_for_all_blocks_are_not_broadcast(spark):
    vectors = spark.createDataFrame([(i, [float(i % 7), 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    found = vector_search.search(vectors, F.col("vec_id") % 20 == 0, k=3)
    assert "BroadcastExchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.count() == 6
