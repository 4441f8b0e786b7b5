"""The whole pipeline on a small folder of documents made up for this test."""

import random
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sluice.llm import mixing, passages
from sluice.llm.samples import labelled_texts

# Made up: the shape of a password assignment.
SECRET = "password = hunter2hunter2"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(4)
    words = {"en": "the of and to in that is was for on are with".split(), "de": "der die und das ist nicht ein mit auf sich dem zu".split()}
    line = lambda lang, n: " ".join(rng.choice(words[lang]) + rng.choice(["", "er", "ing", "en"]) for _ in range(n))
    texts = [(line(lang, rng.randint(20, 90)), lang) for _ in range(30) for lang in words]
    texts += [(texts[0][0], "en")] * 5 + [(f"{SECRET} {line('en', 40)}", "en"), (None, None), ("", None), ("12 34", None)]
    rows = [(i, text, lang, f"s{i % 3}", len(text or ""), "own", 7) for i, (text, lang) in enumerate(texts)]
    path = tmp_path_factory.mktemp("tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, secrets string, size int").write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_stages_keep_clean_documents_and_own_columns(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").cache()
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, folder).cache()
        assert docs.columns == columns
        assert docs.where("secrets != 'own' or size != 7").isEmpty()
        seen[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    assert seen["language"] == set(range(66))
    assert seen["near_duplicates"] == seen["secrets"] == set(range(60)) | {65}
    assert seen["mixing"] <= seen["secrets"]
    assert docs.where(F.col("text").contains("hunter2")).isEmpty()


def test_run_packs_what_the_stages_keep(spark, folder):
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert 20 < len(pieces)
    assert all(zlib.crc32(b"".join(x.to_bytes(4, "little") for x in p.ids)) == p.ids_crc32 for p in pieces)
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= 4096


def test_small_sources_meet_their_targets(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(1, 60), f"s{i % 5}") for i in range(200)]
    documents = spark.createDataFrame(rows, "doc_id int, text string, source string")
    sources = mixing.plan_mix(documents).groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect()
    assert len(sources) == 5 and all(abs(s.taken / s.target - 1) < 0.05 for s in sources)


def test_every_label_is_sampled(spark):
    documents = spark.range(1200).select(F.col("id").alias("doc_id"), F.lit("text").alias("text"), (F.col("id") % 300).cast("string").alias("label"))
    found = labelled_texts(documents, documents, per_class=10)
    assert len(set(found["label"].to_pylist())) == 300
    with pytest.raises(ValueError, match="different labels"):
        labelled_texts(documents, documents, per_class=10, most_rows=1000)


def test_own_columns_survive_the_removal_of_passages(spark):
    line = " ".join(f"w{i}" for i in range(40))
    documents = spark.createDataFrame([(1, f"a {line}", "mine"), (2, f"{line} b", "mine"), (3, None, None)], "doc_id int, text string, found string")
    rows = passages.remove_repeats(documents).orderBy("doc_id").collect()
    assert [(r.found, r.n_removed, r.kept) for r in rows] == [("mine", 40, "a"), ("mine", 40, "b"), (None, 0, "")]
