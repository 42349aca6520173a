"""Learned operators: accuracy on held-out rows, and defined results for odd rows."""

from __future__ import annotations

import os
from itertools import product

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from paidtrail.llm import language, toxicity, urls
from tests.conftest import data_root
from tests.llm.samples import SCHEMA, frame, odd_texts, words


def documents(spark):
    return os.path.join(data_root(), "sf0.01"), spark.read.parquet(os.path.join(data_root(), "sf0.01", "documents.parquet"))


def test_language_of_held_out_documents(spark):
    folder, docs = documents(spark)
    both = language.run_language_id(spark, folder).filter("held_out").join(docs, "doc_id")
    right, total = both.agg(F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert right >= 0.97 * total > 100


def test_language_of_odd_texts(spark):
    network = language.train([b"the cat and the dog", b"der hund und die katze"] * 20, ["en", "de"] * 20)
    got = frame(spark, odd_texts()).select("text", language.language(network).alias("p")).collect()
    for row in got:
        assert (row.p.lang == "und") == (not any(c.isalpha() for c in row.text or ""))
        assert 0 <= row.p.score <= 1
    assert language.fit(spark.createDataFrame([], SCHEMA)) is None


def test_toxicity_of_held_out_documents(spark):
    folder, _ = documents(spark)
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = toxicity.run_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").collect()
    toxic, clean = [r for r in rows if r.toxic], [r for r in rows if not r.toxic]
    assert sum(r.predicted for r in toxic) >= 0.7 * len(toxic) and sum(r.predicted for r in clean) <= 0.01 * len(clean)


def test_toxic_spans_and_odd_texts(spark):
    clean = [" ".join(words(40, i)).encode() for i in range(200)]
    toxic = [t.replace(b" ", b" vilest ", 1) for t in (" ".join(words(40, 300 + i)).encode() for i in range(40))]
    field = toxicity.train(clean + toxic, [False] * 200 + [True] * 40)
    texts = odd_texts() + ["kaba Vilest, lode"]
    got = frame(spark, texts).select("doc_id", toxicity.toxicity(field).alias("t")).orderBy("doc_id").collect()
    assert [(s.start, s.end) for s in got[-1].t.spans] == [(5, 11)] and got[-1].t.score > 0.7
    assert all(r.t.score < 0.7 and not r.t.spans for r in got[:-1]) and got[0].t.score == 0
    none = spark.createDataFrame([], "doc_id bigint, text string, toxic int")
    empty = toxicity.fit(none, none)
    assert frame(spark, texts).select(toxicity.toxicity(empty).alias("t")).filter("t.score > 0.5").count() == 0


def test_sample_is_drawn_without_texts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_TOXIC", 50)
    monkeypatch.setattr(toxicity, "SAMPLE_CLEAN", 300)
    labels = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("toxic"))
    chosen = toxicity._chosen(labels.union(labels), "doc_id", "toxic").collect()
    assert sum(r.toxic for r in chosen) == 50 and len(chosen) == len({r.doc_id for r in chosen}) == 350


def test_marginals_equal_a_sum_over_all_taggings():
    rng = np.random.default_rng(5)
    field = toxicity.ToxicField(rng.normal(size=9), rng.normal(size=(2, 2)))
    found, first = rng.integers(0, 8, (9, 3)), np.array([0, 4])
    chance, _ = field.marginals(found, first)
    own = field.weights[found].sum(axis=1) + field.weights[-1]
    for low, high in ((0, 4), (4, 9)):
        weight = {}
        for tags in product((0, 1), repeat=high - low):
            moves = sum(field.moves[a, b] for a, b in zip((0, *tags), tags))
            weight[tags] = np.exp(moves + sum(own[low + i] for i, tag in enumerate(tags) if tag))
        for i in range(high - low):
            exact = sum(w for tags, w in weight.items() if tags[i]) / sum(weight.values())
            assert abs(chance[low + i] - exact) < 1e-9


def test_url_rules_and_classifier(spark):
    cases = {
        "http://a.COM/x": ("a.com", "/x", "com/", "allow"), "https://m.example.com/en/1?q=2": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "https://b.www.example.com/en/": ("b.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "x://y.net/es/1#t": ("y.net", "/es/1", "net/es/", "block"), "http://notcom/": ("notcom", "/", None, "allow"),
        "http://a.com": ("a.com", "", None, "allow"), None: ("", "", None, "allow"), "no scheme": ("", "", None, "allow"),
        "http://u://v/w": ("u:", "//v/w", None, "allow"), "http://free-casino.example.org/bonus": ("free-casino.example.org", "/bonus", None, "block"),
    }
    pages = spark.createDataFrame([(i, u, "h") for i, u in enumerate(cases)], "page_id bigint, url string, host string")
    got = urls.judge(pages).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == list(cases.values())


def test_pipeline_runs_and_keeps_document_columns(spark, small_dir):
    docs = spark.read.parquet(os.path.join(small_dir, "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, small_dir)
        assert kept.dtypes == docs.dtypes
    out = corpus_pipeline.run(spark, small_dir)
    assert {r.doc_id for r in out.select("doc_id").collect()} == {r.doc_id for r in kept.select("doc_id").collect()}
    assert 0 < kept.count() < docs.count()
