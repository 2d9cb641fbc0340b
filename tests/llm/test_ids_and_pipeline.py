"""Ids, null and repeated ones included, through the corpus operators and the whole pipeline."""

import os
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from starload.llm import lattice_lm, mixing, packing, page_text, quality, toxicity

#: Not a floating-point number: conversion to one and back gives another id.
LARGE = 2**53 + 1


def words(seed, n):
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


def lattice(docs, labels):
    return lattice_lm.score_likelihood(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_large_page_ids_survive_beside_a_null(spark):
    pages = spark.createDataFrame([(LARGE, "http://a.example/1", "<p>one</p>"), (None, "http://a.example/2", "<p>two</p>")], "page_id long, url string, html string").coalesce(1)
    assert {(r["page_id"], r["text"]) for r in page_text.extract_main_text(pages).collect()} == {(LARGE, "one"), (None, "two")}


def near(text):
    return text + " end"


#: Made-up rows: null ids, ids that name several texts, exact and near copies, empty texts.
ROWS = [
    (1, words(1, 100)),
    (1, words(2, 100)),
    (2, near(words(2, 100))),
    (None, words(3, 100)),
    (None, words(4, 100)),
    (3, near(words(4, 100))),
    (4, words(1, 100)),
    (LARGE, words(5, 100)),
    (5, words(6, 100)),
    (5, words(6, 100)),
    (6, None),
    (7, ""),
]


def test_null_and_repeated_ids_pass_through_the_pipeline(spark, scratch_dir):
    columns = "doc_id long, text string, lang string, source string, n_chars long, shard_no string, class_id string"
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or ""), f"own {n}", None) for n, (i, t) in enumerate(ROWS)], columns)
    docs.repartition(3).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    kept = {}
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.written(stage(spark, docs, scratch_dir), name.replace(" ", "-"))
        kept[name] = docs.collect()
        if name != "packing":
            assert docs.columns == [c.split()[0] for c in columns.split(", ")]
    assert len(kept["toxicity"]) == len(ROWS)
    assert Counter(r["text"] or "" for r in kept["exact dedup"]) == Counter({t or "" for _, t in ROWS})
    # Two pairs of near copies lose one text each; one has a null id, one shares its id with another text.
    left = [r["text"] or "" for r in kept["near duplicates"]]
    assert len(left) == 7 and all(sum(t in (words(s, 100), near(words(s, 100))) for t in left) == 1 for s in range(1, 7))
    # One source gets exactly its own words: every document once.
    assert sorted(map(str, kept["mixing"])) == sorted(map(str, kept["near duplicates"]))
    assert sum(r["n_words"] for r in kept["packing"]) == sum(len(t.split()) for t in left)
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(kept["packing"])


def test_rows_that_repeat_everything_are_mixed_alike(spark):
    docs = spark.createDataFrame([(1, "a b c", "s")] * 4 + [(2, "d e", "s"), (2, "d e", "t")], "doc_id long, text string, source string")
    got = Counter(map(tuple, mixing.mixed_documents(docs, weights=(7, 1)).collect()))
    assert got[(1, "a b c", "s")] % 4 == 0 and got[(1, "a b c", "s")] > 0
