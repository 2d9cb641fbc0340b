"""Text fingerprints: equality, likeness and where an edit lies."""

import re

from pyspark.sql import functions as F

from starload.llm.text_tree import changed_span, compare_versions, fingerprint_documents, text_tree

LINES = [f"Line {i} has words. It has a second sentence! And a third one?" for i in range(200)]


def spans(spark, pairs):
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string").repartition(2)
    trees = rows.select("i", text_tree(F.col("a")).alias("a"), text_tree(F.col("b")).alias("b"))
    return {r["i"]: r["s"] for r in trees.select("i", changed_span(F.col("a"), F.col("b")).alias("s")).collect()}


def test_equal_texts_alone_have_equal_fingerprints(spark):
    texts = ["a", "a\n", "\na", "a\n\n", "a. b", "a.  b", "", None, "é", "é", " a", "\n".join(LINES), "\n".join(LINES), "\n".join(LINES) + " ", "x" * 1_000_000]
    docs = spark.createDataFrame([(i % 9, t, "own column") for i, t in enumerate(texts)] + [(None, "a", "")], "doc_id long, text string, tree string")
    found = fingerprint_documents(docs.withColumn("doc_id", F.col("text"))).collect()
    assert len({r["fingerprint"] for r in found}) == len({t or "" for t in texts})
    assert all(r["n_chars"] == len(r["doc_id"] or "") for r in found)
    assert fingerprint_documents(docs).count() == len(texts) + 1 and fingerprint_documents(docs.limit(0)).count() == 0


def test_differing_branches_locate_the_edit(spark):
    text = "\n".join(LINES)
    edited = [*LINES]
    edited[120] = "Line 120 has words. It has another sentence! And a third one?"
    inserted = [*LINES[:50], "A new line. Of two sentences.", *LINES[50:]]
    removed = LINES[:70] + LINES[73:]
    got = spans(spark, [(text, "\n".join(edited)), (text, "\n".join(inserted)), (text, "\n".join(removed)), (text, text), ("", "new"), ("a. a. ", "a. a. a. "), (text, text + "\nmore")])
    start = len("\n".join(LINES[:120])) + 1 + len("Line 120 has words. ")
    assert tuple(got[0]) == (start, start + len("It has another sentence! "))
    start = len("\n".join(LINES[:50])) + 1
    assert tuple(got[1]) == (start, start + len("A new line. Of two sentences.\n"))
    assert got[2]["start"] == got[2]["end"] == len("\n".join(LINES[:70])) + 1
    assert got[3] is None and tuple(got[4]) == (0, 3)
    assert got[5]["end"] - got[5]["start"] == 3
    assert got[6]["end"] == len(text) + 5 and got[6]["start"] >= len("\n".join(LINES[:199]))


def test_likeness_is_the_share_of_common_sentences(spark):
    half = "\n".join(LINES[:100] + [f"Other {i}." for i in range(300)])
    rows = [(1, "\n".join(LINES) + "\n", half, "nothing alike"), (2, None, "", "x"), (None, "a. b. a. ", "b. c. ", "a. b. a. ")]
    got = {r["doc_id"]: r for r in compare_versions(spark.createDataFrame(rows, "doc_id long, text string, edited_text string, next_text string")).collect()}
    sentences = lambda text: {s for line in re.split(r"(?<=\n)", text) for s in re.split(r"(?<=[.!?] )", line)}
    a, b = sentences(rows[0][1]), sentences(half)
    assert abs(got[1]["near_edited"] - 2 * len(a & b) / (len(a) + len(b))) < 1e-9 and got[1]["near_next"] == 0
    assert (got[2]["near_edited"], got[2]["near_next"], got[2]["edit_start"]) == (1, 0, None)
    assert got[None]["near_next"] == 1 and 0 < got[None]["near_edited"] < 1
