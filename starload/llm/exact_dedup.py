"""Exact duplicates by a tree-merge of sorted digest runs.

Every input partition is one run of text digests. In each round, groups of
``fan_in`` neighbouring runs exchange their digests and are merged: Spark sorts
each side by digest and merges equal neighbours, keeping the best identifier
and adding up the copies (the aggregate over a struct is a sort aggregate). A
digest enters a merge at most once per task that wrote it, so a text that makes
up a third of the corpus never gathers in one task. After the last round one
run, spread over all tasks by digest, is left.

A group is a SHA-256 digest together with the text's length and a second,
independent hash; texts that a digest alone would confuse stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.tables import broadcast_if_small, written

SAME_TEXT = ["text_sha256", "n_bytes", "second_hash"]


def merge_digest_runs(runs: DataFrame, keep: str, fan_in: int, rounds: int) -> DataFrame:
    """One row per text of ``runs`` (``run, doc_id`` and the columns of
    SAME_TEXT): ``keep_id`` and ``group_size``."""
    best, present = (F.max, F.col("doc_id").isNotNull()) if keep == "largest" else (F.min, F.col("doc_id").isNull())
    level = runs.select("run", *SAME_TEXT, F.struct(present.alias("order"), "doc_id").alias("best"), F.lit(1).cast("long").alias("copies"))
    for _ in range(rounds):
        level = (
            level.withColumn("run", F.floor(F.col("run") / fan_in))
            .groupBy("run", *SAME_TEXT)
            .agg(best("best").alias("best"), F.sum("copies").alias("copies"))
        )
    return level.select(*SAME_TEXT, F.col("best.doc_id").alias("keep_id"), F.col("copies").alias("group_size"))


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep: str = "smallest",
    fan_in: int = 16,
    rounds: int = 3,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when every byte is; a null text counts as empty. Of equal
    texts the row with the smallest (``keep="largest"``: largest) id stays.
    A null id is kept only when no copy has an id. Rows that repeat an id with
    the same text share one decision. An empty table gives an empty result;
    other columns of ``docs`` are not read. Input partitions beyond
    ``fan_in ** rounds`` share runs.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    digests = written(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.sha2(text, 256).alias("text_sha256"),
            F.octet_length(text).alias("n_bytes"),
            F.xxhash64(text).alias("second_hash"),
            F.pmod(F.spark_partition_id(), F.lit(fan_in**rounds)).alias("run"),
        ),
        "digests",
    )
    repeated = written(merge_digest_runs(digests, keep, fan_in, rounds).where("group_size > 1"), "repeated-texts")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(repeated, SAME_TEXT, "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each text: the one that ``exact_duplicates`` keeps.

    Rows are told apart by id and text, so a text stays even if its id is null
    or also names another text. Of rows that repeat both, any one stays.
    """
    # With the id beside it, 64 bits tell the texts of a row apart and keep the table narrow.
    copies = exact_duplicates(docs, keep=keep).where("group_size > 1").select("doc_id", F.xxhash64("text_sha256").alias("digest"), "kept")
    copies = written(copies, "copies")
    digest = F.xxhash64(F.sha2(F.coalesce(docs["text"].cast("string"), F.lit("")), 256))

    def rows_in(found: DataFrame) -> Column:
        return docs["doc_id"].eqNullSafe(found["doc_id"]) & (digest == found["digest"])

    dropped = broadcast_if_small(copies.where("not kept"))
    repeated = copies.where("kept").groupBy("doc_id", "digest").agg(F.lit(True).alias("kept"), F.count(F.lit(1)).alias("rows")).where("rows > 1").drop("rows")
    if repeated.isEmpty():
        return docs.join(dropped, rows_in(dropped), "left_anti")
    elsewhere = dropped.unionByName(repeated)
    one_each = docs.join(repeated, rows_in(repeated), "left_semi").withColumn("text digest", digest).dropDuplicates(["doc_id", "text digest"]).drop("text digest")
    return docs.join(elsewhere, rows_in(elsewhere), "left_anti").unionByName(one_each)
