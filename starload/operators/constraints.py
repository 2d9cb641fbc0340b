"""Primary-key and foreign-key checks as distributed queries.

Spark keeps no key constraints on files, so the rules are checked against the
data:

* a primary key is a hash aggregate over the key (partial counts per task, so
  a hot key costs one counter per task, not one task's worth of rows);
* a foreign key first aggregates the child's keys to distinct values with
  their row counts, then anti-joins them with the parent's distinct keys. Only
  the aggregated keys are shuffled into the join, never the child rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.checked import Checked


def primary_key_violations(df: DataFrame, key: str, row_columns: list[str] | None = None) -> DataFrame:
    """Key values held by more than one row, plus one null-key row when any key is null.

    Returns ``key_value, rows, distinct_rows``: how many rows hold the key and
    how many distinct full rows (over ``row_columns``, nulls equal) they are.
    """
    cols = list(row_columns or df.columns)
    # Two-level grouping: identical rows collapse map-side first, so distinct
    # rows per key cost no per-key set and no Expand.
    per_row = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    per_key = per_row.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    )
    return per_key.where(F.col("key_value").isNull() | (F.col("rows") > 1)).select(
        "key_value", F.col("rows").cast("bigint"), F.col("distinct_rows").cast("bigint")
    )


def primary_key_violation_count(violations: DataFrame) -> DataFrame:
    """One number per primary key check: duplicated keys plus rows with a null key."""
    return violations.agg(
        F.coalesce(
            F.sum(F.when(F.col("key_value").isNull(), F.col("rows")).otherwise(F.lit(1))),
            F.lit(0),
        ).cast("bigint").alias("violations")
    )


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Distinct non-null keys with the number of rows holding each."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).select(F.col(key).alias("key_value")).distinct()


def foreign_key_violations(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child key values present in no parent row: ``key_value, fact_rows``.

    Null child keys belong to the not-null rule and are not listed; duplicated
    parent keys still count as present.
    """
    counts = key_counts(child, child_key)
    parents = distinct_keys(parent, parent_key)
    return counts.join(parents, "key_value", "left_anti").select(
        "key_value", F.col("rows").cast("bigint").alias("fact_rows")
    )


def orphan_row_count(violations: DataFrame) -> DataFrame:
    return violations.agg(F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("bigint").alias("violations"))


def check_primary_key(df: DataFrame, key: str, name: str) -> Checked:
    """``Checked`` form of the primary-key rule (keys must be unique and not null)."""
    return Checked(name, df, primary_key_violations(df, key))


def check_foreign_key(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, name: str) -> Checked:
    """``Checked`` form of the foreign-key rule (every child key exists in the parent)."""
    return Checked(name, child, foreign_key_violations(child, child_key, parent, parent_key))
