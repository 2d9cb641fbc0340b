"""The difference between two versions of a table, as signed row counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE = "change"


def signed_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that the two tables don't hold equally often, with its copies
    in ``new`` minus those in ``old``. Nulls are equal; both tables have the same columns.

    Rows may be left out of both sides if they are the same there."""
    rows = new.withColumn(CHANGE, F.lit(1)).unionByName(old.withColumn(CHANGE, F.lit(-1)))
    return rows.groupBy(*old.columns).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) != 0)


def with_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The new version: ``old`` with the changes applied, repeats included."""
    counted = old.groupBy(*old.columns).agg(F.count(F.lit(1)).alias(CHANGE)).unionByName(changes)
    copies = counted.groupBy(*old.columns).agg(F.sum(CHANGE).alias(CHANGE)).where(F.col(CHANGE) > 0)
    return copies.withColumn(CHANGE, F.explode(F.sequence(F.lit(1).cast("long"), F.col(CHANGE)))).drop(CHANGE)
