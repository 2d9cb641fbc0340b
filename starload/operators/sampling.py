"""A small weighted sample from which totals of any group can be estimated.

Priority sampling: each row gets the priority weight / u with a random u between 0 and
1, and the rows of highest priority are drawn. A drawn row stands for its own weight or for
the first priority that was not drawn, whichever is greater; summed over any group
this estimates the group's total without bias. Samples of parts merge by keeping
the highest priorities again, so each task sends no more rows than the sample has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def numbered_copies(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` with a number from 1 on that tells exact repeats apart, whatever their order.

    Repeated rows are found by their hashes; only they are grouped."""
    row_hash = F.xxhash64(*rows.columns)
    repeated = rows.groupBy(row_hash.alias("row hash")).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1").select("row hash")
    hashed = rows.withColumn("row hash", row_hash)
    once = hashed.join(repeated, "row hash", "left_anti").drop("row hash").withColumn(name, F.lit(1).cast("long"))
    copies = hashed.join(repeated, "row hash", "left_semi").drop("row hash").groupBy(*rows.columns).agg(F.count(F.lit(1)).alias(name))
    return once.unionByName(copies.withColumn(name, F.explode(F.sequence(F.lit(1).cast("long"), F.col(name)))))


def priority_sample(rows: DataFrame, measure: str, size: int, seed: int, estimate: str) -> DataFrame:
    """``size`` rows drawn by the size of ``measure``, and the amount each stands for.

    The same rows and seed give the same sample in any order. Rows whose measure is null,
    zero or not a number are never drawn; if no more than ``size`` others exist, all are
    drawn and stand for themselves. ``rows`` is read three times."""
    weight = F.abs(measure)
    usable = rows.where((weight > 0) & ~F.isnan(measure))
    # 53 random bits, moved off zero.
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in rows.columns], F.col("copy number")), 11) + 0.5) / float(2**53)
    ranked = numbered_copies(usable, "copy number").withColumn("priority", weight / chance)
    order = [F.desc("priority"), "copy number", *rows.columns]
    # One row more than drawn: its priority is the threshold.
    best = ranked.orderBy(*order).limit(size + 1)
    found = best.agg(F.count(F.lit(1)).alias("rows"), F.min("priority").alias("least")).first()
    threshold = found["least"] if found["rows"] > size else 0.0
    amount = F.signum(measure) * F.greatest(weight, F.lit(threshold))
    return best.orderBy(*order).limit(size).select(*rows.columns, amount.alias(estimate))
