"""Customer names that differ by one or two letters.

Two names at distance two or less become equal when up to two letters are deleted from
each. So every distinct name is indexed under all its shortened forms, and only names that
share a form are compared. For very long names these are too many; they are cut into
three parts instead, one of which two letters can't touch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.customers import base_customers
from starload.session import written
from starload.sources.tables import read_raw

#: Longer names are indexed by their parts.
LONG = 120
PARTS = 3
_POWERS = np.cumprod(np.full(LONG + 3, 0x9E3779B97F4A7C15, np.uint64))


def _shortened(name: str) -> np.ndarray:
    """The name and its forms without one or two letters, as hashes: sums of letters times powers
    of a base, so that the letters after a gap count one power less."""
    letters = np.frombuffer(name.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    n = len(letters)
    # What lies before each letter, for letters that stay in place, move by one, and move by two.
    before = np.zeros((3, n + 1), np.uint64)
    for gap in range(3):
        before[gap, 1:] = np.cumsum(letters * _POWERS[2 - gap : 2 - gap + n])
    once = before[0, :-1] + before[1, -1] - before[1, 1:]
    i, j = np.triu_indices(n, 1)
    twice = before[0, i] + before[1, j] - before[1, i + 1] + before[2, -1] - before[2, j + 1]
    return np.unique(np.concatenate([before[0, -1:], once, twice])).view(np.int64)


def _with_forms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            names = batch["name"].iloc[start : start + 1000]
            yield pd.DataFrame({"name": names, "forms": [_shortened(bytes(n).decode("utf-8", "replace")) for n in names]})


def _part(name: Column, length: Column, part: Column, shift: Column) -> Column:
    """Hash of one of three equal parts of a name of the given length, moved by ``shift``."""
    size = F.floor(length / PARTS).cast("int")
    return F.xxhash64(length, part, F.substring(name, part * size + 1 + shift, size))


def _own_parts(name: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: _part(name, F.length(name), p, F.lit(0)))


def _parts_of_neighbours(name: Column) -> Column:
    """Where a name up to two letters longer or shorter may hold each of its parts."""
    lengths, shifts = (F.sequence(F.length(name) - 2, F.length(name) + 2), F.sequence(F.lit(-2), F.lit(2)))
    at = lambda n, s: F.transform(F.sequence(F.lit(0), F.lit(PARTS - 1)), lambda p: _part(name, n, p, s))
    return F.array_distinct(F.flatten(F.transform(lengths, lambda n: F.flatten(F.transform(shifts, lambda s: at(n, s))))))


def names_spelled_alike(customers: DataFrame) -> DataFrame:
    """Pairs of different ``Customer_Name`` at distance 1 or 2, with the customers of each.

    Edge spaces and letter case don't count. Each name is compared once, however many
    customers have it."""
    name = F.lower(F.trim("Customer_Name"))
    names = written(customers.select(name.alias("name")).where("name != ''").groupBy("name").agg(F.count(F.lit(1)).alias("customers")), "customer-names")
    # The names are few and small next to their forms, so they are dealt to all cores first.
    dealt = names.where(F.length("name") <= LONG).select(F.col("name").cast("binary")).repartition(customers.sparkSession.sparkContext.defaultParallelism, "name")
    short = dealt.mapInPandas(_with_forms, "name binary, forms array<long>").select(F.col("name").cast("string"), F.explode("forms").alias("form"))
    # A long name may have neighbours that are just not long.
    long = names.where(F.length("name") > LONG - 2)
    owners, seekers = (long.select("name", F.explode(f(F.col("name"))).alias("form")) for f in (_own_parts, _parts_of_neighbours))
    pairs = None
    for left, right in ((short, short), (owners, seekers)):
        # Forms are hundreds of times as many as names, which Spark's estimate doesn't tell: never broadcast them.
        met = left.select(F.col("name").alias("l"), "form").join(right.select(F.col("name").alias("r"), "form").hint("merge"), "form").where("l != r")
        met = met.select(F.least("l", "r").alias("name_a"), F.greatest("l", "r").alias("name_b"))
        pairs = met if pairs is None else pairs.unionByName(met)
    near = pairs.distinct().withColumn("distance", F.levenshtein("name_a", "name_b", 2)).where("distance between 1 and 2")
    counts = [names.select(F.col("name").alias(f"name_{s}"), F.col("customers").alias(f"customers_{s}")) for s in "ab"]
    return near.join(counts[0], "name_a").join(counts[1], "name_b").select("name_a", "name_b", "distance", "customers_a", "customers_b")


def customers_spelled_alike(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted customers whose names differ by one or two letters."""
    return names_spelled_alike(base_customers(read_raw(spark, source_dir, "cust_dimen", with_row_id=True)))
