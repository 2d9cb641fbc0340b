"""Bounded-memory summaries for very large tables.

``heavy_hitters`` finds the keys holding at least a given share of rows with a
Misra-Gries summary (Misra and Gries, 1982; mergeable form by Agarwal et al.,
2012). Each task keeps at most ``k`` counters while it streams its Arrow
batches, so memory per task is O(k) however hot a key is. The task summaries
are merged by an ordinary grouped sum; each counter undercounts by at most
``N / (k + 1)`` in total, where N is the number of non-null keys.

Distinct counts and quantiles use Spark's built-in sketches
(``approx_count_distinct`` is HyperLogLog++, ``percentile_approx`` a
Greenwald-Khanna summary), which already aggregate partially per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _misra_gries(counts: pd.Series, k: int) -> pd.Series:
    """Shrink a counter table to at most k counters by subtracting the (k+1)-th largest."""
    if len(counts) <= k:
        return counts
    cut = counts.nlargest(k + 1).iloc[-1]
    counts = counts - cut
    return counts[counts > 0]


def misra_gries_partials(df: DataFrame, key: str, k: int) -> DataFrame:
    """Per-task Misra-Gries counters ``key, count`` plus one row with a null
    key whose ``count`` is the task's number of non-null keys."""
    key_type = df.schema[key].dataType
    schema = T.StructType([T.StructField("key", key_type, True), T.StructField("count", T.LongType(), False)])

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            keys = pdf[key].dropna()
            seen += len(keys)
            if len(keys):
                counters = _misra_gries(counters.add(keys.value_counts(), fill_value=0), k)
        out = pd.DataFrame({"key": counters.index, "count": counters.values.astype("int64")})
        total = pd.DataFrame({"key": [None], "count": [seen]})
        yield pd.concat([out, total], ignore_index=True) if len(out) else total

    return df.select(key).mapInPandas(summarize, schema)


def heavy_hitters(df: DataFrame, key: str, share: float, k: int = 2000) -> DataFrame:
    """Keys holding at least ``share`` of the non-null keys: ``key, rows_estimate``.

    Reports every key with at least ``share * N`` rows and none below
    ``share * N - N/(k+1)``; estimates are within ``N/(k+1)`` of the truth.
    """
    if k * share < 2:
        raise ValueError("k must be well above 1/share")
    # The task summaries are small (at most k + 1 rows per task). Writing them
    # once to the checkpoint folder keeps this a single pass over ``df``: both
    # the merge and the total below read the written summaries.
    partials = misra_gries_partials(df, key, k).checkpoint(eager=True)
    merged = partials.groupBy("key").agg(F.sum("count").alias("est"))
    total = partials.where(F.col("key").isNull()).select(F.sum("count")).scalar()
    threshold = total * F.lit(share - 1.0 / (k + 1))
    return merged.where(F.col("key").isNotNull() & (F.col("est") >= threshold)).select(
        F.col("key"), F.col("est").cast("double").alias("rows_estimate")
    )


def approx_distinct(column: str | F.Column, rsd: float = 0.01) -> F.Column:
    """HyperLogLog++ distinct count; rsd 0.01 gives 2^14 registers, a standard
    error near 0.8%, so 2% relative error holds at 95% confidence."""
    return F.approx_count_distinct(column, rsd)


def distinct_sketch(column: F.Column, where: F.Column, bits: int = 16) -> F.Column:
    """Distinct count of the values ``where`` holds, from a sketch of ``2**bits`` small registers.
    Its buffer is one binary value, so many can be kept side by side."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.when(where, column), F.lit(bits)))


def approx_quantiles(column: str | F.Column, probabilities: list[float], accuracy: int = 10000) -> F.Column:
    """Approximate quantiles with rank error at most N / accuracy."""
    return F.percentile_approx(column, probabilities, accuracy)
