"""Whole-table transforms: updates, projections, filters, limits and clustering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def column_update(df: DataFrame, updates: dict[str, Column]) -> DataFrame:
    """``UPDATE t SET c = f(c)`` on every row: one projection, column order kept."""
    return df.withColumns(updates)


def project_alias(df: DataFrame, *columns: str, **computed: Column) -> DataFrame:
    """A select list of kept columns followed by computed, aliased ones."""
    return df.select(*columns, *[expr.alias(name) for name, expr in computed.items()])


def filter_rows(df: DataFrame, equals: dict[str, object] | None = None, members: dict[str, list] | None = None) -> DataFrame:
    """A conjunction of equality and membership tests; null never matches."""
    cond = F.lit(True)
    for c, v in (equals or {}).items():
        cond = cond & (F.col(c) == F.lit(v))
    for c, vs in (members or {}).items():
        cond = cond & F.col(c).isin(list(vs))
    return df.where(cond)


def top_n(df: DataFrame, n: int, order_by: list[Column] | None = None) -> DataFrame:
    """The first ``n`` rows; ordered (and repeatable) when ``order_by`` is given.

    An ordered limit plans as a bounded top-k per task, never a full sort.
    """
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def cluster_by_key(df: DataFrame, keys: list[str], tie_breakers: list[Column] | None = None, num_files: int | None = None) -> DataFrame:
    """Lay rows out in key order: range partitions with disjoint key ranges,
    each sorted, so every written file covers its own key range.

    ``tie_breakers`` are extra range columns that let a very large key spread
    over several files instead of making one oversized file. Where they are null,
    a key stays in one file.
    """
    range_cols = [F.col(k) for k in keys] + (tie_breakers or [])
    parts = df.repartitionByRange(num_files, *range_cols) if num_files else df.repartitionByRange(*range_cols)
    return parts.sortWithinPartitions(*range_cols)


def interleaved_ranks(df: DataFrame, keys: list[str], bits: int = 6) -> Column:
    """A number that puts rows close to each other which are close in all of ``keys``.

    Each key is ranked by ``2 ** bits`` quantiles; the bits of the ranks are interleaved,
    so the number runs along a space-filling curve (Z-order). Integer keys; nulls rank first."""
    steps = F.array(*[F.lit(i / 2**bits) for i in range(1, 2**bits)])
    edges = df.agg(*[F.percentile_approx(k, steps).alias(k) for k in keys]).first()
    place = F.lit(0).cast("long")
    for n, key in enumerate(keys):
        value = F.col(key)
        passed = F.filter(F.lit(sorted(set(edges[key] or []))).cast("array<long>"), lambda end: end < value)
        rank = F.when(value.isNull(), 0).otherwise(F.size(passed)).cast("long")
        for bit in range(bits):
            place = place + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(keys) + n)
    return place
