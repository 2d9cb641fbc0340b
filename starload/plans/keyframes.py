"""Long ("stacked") key frames: one row per (table, column, key text) instead
of one column per key.

Reports over all eight key columns (unconvertible texts, spelling shapes,
keys reached from several texts) group by (table, column, text). Stacking the
columns lets one scan per table feed one aggregation, whose map-side partial
aggregate shrinks the rows to distinct texts before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.spec import ECOMMERCE_STAR, KeyRule, StarSpec


def stack_keys(df: DataFrame, table: str, rules: tuple[KeyRule, ...] | list[KeyRule]) -> DataFrame:
    """``table_name, column_name, raw, key``: one row per input row and key column."""
    entries = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(r.column).alias("column_name"),
            F.col(r.column).alias("raw"),
            r.clean(F.col(r.column)).alias("key"),
        )
        for r in rules
    ]
    return df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def all_key_columns(raw: dict[str, DataFrame], spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """The eight key columns of the star (four dimension keys, then the fact's four)."""
    parts = [stack_keys(raw[d.name], d.name, [d.key]) for d in spec.dimensions]
    parts.append(stack_keys(raw[spec.fact], spec.fact, list(spec.fact_keys)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
