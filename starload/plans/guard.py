"""Keep the star's keys enforced on every later write.

A declared constraint is checked by the database on each insert; Parquet
tables check nothing. ``guarded_append`` plays that part: before new rows are
added to a published table, the rows are checked against the star's rules
with distributed queries, and the append (a new part plus one manifest
switch) happens only when every check passes. A refused write changes
nothing.

* appending facts: every key must be non-null and present in its published
  dimension (an anti join of the new rows' distinct keys with the
  dimension's keys);
* appending dimension rows: the key must be non-null, unique within the new
  rows, and not already present in the published dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.publish import TableStore, final_name
from starload.spec import ECOMMERCE_STAR, StarSpec

CHECK_SCHEMA = "table_name STRING, check_name STRING, violations BIGINT, applied BOOLEAN"


def _fact_checks(store: TableStore, rows: DataFrame, spec: StarSpec) -> list[DataFrame]:
    checks = []
    nulls = rows.agg(*[F.count_if(F.col(fk.column).isNull()).alias(fk.column) for fk in spec.foreign_keys]).first()
    for fk in spec.foreign_keys:
        dim = spec.dimension(fk.dimension)
        checks.append(store.spark.range(1).select(F.lit(f"not_null:{fk.column}").alias("check_name"), F.lit(nulls[fk.column]).alias("violations")))
        keys = rows.where(F.col(fk.column).isNotNull()).groupBy(F.col(fk.column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        parent = store.read(dim.name).select(F.col(dim.key_column).alias("k"))
        orphans = keys.join(parent, "k", "left_anti")
        checks.append(
            orphans.agg(F.lit(fk.name).alias("check_name"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"))
        )
    return checks


def _dimension_checks(store: TableStore, table: str, rows: DataFrame, spec: StarSpec) -> list[DataFrame]:
    dim = spec.dimension(table)
    key = dim.key_column
    per_key = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    existing = store.read(table).select(key).withColumn("_old", F.lit(True))
    judged = per_key.join(existing, key, "left")
    return [
        rows.agg(F.lit(f"not_null:{key}").alias("check_name"), F.count_if(F.col(key).isNull()).alias("violations")),
        judged.agg(
            F.lit(dim.pk_name).alias("check_name"),
            F.count_if((F.col("n") > 1) | F.col("_old").isNotNull()).cast("bigint").alias("violations"),
        ),
    ]


def guarded_append(store: TableStore, table: str, rows: DataFrame, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Check ``rows`` against the star's key rules; append them to ``table``
    only if all checks pass. Returns one row per check with ``applied``."""
    table = final_name(table)
    checks = _fact_checks(store, rows, spec) if table == spec.fact else _dimension_checks(store, table, rows, spec)
    union = checks[0]
    for c in checks[1:]:
        union = union.unionByName(c)
    results = [(r["check_name"], int(r["violations"])) for r in union.collect()]
    ok = all(v == 0 for _, v in results)
    if ok:
        store.append(rows.select(*store.read(table).columns), table)
    spark: SparkSession = rows.sparkSession
    return spark.createDataFrame([(table, name, v, ok) for name, v in results], CHECK_SCHEMA)
