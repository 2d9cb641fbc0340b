"""Profiles of the raw exports: column statistics, key spellings, repeats,
skew, and approximate counts that stay cheap on very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.functions.keys import id_shape
from starload.operators.sketches import approx_distinct, approx_quantiles, distinct_sketch, heavy_hitters
from starload.plans import sqlrules
from starload.plans.keyframes import all_key_columns
from starload.session import written
from starload.sources.tables import read_raw, read_raw_star
from starload.spec import CUST_KEY, ECOMMERCE_STAR


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def column_profile(df: DataFrame, table: str) -> DataFrame:
    """One row per column: rows, nulls, exact distinct values, and for text
    columns blanks and character length range. Each column is read alone and
    counted per value first, so repeated values are combined before the shuffle."""
    frames = []
    for f in df.schema.fields:
        values = df.groupBy(F.col(f.name).alias("v")).agg(F.count(F.lit(1)).alias("n"))
        text = isinstance(f.dataType, T.StringType)
        rows_where = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
        frames.append(
            values.agg(
                F.lit(table).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                rows_where(F.lit(True)).alias("rows"),
                rows_where(F.col("v").isNull()).alias("null_rows"),
                F.count("v").alias("distinct_values"),
                (rows_where(F.trim("v") == "") if text else F.lit(None).cast("bigint")).alias("blank_rows"),
                (F.min(F.length("v")) if text else F.lit(None).cast("int")).alias("min_len"),
                (F.max(F.length("v")) if text else F.lit(None).cast("int")).alias("max_len"),
            )
        )
    return _union(frames)


def raw_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Nulls, blanks, distinct values and text lengths of every raw column of the five exports."""
    raw = read_raw_star(spark, source_dir)
    return _union([column_profile(raw[t], t) for t in ECOMMERCE_STAR.table_names])


def approx_column_distincts(df: DataFrame, table: str) -> DataFrame:
    """Estimated distinct non-null values per column, from one sketch per column in a single pass."""
    sketches = [distinct_sketch(F.xxhash64(F.col(c)), F.col(c).isNotNull()).alias(c) for c in df.columns]
    found = df.agg(*sketches)
    entries = [F.struct(F.lit(c).alias("column_name"), F.coalesce(F.col(c), F.lit(0)).cast("double").alias("distinct_estimate")) for c in df.columns]
    return found.select(F.explode(F.array(*entries)).alias("e")).select(F.lit(table).alias("table_name"), "e.*")


def approx_distinct_per_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct non-null values of every raw column (standard error 0.4%)."""
    raw = read_raw_star(spark, source_dir)
    return _union([approx_column_distincts(raw[t], t) for t in ECOMMERCE_STAR.table_names])


def id_shape_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling shapes of the eight raw key columns (digit runs as N or 0N) with row counts."""
    keys = all_key_columns(read_raw_star(spark, source_dir))
    return keys.groupBy("table_name", "column_name", id_shape("raw").alias("shape")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def repeated_rows(df: DataFrame) -> DataFrame:
    """Groups of rows identical in every column (nulls equal), with their size.

    Repeats are rare, so whole rows are not shuffled to find them: a 64-bit
    hash of each row is counted first (8 bytes per row, combined map-side),
    the repeated hashes are written, and only rows with such a hash are kept and
    grouped exactly. Few repeated hashes are broadcast; with many, rows are
    shuffled by hash. A hash collision only adds a candidate; the exact
    grouping decides.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns]).alias("_h")
    candidates = df.select(h).groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    candidates = written(candidates, "repeated-hashes")
    suspects = df.withColumn("_h", h).join(candidates, "_h", "left_semi").drop("_h")
    return suspects.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def duplicate_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows occurring more than once, identical in all eleven columns."""
    return repeated_rows(read_raw(spark, source_dir, "market_fact"))


def _fact_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    fact = read_raw(spark, source_dir, "market_fact")
    return fact.select(CUST_KEY.clean(F.col("Cust_id")).alias("Cust_id")).where(F.col("Cust_id").isNotNull())


def customer_row_skew(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k customers with most fact rows and their share of all keyed fact rows."""
    per_key = _fact_customers(spark, source_dir).groupBy("Cust_id").agg(F.count(F.lit(1)).alias("rows"))
    total = per_key.select(F.sum("rows")).scalar()
    order = [F.col("rows").desc(), F.col("Cust_id").asc()]
    head = per_key.orderBy(*order).limit(k)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "Cust_id",
        "rows",
        (F.col("rows") / total).cast("double").alias("share"),
    )


def approx_distinct_fact_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated number of distinct customers named by the fact table."""
    return _fact_customers(spark, source_dir).agg(
        approx_distinct("Cust_id").cast("double").alias("distinct_customers")
    )


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_fact_key_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate deciles of the fact's customer key: cut points for a customer-ordered write."""
    qs = _fact_customers(spark, source_dir).agg(approx_quantiles("Cust_id", DECILES).alias("cuts"))
    pairs = F.arrays_zip(F.array(*[F.lit(q) for q in DECILES]).alias("q"), F.col("cuts").alias("cust_key"))
    return qs.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").cast("double").alias("q"), F.col("p.cust_key").cast("int").alias("cust_key")
    )


def approx_heavy_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers holding at least 1% of keyed fact rows, from one bounded-memory pass."""
    hh = heavy_hitters(_fact_customers(spark, source_dir), "Cust_id", 0.01, k=2000)
    return hh.select(F.col("key").cast("int").alias("Cust_id"), "rows_estimate")


# ------------------------------------------------------ reference SQL (DuckDB)


def _profile_sql() -> str:
    from starload.sources.tables import RAW_SCHEMAS

    parts = []
    for t in ECOMMERCE_STAR.table_names:
        for f in RAW_SCHEMAS[t].fields:
            c = f.name
            if isinstance(f.dataType, T.StringType):
                extra = (
                    f"count(*) FILTER (WHERE trim({c}) = '') AS blank_rows, "
                    f"CAST(min(length({c})) AS INTEGER) AS min_len, CAST(max(length({c})) AS INTEGER) AS max_len"
                )
            else:
                extra = "CAST(NULL AS BIGINT) AS blank_rows, CAST(NULL AS INTEGER) AS min_len, CAST(NULL AS INTEGER) AS max_len"
            parts.append(
                f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                f"count(*) FILTER (WHERE {c} IS NULL) AS null_rows, count(DISTINCT {c}) AS distinct_values, {extra} FROM {t}"
            )
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_PROFILE_SQL = _profile_sql()


def _shape_sql(expr: str) -> str:
    # Mark multi-digit runs starting with 0, turn every remaining run into N,
    # then restore the marked runs as 0N. RE2 has no lookaround, so runs are
    # matched together with the character before them.
    marked = f"regexp_replace({expr}, '(^|[^0-9])0[0-9]+', '\\1' || chr(1), 'g')"
    return f"replace(regexp_replace({marked}, '[0-9]+', 'N', 'g'), chr(1), '0N')"


KEY_SHAPES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_shape_sql(c)} AS shape, count(*) AS rows FROM {t} GROUP BY 3"
    for t, c in [(d.name, d.key_column) for d in ECOMMERCE_STAR.dimensions]
    + [(ECOMMERCE_STAR.fact, r.column) for r in ECOMMERCE_STAR.fact_keys]
)

REPEATED_FACT_ROWS_SQL = """
SELECT *, count(*) AS copies FROM market_fact GROUP BY ALL HAVING count(*) >= 2
"""

TOP_CUSTOMERS_BY_ROWS_SQL = f"""
WITH k AS (SELECT {sqlrules.key_for('Cust_id')} AS Cust_id FROM market_fact),
c AS (SELECT Cust_id, count(*) AS rows FROM k WHERE Cust_id IS NOT NULL GROUP BY Cust_id)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, Cust_id) AS INTEGER) AS rank, Cust_id, rows,
       rows / (SELECT sum(rows) FROM c) AS share
FROM c ORDER BY rows DESC, Cust_id LIMIT 20
"""
