"""Date column jobs: parse, flag, compare orders, find blockers and spans.

Date texts repeat heavily (a few thousand calendar days in many rows), so the
reports first reduce each column to its distinct texts with row counts, a
map-side partial aggregate, and parse each distinct text once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import is_date, parse_date, two_digit_year
from starload.plans import sqlrules
from starload.sources.tables import read_raw

# The two date columns of the star, as (table, column).
DATE_COLUMNS = (("orders_dimen", "Order_Date"), ("shipping_dimen", "Ship_Date"))


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def text_counts(df: DataFrame, column: str) -> DataFrame:
    """Distinct texts of a column (null included) with the rows holding each."""
    return df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("rows"))


def parse_order_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order with its raw date text, the parsed day-first date and a 0/1 date flag."""
    o = read_raw(spark, source_dir, "orders_dimen")
    return o.select(
        "Ord_id",
        "Order_ID",
        F.col("Order_Date").alias("raw_date"),
        "Order_Priority",
        parse_date("Order_Date").alias("order_date"),
        is_date("Order_Date").alias("is_date"),
    )


def parse_ship_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shipment with its raw date text, the parsed day-first date and a 0/1 date flag."""
    s = read_raw(spark, source_dir, "shipping_dimen")
    return s.select(
        "Ship_id",
        "Order_ID",
        "Ship_Mode",
        F.col("Ship_Date").alias("raw_date"),
        parse_date("Ship_Date").alias("ship_date"),
        is_date("Ship_Date").alias("is_date"),
    )


def date_order_compare(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct order date text read day-first and month-first, to expose
    dates that a wrong order setting would silently change."""
    texts = text_counts(read_raw(spark, source_dir, "orders_dimen"), "Order_Date")
    dmy = parse_date("raw", "dmy")
    mdy = parse_date("raw", "mdy")
    status = (
        F.when(dmy.isNotNull() & mdy.isNotNull() & (dmy == mdy), F.lit("same"))
        .when(dmy.isNotNull() & mdy.isNotNull(), F.lit("differ"))
        .when(dmy.isNotNull(), F.lit("dmy_only"))
        .when(mdy.isNotNull(), F.lit("mdy_only"))
        .otherwise(F.lit("neither"))
    )
    return texts.select(
        F.col("raw").alias("raw_date"),
        dmy.alias("dmy_date"),
        mdy.alias("mdy_date"),
        "rows",
        status.alias("status"),
    )


def detect_order(df: DataFrame, table: str, column: str) -> DataFrame:
    """Failures under each date order and the best-fitting order for one column."""
    texts = text_counts(df, column).where(F.col("raw").isNotNull())
    dmy, mdy, ymd = (parse_date("raw", o) for o in ("dmy", "mdy", "ymd"))
    w = F.col("rows")
    agg = texts.agg(
        F.coalesce(F.sum(F.when(dmy.isNull(), w)), F.lit(0)).cast("bigint").alias("fail_dmy"),
        F.coalesce(F.sum(F.when(mdy.isNull(), w)), F.lit(0)).cast("bigint").alias("fail_mdy"),
        F.coalesce(F.sum(F.when(ymd.isNull(), w)), F.lit(0)).cast("bigint").alias("fail_ymd"),
        F.coalesce(F.sum(F.when(dmy.isNotNull() & mdy.isNotNull() & (dmy != mdy), w)), F.lit(0))
        .cast("bigint")
        .alias("ambiguous"),
    )
    best = F.least("fail_dmy", "fail_mdy", "fail_ymd")
    chosen = (
        F.when(F.col("fail_dmy") == best, F.lit("dmy"))
        .when(F.col("fail_ymd") == best, F.lit("ymd"))
        .otherwise(F.lit("mdy"))
    )
    return agg.select(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        "fail_dmy",
        "fail_mdy",
        "fail_ymd",
        "ambiguous",
        chosen.alias("chosen"),
    )


def detect_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each date column, which of day-, month- or year-first fits best."""
    return _union([detect_order(read_raw(spark, source_dir, t), t, c) for t, c in DATE_COLUMNS])


def retype_date_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null date texts that do not parse day-first, with their rows."""
    frames = []
    for t, c in DATE_COLUMNS:
        texts = text_counts(read_raw(spark, source_dir, t), c)
        frames.append(
            texts.where(F.col("raw").isNotNull() & parse_date("raw").isNull()).select(
                F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                F.col("raw").alias("raw_value"), "rows",
            )
        )
    return _union(frames)


def date_range_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest parsed date per date column, parsed rows and two-digit-year rows."""
    frames = []
    for t, c in DATE_COLUMNS:
        texts = text_counts(read_raw(spark, source_dir, t), c)
        d = parse_date("raw")
        frames.append(
            texts.agg(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.min(d).alias("min_date"),
                F.max(d).alias("max_date"),
                F.coalesce(F.sum(F.when(d.isNotNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("parsed_rows"),
                F.coalesce(F.sum(F.when(two_digit_year("raw"), F.col("rows"))), F.lit(0))
                .cast("bigint")
                .alias("two_digit_year_rows"),
            )
        )
    return _union(frames)


def is_date_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value of both date columns tested: rows, nulls, valid and invalid dates."""
    frames = []
    for t, c in DATE_COLUMNS:
        texts = text_counts(read_raw(spark, source_dir, t), c)
        ok = is_date("raw") == 1
        frames.append(
            texts.agg(
                F.lit(t).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.when(F.col("raw").isNull(), F.col("rows"))), F.lit(0)).cast("bigint").alias("null_rows"),
                F.coalesce(F.sum(F.when(ok, F.col("rows"))), F.lit(0)).cast("bigint").alias("valid"),
                F.coalesce(F.sum(F.when(F.col("raw").isNotNull() & ~ok, F.col("rows"))), F.lit(0))
                .cast("bigint")
                .alias("invalid"),
            )
        )
    return _union(frames)


# ------------------------------------------------------ reference SQL (DuckDB)

PARSED_ORDER_DATES_SQL = f"""
SELECT Ord_id, Order_ID, Order_Date AS raw_date, Order_Priority,
  {sqlrules.parse_date('Order_Date')} AS order_date, CAST({sqlrules.is_date('Order_Date')} AS INTEGER) AS is_date
FROM orders_dimen
"""

PARSED_SHIP_DATES_SQL = f"""
SELECT Ship_id, Order_ID, Ship_Mode, Ship_Date AS raw_date,
  {sqlrules.parse_date('Ship_Date')} AS ship_date, CAST({sqlrules.is_date('Ship_Date')} AS INTEGER) AS is_date
FROM shipping_dimen
"""

DAY_VS_MONTH_FIRST_SQL = f"""
WITH t AS (SELECT Order_Date AS raw_date, count(*) AS rows FROM orders_dimen GROUP BY Order_Date),
p AS (SELECT raw_date, {sqlrules.parse_date('raw_date', 'dmy')} AS dmy_date,
             {sqlrules.parse_date('raw_date', 'mdy')} AS mdy_date, rows FROM t)
SELECT raw_date, dmy_date, mdy_date, rows,
  CASE WHEN dmy_date IS NOT NULL AND mdy_date IS NOT NULL AND dmy_date = mdy_date THEN 'same'
       WHEN dmy_date IS NOT NULL AND mdy_date IS NOT NULL THEN 'differ'
       WHEN dmy_date IS NOT NULL THEN 'dmy_only'
       WHEN mdy_date IS NOT NULL THEN 'mdy_only' ELSE 'neither' END AS status
FROM p
"""


def _detect_sql(table: str, column: str) -> str:
    d = sqlrules.parse_date(column, "dmy")
    m = sqlrules.parse_date(column, "mdy")
    y = sqlrules.parse_date(column, "ymd")
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, fail_dmy, fail_mdy, fail_ymd, ambiguous,
  CASE WHEN fail_dmy = least(fail_dmy, fail_mdy, fail_ymd) THEN 'dmy'
       WHEN fail_ymd = least(fail_dmy, fail_mdy, fail_ymd) THEN 'ymd' ELSE 'mdy' END AS chosen
FROM (SELECT count(*) FILTER (WHERE {d} IS NULL) AS fail_dmy,
             count(*) FILTER (WHERE {m} IS NULL) AS fail_mdy,
             count(*) FILTER (WHERE {y} IS NULL) AS fail_ymd,
             count(*) FILTER (WHERE {d} IS NOT NULL AND {m} IS NOT NULL AND {d} <> {m}) AS ambiguous
      FROM {table} WHERE {column} IS NOT NULL)
"""


DATE_ORDER_FIT_SQL = "\nUNION ALL\n".join(_detect_sql(t, c) for t, c in DATE_COLUMNS)

UNPARSABLE_DATE_TEXTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, count(*) AS rows FROM {t} "
    f"WHERE {c} IS NOT NULL AND {sqlrules.parse_date(c)} IS NULL GROUP BY {c}"
    for t, c in DATE_COLUMNS
)

DATE_SPANS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, min({sqlrules.parse_date(c)}) AS min_date, "
    f"max({sqlrules.parse_date(c)}) AS max_date, count({sqlrules.parse_date(c)}) AS parsed_rows, "
    f"count(*) FILTER (WHERE {sqlrules.two_digit_year(c)}) AS two_digit_year_rows FROM {t}"
    for t, c in DATE_COLUMNS
)

DATE_FLAG_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {sqlrules.is_date(c)} = 1) AS valid, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {sqlrules.is_date(c)} = 0) AS invalid FROM {t}"
    for t, c in DATE_COLUMNS
)
