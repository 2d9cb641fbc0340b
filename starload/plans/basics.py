"""Whole-table looks and column updates on the raw exports.

These are the plain steps of an import: look at a table, strip id tokens in
place, drop a positional prefix, take the first rows in key order, and select
rows by equality and membership tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.functions.dates import is_date, parse_date
from starload.functions.keys import clean_positional_key, drop_prefix, strip_token, text_length
from starload.operators.transforms import column_update, filter_rows, top_n
from starload.plans import sqlrules
from starload.sources.tables import read_raw, scan_market_fact

__all__ = [
    "drop_ord_prefix",
    "scan_market_fact",
    "select_orders_by_priority",
    "strip_id_tokens",
    "top_n_orders",
]


def strip_id_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact table with Cust_, Prod_ and SHP_ removed from their key
    columns wherever they occur (case ignored); nothing else changes."""
    fact = read_raw(spark, source_dir, "market_fact")
    return column_update(
        fact,
        {
            "Cust_id": strip_token("Cust_id", "Cust_"),
            "Prod_id": strip_token("Prod_id", "Prod_"),
            "Ship_id": strip_token("Ship_id", "SHP_"),
        },
    )


def drop_ord_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw order key with its length (trailing spaces ignored) and the
    text left after dropping its first four characters."""
    orders = read_raw(spark, source_dir, "orders_dimen")
    return orders.select(
        F.col("Ord_id").alias("raw_ord_id"),
        text_length("Ord_id").alias("ord_len"),
        drop_prefix("Ord_id", 4).alias("dropped"),
        "Order_ID",
        "Order_Date",
        "Order_Priority",
    )


def first_orders(orders: DataFrame, n: int) -> DataFrame:
    """The first ``n`` orders by cleaned key (ties by business number, raw date
    text and priority), with parsed date, date flag and rank."""
    rows = orders.select(
        clean_positional_key("Ord_id").alias("Ord_id"),
        "Order_ID",
        F.col("Order_Date").alias("_raw_date"),
        parse_date("Order_Date").alias("Order_Date"),
        "Order_Priority",
        is_date("Order_Date").alias("is_date"),
    ).where(F.col("Ord_id").isNotNull())
    order = [
        F.col("Ord_id").asc_nulls_last(),
        F.col("Order_ID").asc_nulls_last(),
        F.col("_raw_date").asc_nulls_last(),
        F.col("Order_Priority").asc_nulls_last(),
    ]
    # The ordered limit is a bounded top-k per task; the rank is then numbered
    # over at most n rows.
    head = top_n(rows, n, order)
    return head.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "Ord_id",
        "Order_ID",
        "Order_Date",
        "Order_Priority",
        "is_date",
    )


def top_n_orders(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """First ten orders in cleaned key order, repeatably."""
    return first_orders(read_raw(spark, source_dir, "orders_dimen"), n)


def orders_by_priority(orders: DataFrame, year: int, priorities: list[str]) -> DataFrame:
    """Raw orders of the given priorities whose day-first date falls in ``year``."""
    picked = filter_rows(orders, members={"Order_Priority": priorities})
    return picked.where(F.year(parse_date("Order_Date")) == F.lit(year))


def select_orders_by_priority(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical and high priority orders placed in 2018, raw columns unchanged."""
    return orders_by_priority(read_raw(spark, source_dir, "orders_dimen"), 2018, ["CRITICAL", "HIGH"])


# ------------------------------------------------------ reference SQL (DuckDB)

RAW_FACT_SQL = "SELECT * FROM market_fact"

STRIPPED_FACT_KEYS_SQL = """
SELECT Ord_id,
  regexp_replace(Prod_id, '(?i)Prod_', '', 'g') AS Prod_id,
  regexp_replace(Ship_id, '(?i)SHP_', '', 'g') AS Ship_id,
  regexp_replace(Cust_id, '(?i)Cust_', '', 'g') AS Cust_id,
  Sales, Discount, Order_Quantity, Profit, Shipping_Cost, Product_Base_Margin, Loaded_At
FROM market_fact
"""

ORDER_KEY_PREFIX_DROPPED_SQL = """
SELECT Ord_id AS raw_ord_id, CAST(length(rtrim(Ord_id)) AS INTEGER) AS ord_len,
  substring(Ord_id, 5, length(rtrim(Ord_id))) AS dropped, Order_ID, Order_Date, Order_Priority
FROM orders_dimen
"""

FIRST_TEN_ORDERS_SQL = f"""
WITH r AS (
  SELECT {sqlrules.key_for('Ord_id')} AS Ord_id, Order_ID, Order_Date AS raw_date,
         {sqlrules.parse_date('Order_Date')} AS Order_Date, Order_Priority,
         CAST({sqlrules.is_date('Order_Date')} AS INTEGER) AS is_date
  FROM orders_dimen)
SELECT CAST(row_number() OVER (ORDER BY Ord_id, Order_ID NULLS LAST, raw_date NULLS LAST,
                               Order_Priority NULLS LAST) AS INTEGER) AS rank,
       Ord_id, Order_ID, Order_Date, Order_Priority, is_date
FROM r WHERE Ord_id IS NOT NULL
ORDER BY rank LIMIT 10
"""

PRIORITY_ORDERS_2018_SQL = f"""
SELECT * FROM orders_dimen
WHERE Order_Priority IN ('CRITICAL', 'HIGH') AND year({sqlrules.parse_date('Order_Date')}) = 2018
"""
