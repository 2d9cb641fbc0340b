"""Orders and customers over time: the backlog of unshipped orders per day, and
customers who have been silent for longer than ever before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.plans.acceptance import ACCEPTED_FACT_SQL, accepted_dimension_sql, accepted_dimensions, accepted_rows, raw_tables
from starload.plans.cleaning import fact_rows
from starload.session import written
from starload.spec import ECOMMERCE_STAR


def _accepted_keys(spark: SparkSession, source_dir: str, *keys: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Distinct values of some key columns over the accepted fact rows, and the dimensions."""
    raw = raw_tables(spark, source_dir)
    dimensions = accepted_dimensions(raw)
    rows = fact_rows(raw[ECOMMERCE_STAR.fact]).select(*[r.column for r in ECOMMERCE_STAR.fact_keys])
    return accepted_rows(rows, dimensions).select(*keys).distinct(), dimensions


def backlog(orders: DataFrame) -> DataFrame:
    """``day, placed, shipped, waiting`` for every day, from one ``placed`` and one
    ``shipped`` date per order. Only daily totals are put in order, however many orders there are."""
    events = orders.select(F.explode(F.array(
        F.struct(F.col("placed").alias("day"), F.lit(1).alias("placed"), F.lit(0).alias("shipped")),
        F.struct(F.col("shipped").alias("day"), F.lit(0).alias("placed"), F.lit(1).alias("shipped")),
    )).alias("e")).select("e.*")
    daily = written(events.groupBy("day").agg(F.sum("placed").alias("placed"), F.sum("shipped").alias("shipped")), "daily-orders")
    days = daily.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    every = days.join(daily, "day", "left").fillna(0, ["placed", "shipped"])
    return every.select("day", "placed", "shipped", F.sum(F.col("placed") - F.col("shipped")).over(Window.orderBy("day")).alias("waiting"))


def orders_in_transit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day, the orders placed, shipped, and placed but not yet fully shipped.

    An order counts as shipped with its last shipment. Orders without a date, with an undated
    shipment, or shipped before they were placed are left out."""
    pairs, dimensions = _accepted_keys(spark, source_dir, "Ord_id", "Ship_id")
    shipped = pairs.join(dimensions["shipping_dimen"].select("Ship_id", "Ship_Date"), "Ship_id").groupBy("Ord_id")
    last = shipped.agg(F.max("Ship_Date").alias("shipped"), F.count_if(F.col("Ship_Date").isNull()).alias("undated")).where("undated = 0")
    orders = last.join(dimensions["orders_dimen"].select("Ord_id", F.col("Order_Date").alias("placed")), "Ord_id")
    return backlog(orders.where("placed <= shipped").select("placed", "shipped"))


def silence(order_days: DataFrame) -> DataFrame:
    """How long each customer has been silent, from distinct ``Cust_id, day``, compared with
    the longest gap between two of the customer's order days."""
    today = order_days.agg(F.max("day")).first()[0]
    gap = F.datediff("day", F.lag("day").over(Window.partitionBy("Cust_id").orderBy("day")))
    per_customer = order_days.withColumn("gap", gap).groupBy("Cust_id").agg(
        F.count(F.lit(1)).alias("order_days"), F.min("day").alias("first_order"), F.max("day").alias("last_order"), F.max("gap").alias("longest_gap")
    )
    silent = F.datediff(F.lit(today).cast("date"), "last_order")
    return per_customer.select(
        "Cust_id", "order_days", "first_order", "last_order", "longest_gap", silent.alias("silent_days"), (silent > F.col("longest_gap")).alias("overdue")
    )


def overdue_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with their order days and whether they are silent for longer than ever between two."""
    pairs, dimensions = _accepted_keys(spark, source_dir, "Cust_id", "Ord_id")
    days = pairs.join(dimensions["orders_dimen"].select("Ord_id", F.col("Order_Date").alias("day")), "Ord_id").where("day is not null")
    return silence(written(days.select("Cust_id", "day").distinct(), "order-days"))


# ------------------------------------------------------ reference SQL (DuckDB)

_STAR = f"""f AS ({ACCEPTED_FACT_SQL}),
o AS ({accepted_dimension_sql(ECOMMERCE_STAR.dimension('orders_dimen'))}),
s AS ({accepted_dimension_sql(ECOMMERCE_STAR.dimension('shipping_dimen'))})"""

DAILY_BACKLOG_SQL = f"""
WITH {_STAR},
x AS (SELECT f.Ord_id, any_value(o.Order_Date) AS placed, max(s.Ship_Date) AS shipped
      FROM f JOIN o USING (Ord_id) JOIN s USING (Ship_id) GROUP BY 1
      HAVING count(*) = count(s.Ship_Date) AND any_value(o.Order_Date) <= max(s.Ship_Date)),
d AS (SELECT CAST(unnest(generate_series(min(placed), max(shipped), INTERVAL 1 DAY)) AS DATE) AS day FROM x)
SELECT day, (SELECT count(*) FROM x WHERE placed = day) AS placed, (SELECT count(*) FROM x WHERE shipped = day) AS shipped,
  (SELECT count(*) FROM x WHERE placed <= day AND shipped > day) AS waiting FROM d
"""

CUSTOMER_SILENCE_SQL = f"""
WITH {_STAR},
d AS (SELECT DISTINCT f.Cust_id, o.Order_Date AS day FROM f JOIN o USING (Ord_id) WHERE o.Order_Date IS NOT NULL),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY Cust_id ORDER BY day) AS gap FROM d)
SELECT Cust_id, count(*) AS order_days, min(day) AS first_order, max(day) AS last_order, CAST(max(gap) AS INTEGER) AS longest_gap,
  CAST((SELECT max(day) FROM d) - max(day) AS INTEGER) AS silent_days, (SELECT max(day) FROM d) - max(day) > max(gap) AS overdue
FROM g GROUP BY Cust_id
"""
