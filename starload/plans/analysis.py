"""Reports over the accepted star: sales totals, products bought together,
returning customers, and facts with the customer attributes of their time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.plans.acceptance import ACCEPTED_FACT_SQL, accepted_dimension_sql, accepted_dimensions, accepted_rows, raw_tables
from starload.plans.cleaning import fact_rows
from starload.plans.customers import ATTRIBUTES, CUSTOMER_VERSIONS_SQL, customer_versions
from starload.session import written
from starload.spec import ECOMMERCE_STAR

CUBE = ["order_month", "Region", "Product_Category"]


def _accepted(spark: SparkSession, source_dir: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Accepted fact rows with cleaned keys, and the accepted dimensions."""
    raw = raw_tables(spark, source_dir)
    dimensions = accepted_dimensions(raw)
    return accepted_rows(fact_rows(raw[ECOMMERCE_STAR.fact]), dimensions), dimensions


def sales_totals(lines: DataFrame) -> DataFrame:
    """Totals of ``lines`` for every subset of the attributes in CUBE.

    Lines are first summed per order and customer. Distinct orders, distinct
    customers and sums are then counted apart, each spread by its own key, and
    put together; nothing gathers the grand total's rows in one task.
    """
    lines = written(
        lines.groupBy(*CUBE, "Ord_id", "Cust_id").agg(
            F.sum("Order_Quantity").alias("units"), F.sum("Sales").alias("sales"), F.sum("Profit").alias("profit")
        ),
        "order-lines",
    )
    names = ["orders", "customers", "units", "sales", "profit"]
    types = {"sales": "double", "profit": "double"}
    sums = {"units": F.sum("units"), "sales": F.sum("sales"), "profit": F.sum("profit")}
    out = None
    for counted in ({"orders": F.count_distinct("Ord_id")}, {"customers": F.count_distinct("Cust_id")}, sums):
        filled = [counted.get(n, F.lit(None)).cast(types.get(n, "bigint")).alias(n) for n in names]
        part = lines.cube(*CUBE).agg(F.grouping_id().alias("subset"), *filled)
        out = part if out is None else out.unionByName(part)
    grouped_by = F.concat_ws(",", *[F.when(F.col("subset").bitwiseAND(4 >> i) == 0, F.lit(c)) for i, c in enumerate(CUBE)])
    totals = out.groupBy("subset", *CUBE).agg(*[F.sum(n).alias(n) for n in names])
    return totals.select(grouped_by.alias("grouped_by"), *CUBE, *names)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, customers, units, sales and profit by order month, region and
    product category, with all subtotals and the grand total."""
    fact, dimensions = _accepted(spark, source_dir)
    lines = (
        fact.select("Ord_id", "Cust_id", "Prod_id", "Order_Quantity", "Sales", "Profit")
        .join(dimensions["orders_dimen"].select("Ord_id", F.trunc("Order_Date", "month").alias("order_month")), "Ord_id")
        .join(dimensions["cust_dimen"].select("Cust_id", "Region"), "Cust_id")
        .join(dimensions["prod_dimen"].select("Prod_id", "Product_Category"), "Prod_id")
    )
    return sales_totals(lines)


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every pair of products that an order holds together, with its lift: how
    much more often than if both were bought independently."""
    fact, _ = _accepted(spark, source_dir)
    baskets = written(fact.select("Ord_id", "Prod_id").distinct(), "baskets")
    orders = baskets.select("Ord_id").distinct().count()
    per_product = baskets.groupBy("Prod_id").agg(F.count(F.lit(1)).alias("n"))
    other = baskets.select("Ord_id", F.col("Prod_id").alias("product_b"))
    pairs = (
        baskets.withColumnRenamed("Prod_id", "product_a")
        .join(other, "Ord_id")
        .where("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("orders_both"))
    )
    for side in ("a", "b"):
        pairs = pairs.join(per_product.select(F.col("Prod_id").alias(f"product_{side}"), F.col("n").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_both").cast("double") * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months.

    A customer is reduced to the set of months with orders, at most one per
    calendar month however many rows it has.
    """
    fact, dimensions = _accepted(spark, source_dir)
    month = F.trunc("Order_Date", "month")
    dated = dimensions["orders_dimen"].where("Order_Date is not null").select("Ord_id", month.alias("month"))
    months = fact.select("Cust_id", "Ord_id").join(dated, "Ord_id").groupBy("Cust_id").agg(F.collect_set("month").alias("months"))
    active = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = written(active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers")), "active-months")
    cohorts = counts.where("months_since = 0").select("cohort_month", F.col("active_customers").alias("cohort_customers"))
    return counts.join(cohorts, "cohort_month").select(
        "cohort_month", "months_since", "active_customers", "cohort_customers", (F.col("active_customers") / F.col("cohort_customers")).alias("retention")
    )


def star_as_of_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each accepted fact row with its order date and the customer attributes
    that were valid at the start of that day.

    Versions are looked up once per customer and order date, not per fact row,
    and joined back on both, so a customer with very many rows is spread by date.
    """
    fact, dimensions = _accepted(spark, source_dir)
    dated = written(fact.select(*ECOMMERCE_STAR.fact_columns).join(dimensions["orders_dimen"].select("Ord_id", "Order_Date"), "Ord_id"), "dated-fact")
    days = dated.where("Order_Date is not null").select("Cust_id", "Order_Date").distinct()
    versions = customer_versions(spark, source_dir).select("Cust_id", "valid_from", F.struct("version", *ATTRIBUTES).alias("v"))
    valid = F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("Order_Date").cast("timestamp_ntz"))
    then = days.join(versions, "Cust_id").where(valid).groupBy("Cust_id", "Order_Date").agg(F.max("v").alias("v"))
    return dated.join(then, ["Cust_id", "Order_Date"], "left").select(*ECOMMERCE_STAR.fact_columns, "Order_Date", "v.*")


# ------------------------------------------------------ reference SQL (DuckDB)

_WITH_STAR_SQL = (
    "WITH f AS (" + ACCEPTED_FACT_SQL + "),\n"
    + ",\n".join(f"{d.name}_ok AS ({accepted_dimension_sql(d)})" for d in ECOMMERCE_STAR.dimensions)
)

SALES_BY_MONTH_REGION_CATEGORY_SQL = _WITH_STAR_SQL + """,
w AS (SELECT f.*, CAST(date_trunc('month', Order_Date) AS DATE) AS order_month, Region, Product_Category
      FROM f JOIN orders_dimen_ok USING (Ord_id) JOIN cust_dimen_ok USING (Cust_id) JOIN prod_dimen_ok USING (Prod_id))
SELECT concat_ws(',', CASE WHEN grouping(order_month) = 0 THEN 'order_month' END, CASE WHEN grouping(Region) = 0 THEN 'Region' END,
    CASE WHEN grouping(Product_Category) = 0 THEN 'Product_Category' END) AS grouped_by,
  order_month, Region, Product_Category, count(DISTINCT Ord_id) AS orders, count(DISTINCT Cust_id) AS customers,
  CAST(sum(Order_Quantity) AS BIGINT) AS units, sum(Sales) AS sales, sum(Profit) AS profit
FROM w GROUP BY CUBE (order_month, Region, Product_Category)
"""

PRODUCT_PAIRS_SQL = _WITH_STAR_SQL + """,
b AS (SELECT DISTINCT Ord_id, Prod_id FROM f), p AS (SELECT Prod_id, count(*) AS n FROM b GROUP BY 1),
c AS (SELECT x.Prod_id AS product_a, y.Prod_id AS product_b, count(*) AS orders_both
      FROM b x JOIN b y ON x.Ord_id = y.Ord_id AND x.Prod_id < y.Prod_id GROUP BY ALL)
SELECT product_a, product_b, orders_both, p.n AS orders_a, q.n AS orders_b,
  orders_both * (SELECT count(DISTINCT Ord_id) FROM b) / (p.n * q.n) AS lift
FROM c JOIN p ON p.Prod_id = product_a JOIN p q ON q.Prod_id = product_b
"""

COHORT_RETENTION_SQL = _WITH_STAR_SQL + """,
m AS (SELECT DISTINCT Cust_id, CAST(date_trunc('month', Order_Date) AS DATE) AS m
      FROM f JOIN orders_dimen_ok USING (Ord_id) WHERE Order_Date IS NOT NULL),
c AS (SELECT Cust_id, min(m) AS cohort_month FROM m GROUP BY 1),
n AS (SELECT cohort_month, count(*) AS cohort_customers FROM c GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, m) AS INTEGER) AS months_since, count(*) AS active_customers,
  cohort_customers, count(*) / cohort_customers AS retention
FROM m JOIN c USING (Cust_id) JOIN n USING (cohort_month) GROUP BY cohort_month, m, cohort_customers
"""

FACT_WITH_PAST_CUSTOMER_SQL = _WITH_STAR_SQL + f""",
v AS ({CUSTOMER_VERSIONS_SQL}),
d AS (SELECT f.*, o.Order_Date FROM f JOIN orders_dimen_ok o USING (Ord_id)),
t AS (SELECT Cust_id, Order_Date, max(version) AS version FROM (SELECT DISTINCT Cust_id, Order_Date FROM d) JOIN v USING (Cust_id)
      WHERE Order_Date IS NOT NULL AND (valid_from IS NULL OR valid_from <= Order_Date) GROUP BY ALL)
SELECT d.*, t.version, v.Customer_Name, v.Province, v.Region, v.Customer_Segment
FROM d LEFT JOIN t ON d.Cust_id = t.Cust_id AND d.Order_Date = t.Order_Date
  LEFT JOIN v ON v.Cust_id = t.Cust_id AND v.version = t.version
"""
