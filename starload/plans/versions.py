"""What a customer update changes in the wide star table.

Only fact rows whose customer changed, or is new, can differ between the two versions.
They are found by key first, so all others are neither joined nor compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.changes import signed_changes
from starload.plans.acceptance import STAR_WIDE_ROWS_SQL, accepted_dimension_sql, accepted_dimensions, denormalize, raw_tables
from starload.plans.cleaning import fact_rows
from starload.plans.customers import ATTRIBUTES, KEY, MERGED_CUSTOMERS_SQL, keyed_deliveries, merge_deliveries
from starload.plans.upkeep import REPLAYED_FACT_SQL
from starload.session import written
from starload.sources.csv_lines import parse_records
from starload.sources.tables import read_raw
from starload.spec import ECOMMERCE_STAR


def changed_customers(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys of customers that only one table has or whose attributes differ."""
    sides = [t.select(KEY, F.struct(*ATTRIBUTES).alias(name)) for t, name in ((old, "old"), (new, "new"))]
    return sides[0].join(sides[1], KEY, "full_outer").where(~F.col("old").eqNullSafe(F.col("new"))).select(KEY)


def version_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that the delivered customers add to and remove from the wide star table.

    The new version has the merged customers, and with them the fact rows that were
    held back only because their customer was unknown."""
    raw = raw_tables(spark, source_dir)
    dimensions = accepted_dimensions(raw)
    deliveries = keyed_deliveries(parse_records(read_raw(spark, source_dir, "export_lines")))
    customers = written(merge_deliveries(dimensions["cust_dimen"].select(KEY, *ATTRIBUTES), deliveries), "merged-customers")
    changed = written(changed_customers(dimensions["cust_dimen"], customers), "changed-customers")
    touched = written(fact_rows(raw[ECOMMERCE_STAR.fact]).select(*ECOMMERCE_STAR.fact_columns).join(changed, KEY, "left_semi"), "touched-fact-rows")
    return signed_changes(denormalize(touched, dimensions), denormalize(touched, dimensions | {"cust_dimen": customers}))


# ------------------------------------------------------ reference SQL (DuckDB)

_OTHERS = ", ".join(f"{d.name}_o AS ({accepted_dimension_sql(d)})" for d in ECOMMERCE_STAR.dimensions if d.name != "cust_dimen")
_FACT = ", ".join(ECOMMERCE_STAR.fact_columns)

CHANGED_WIDE_ROWS_SQL = f"""
WITH v1 AS ({STAR_WIDE_ROWS_SQL}), c AS ({MERGED_CUSTOMERS_SQL}), {_OTHERS},
f2 AS (SELECT {_FACT} FROM v1 UNION ALL SELECT {_FACT} FROM ({REPLAYED_FACT_SQL})),
v2 AS (SELECT f2.*, c.Customer_Name, c.Province, c.Region, c.Customer_Segment, o.Order_ID, o.Order_Date, o.Order_Priority,
         p.Product_Category, p.Product_Sub_Category, p.Product_Name, s.Ship_Mode, s.Ship_Date
       FROM f2 JOIN c USING (Cust_id) JOIN orders_dimen_o o USING (Ord_id) JOIN prod_dimen_o p USING (Prod_id) JOIN shipping_dimen_o s USING (Ship_id))
SELECT * EXCLUDE (n), CAST(sum(n) AS BIGINT) AS change
FROM (SELECT *, 1 AS n FROM v2 UNION ALL SELECT *, -1 FROM v1) GROUP BY ALL HAVING sum(n) <> 0
"""
