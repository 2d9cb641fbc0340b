"""Constraint counts carried on by changes alone."""

from pyspark.sql import functions as F

from paths import data_root
from starload.operators.publish import TableStore
from starload.plans.checks import read_raw_star
from starload.plans.customers import keyed_deliveries
from starload.plans.maintained import apply_changes, customer_changes, fact_changes, maintained_constraint_counts, start_counts, violations_by_month
from starload.sources.csv_lines import parse_records
from starload.sources.tables import read_raw


def test_counts_are_the_same_however_many_months_come_at_once(spark, scratch_dir):
    src = f"{data_root()}/sf0.001"
    raw = read_raw_star(spark, src)
    store = TableStore(spark, scratch_dir)
    start_counts(store, raw)
    deliveries = keyed_deliveries(parse_records(read_raw(spark, src, "export_lines")))
    changes = fact_changes(raw["market_fact"]).unionByName(customer_changes(deliveries, read_raw(spark, src, "customer_retirements")))
    changes = changes.groupBy("month", "dimension", "key_value").agg(F.max("parents").alias("parents"), F.sum("children").alias("children"))
    for years in (F.year("month") < 2017, F.year("month") == 2017, F.year("month") > 2017):
        apply_changes(store, changes.where(years))
    got, want = ({(r["month"], r["name"]): r["violations"] for r in df.collect()} for df in (violations_by_month(store), maintained_constraint_counts(spark, src)))
    assert got == want and len(want) > 400
