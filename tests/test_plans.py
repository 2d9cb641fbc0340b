"""Plan shapes: cleaning stays one projection, checks read only key columns,
and no row-at-a-time Python runs in the relational jobs."""

from paths import data_root
from starload.plans.cleaning import clean_market_fact, dimension_rows, fact_rows
from starload.plans.checks import check_fk_cust, constraint_audit
from starload.sources.tables import read_raw
from starload.spec import ECOMMERCE_STAR


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_one_projection_without_shuffle(spark):
    src = f"{data_root()}/sf0.001"
    for d in ECOMMERCE_STAR.dimensions:
        plan = _plan(dimension_rows(read_raw(spark, src, d.name), d))
        assert "Exchange" not in plan
        assert "EvalPython" not in plan
    plan = _plan(fact_rows(read_raw(spark, src, "market_fact")))
    assert "Exchange" not in plan and "EvalPython" not in plan


def test_foreign_key_check_reads_only_keys(spark):
    plan = _plan(check_fk_cust(spark, f"{data_root()}/sf0.001"))
    assert "ReadSchema: struct<Cust_id:string>" in plan
    assert "Sales" not in plan


def test_small_orphan_table_is_broadcast_and_large_one_shuffled_plainly(spark):
    src = f"{data_root()}/sf0.001"
    assert _plan(clean_market_fact(spark, src)).count("BroadcastHashJoin") == 4
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = _plan(clean_market_fact(spark, src))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Written orphan keys on one side, fact rows on the other, nothing between shuffle and join.
    assert plan.count("SortMergeJoin") == 4 and "Aggregate" not in plan


def test_no_python_in_relational_jobs(spark):
    src = f"{data_root()}/sf0.001"
    for df in (clean_market_fact(spark, src), constraint_audit(spark, src)):
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan
