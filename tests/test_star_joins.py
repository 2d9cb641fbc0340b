"""How fact rows are joined to dimensions too large to be sent to every task."""

import re

import pytest
from pyspark.sql import functions as F

from starload.plans.acceptance import accepted_rows, denormalize
from starload.session import written
from starload.sources.tables import RAW_SCHEMAS
from starload.spec import ECOMMERCE_STAR

KEYS = [fk.column for fk in ECOMMERCE_STAR.foreign_keys]


@pytest.fixture
def small_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rows_are_accepted_without_shuffling_them(spark, small_broadcasts):
    dimensions = {d.name: written(spark.range(20_000).select(F.col("id").cast("int").alias(d.key_column)), "keys") for d in ECOMMERCE_STAR.dimensions}
    known = [(n, n, n, n, "kept") for n in range(50)] * 2
    unknown = [(*[bad if i == k else 1 for i in range(4)], "left out") for k in range(4) for bad in (None, 20_000)]
    fact = spark.createDataFrame(known + unknown, ", ".join(f"{k} int" for k in KEYS) + ", note string")
    accepted = accepted_rows(fact, dimensions)
    assert "Exchange hashpartitioning" not in accepted._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, accepted.select(*KEYS, "note").collect())) == sorted(known)


def test_widest_dimension_is_joined_last(spark):
    tables = {name: spark.createDataFrame([], RAW_SCHEMAS[name]) for name in ECOMMERCE_STAR.table_names}
    wide = denormalize(tables[ECOMMERCE_STAR.fact], tables)
    joins = re.findall(r"Join Inner, \((\w+)#", wide._jdf.queryExecution().analyzed().toString())
    assert joins == ["Cust_id", "Prod_id", "Ord_id", "Ship_id"]
