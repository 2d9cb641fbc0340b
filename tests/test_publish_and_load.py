"""Versioned publishing, the all-or-nothing load, the quarantining load and its restart."""

import datetime
import json

import pytest
from pyspark.sql import functions as F

from starload.operators.publish import TableStore, final_name
from starload.plans.acceptance import accept_star, raw_tables
from starload.plans.guard import guarded_append
from starload.plans.checks import null_and_bad_counts
from starload.plans.loading import (
    QUARANTINE,
    customer_ordered,
    file_layout,
    resume_star_load,
    run_load_star,
    run_load_star_quarantine,
    table_space,
    write_clustered_fact,
)
from starload.sources.tables import RAW_SCHEMAS, read_raw
from starload.spec import ECOMMERCE_STAR
from paths import data_root


def test_final_name():
    assert final_name("market_fact$") == "market_fact"
    assert final_name("cust_dimen") == "cust_dimen"


def test_store_switches_versions_and_appends(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert store.current("t") is None
    a = store.stage(spark.range(3), "t$")
    assert store.current("t") is None
    store.commit([a])
    assert store.read("t").count() == 3
    b = store.stage(spark.range(5), "t")
    assert store.read("t").count() == 3
    store.commit([b])
    assert store.read("t").count() == 5
    store.append(spark.range(2), "t")
    assert store.read("t").count() == 7


def test_overlapping_appends_both_count(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.commit([store.stage(spark.range(3), "t")])
    one, two = store.stage(spark.range(4), "t"), store.stage(spark.range(5), "t")
    store.commit([one], "one", adds=True)
    store.commit([two], "two", adds=True)
    assert store.read("t").count() == 12
    assert store.current("t")["load_ids"] == ["", "one", "two"]
    store.commit([store.stage(spark.range(1), "t")])
    assert store.read("t").count() == 1


def test_second_delivery_in_the_same_folder_is_loaded(spark, scratch_dir):
    folder = f"{scratch_dir}/in"
    for name, df in raw_tables(spark, f"{data_root()}/sf0.001").items():
        df.drop("_row_id").write.parquet(f"{folder}/{name}.parquet")
    counts = lambda: {r.table_name: r.rows for r in resume_star_load(spark, folder, f"{scratch_dir}/star").collect()}
    first = counts()
    assert counts() == first
    read_raw(spark, f"{data_root()}/sf0.001", "market_fact").write.mode("append").parquet(f"{folder}/market_fact.parquet")
    assert counts()["market_fact"] == 2 * first["market_fact"]


def test_quarantine_keeps_original_values(spark, scratch_dir):
    """The rows below are made up for the test, each with one fault."""
    stamp = datetime.datetime(2019, 5, 1, 10, 0, 0, 123456)
    fact = ("Ord_1", "Prod_1", "SHP_1", "Cust_1", 1.5, 0.1, 2, 0.3, 1.0, None, stamp)
    rows = {
        "cust_dimen": [("Cust_1", "A", "P", "R", "S"), ("Cust_x9", "B", "P", "R", "S")],
        "orders_dimen": [("Ord_1", 1, "01-02-2018", "LOW"), ("Ord_2", 2, "31-02-2018", "LOW")],
        "prod_dimen": [("Prod_1", "C", "S", "N"), ("Prod_7.0", "C", "S", "N")],
        "shipping_dimen": [("SHP_1", 1, "AIR", "02-02-2018"), ("SHP_2", 1, "AIR", "TBD")],
        "market_fact": [fact, ("Ord_1", "Prod_1", "SHP_1", "cust_bad", *fact[4:]), ("Ord_1", "Prod_8", *fact[2:])],
    }
    for name, data in rows.items():
        spark.createDataFrame(data, RAW_SCHEMAS[name]).write.parquet(f"{scratch_dir}/{name}.parquet")
    store = TableStore(spark, f"{scratch_dir}/star")
    run_load_star_quarantine(spark, raw_tables(spark, scratch_dir), store, "load")
    got = {(r.table_name, r.reason): json.loads(r.row_json) for r in store.read(QUARANTINE).collect()}
    assert got["cust_dimen", "bad_key"]["Cust_id"] == "Cust_x9"
    assert got["orders_dimen", "bad_date"] == {"Ord_id": "Ord_2", "Order_ID": 2, "Order_Date": "31-02-2018", "Order_Priority": "LOW"}
    assert got["prod_dimen", "bad_key"]["Prod_id"] == "Prod_7.0"
    assert got["shipping_dimen", "bad_date"]["Ship_Date"] == "TBD"
    assert got["market_fact", "bad_key:Cust_id"]["Cust_id"] == "cust_bad"
    assert got["market_fact", "orphan:Prod_id"]["Loaded_At"] == "2019-05-01T10:00:00.123456"
    assert len(got) == 6


def test_only_large_customers_span_files(spark, scratch_dir):
    fact = write_clustered_fact(spark, f"{data_root()}/sf0.01", TableStore(spark, scratch_dir), num_files=8)
    total = fact.count()
    sizes = {r.Cust_id: (r.n, r.files) for r in fact.groupBy("Cust_id").agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.col("_metadata.file_path")).alias("files")).collect()}
    assert all(n > total / 8 for n, files in sizes.values() if files > 1)
    assert not any(r.overlaps_previous for r in file_layout(fact, "Cust_id").collect())
    # A made-up customer with half of all rows is spread over several files.
    half = fact.withColumn("Cust_id", F.when(F.col("Ord_id") % 2 == 0, F.lit(5)).otherwise(F.col("Cust_id")))
    half.write.parquet(f"{scratch_dir}/half")
    customer_ordered(spark.read.parquet(f"{scratch_dir}/half"), "Cust_id", 8).write.parquet(f"{scratch_dir}/ordered")
    files = spark.read.parquet(f"{scratch_dir}/ordered").where("Cust_id = 5").select(F.col("_metadata.file_path")).distinct().count()
    assert files >= 3


def test_space_report_has_a_row_for_an_empty_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.commit([store.stage(spark.range(3), "a"), store.stage(spark.range(3).where("id < 0"), "b")])
    got = {r.table_name: r for r in table_space(store, ["a", "b"]).collect()}
    assert got["b"].rows == 0 and got["b"].files >= 1 and got["b"].bytes > 0
    assert got[None].rows == 3 and got[None].bytes == got["a"].bytes + got["b"].bytes


def _clean_raw_star(spark, folder):
    """Raw-format tables rebuilt from the accepted star: every check passes on them."""
    star = accept_star(raw_tables(spark, f"{data_root()}/sf0.001"))
    fmt = {"Cust_id": "Cust_", "Prod_id": "Prod_", "Ship_id": "SHP_", "Ord_id": "Ord_"}
    tables = dict(star.dimensions)
    tables[ECOMMERCE_STAR.fact] = star.fact
    for name, df in tables.items():
        cols = []
        for c in df.columns:
            if c in fmt:
                cols.append(F.concat(F.lit(fmt[c]), F.col(c).cast("string")).alias(c))
            elif c in ("Order_Date", "Ship_Date"):
                cols.append(F.date_format(c, "dd-MM-yyyy").alias(c))
            else:
                cols.append(F.col(c))
        df.select(*cols).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_all_or_nothing_load(spark, scratch_dir):
    clean = _clean_raw_star(spark, f"{scratch_dir}/clean")
    store = TableStore(spark, f"{scratch_dir}/star")
    results = run_load_star(spark, raw_tables(spark, clean), store, "clean")
    assert len(results) == 26 and all(v == 0 for _, v in results)
    for t in ECOMMERCE_STAR.table_names:
        assert store.exists(t)
    before = {t: store.current(t)["version"] for t in ECOMMERCE_STAR.table_names}
    fact_rows = store.read(ECOMMERCE_STAR.fact).count()

    dirty = raw_tables(spark, f"{data_root()}/sf0.001")
    results = run_load_star(spark, dirty, store, "dirty")
    counted = dict(results)
    assert any(v > 0 for v in counted.values())
    for r in null_and_bad_counts(dirty).collect():
        assert counted[f"not_null:{r.table_name}.{r.column_name}"] == r.null_rows
        assert counted[f"convert:{r.table_name}.{r.column_name}"] == r.bad_rows
    assert {t: store.current(t)["version"] for t in ECOMMERCE_STAR.table_names} == before
    assert store.read(ECOMMERCE_STAR.fact).count() == fact_rows

    layout = file_layout(store.read(ECOMMERCE_STAR.fact), "Cust_id").collect()
    assert sum(r.rows for r in layout) == fact_rows
    assert not any(r.overlaps_previous for r in layout)


class Stop(Exception):
    pass


@pytest.mark.parametrize("stop_at", ["stage:orders_dimen", "commit:prod_dimen", "stage:quarantine", "commit:market_fact"])
def test_quarantine_load_restart(spark, scratch_dir, stop_at):
    src = f"{data_root()}/sf0.001"
    raw = raw_tables(spark, src)
    once = TableStore(spark, f"{scratch_dir}/once")
    run_load_star_quarantine(spark, raw, once, "load")

    def hook(name):
        if name == stop_at:
            raise Stop(name)

    twice = TableStore(spark, f"{scratch_dir}/twice")
    with pytest.raises(Stop):
        run_load_star_quarantine(spark, raw, twice, "load", on_stage=hook)
    run_load_star_quarantine(spark, raw, twice, "load")
    for t in list(ECOMMERCE_STAR.table_names) + [QUARANTINE]:
        a = sorted(map(tuple, once.read(t).collect()), key=repr)
        b = sorted(map(tuple, twice.read(t).collect()), key=repr)
        assert a == b, t
    rows_in = sum(raw[t].count() for t in ECOMMERCE_STAR.table_names)
    rows_out = sum(twice.read(t).count() for t in ECOMMERCE_STAR.table_names)
    # Every input row is either published or quarantined, identical copies included.
    assert rows_in == rows_out + twice.read(QUARANTINE).count()


def test_guard_refuses_bad_writes(spark, scratch_dir):
    src = f"{data_root()}/sf0.001"
    raw = raw_tables(spark, src)
    store = TableStore(spark, scratch_dir)
    run_load_star_quarantine(spark, raw, store, "load")
    n = store.read("market_fact").count()
    bad = store.read("market_fact").withColumn("Cust_id", F.lit(None).cast("int")).limit(3)
    assert not any(r.applied for r in guarded_append(store, "market_fact", bad).collect())
    assert store.read("market_fact").count() == n
    good = store.read("market_fact")
    assert all(r.applied for r in guarded_append(store, "market_fact", good).collect())
    assert store.read("market_fact").count() == 2 * n
    dup = store.read("cust_dimen")
    assert not any(r.applied for r in guarded_append(store, "cust_dimen", dup).collect())


def test_restart_publishes_what_was_written_completely(spark, scratch_dir):
    raw = raw_tables(spark, f"{data_root()}/sf0.001")
    store = TableStore(spark, scratch_dir)

    def hook(name):
        if name == "commit:prod_dimen":
            raise Stop(name)

    with pytest.raises(Stop):
        run_load_star_quarantine(spark, raw, store, "load", on_stage=hook)
    steps = []
    run_load_star_quarantine(spark, raw, store, "load", on_stage=steps.append)
    assert steps == ["commit:prod_dimen", "commit:shipping_dimen", "commit:quarantine", "commit:market_fact"]
    steps.clear()
    run_load_star_quarantine(spark, raw, store, "another load", on_stage=steps.append)
    assert "stage:market_fact" in steps
