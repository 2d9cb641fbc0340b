"""Streams over fact files arriving in batches, with restarts."""

import os

from pyspark.sql import functions as F

from paths import data_root
from starload.operators.publish import TableStore
from starload.plans.acceptance import accept_star, raw_tables
from starload.plans.cleaning import all_dimension_keys
from starload.plans.customers import base_customers, upserted_customers
from starload.sources.tables import read_raw
from starload.spec import ECOMMERCE_STAR
from starload.streaming.customers import CUSTOMERS, run_customer_stream
from starload.streaming.held import complete_fact, remaining_quarantine, run_delivery_stream, settle_held_rows, stream_held_orphans
from starload.streaming.facts import (
    _write_batch_partition,
    loaded_rows,
    publish_dimensions,
    read_batches,
    run_constraint_monitor,
    run_daily_counts,
    run_fact_stream,
)


def _split_files(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, in shuffled order of arrival."""
    df.repartition(parts).write.parquet(folder)
    return sorted(p for p in os.listdir(folder) if p.endswith(".parquet"))


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_fact_stream_restart_matches_batch(spark, scratch_dir):
    src = f"{data_root()}/sf0.001"
    fact = read_raw(spark, src, "market_fact")
    staging = f"{scratch_dir}/all"
    files = _split_files(fact, staging, 4)
    arriving = f"{scratch_dir}/arriving"
    os.makedirs(arriving)
    kept = publish_dimensions(spark, src, TableStore(spark, f"{scratch_dir}/star"))
    out, cp = f"{scratch_dir}/out", f"{scratch_dir}/cp"
    for f in files[:2]:
        os.link(f"{staging}/{f}", f"{arriving}/{f}")
    run_fact_stream(spark, arriving, kept, out, cp)
    for f in files[2:]:
        os.link(f"{staging}/{f}", f"{arriving}/{f}")
    run_fact_stream(spark, arriving, kept, out, cp)
    expected = accept_star(raw_tables(spark, src, ECOMMERCE_STAR)).fact
    assert _rows(loaded_rows(spark, out)) == _rows(expected)


def test_batch_partition_replay_is_idempotent(spark, scratch_dir):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    for _ in range(2):
        _write_batch_partition(df, scratch_dir, 3)
    _write_batch_partition(df.limit(2), scratch_dir, 4)
    assert read_batches(spark, scratch_dir).count() == 7


def test_constraint_monitor_counts_every_check(spark, scratch_dir):
    src = f"{data_root()}/sf0.001"
    fact = read_raw(spark, src, "market_fact")
    _split_files(fact, f"{scratch_dir}/in", 3)
    keys = all_dimension_keys(spark, src)
    run_constraint_monitor(spark, f"{scratch_dir}/in", keys, f"{scratch_dir}/out", f"{scratch_dir}/cp")
    got = {r.check_name: r.rows for r in TableStore(spark, f"{scratch_dir}/out").read("result").collect()}
    assert len(got) == 12
    assert got["null_key:Cust_id"] == fact.where("Cust_id is null").count()


def test_daily_counts_add_up_over_batches_and_restarts(spark, scratch_dir):
    src = f"{data_root()}/sf0.001"
    files = _split_files(read_raw(spark, src, "market_fact"), f"{scratch_dir}/all", 2)
    os.makedirs(f"{scratch_dir}/arriving")
    kept = publish_dimensions(spark, src, TableStore(spark, f"{scratch_dir}/star"))
    for f in files:
        os.link(f"{scratch_dir}/all/{f}", f"{scratch_dir}/arriving/{f}")
        for _ in range(2):  # the second run finds nothing new
            run_daily_counts(spark, f"{scratch_dir}/arriving", kept, f"{scratch_dir}/out", f"{scratch_dir}/cp")
    accepted = accept_star(raw_tables(spark, src, ECOMMERCE_STAR)).fact.groupBy(F.to_date("Loaded_At")).count()
    got = TableStore(spark, f"{scratch_dir}/out").read("result")
    assert _rows(got.where("accepted > 0").select("load_day", "accepted")) == _rows(accepted)
    assert got.agg(F.sum("rows"), F.sum(F.col("accepted") + F.col("rejected"))).first()[:] == (read_raw(spark, src, "market_fact").count(),) * 2
    # Each batch was counted by itself, so no rows wait in a join of the stream.
    assert spark.read.parquet(f"{scratch_dir}/out/daily-counts").select("batch_id").distinct().count() == 2


def test_customer_stream_any_arrival_order(spark, scratch_dir):
    src = f"{data_root()}/sf0.01"
    lines = read_raw(spark, src, "export_lines")
    files = _split_files(lines, f"{scratch_dir}/all", 3)
    arriving = f"{scratch_dir}/arriving"
    os.makedirs(arriving)
    base = base_customers(read_raw(spark, src, "cust_dimen", with_row_id=True))
    store = TableStore(spark, f"{scratch_dir}/star")
    # Newest files first: later arrivals must not override newer values.
    for f in reversed(files):
        os.link(f"{scratch_dir}/all/{f}", f"{arriving}/{f}")
        run_customer_stream(spark, arriving, base, store, f"{scratch_dir}/q", f"{scratch_dir}/cp")
    assert _rows(store.read(CUSTOMERS)) == _rows(upserted_customers(spark, src))


def test_held_rows_do_not_depend_on_order_or_restarts(spark, scratch_dir):
    src = f"{data_root()}/sf0.001"
    parts = {t: _split_files(read_raw(spark, src, t), f"{scratch_dir}/{t}", 3) for t in ("market_fact", "export_lines")}
    store = TableStore(spark, f"{scratch_dir}/star")
    kept = publish_dimensions(spark, src, store)
    facts, delivered = f"{scratch_dir}/facts", f"{scratch_dir}/delivered"
    # The last deliveries come first, and fates are settled before everything has arrived.
    for step in ([("export_lines", 2), ("market_fact", 0)], [("market_fact", 2), ("market_fact", 1)], [("export_lines", 0), ("export_lines", 1)]):
        for table, i in step:
            os.makedirs(f"{scratch_dir}/arriving-{table}", exist_ok=True)
            os.link(f"{scratch_dir}/{table}/{parts[table][i]}", f"{scratch_dir}/arriving-{table}/{parts[table][i]}")
        run_fact_stream(spark, f"{scratch_dir}/arriving-market_fact", kept, facts, f"{scratch_dir}/facts-checkpoint", files_per_trigger=1)
        run_delivery_stream(spark, f"{scratch_dir}/arriving-export_lines", delivered, f"{scratch_dir}/delivered-checkpoint")
        held = settle_held_rows(facts, delivered, kept, store)
    assert _rows(held.where("status is not null").drop("row_json")) == _rows(stream_held_orphans(spark, src))
    published = held.where("status = 'published'").count()
    assert published and complete_fact(spark, facts, store).count() == loaded_rows(spark, facts).count() + published
    rest = remaining_quarantine(spark, facts, store)
    assert complete_fact(spark, facts, store).count() + rest.count() == read_raw(spark, src, "market_fact").count()
    assert rest.where("reason = 'waited_too_long:Cust_id'").count() == held.where("status = 'expired'").count() > 0
