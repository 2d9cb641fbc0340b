"""Later changes to a published star: replays, late fact files, row-group ranges."""

from pyspark.sql import functions as F

from paths import data_root
from starload.operators.publish import TableStore
from starload.plans.layout import row_group_ranges
from starload.plans.loading import QUARANTINE
from starload.plans.upkeep import load_new_fact_files, replay_fact_quarantine
from starload.sources.tables import read_raw
from starload.streaming.facts import publish_dimensions


def test_late_fact_files_are_loaded_once_and_replayed(spark, scratch_dir):
    src = f"{data_root()}/sf0.001"
    store = TableStore(spark, f"{scratch_dir}/star")
    publish_dimensions(spark, src, store)
    fact = read_raw(spark, src, "market_fact")
    fact.where("Order_Quantity < 10").write.parquet(f"{scratch_dir}/in/a")
    assert load_new_fact_files(store, f"{scratch_dir}/in") == 1
    fact.where("Order_Quantity >= 10 or Order_Quantity is null").write.parquet(f"{scratch_dir}/in/b")
    assert load_new_fact_files(store, f"{scratch_dir}/in") == 2
    loaded = store.read("market_fact").count()
    assert load_new_fact_files(store, f"{scratch_dir}/in") == 2
    assert store.read("market_fact").count() == loaded
    held = store.read(QUARANTINE).count()
    assert loaded + held == fact.count()

    # Fill one gap in the products; the rows that named it leave the quarantine.
    missing = store.read(QUARANTINE).where("reason like 'orphan:Prod_id'").select(F.get_json_object("row_json", "$.Prod_id").alias("p")).first()
    if missing:
        number = int("".join(c for c in missing.p if c.isdigit()))
        products = store.read("prod_dimen")
        new = products.limit(1).withColumn("Prod_id", F.lit(number))
        store.append(new, "prod_dimen")
        passed = replay_fact_quarantine(store).count()
        assert passed > 0 and store.read(QUARANTINE).count() == held - passed
        assert replay_fact_quarantine(store).count() == 0
        # A load without new files after a replay adds nothing.
        rows = store.read("market_fact").count(), store.read(QUARANTINE).count()
        assert load_new_fact_files(store, f"{scratch_dir}/in") == 2
        assert (store.read("market_fact").count(), store.read(QUARANTINE).count()) == rows

    ranges = row_group_ranges(store, "cust_dimen", "Cust_id").collect()
    customers = store.read("cust_dimen").agg(F.count("*"), F.min("Cust_id"), F.max("Cust_id")).first()
    assert (sum(r.rows for r in ranges), min(r.min_key for r in ranges if r.rows), max(r.max_key for r in ranges if r.rows)) == tuple(customers)


def test_parts_keep_their_columns_and_replacements_keep_later_appends(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    rows = lambda a, schema: spark.createDataFrame(a, schema)
    store.commit([store.stage(rows([(1, "x")], "a int, b string"), "t")], "first")
    store.append(rows([(2, "y", 7)], "a int, b string, load_no int"), "t", "second")
    assert {tuple(r) for r in store.read("t").collect()} == {(1, "x", None), (2, "y", 7)}
    read = store.current("t")["version"]
    store.append(rows([(3, "z", 8)], "a int, b string, load_no int"), "t", "third")  # while the table is being rewritten
    store.commit([store.stage(rows([(9, "w")], "a int, b string"), "t")], "rewrite", adds=True, replaces=read)
    assert {tuple(r) for r in store.read("t").collect()} == {(3, "z", 8), (9, "w", None)}
    assert store.current("t")["load_ids"] == ["first", "second", "third", "rewrite"]
    store.commit([store.stage(rows([(0,)], "a int"), "t")])
    assert [tuple(r) for r in store.read("t").collect()] == [(0,)] and not store.exists("other")
