"""Missing keys filled from accepted rows; the rows are made up for the test."""

from starload.plans.keyrepair import fill_missing_keys, repair_quarantined_keys
from starload.plans.loading import QUARANTINE, quarantined_star
from paths import data_root


def test_only_agreed_keys_are_filled_and_known_ones_stay(spark):
    schema = "n int, Ord_id int, Ship_id int, Cust_id int"
    accepted = spark.createDataFrame([(0, 1, 10, 100), (0, 1, 11, 100), (0, 2, 20, 200), (0, 3, 20, 200)], schema)
    rows = [
        (1, 1, None, None),  # two shipments, one customer
        (2, None, 20, None),  # two orders, one customer
        (3, None, 10, 999),
        (4, 9, 10, None),  # an unknown order is a key of its own: its shipment is not asked
        (5, None, None, 100),
        (6, 2, None, None),
        (7, 1, 10, 100),
    ]
    got = {tuple(r) for r in fill_missing_keys(spark.createDataFrame(rows, schema), accepted).collect()}
    assert got == {(1, 1, None, 100, "Cust_id"), (2, None, 20, 200, "Cust_id"), (3, 1, 10, 999, "Ord_id"), (6, 2, 20, 200, "Ship_id,Cust_id")}


def test_repaired_rows_move_from_the_quarantine_to_the_fact_table(spark):
    store = quarantined_star(spark, f"{data_root()}/sf0.001", "key-repair")
    fact, held = store.read("market_fact").count(), store.read(QUARANTINE).count()
    passed = repair_quarantined_keys(store).count()
    assert passed > 0
    assert (store.read("market_fact").count(), store.read(QUARANTINE).count()) == (fact + passed, held - passed)
