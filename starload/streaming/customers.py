"""Apply customer delivery files to the customer dimension as they arrive.

Each micro-batch of raw export lines is parsed with the batch parser; corrupt
lines go to a quarantine partition named by the batch id. The valid records
are folded into a ``latest`` table holding, per customer key, the delivered
record with the greatest ``(received_at, file_name, line_no)``. Folding is a
maximum, so it does not depend on arrival order or batch split, and replaying
a batch after a failure folds the same records again with no effect. After
each batch the merged dimension (accepted base rows overridden by the latest
deliveries) is published as a new version; readers never see it half-written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.publish import TableStore
from starload.plans.customers import ATTRIBUTES, KEY, base_customers, keyed_deliveries, merge_deliveries
from starload.session import new_work_dir
from starload.sources.csv_lines import corrupt_lines, parse_records
from starload.sources.tables import read_raw
from starload.streaming.facts import FILES_PER_TRIGGER, _write_batch_partition, read_stream, table_glob

LATEST = "customer_latest"
CUSTOMERS = "cust_dimen"
LATEST_SCHEMA = (
    "Cust_id INT, Customer_Name STRING, Province STRING, Region STRING, Customer_Segment STRING, "
    "received_at TIMESTAMP_NTZ, file_name STRING, line_no BIGINT"
)


def latest_per_key(records: DataFrame) -> DataFrame:
    """One row per key: the record with the greatest (received_at, file_name, line_no)."""
    order = F.struct("received_at", "file_name", "line_no")
    best = records.groupBy(KEY).agg(
        F.max_by(F.struct(*ATTRIBUTES, "received_at", "file_name", "line_no"), order).alias("w")
    )
    return best.select(KEY, "w.*")


def run_customer_stream(
    spark: SparkSession,
    source: str,
    base: DataFrame,
    store: TableStore,
    quarantine: str,
    checkpoint: str,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Fold every available delivery file into the published customer dimension, then stop."""

    def apply_batch(lines: DataFrame, batch_id: int) -> None:
        _write_batch_partition(corrupt_lines(lines), quarantine, batch_id)
        delivered = keyed_deliveries(parse_records(lines)).select(KEY, *ATTRIBUTES, "received_at", "file_name", "line_no")
        current = store.read(LATEST) if store.exists(LATEST) else spark.createDataFrame([], LATEST_SCHEMA)
        latest = latest_per_key(current.unionByName(delivered))
        staged_latest = store.stage(latest.repartitionByRange(KEY).sortWithinPartitions(KEY), LATEST)
        store.commit([staged_latest])
        deliveries = store.read(LATEST)
        merged = merge_deliveries(base, deliveries)
        store.commit([store.stage(merged.repartitionByRange(KEY).sortWithinPartitions(KEY), CUSTOMERS)])

    q = (
        read_stream(spark, source, "export_lines", files_per_trigger)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_customer_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the delivered lines into the customer dimension; returns the published dimension."""
    work = new_work_dir(spark, "stream_customer_upsert")
    store = TableStore(spark, f"{work}/star")
    base = base_customers(read_raw(spark, source_dir, "cust_dimen", with_row_id=True))
    run_customer_stream(
        spark, table_glob(source_dir, "export_lines"), base, store, f"{work}/quarantine", f"{work}/checkpoint"
    )
    return store.read(CUSTOMERS)
