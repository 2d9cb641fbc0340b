"""Fact rows that wait for their customer.

Fact rows and customer deliveries arrive as two streams. A row whose customer is the
only unknown key is held instead of being given up: once a delivery names the
customer, the row belongs to the fact table; after too long a wait it goes to the
quarantine for good.

Both streams only write down what arrived, batch by batch: the fact stream its judged
rows, the delivery stream the earliest delivery of each customer. The fate of a held
row follows from these records alone, so arrival order, batch split and restarts make
no difference, and a delivery that arrives late still corrects an earlier decision.
Settling reads the held rows, not the whole fact, and publishes all fates at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.publish import TableStore
from starload.plans import sqlrules
from starload.plans.acceptance import REASON, ROW_JSON, accepted_dimension_sql
from starload.plans.customers import _DELIVERIES_SQL, KEY, keyed_deliveries
from starload.session import new_work_dir
from starload.sources.csv_lines import parse_records
from starload.spec import ECOMMERCE_STAR, StarSpec
from starload.streaming.facts import (
    ACCEPTED,
    FILES_PER_TRIGGER,
    JUDGED_SCHEMA,
    _write_batch_partition,
    loaded_rows,
    publish_dimensions,
    quarantined_rows,
    read_batches,
    read_stream,
    run_fact_stream,
    table_glob,
)

HELD = "held_rows"
UNKNOWN_CUSTOMER = f"orphan:{KEY}"
EXPIRED = f"waited_too_long:{KEY}"
DELIVERED_SCHEMA = "Cust_id INT, first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ, batch_id BIGINT"


def run_delivery_stream(spark: SparkSession, source: str, target: str, checkpoint: str, files_per_trigger: int = FILES_PER_TRIGGER) -> None:
    """Write down when each customer was first delivered, for all lines available now.
    The row without a customer tells how far the stream has come."""

    def note_batch(lines: DataFrame, batch_id: int) -> None:
        first = keyed_deliveries(parse_records(lines)).groupBy(KEY).agg(F.min("received_at").alias("first_at"))
        last = lines.agg(F.lit(None).cast("int").alias(KEY), F.lit(None).cast("timestamp_ntz").alias("first_at"), F.max("received_at").alias("last_at"))
        _write_batch_partition(first.withColumn("last_at", F.lit(None).cast("timestamp_ntz")).unionByName(last), target, batch_id)

    q = (
        read_stream(spark, source, "export_lines", files_per_trigger)
        .writeStream.foreachBatch(note_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def settle_held_rows(facts: str, delivered: str, kept_keys: dict[str, DataFrame], store: TableStore, days: int = 365, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Decide and publish the fate of every row whose customer was unknown on arrival.

    ``status`` is ``published`` (a delivery came at most ``days`` days after the row),
    ``expired``, ``waiting``, or null for rows that miss another key too, which are not held.
    """
    spark = store.spark
    judged = spark.read.schema(JUDGED_SCHEMA).parquet(facts)
    deliveries = read_batches(spark, delivered, DELIVERED_SCHEMA)
    now = judged.agg(F.max("Loaded_At").alias("t")).unionByName(deliveries.agg(F.max("last_at").alias("t"))).agg(F.max("t")).first()[0]
    rows = judged.where(~F.col(ACCEPTED) & (F.col(REASON) == UNKNOWN_CUSTOMER))
    complete = F.lit(True)
    for fk in spec.foreign_keys:
        if fk.column != KEY:
            rows = rows.join(kept_keys[fk.dimension].select(F.col("key_value").alias(fk.column), F.lit(True).alias(f"_in_{fk.column}")), fk.column, "left")
            complete = complete & F.col(f"_in_{fk.column}").isNotNull()
    first = deliveries.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.min("first_at").alias("first_at"))
    deadline = F.col("Loaded_At") + F.make_dt_interval(days=F.lit(days))
    status = (
        F.when(~complete, None)
        .when(F.col("first_at") <= deadline, "published")
        .when(F.lit(now).cast("timestamp_ntz") > deadline, "expired")
        .otherwise("waiting")
    )
    settled = rows.join(first, KEY, "left").withColumn("status", status)
    published_at = F.when(F.col("status") == "published", F.greatest("first_at", "Loaded_At"))
    store.commit([store.stage(settled.select(*spec.fact_columns, "status", published_at.alias("published_at"), ROW_JSON), HELD)])
    return store.read(HELD)


def complete_fact(spark: SparkSession, facts: str, store: TableStore, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """The fact table: rows accepted on arrival and those published after waiting."""
    return loaded_rows(spark, facts, spec).unionByName(store.read(HELD).where("status = 'published'").select(*spec.fact_columns))


def remaining_quarantine(spark: SparkSession, facts: str, store: TableStore, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Rejected rows without those published meanwhile; rows that waited too long say so."""
    held = store.read(HELD).where("status is null or status != 'published'")
    reason = F.when(F.col("status") == "expired", EXPIRED).otherwise(UNKNOWN_CUSTOMER)
    others = quarantined_rows(spark, facts, spec).where(F.col(REASON) != UNKNOWN_CUSTOMER)
    return others.unionByName(held.select(F.lit(spec.fact).alias("table_name"), reason.alias(REASON), ROW_JSON))


def stream_held_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows that had to wait for their customer, with their status."""
    work = new_work_dir(spark, "stream_held_orphans")
    store = TableStore(spark, f"{work}/star")
    kept = publish_dimensions(spark, source_dir, store)
    run_fact_stream(spark, table_glob(source_dir, "market_fact"), kept, f"{work}/facts", f"{work}/facts-checkpoint")
    run_delivery_stream(spark, table_glob(source_dir, "export_lines"), f"{work}/delivered", f"{work}/delivered-checkpoint")
    held = settle_held_rows(f"{work}/facts", f"{work}/delivered", kept, store)
    return held.where("status is not null").drop(ROW_JSON)


# ------------------------------------------------------ reference SQL (DuckDB)


def _held_sql(spec: StarSpec = ECOMMERCE_STAR) -> str:
    keys = {r.column for r in spec.fact_keys}
    cols = ", ".join(f"{sqlrules.key_for(c)} AS {c}" if c in keys else c for c in spec.fact_columns)
    known = {fk.column: f"(SELECT {fk.column} FROM ({accepted_dimension_sql(spec.dimension(fk.dimension))}))" for fk in spec.foreign_keys}
    found = " AND ".join(f"{c} IN {known[c]}" for c in known if c != KEY)
    return f"""
WITH f AS (SELECT {cols} FROM {spec.fact}),
h AS (SELECT * FROM f WHERE {KEY} IS NOT NULL AND {KEY} NOT IN {known[KEY]} AND {found}),
d AS (SELECT {KEY} AS k, min(received_at) AS first_at FROM ({_DELIVERIES_SQL}) GROUP BY 1),
now AS (SELECT greatest((SELECT max(Loaded_At) FROM {spec.fact}), (SELECT max(received_at) FROM export_lines)) AS t)
SELECT h.*, CASE WHEN first_at <= Loaded_At + INTERVAL 365 DAY THEN 'published'
                 WHEN (SELECT t FROM now) > Loaded_At + INTERVAL 365 DAY THEN 'expired' ELSE 'waiting' END AS status,
  CASE WHEN first_at <= Loaded_At + INTERVAL 365 DAY THEN greatest(first_at, Loaded_At) END AS published_at
FROM h LEFT JOIN d ON h.{KEY} = d.k
"""


HELD_FACT_ROWS_SQL = _held_sql()
