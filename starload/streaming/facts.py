"""Continuous fact loading and monitoring with Structured Streaming.

Fact rows arrive as Parquet files in any order and batch split. Every job
keeps its progress in a checkpoint folder, so after a stop it restarts from
the last committed micro-batch:

* ``stream_fact_load`` validates each micro-batch against the published,
  accepted dimensions with the same code as the batch load, and writes all its
  rows once, accepted and rejected ones apart, into a folder named by the batch
  id. A batch replayed after a failure overwrites its own folder, so no
  row is lost or written twice.
* ``stream_constraint_monitor`` is a stateful streaming aggregation; the state
  store holds one row per check, and each trigger rewrites the small result.
* ``stream_daily_load_counts`` keeps the counts of each micro-batch in a folder
  named by the batch id and rewrites their small sum.
* ``stream_late_fact_rows`` is a stream-static join with an append-only file
  sink, whose commit log makes the output exactly-once.

Late rows (an old ``Loaded_At``) are never dropped: no watermark discards
them, because every arrival day must stay countable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import parse_date
from starload.functions.keys import KEY_BAD, KEY_NULL
from starload.operators.publish import TableStore
from starload.operators.transforms import cluster_by_key
from starload.plans.acceptance import REASON, ROW_JSON, accepted_dimensions, fact_status, judged_fact, raw_tables
from starload.plans.cleaning import _key_state_col, fact_rows
from starload.session import new_work_dir
from starload.sources.tables import RAW_SCHEMAS, read_raw
from starload.spec import ECOMMERCE_STAR, SHIP_KEY, StarSpec

BATCH = "batch_id"
ACCEPTED = "accepted"
#: Files a micro-batch takes at most: a backlog is loaded in few, large batches.
FILES_PER_TRIGGER = 10_000


def table_glob(source_dir: str, name: str) -> str:
    """A glob naming exactly ``<name>.parquet`` (file or folder): file stream
    sources need a folder or a glob, not a single file path."""
    return f"{source_dir.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, path: str, table: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stream of a raw table's rows from the Parquet files arriving under ``path``."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(path)
    )


def _write_batch_partition(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace exactly this batch's partition; a replayed batch overwrites itself."""
    (
        df.withColumn(BATCH, F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(root)
    )


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """Everything a batch-partitioned sink holds, without the batch column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.parquet(root).drop(BATCH)


# ------------------------------------------------------------ fact load


def publish_dimensions(spark: SparkSession, source_dir: str, store: TableStore, spec: StarSpec = ECOMMERCE_STAR) -> dict[str, DataFrame]:
    """Publish the accepted dimensions and return their key sets, read back."""
    accepted = accepted_dimensions(raw_tables(spark, source_dir, spec), spec)
    staged = [store.stage(cluster_by_key(accepted[d.name], [d.key_column]), d.name) for d in spec.dimensions]
    store.commit(staged)
    return {d.name: store.read(d.name).select(F.col(d.key_column).alias("key_value")) for d in spec.dimensions}


def run_fact_stream(
    spark: SparkSession,
    source: str,
    kept_keys: dict[str, DataFrame],
    target: str,
    checkpoint: str,
    spec: StarSpec = ECOMMERCE_STAR,
    files_per_trigger: int = FILES_PER_TRIGGER,
) -> None:
    """Load all fact files available under ``source`` into ``target``, then stop.
    Rerunning continues where it stopped. See ``loaded_rows`` and ``quarantined_rows``."""

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        judged = judged_fact(batch, kept_keys, spec).withColumn(ACCEPTED, F.col(REASON).isNull())
        judged.write.mode("overwrite").partitionBy(ACCEPTED).parquet(f"{target}/{BATCH}={batch_id}")

    q = (
        read_stream(spark, source, spec.fact, files_per_trigger)
        .writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


JUDGED_SCHEMA = (
    "Ord_id INT, Prod_id INT, Ship_id INT, Cust_id INT, Sales DOUBLE, Discount DOUBLE, Order_Quantity BIGINT, "
    "Profit DOUBLE, Shipping_Cost DOUBLE, Product_Base_Margin DOUBLE, Loaded_At TIMESTAMP_NTZ, "
    "reason STRING, row_json STRING, batch_id BIGINT, accepted BOOLEAN"
)


def loaded_rows(spark: SparkSession, target: str, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """The fact rows that a stream has accepted so far."""
    return spark.read.schema(JUDGED_SCHEMA).parquet(target).where(ACCEPTED).select(*spec.fact_columns)


def quarantined_rows(spark: SparkSession, target: str, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """The rows that a stream has rejected, with reason and original values."""
    rejected = spark.read.schema(JUDGED_SCHEMA).parquet(target).where(~F.col(ACCEPTED))
    return rejected.select(F.lit(spec.fact).alias("table_name"), REASON, ROW_JSON)


def stream_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the fact table's files through validation; returns the appended fact table."""
    work = new_work_dir(spark, "stream_fact_load")
    kept = publish_dimensions(spark, source_dir, TableStore(spark, f"{work}/star"))
    run_fact_stream(spark, table_glob(source_dir, "market_fact"), kept, f"{work}/out", f"{work}/checkpoint")
    return loaded_rows(spark, f"{work}/out")


# ------------------------------------------------------ constraint monitor

CHECK_KINDS = ("null_key", "bad_key", "orphan")


def flag_stream(stream: DataFrame, parent_keys: dict[str, DataFrame], spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Stream rows with cleaned keys, key states and an ``_in_<col>`` flag per
    foreign key, from stream-static left joins with the parents' key sets."""
    rows = fact_rows(stream, spec)
    for fk in spec.foreign_keys:
        present = parent_keys[fk.dimension].select(F.col("key_value").alias(fk.column), F.lit(True).alias(f"_in_{fk.column}"))
        rows = rows.join(present, fk.column, "left")
    return rows


def _check_counts(rows: DataFrame, spec: StarSpec) -> list:
    aggs = []
    for r in spec.fact_keys:
        c = r.column
        st = F.col(_key_state_col(c))
        aggs += [
            F.count_if(st == KEY_NULL).alias(f"null_key:{c}"),
            F.count_if(st == KEY_BAD).alias(f"bad_key:{c}"),
            F.count_if(F.col(c).isNotNull() & F.col(f"_in_{c}").isNull()).alias(f"orphan:{c}"),
        ]
    return aggs


def _unpivot_checks(wide: DataFrame, spec: StarSpec) -> DataFrame:
    names = [f"{k}:{r.column}" for r in spec.fact_keys for k in CHECK_KINDS]
    entries = [F.struct(F.lit(n).alias("check_name"), F.col(f"`{n}`").cast("bigint").alias("rows")) for n in names]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


RESULT = "result"


def _replace_result(store: TableStore):
    """Each trigger publishes the whole (small) aggregate as a new version of
    ``result``; readers see the previous or the new result, never a partial one."""

    def write(batch: DataFrame, batch_id: int) -> None:
        store.commit([store.stage(batch.coalesce(1), RESULT)])

    return write


def run_constraint_monitor(spark: SparkSession, source: str, parent_keys: dict[str, DataFrame], target: str, checkpoint: str, spec: StarSpec = ECOMMERCE_STAR) -> None:
    """Running null, bad and orphan counts over every fact row that has arrived."""
    flagged = flag_stream(read_stream(spark, source, spec.fact), parent_keys, spec)
    totals = flagged.agg(*_check_counts(flagged, spec))
    q = (
        _unpivot_checks(totals, spec)
        .writeStream.outputMode("complete")
        .foreachBatch(_replace_result(TableStore(spark, target)))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_constraint_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running counts of the twelve key checks while the fact table streams in."""
    from starload.plans.cleaning import all_dimension_keys

    work = new_work_dir(spark, "stream_constraint_monitor")
    run_constraint_monitor(
        spark, table_glob(source_dir, "market_fact"), all_dimension_keys(spark, source_dir), f"{work}/out", f"{work}/checkpoint"
    )
    return TableStore(spark, f"{work}/out").read(RESULT)


# ------------------------------------------------------ daily load counts


DAILY = "daily-counts"


def run_daily_counts(spark: SparkSession, source: str, kept_keys: dict[str, DataFrame], target: str, checkpoint: str, spec: StarSpec = ECOMMERCE_STAR) -> None:
    """Rows received, accepted and rejected per arrival day (the date of Loaded_At).

    Each micro-batch is checked like a batch load, where only orphan keys are joined to its rows,
    and leaves its few counts in a folder of its own. A replayed batch overwrites them."""
    store = TableStore(spark, target)
    totals = [F.sum(c).alias(c) for c in ("rows", "accepted", "rejected", "sales_accepted")]

    def count_batch(batch: DataFrame, batch_id: int) -> None:
        accepted = F.col(REASON).isNull()
        daily = fact_status(batch, kept_keys, spec).groupBy(F.to_date("Loaded_At").alias("load_day")).agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(accepted).alias("accepted"),
            F.count_if(~accepted).alias("rejected"),
            F.coalesce(F.sum(F.when(accepted, F.col(spec.measures[0]))), F.lit(0.0)).cast("double").alias("sales_accepted"),
        )
        daily.write.mode("overwrite").parquet(f"{target}/{DAILY}/{BATCH}={batch_id}")
        counts = spark.read.schema(daily.schema).parquet(f"{target}/{DAILY}")
        store.commit([store.stage(counts.groupBy("load_day").agg(*totals).coalesce(1), RESULT)])

    q = (
        read_stream(spark, source, spec.fact)
        .writeStream.foreachBatch(count_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_daily_load_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per arrival day: fact rows received, accepted, rejected and accepted sales."""
    work = new_work_dir(spark, "stream_daily_load_counts")
    kept = publish_dimensions(spark, source_dir, TableStore(spark, f"{work}/star"))
    run_daily_counts(spark, table_glob(source_dir, "market_fact"), kept, f"{work}/out", f"{work}/checkpoint")
    return TableStore(spark, f"{work}/out").read(RESULT)


# ------------------------------------------------------ late fact rows


def single_dated_shipments(raw_ships: DataFrame) -> DataFrame:
    """``Ship_id, Ship_Date`` for keys held by exactly one row, whose date parses."""
    ships = raw_ships.select(SHIP_KEY.clean(F.col("Ship_id")).alias("Ship_id"), parse_date("Ship_Date").alias("d"))
    return (
        ships.where(F.col("Ship_id").isNotNull())
        .groupBy("Ship_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("d").alias("Ship_Date"))
        .where((F.col("n") == 1) & F.col("Ship_Date").isNotNull())
        .select("Ship_id", "Ship_Date")
    )


def run_late_rows(spark: SparkSession, source: str, ships: DataFrame, target: str, checkpoint: str, days: int = 30) -> None:
    """Fact rows arriving more than ``days`` days after their ship date, appended as found."""
    stream = read_stream(spark, source, ECOMMERCE_STAR.fact)
    keyed = stream.select(
        SHIP_KEY.clean(F.col("Ship_id")).alias("Ship_id"), "Loaded_At", "Cust_id", "Ord_id"
    )
    start = F.col("Ship_Date").cast("timestamp_ntz")
    late = keyed.join(ships, "Ship_id", "inner").where(
        F.col("Loaded_At") > start + F.make_interval(days=F.lit(days))
    )
    out = late.select(
        "Ship_id", "Ship_Date", "Loaded_At", "Cust_id", "Ord_id",
        F.datediff(F.to_date("Loaded_At"), F.col("Ship_Date")).cast("int").alias("days_late"),
    )
    q = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(target)
    )
    q.awaitTermination()


def stream_late_fact_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows reaching staging more than 30 days after their shipment, as they stream in."""
    work = new_work_dir(spark, "stream_late_fact_rows")
    ships = single_dated_shipments(read_raw(spark, source_dir, "shipping_dimen"))
    run_late_rows(spark, table_glob(source_dir, "market_fact"), ships, f"{work}/out", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/out")


# ------------------------------------------------------ reference SQL (DuckDB)


def _monitor_sql() -> str:
    from starload.plans import sqlrules
    from starload.plans.cleaning import dimension_keys_sql

    parts = []
    for fk in ECOMMERCE_STAR.foreign_keys:
        c = fk.column
        k = sqlrules.key_for(c)
        dim = ECOMMERCE_STAR.dimension(fk.dimension)
        parts.append(f"SELECT 'null_key:{c}' AS check_name, count(*) FILTER (WHERE {c} IS NULL) AS rows FROM market_fact")
        parts.append(f"SELECT 'bad_key:{c}', count(*) FILTER (WHERE {c} IS NOT NULL AND {k} IS NULL) FROM market_fact")
        parts.append(
            f"SELECT 'orphan:{c}', count(*) FILTER (WHERE {k} IS NOT NULL AND {k} NOT IN (SELECT k FROM ({dimension_keys_sql(dim)}))) "
            "FROM market_fact"
        )
    return "\nUNION ALL\n".join(parts)


KEY_CHECK_COUNTS_SQL = _monitor_sql()


def _daily_sql() -> str:
    from starload.plans.acceptance import ACCEPTED_FACT_SQL

    return f"""
WITH a AS (SELECT CAST(Loaded_At AS DATE) AS load_day, count(*) AS accepted, coalesce(sum(Sales), 0) AS sales_accepted
           FROM ({ACCEPTED_FACT_SQL}) GROUP BY 1),
r AS (SELECT CAST(Loaded_At AS DATE) AS load_day, count(*) AS rows FROM market_fact GROUP BY 1)
SELECT r.load_day, r.rows, coalesce(a.accepted, 0) AS accepted, r.rows - coalesce(a.accepted, 0) AS rejected,
  CAST(coalesce(a.sales_accepted, 0) AS DOUBLE) AS sales_accepted
FROM r LEFT JOIN a USING (load_day)
"""


DAILY_LOAD_COUNTS_SQL = _daily_sql()


def _late_sql() -> str:
    from starload.plans import sqlrules

    return f"""
WITH s AS (SELECT {sqlrules.key_for('Ship_id')} AS Ship_id, {sqlrules.parse_date('Ship_Date')} AS d FROM shipping_dimen),
one AS (SELECT Ship_id, max(d) AS Ship_Date FROM s WHERE Ship_id IS NOT NULL GROUP BY Ship_id
        HAVING count(*) = 1 AND max(d) IS NOT NULL),
f AS (SELECT {sqlrules.key_for('Ship_id')} AS Ship_id, Loaded_At, Cust_id, Ord_id FROM market_fact)
SELECT f.Ship_id, one.Ship_Date, f.Loaded_At, f.Cust_id, f.Ord_id,
  CAST(CAST(f.Loaded_At AS DATE) - one.Ship_Date AS INTEGER) AS days_late
FROM f JOIN one USING (Ship_id)
WHERE f.Loaded_At > CAST(one.Ship_Date AS TIMESTAMP) + INTERVAL 30 DAY
"""


LATE_FACT_ROWS_SQL = _late_sql()
