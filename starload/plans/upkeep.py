"""Later changes to a published star: retired customers, quarantined rows that
have become valid, and fact files that arrive after the first load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.publish import TableStore
from starload.operators.transforms import cluster_by_key
from starload.plans.acceptance import ACCEPTED_FACT_SQL, JSON_FORMAT, REASON, ROW_JSON, accepted_dimension_sql, judged_fact
from starload.plans.customers import _DELIVERIES_SQL, KEY, MERGED_CUSTOMERS_SQL, keyed_deliveries, upserted_customers
from starload.plans.loading import QUARANTINE, quarantined_star
from starload.plans import sqlrules
from starload.session import written
from starload.sources.csv_lines import parse_records
from starload.sources.tables import RAW_SCHEMAS, read_raw
from starload.spec import CUST_KEY, ECOMMERCE_STAR, StarSpec

FACT_FILES = "fact_files"


def published_keys(store: TableStore, spec: StarSpec = ECOMMERCE_STAR) -> dict[str, DataFrame]:
    return {d.name: store.read(d.name).select(F.col(d.key_column).alias("key_value")) for d in spec.dimensions}


# ------------------------------------------------------ retired customers


def retirement_outcomes(notices: DataFrame, customers: DataFrame, deliveries: DataFrame, fact: DataFrame) -> DataFrame:
    """What becomes of each customer named by ``notices`` (``Cust_id, received_at``):
    ``unknown``, ``returned`` (delivered again later), ``referenced`` by fact rows, or ``removed``."""
    retired = notices.withColumn(KEY, CUST_KEY.clean(F.col(KEY))).where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max("received_at").alias("retired_at"))
    delivered = deliveries.groupBy(KEY).agg(F.max("received_at").alias("delivered_at"))
    named = fact.groupBy(KEY).agg(F.count(F.lit(1)).alias("fact_rows"))
    outcome = (
        F.when(F.col("known").isNull(), "unknown")
        .when(F.col("delivered_at") > F.col("retired_at"), "returned")
        .when(F.col("fact_rows") > 0, "referenced")
        .otherwise("removed")
    )
    judged = retired.join(customers.select(KEY, F.lit(True).alias("known")), KEY, "left").join(delivered, KEY, "left").join(named, KEY, "left")
    return judged.select(KEY, "retired_at", F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"), outcome.alias("outcome"))


def retire_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the customers without those that are retired and no longer named
    by fact rows; returns the outcome of every notice. The fact table stays as it is."""
    store = quarantined_star(spark, source_dir, "retire_customers")
    customers = written(upserted_customers(spark, source_dir), "merged-customers")
    deliveries = keyed_deliveries(parse_records(read_raw(spark, source_dir, "export_lines")))
    notices = read_raw(spark, source_dir, "customer_retirements")
    outcomes = written(retirement_outcomes(notices, customers, deliveries, store.read(ECOMMERCE_STAR.fact)), "retirements")
    staying = customers.join(outcomes.where("outcome = 'removed'"), KEY, "left_anti")
    store.commit([store.stage(cluster_by_key(staying, [KEY]), "cust_dimen")])
    return outcomes


# ------------------------------------------------------ quarantined rows


def replay_fact_quarantine(store: TableStore, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Judge the quarantined fact rows again by the dimensions published now.

    Rows that pass are appended to the fact table, the others stay in the
    quarantine with their present reason. Returns the appended rows. The append
    is named after the quarantine parts it empties, so a replay that stopped
    before the quarantine was switched doesn't append twice. Rows quarantined meanwhile stay.
    """
    quarantine = store.current(QUARANTINE)["version"]
    held = store.spark.read.parquet(*store.version_paths(QUARANTINE, quarantine))
    ours = F.col("table_name") == spec.fact
    original = held.where(ours).select(F.from_json(ROW_JSON, RAW_SCHEMAS[spec.fact], JSON_FORMAT).alias("r")).select("r.*")
    judged = written(judged_fact(original, published_keys(store, spec), spec), "replayed-fact")
    passed = judged.where(F.col(REASON).isNull()).select(*spec.fact_columns)
    load_id = f"replay-{quarantine}"
    if load_id not in store.current(spec.fact)["load_ids"]:
        store.append(passed, spec.fact, load_id)
    failed = judged.where(F.col(REASON).isNotNull()).select(F.lit(spec.fact).alias("table_name"), REASON, ROW_JSON)
    store.commit([store.stage(held.where(~ours).unionByName(failed), QUARANTINE)], load_id, adds=True, replaces=quarantine)
    return passed


def replay_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows accepted only after customer deliveries filled gaps in the customer dimension."""
    store = quarantined_star(spark, source_dir, "replay_quarantine")
    store.commit([store.stage(cluster_by_key(upserted_customers(spark, source_dir), [KEY]), "cust_dimen")])
    return replay_fact_quarantine(store)


# ------------------------------------------------------ fact files that arrive later


def load_new_fact_files(store: TableStore, folder: str, spec: StarSpec = ECOMMERCE_STAR) -> int:
    """Load the Parquet files under ``folder`` that no earlier call has loaded.

    The files of a load are written down (``fact_files``) before their rows are
    judged by the published dimensions and appended, so a stopped load is
    finished by the next call, with the same files. Accepted rows carry
    ``load_no``; rejected ones go to the quarantine. Returns the number of loads so far.
    """
    spark = store.spark
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").load(folder).select("path")
    known = store.current(FACT_FILES)
    loads = len(known["load_ids"]) if known else 0
    fresh = files.join(store.read(FACT_FILES), "path", "left_anti") if known else files
    fresh = written(fresh.withColumn("load_no", F.lit(loads + 1)), "new-fact-files")
    if not fresh.isEmpty():
        loads += 1
        store.append(fresh, FACT_FILES, f"fact-files-{loads}")
    for load_no in range(1, loads + 1):
        load_id = f"fact-files-{load_no}"
        published, held = store.current(spec.fact), store.current(QUARANTINE)
        todo = [t for t, now in ((QUARANTINE, held), (spec.fact, published)) if not now or load_id not in now["load_ids"]]
        if not todo:
            continue
        paths = [r["path"] for r in store.read(FACT_FILES).where(F.col("load_no") == load_no).collect()]
        raw = spark.read.schema(RAW_SCHEMAS[spec.fact]).parquet(*paths)
        judged = written(judged_fact(raw, published_keys(store, spec), spec), "judged-fact")
        if QUARANTINE in todo:
            rejected = judged.where(F.col(REASON).isNotNull())
            store.append(rejected.select(F.lit(spec.fact).alias("table_name"), REASON, ROW_JSON), QUARANTINE, load_id)
        if spec.fact in todo:
            accepted = judged.where(F.col(REASON).isNull()).select(*spec.fact_columns, F.lit(load_no).alias("load_no"))
            store.append(cluster_by_key(accepted, [spec.cluster_key]), spec.fact, load_id)
    return loads


# ------------------------------------------------------ reference SQL (DuckDB)

def _replayed_sql(spec: StarSpec = ECOMMERCE_STAR) -> str:
    """Fact rows whose customer is known only since the deliveries."""
    keys = {r.column for r in spec.fact_keys}
    cols = ", ".join(f"{sqlrules.key_for(c)} AS {c}" if c in keys else c for c in spec.fact_columns)
    kept = {fk.column: f"(SELECT {fk.column} FROM ({accepted_dimension_sql(spec.dimension(fk.dimension))}))" for fk in spec.foreign_keys}
    known = [f"{sqlrules.key_for(c)} IN {table}" for c, table in kept.items() if c != KEY]
    return (
        f"SELECT {cols} FROM {spec.fact} WHERE {' AND '.join(known)} AND {sqlrules.key_for(KEY)} NOT IN {kept[KEY]}\n"
        f"AND {sqlrules.key_for(KEY)} IN (SELECT {KEY} FROM ({MERGED_CUSTOMERS_SQL}))"
    )


REPLAYED_FACT_SQL = _replayed_sql()

RETIREMENT_OUTCOMES_SQL = f"""
WITH n AS (SELECT {sqlrules.key_for(KEY)} AS Cust_id, max(received_at) AS retired_at FROM customer_retirements
           WHERE {sqlrules.key_for(KEY)} IS NOT NULL GROUP BY 1),
c AS ({MERGED_CUSTOMERS_SQL}),
d AS (SELECT Cust_id, max(received_at) AS delivered_at FROM ({_DELIVERIES_SQL}) GROUP BY 1),
f AS (SELECT Cust_id, count(*) AS fact_rows FROM ({ACCEPTED_FACT_SQL}) GROUP BY 1)
SELECT n.Cust_id, n.retired_at, coalesce(f.fact_rows, 0) AS fact_rows,
  CASE WHEN c.Cust_id IS NULL THEN 'unknown' WHEN d.delivered_at > n.retired_at THEN 'returned'
       WHEN f.fact_rows > 0 THEN 'referenced' ELSE 'removed' END AS outcome
FROM n LEFT JOIN c ON n.Cust_id = c.Cust_id LEFT JOIN d ON n.Cust_id = d.Cust_id LEFT JOIN f ON n.Cust_id = f.Cust_id
"""
