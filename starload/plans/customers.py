"""Customer deliveries: later CSV exports that update or extend the customer dimension.

Records are parsed from the raw lines (see ``starload.sources.csv_lines``);
records whose key fails the token rule are dropped. The latest record of a key
is the one with the greatest ``(received_at, file_name, line_no)``, so a file
that arrives late can never overwrite newer values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.publish import TableStore
from starload.plans import sqlrules
from starload.plans.acceptance import dimension_status
from starload.session import new_work_dir
from starload.sources.csv_lines import CUSTOMER_EXPORT_COLUMNS, corrupt_lines, parse_records
from starload.sources.tables import read_raw
from starload.spec import CUST_KEY, ECOMMERCE_STAR

ATTRIBUTES = ["Customer_Name", "Province", "Region", "Customer_Segment"]
KEY = "Cust_id"


def ingest_customer_exports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered customer lines as five-field text records (corrupt lines left out)."""
    return parse_records(read_raw(spark, source_dir, "export_lines"))


def export_corrupt_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered lines that are not valid five-field records, with the reason."""
    return corrupt_lines(read_raw(spark, source_dir, "export_lines"))


def ingest_with_quarantine(spark: SparkSession, lines: DataFrame, store: TableStore) -> DataFrame:
    """Publish the corrupt lines to ``quarantine_lines`` and return the records."""
    store.commit([store.stage(corrupt_lines(lines), "quarantine_lines")])
    return parse_records(lines)


def keyed_deliveries(records: DataFrame) -> DataFrame:
    """Records with a cleaned INT key; records whose key fails the rule are dropped."""
    return records.withColumn(KEY, CUST_KEY.clean(F.col(KEY))).where(F.col(KEY).isNotNull())


def base_customers(raw_cust: DataFrame) -> DataFrame:
    """Accepted customer rows: one per valid key whose rows agree."""
    accepted, _ = dimension_status(raw_cust, ECOMMERCE_STAR.dimension("cust_dimen"))
    return accepted.select(KEY, *ATTRIBUTES)


def merge_deliveries(base: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Latest delivery of each key replaces all four attributes; new keys are added.

    The winner per key is a ``max_by`` hash aggregate (partial per task), so a
    key delivered a million times costs one running maximum per task.
    """
    order = F.struct("received_at", "file_name", "line_no")
    latest = deliveries.groupBy(KEY).agg(
        F.max_by(F.struct(*ATTRIBUTES, F.col("file_name").alias("updated_from")), order).alias("w")
    )
    merged = base.join(latest, KEY, "full_outer")
    has = F.col("w").isNotNull()
    return merged.select(
        KEY,
        *[F.when(has, F.col(f"w.{a}")).otherwise(F.col(a)).alias(a) for a in ATTRIBUTES],
        F.col("w.updated_from").alias("updated_from"),
    )


def upserted_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged customer dimension (lazy, no writes)."""
    base = base_customers(read_raw(spark, source_dir, "cust_dimen", with_row_id=True))
    records = parse_records(read_raw(spark, source_dir, "export_lines"))
    return merge_deliveries(base, keyed_deliveries(records))


def upsert_customer_deliveries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge delivered records into the accepted customers, publish the result, read it back.

    The merge is a pure function of the base rows and the delivered lines, so
    rerunning with the same deliveries publishes the same table.
    """
    store = TableStore(spark, new_work_dir(spark, "customer_upsert"))
    lines = read_raw(spark, source_dir, "export_lines")
    base = base_customers(read_raw(spark, source_dir, "cust_dimen", with_row_id=True))
    records = ingest_with_quarantine(spark, lines, store)
    merged = merge_deliveries(base, keyed_deliveries(records))
    store.commit([store.stage(merged.repartitionByRange(KEY).sortWithinPartitions(KEY), "cust_dimen")])
    return store.read("cust_dimen")


def version_history(base: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Attribute versions per key with validity intervals.

    A row starts a new version when its attributes differ (nulls equal) from
    the row before it in (base first, received_at, file_name, line_no) order,
    which is always the current version's value.

    No window spans a whole key, so a customer with a huge delivery history is
    still spread over many tasks. Rows are grouped in buckets, one per
    (key, delivery file) plus the base row; row-level windows run inside a
    bucket, and only a per-bucket summary (one row per file that names the
    key) is ordered per key to carry the previous attributes, the version
    offset and the next version start across bucket boundaries.
    """
    attrs = F.struct(*ATTRIBUTES)
    events = base.select(
        KEY, *ATTRIBUTES, F.lit(0).alias("_src"),
        F.lit(None).cast("timestamp_ntz").alias("valid_from"),
        F.lit(None).cast("string").alias("_file"), F.lit(0).cast("bigint").alias("_line"),
    ).unionByName(
        deliveries.select(
            KEY, *ATTRIBUTES, F.lit(1).alias("_src"),
            F.col("received_at").alias("valid_from"),
            F.col("file_name").alias("_file"), F.col("line_no").alias("_line"),
        )
    ).withColumns(
        {
            "_a": attrs,
            # Non-null bucket keys for joins; _src already keeps the base row
            # (no time, no file) apart from deliveries, which always have both.
            "_bt": F.coalesce(F.col("valid_from"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")),
            "_bf": F.coalesce(F.col("_file"), F.lit("")),
        }
    )
    bucket = [KEY, "_src", "_bt", "_bf"]
    in_bucket = Window.partitionBy(*bucket).orderBy("_line")
    across = Window.partitionBy(KEY).orderBy("_src", "_bt", "_bf")

    # Bucket summaries: first and last attributes; the previous bucket's last.
    summary = events.groupBy(*bucket).agg(
        F.min_by("_a", "_line").alias("_first_a"),
        F.max_by("_a", "_line").alias("_last_a"),
        F.max("valid_from").alias("_from"),
    )
    summary = summary.withColumn("_prev_a", F.lag("_last_a").over(across))
    first_new = F.col("_prev_a").isNull() | ~F.col("_first_a").eqNullSafe(F.col("_prev_a"))

    # Row level: a row starts a version when it differs from the row before
    # it in its bucket, or (first row of the bucket) from the previous bucket.
    prev_in = F.lag("_a").over(in_bucket)
    rows = events.withColumn("_prev_in", prev_in)
    rows = rows.join(summary.select(*bucket, first_new.alias("_first_new")), bucket)
    is_new = F.when(F.col("_prev_in").isNull(), F.col("_first_new")).otherwise(~F.col("_a").eqNullSafe(F.col("_prev_in")))
    starts = rows.withColumn("_new", is_new).where("_new")

    # Per bucket: versions started, and the start of the next version after it.
    per_bucket = starts.groupBy(*bucket).agg(
        F.count(F.lit(1)).alias("_n"), F.max("_line").alias("_last_line")
    )
    per_bucket = summary.select(*bucket, "_from").join(per_bucket, bucket, "left").fillna(0, ["_n"])
    per_bucket = per_bucket.select(
        *bucket,
        "_last_line",
        (F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
        F.first(F.when(F.col("_n") > 0, F.col("_from")), ignorenulls=True)
        .over(across.rowsBetween(1, Window.unboundedFollowing))
        .alias("_next_from"),
        F.max(F.when(F.col("_n") > 0, F.lit(1))).over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_later"),
    )
    numbered = starts.join(per_bucket, bucket).withColumn(
        "_k", F.row_number().over(Window.partitionBy(*bucket).orderBy("_line"))
    )
    last_here = F.col("_line") == F.col("_last_line")
    return numbered.select(
        KEY,
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_k")).cast("int").alias("version"),
        *ATTRIBUTES,
        "valid_from",
        F.when(last_here, F.col("_next_from")).otherwise(F.col("valid_from")).alias("valid_to"),
        (last_here & F.col("_later").isNull()).alias("is_current"),
    )


def customer_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's attribute history across deliveries, with validity intervals."""
    base = base_customers(read_raw(spark, source_dir, "cust_dimen", with_row_id=True))
    records = parse_records(read_raw(spark, source_dir, "export_lines"))
    return version_history(base, keyed_deliveries(records))


# ------------------------------------------------------ reference SQL (DuckDB)
# The grammar is restated with DuckDB's regexp_extract_all over whole fields.

_Q = '"(?:[^"]|"")*"'
_F = f'(?:{_Q}|[^,"][^,]*|)'


def _lines_sql() -> str:
    text = "regexp_replace(line, '\\r$', '')"
    bare = f"regexp_replace({text}, '(^|,){_Q}', '\\1', 'g')"
    n = f"(length({bare}) - length(replace({bare}, ',', '')) + 1)"
    status = (
        f"CASE WHEN {text} = '' THEN 'blank' "
        f"WHEN NOT regexp_full_match({text}, '{_F}(?:,{_F})*') THEN 'unbalanced_quote' "
        f"WHEN {n} < 5 THEN 'short_row' WHEN {n} > 5 THEN 'long_row' ELSE 'record' END"
    )
    return f"SELECT file_name, line_no, line, received_at, {text} AS t, {status} AS status FROM export_lines WHERE line_no <> 1"


def _field_sql(i: int) -> str:
    pat = "^" + ",".join([f"({_Q}|[^,\"][^,]*|)"] * 5) + "$"
    g = f"regexp_extract(t, '{pat}', {i})"
    return (
        f"CASE WHEN starts_with({g}, '\"') THEN replace(substring({g}, 2, length({g}) - 2), '\"\"', '\"') "
        f"WHEN {g} = '' THEN NULL ELSE {g} END"
    )


EXPORT_RECORDS_SQL = (
    f"WITH l AS ({_lines_sql()})\nSELECT file_name, line_no, "
    + ", ".join(f"{_field_sql(i + 1)} AS {c}" for i, c in enumerate(CUSTOMER_EXPORT_COLUMNS))
    + ", received_at FROM l WHERE status = 'record'"
)

EXPORT_CORRUPT_LINES_SQL = (
    f"WITH l AS ({_lines_sql()})\nSELECT file_name, line_no, line, status AS reason FROM l "
    "WHERE status NOT IN ('record', 'blank')"
)


def _base_customers_sql() -> str:
    from starload.plans.acceptance import accepted_dimension_sql

    return accepted_dimension_sql(ECOMMERCE_STAR.dimension("cust_dimen"))


_DELIVERIES_SQL = (
    f"SELECT {sqlrules.key_for('Cust_id')} AS Cust_id, Customer_Name, Province, Region, Customer_Segment, "
    f"file_name, line_no, received_at FROM ({EXPORT_RECORDS_SQL}) WHERE {sqlrules.key_for('Cust_id')} IS NOT NULL"
)

MERGED_CUSTOMERS_SQL = f"""
WITH b AS ({_base_customers_sql()}),
d AS ({_DELIVERIES_SQL}),
w AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY Cust_id
        ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn FROM d) WHERE rn = 1)
SELECT coalesce(w.Cust_id, b.Cust_id) AS Cust_id,
  CASE WHEN w.Cust_id IS NOT NULL THEN w.Customer_Name ELSE b.Customer_Name END AS Customer_Name,
  CASE WHEN w.Cust_id IS NOT NULL THEN w.Province ELSE b.Province END AS Province,
  CASE WHEN w.Cust_id IS NOT NULL THEN w.Region ELSE b.Region END AS Region,
  CASE WHEN w.Cust_id IS NOT NULL THEN w.Customer_Segment ELSE b.Customer_Segment END AS Customer_Segment,
  w.file_name AS updated_from
FROM b FULL OUTER JOIN w ON b.Cust_id = w.Cust_id
"""

CUSTOMER_VERSIONS_SQL = f"""
WITH b AS ({_base_customers_sql()}),
d AS ({_DELIVERIES_SQL}),
e AS (SELECT Cust_id, Customer_Name, Province, Region, Customer_Segment, 0 AS src,
             CAST(NULL AS TIMESTAMP) AS valid_from, CAST(NULL AS VARCHAR) AS f, CAST(NULL AS BIGINT) AS ln FROM b
      UNION ALL
      SELECT Cust_id, Customer_Name, Province, Region, Customer_Segment, 1, received_at, file_name, line_no FROM d),
s AS (SELECT *, lag(row(Customer_Name, Province, Region, Customer_Segment)) OVER
        (PARTITION BY Cust_id ORDER BY src, valid_from, f, ln) AS prev FROM e),
k AS (SELECT * FROM s WHERE prev IS NULL
        OR prev IS DISTINCT FROM row(Customer_Name, Province, Region, Customer_Segment))
SELECT Cust_id, CAST(row_number() OVER (PARTITION BY Cust_id ORDER BY src, valid_from, f, ln) AS INTEGER) AS version,
  Customer_Name, Province, Region, Customer_Segment, valid_from,
  lead(valid_from) OVER (PARTITION BY Cust_id ORDER BY src, valid_from, f, ln) AS valid_to,
  lead(src) OVER (PARTITION BY Cust_id ORDER BY src, valid_from, f, ln) IS NULL AS is_current
FROM k
"""
