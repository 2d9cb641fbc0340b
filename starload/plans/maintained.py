"""Violation counts of the star's key constraints, kept current by changes alone.

For every key of every dimension two numbers are stored: how many dimension rows hold
it (``parents``) and how many fact rows name it (``children``). A primary key is violated
by a key with several parents and by each row without a key; a foreign key by each
child without a parent. A change touches one key, so the counts move by the difference
between the key's violations before and after it. Only changed keys are read.

Changes come summed up per key and month, which also keeps a customer with a large
share of all fact rows small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.operators.publish import TableStore
from starload.plans.checks import read_raw_star
from starload.plans.cleaning import dimension_rows, fact_rows
from starload.plans.customers import _DELIVERIES_SQL, KEY, keyed_deliveries
from starload.plans import sqlrules
from starload.session import new_work_dir, written
from starload.sources.csv_lines import parse_records
from starload.sources.tables import read_raw
from starload.spec import CUST_KEY, ECOMMERCE_STAR, StarSpec

KEY_COUNTS, TOTALS = "key_counts", "violation_totals"
#: ``parents`` replaces the number of dimension rows with this key (null: unchanged), ``children`` is added.
CHANGES = ("month", "dimension", "key_value", "parents", "children")


def _violations(parents: Column, children: Column) -> tuple[Column, Column]:
    """What one key adds to its primary key's and its foreign key's violations."""
    no_key = F.col("key_value").isNull()
    primary = F.when(no_key, parents).otherwise((parents > 1).cast("long"))
    return primary, F.when(~no_key & (parents == 0), children).otherwise(F.lit(0).cast("long"))


def start_counts(store: TableStore, raw: dict[str, DataFrame], spec: StarSpec = ECOMMERCE_STAR) -> None:
    """Store the counts of the raw dimensions beside an empty fact table."""
    counts = None
    for d in spec.dimensions:
        keys = dimension_rows(raw[d.name], d).groupBy(F.col(d.key_column).alias("key_value")).agg(F.count(F.lit(1)).alias("parents"))
        part = keys.select(F.lit(d.name).alias("dimension"), "key_value", "parents", F.lit(0).cast("long").alias("children"), F.lit(None).cast("date").alias("month"))
        counts = part if counts is None else counts.unionByName(part)
    store.commit([store.stage(counts, KEY_COUNTS)])
    counts = store.read(KEY_COUNTS)
    primary, _ = _violations(F.col("parents"), F.col("children"))
    totals = counts.groupBy("dimension").agg(F.sum(primary).alias("primary"), F.lit(0).cast("long").alias("foreign"), F.lit(None).cast("date").alias("month"))
    store.commit([store.stage(totals, TOTALS)])


def _latest(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """The values of the latest month for each key; the start has no month."""
    first = F.lit("0001-01-01").cast("date")
    newest = F.max_by(F.struct(*values), F.coalesce("month", first)).alias("v")
    return rows.groupBy(*keys).agg(newest).select(*keys, "v.*")


def apply_changes(store: TableStore, changes: DataFrame) -> None:
    """Carry the stored counts on through ``changes`` (columns of CHANGES, one row per
    key and month, all later than those applied before). Adds the new counts of the
    changed keys and one total per dimension and month with changes."""
    changes = written(changes.select(*CHANGES), "key-changes")
    keys = changes.select("dimension", "key_value").distinct()
    counts = store.read(KEY_COUNTS)
    same = counts["dimension"].eqNullSafe(keys["dimension"]) & counts["key_value"].eqNullSafe(keys["key_value"])
    before = _latest(counts.join(keys, same, "left_semi"), ["dimension", "key_value"], ["parents", "children"])
    rows = changes.unionByName(before.withColumn("month", F.lit(None).cast("date")))
    by_month = Window.partitionBy("dimension", "key_value").orderBy(F.asc_nulls_first("month"))
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    now = rows.select(
        "month",
        "dimension",
        "key_value",
        F.coalesce(F.last("parents", ignorenulls=True).over(so_far), F.lit(0)).cast("long").alias("parents"),
        F.sum("children").over(so_far).alias("children"),
    )
    primary, foreign = _violations(F.col("parents"), F.col("children"))
    moved = [(v - F.coalesce(F.lag(v).over(by_month), F.lit(0))).alias(n) for n, v in (("primary", primary), ("foreign", foreign))]
    now = written(now.select("*", *moved).where("month is not null"), "changed-counts")
    monthly = now.groupBy("dimension", "month").agg(F.sum("primary").alias("primary"), F.sum("foreign").alias("foreign"))
    # One row per dimension and month from here on.
    start = _latest(store.read(TOTALS), ["dimension"], ["primary", "foreign"]).withColumn("month", F.lit(None).cast("date"))
    running = Window.partitionBy("dimension").orderBy(F.asc_nulls_first("month"))
    totals = monthly.unionByName(start).select("dimension", *[F.sum(c).over(running).alias(c) for c in ("primary", "foreign")], "month").where("month is not null")
    parts = [store.stage(now.select("dimension", "key_value", "parents", "children", "month"), KEY_COUNTS), store.stage(totals, TOTALS)]
    store.commit(parts, adds=True)


def violations_by_month(store: TableStore, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """``month, name, violations`` for every month from the first to the last change."""
    totals = store.read(TOTALS)
    dimensions = F.explode(F.array(*[F.lit(fk.dimension) for fk in spec.foreign_keys])).alias("dimension")
    months = totals.agg(F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month")).alias("months"))
    unknown = F.lit(None).cast("long")
    spine = months.select("months", dimensions).select("dimension", unknown.alias("primary"), unknown.alias("foreign"), F.explode("months").alias("month"))
    so_far = Window.partitionBy("dimension").orderBy(F.asc_nulls_first("month"))
    counts = totals.unionByName(spine).groupBy("dimension", "month").agg(F.max("primary").alias("primary"), F.max("foreign").alias("foreign"))
    # A month without changes keeps the counts of the month before.
    filled = counts.select("dimension", "month", *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in ("primary", "foreign")])
    out = None
    for fk in spec.foreign_keys:
        ours = filled.where((F.col("dimension") == fk.dimension) & F.col("month").isNotNull())
        for name, kind in ((spec.dimension(fk.dimension).pk_name, "primary"), (fk.name, "foreign")):
            part = ours.select("month", F.lit(name).alias("name"), F.col(kind).alias("violations"))
            out = part if out is None else out.unionByName(part)
    return out


def fact_changes(raw_fact: DataFrame, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Arriving fact rows as added children, per key and month of arrival."""
    rows = fact_rows(raw_fact, spec).withColumn("month", F.trunc("Loaded_At", "month"))
    out = None
    for fk in spec.foreign_keys:
        part = rows.groupBy("month", F.col(fk.column).alias("key_value")).agg(F.count(F.lit(1)).alias("children"))
        part = part.select("month", F.lit(fk.dimension).alias("dimension"), "key_value", F.lit(None).cast("long").alias("parents"), "children")
        out = part if out is None else out.unionByName(part)
    return out


def customer_changes(deliveries: DataFrame, notices: DataFrame) -> DataFrame:
    """A delivery leaves one row with its key, a retirement none; the month's last one
    counts, and of two at the same time the retirement."""
    retired = notices.select(CUST_KEY.clean(F.col(KEY)).alias("key_value"), "received_at", F.lit(0).alias("parents")).where("key_value is not null")
    events = deliveries.select(F.col(KEY).alias("key_value"), "received_at", F.lit(1).alias("parents")).unionByName(retired)
    last = F.max_by("parents", F.struct("received_at", -F.col("parents"))).cast("long").alias("parents")
    monthly = events.groupBy(F.trunc("received_at", "month").alias("month"), "key_value").agg(last)
    return monthly.select("month", F.lit("cust_dimen").alias("dimension"), "key_value", "parents", F.lit(0).cast("long").alias("children"))


def maintained_constraint_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Violations of the eight key constraints at the end of every month, while fact
    rows, customer deliveries and retirements arrive."""
    store = TableStore(spark, new_work_dir(spark, "maintained_counts"))
    raw = read_raw_star(spark, source_dir)
    start_counts(store, raw)
    deliveries = keyed_deliveries(parse_records(read_raw(spark, source_dir, "export_lines")))
    changes = fact_changes(raw[ECOMMERCE_STAR.fact]).unionByName(customer_changes(deliveries, read_raw(spark, source_dir, "customer_retirements")))
    per_key = changes.groupBy("month", "dimension", "key_value").agg(F.max("parents").alias("parents"), F.sum("children").alias("children"))
    apply_changes(store, per_key)
    return violations_by_month(store)


# ------------------------------------------------------ reference SQL (DuckDB)


def _monthly_sql(spec: StarSpec = ECOMMERCE_STAR) -> str:
    """Every month counted anew from all that has happened until its end."""
    parts = []
    for fk in spec.foreign_keys:
        d = spec.dimension(fk.dimension)
        key, child = sqlrules.key_for(d.key_column), sqlrules.key_for(fk.column)
        events = "SELECT k, t, p FROM e" if d.name == "cust_dimen" else "SELECT k, t, p FROM e WHERE false"
        parts.append(f"""
SELECT m.month, x.name, x.violations FROM m, LATERAL (
  WITH b AS (SELECT {key} AS k, count(*) AS n FROM {d.name} GROUP BY 1),
  l AS (SELECT k, arg_max(p, (t, 1 - p)) AS p FROM ({events}) WHERE t < m.month + INTERVAL 1 MONTH GROUP BY 1),
  s AS (SELECT b.k, coalesce(l.p, b.n) AS n FROM b LEFT JOIN l ON b.k = l.k
        UNION ALL SELECT l.k, l.p FROM l WHERE l.k NOT IN (SELECT k FROM b WHERE k IS NOT NULL)),
  f AS (SELECT {child} AS k FROM {spec.fact} WHERE Loaded_At < m.month + INTERVAL 1 MONTH)
  SELECT '{d.pk_name}' AS name, CAST(coalesce(sum(CASE WHEN k IS NULL THEN n WHEN n > 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations FROM s
  UNION ALL
  SELECT '{fk.name}', (SELECT count(*) FROM f WHERE k IS NOT NULL AND k NOT IN (SELECT k FROM s WHERE k IS NOT NULL AND n > 0))) x""")
    return f"""
WITH e AS (SELECT Cust_id AS k, received_at AS t, 1 AS p FROM ({_DELIVERIES_SQL})
           UNION ALL SELECT {sqlrules.key_for(KEY)}, received_at, 0 FROM customer_retirements WHERE {sqlrules.key_for(KEY)} IS NOT NULL),
c AS (SELECT t FROM e UNION ALL SELECT Loaded_At FROM {spec.fact}),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(t)), date_trunc('month', max(t)), INTERVAL 1 MONTH)) AS DATE) AS month FROM c)
""" + "\nUNION ALL\n".join(parts)


MONTHLY_VIOLATIONS_SQL = _monthly_sql()
