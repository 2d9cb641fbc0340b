"""Decide which raw rows enter the star and why the others are rejected.

Dimensions: rows with a null or bad key, or a bad date, are rejected. For a
key left on several rows, identical rows (after cleaning, nulls equal) keep
one copy and reject the other copies; differing rows are all rejected. The
decision is one aggregate per key (``min`` and ``max`` of the cleaned row
are equal exactly when all rows agree), and the copy that is kept is the one
with the smallest stored row identity, so no per-key window or list is built,
however many copies a key has.

Facts: rows are rejected for a null or bad key, or a key absent from the kept
rows of its dimension. The orphan keys are found on aggregated keys and only
that set is joined back to the fact rows.

Rejected rows keep their original values as JSON, so a bad key or date can be
seen, repaired and checked again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.keys import KEY_BAD, KEY_NULL
from starload.plans.cleaning import (
    DATE_BAD,
    KEY_STATE,
    dimension_rows,
    fact_rows,
    fact_violation,
    flag_orphans,
    orphan_table,
    raw_name,
)
from starload.plans import sqlrules
from starload.session import written
from starload.sources.tables import ROW_ID, read_raw
from starload.spec import ECOMMERCE_STAR, DimensionSpec, StarSpec

REASON = "reason"
ROW_JSON = "row_json"
#: Times keep their microseconds on the way to JSON and back.
JSON_FORMAT = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class AcceptedStar:
    """Accepted tables plus every raw row's fate.

    ``dimensions`` hold one row per key; ``fact`` keeps exact repeats;
    ``rejected`` has ``table_name, reason, row_json`` for every rejected row
    of all five tables.
    """

    dimensions: dict[str, DataFrame]
    fact: DataFrame
    rejected: DataFrame
    dimension_status: dict[str, DataFrame]
    fact_status: DataFrame


def dimension_status(raw: DataFrame, dim: DimensionSpec) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, every raw row with ``reason`` null when accepted).

    ``raw`` must carry ``_row_id`` (see ``read_raw(..., with_row_id=True)``).
    """
    data_cols = [c for c in raw.columns if c != ROW_ID]
    key = dim.key_column
    rows = dimension_rows(raw, dim)
    valid = rows.where((F.col(KEY_STATE) == "ok") & ~F.col(DATE_BAD))
    row_struct = F.struct(*[F.col(c) for c in data_cols])
    decisions = valid.groupBy(key).agg(
        F.min(row_struct).alias("_lo"),
        F.max(row_struct).alias("_hi"),
        F.min(ROW_ID).alias("_first"),
    )
    decisions = decisions.withColumn("_same", F.col("_lo").eqNullSafe(F.col("_hi")))
    accepted = decisions.where("_same").select("_lo.*")

    judged = rows.join(decisions.select(key, "_same", "_first"), key, "left")
    reason = (
        F.when(F.col(KEY_STATE) == KEY_NULL, F.lit("null_key"))
        .when(F.col(KEY_STATE) == KEY_BAD, F.lit("bad_key"))
        .when(F.col(DATE_BAD), F.lit("bad_date"))
        .when(~F.col("_same"), F.lit("duplicate_key"))
        .when(F.col(ROW_ID) != F.col("_first"), F.lit("duplicate_copy"))
    )
    originals = [raw_name(c) for c in data_cols if raw_name(c) in judged.columns]
    return accepted, judged.select(*data_cols, *originals, reason.alias(REASON))


def accepted_dimensions(raw: dict[str, DataFrame], spec: StarSpec = ECOMMERCE_STAR) -> dict[str, DataFrame]:
    """The accepted rows of every dimension, written once and read back."""
    return {d.name: written(dimension_status(raw[d.name], d)[0], f"accepted-{d.name}") for d in spec.dimensions}


def accepted_rows(fact: DataFrame, dimensions: dict[str, DataFrame], spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Rows of ``fact`` (cleaned keys) whose four keys are in the accepted dimensions.

    The keys that aren't are looked up on distinct keys and written. They are few as a rule
    and then sent to the fact rows, which aren't shuffled."""
    parents = {d.name: dimensions[d.name].select(F.col(d.key_column).alias("key_value")) for d in spec.dimensions}
    orphans = written(orphan_table(fact, spec, parents), "orphan-keys")
    for fk in spec.foreign_keys:
        absent = orphans.where(F.col("column_name") == fk.column).select(F.col("key_value").alias(fk.column))
        fact = fact.where(F.col(fk.column).isNotNull()).join(absent, fk.column, "left_anti")
    return fact


def fact_status(
    raw_fact: DataFrame,
    kept_keys: dict[str, DataFrame],
    spec: StarSpec = ECOMMERCE_STAR,
) -> DataFrame:
    """Every fact row with cleaned keys, original key texts and ``reason``
    (null when accepted). ``kept_keys`` holds each dimension's ``key_value``."""
    flagged = flag_orphans(fact_rows(raw_fact, spec), spec, kept_keys)
    originals = [raw_name(r.column) for r in spec.fact_keys]
    return flagged.select(*spec.fact_columns, *originals, fact_violation(spec).alias(REASON))


def judged_fact(raw_fact: DataFrame, kept_keys: dict[str, DataFrame], spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Every fact row with cleaned keys, ``reason``, and ``row_json`` for rejected rows:
    all that is needed to publish and to quarantine from one written copy."""
    status = fact_status(raw_fact, kept_keys, spec)
    original = F.when(F.col(REASON).isNotNull(), _raw_json(status, spec.fact_columns))
    return status.select(*spec.fact_columns, REASON, original.alias(ROW_JSON))


def _raw_json(df: DataFrame, cols: Sequence[str]) -> Column:
    """The row as it was delivered; null values are left out."""
    original = [F.col(raw_name(c) if raw_name(c) in df.columns else c).alias(c) for c in cols]
    return F.to_json(F.struct(*original), JSON_FORMAT)


def rejected_rows(status: DataFrame, table: str, cols: Sequence[str]) -> DataFrame:
    """``table_name, reason, row_json`` of the rejected rows of one table."""
    rejected = status.where(F.col(REASON).isNotNull())
    return rejected.select(F.lit(table).alias("table_name"), REASON, _raw_json(status, cols).alias(ROW_JSON))


def accept_star(raw: dict[str, DataFrame], spec: StarSpec = ECOMMERCE_STAR) -> AcceptedStar:
    """Split the raw star into accepted tables and rejected rows with reasons.

    Dimension tables must carry ``_row_id``. The accepted dimensions and the
    orphan keys are written under the work root; the rest is lazy.
    """
    dims: dict[str, DataFrame] = {}
    statuses: dict[str, DataFrame] = {}
    kept: dict[str, DataFrame] = {}
    rejected = []
    for d in spec.dimensions:
        acc, st = dimension_status(raw[d.name], d)
        dims[d.name] = written(acc, f"accepted-{d.name}")
        statuses[d.name] = st
        kept[d.name] = dims[d.name].select(F.col(d.key_column).alias("key_value"))
        rejected.append(rejected_rows(st, d.name, [c for c in raw[d.name].columns if c != ROW_ID]))
    fst = fact_status(raw[spec.fact], kept, spec)
    rejected.append(rejected_rows(fst, spec.fact, spec.fact_columns))
    fact = fst.where(F.col(REASON).isNull()).select(*spec.fact_columns)
    out = rejected[0]
    for r in rejected[1:]:
        out = out.unionByName(r)
    return AcceptedStar(dims, fact, out, statuses, fst)


def raw_tables(spark: SparkSession, source_dir: str, spec: StarSpec = ECOMMERCE_STAR) -> dict[str, DataFrame]:
    """The raw exports of ``source_dir``, dimensions with their row identities."""
    raw = {d.name: read_raw(spark, source_dir, d.name, with_row_id=True) for d in spec.dimensions}
    raw[spec.fact] = read_raw(spark, source_dir, spec.fact)
    return raw


def accepted_star(spark: SparkSession, source_dir: str, spec: StarSpec = ECOMMERCE_STAR) -> AcceptedStar:
    """The accepted star computed from the raw exports in ``source_dir``."""
    return accept_star(raw_tables(spark, source_dir, spec), spec)


def reconciliation(star: AcceptedStar, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Rows in, accepted and rejected per raw table; sales in and accepted for the fact."""
    frames = []
    for d in spec.dimensions:
        st = star.dimension_status[d.name]
        frames.append(
            st.agg(
                F.lit(d.name).alias("table_name"),
                F.count(F.lit(1)).alias("rows_in"),
                F.count_if(F.col(REASON).isNull()).alias("rows_accepted"),
                F.count_if(F.col(REASON).isNotNull()).alias("rows_rejected"),
                F.lit(None).cast("double").alias("sales_in"),
                F.lit(None).cast("double").alias("sales_accepted"),
            )
        )
    measure = spec.measures[0]
    frames.append(
        star.fact_status.agg(
            F.lit(spec.fact).alias("table_name"),
            F.count(F.lit(1)).alias("rows_in"),
            F.count_if(F.col(REASON).isNull()).alias("rows_accepted"),
            F.count_if(F.col(REASON).isNotNull()).alias("rows_rejected"),
            F.sum(measure).cast("double").alias("sales_in"),
            F.coalesce(F.sum(F.when(F.col(REASON).isNull(), F.col(measure))), F.lit(0.0))
            .cast("double")
            .alias("sales_accepted"),
        )
    )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile a quarantining load: rows and sales in, accepted and rejected per table."""
    star = accepted_star(spark, source_dir)
    return reconciliation(star)


def denormalize(fact: DataFrame, dimensions: dict[str, DataFrame], spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Each row of ``fact`` (cleaned keys) joined to its one row in every accepted dimension.

    Every dimension has one row per key, so the joins never multiply rows, and
    they drop the rows whose keys are null, bad or orphans. Small written
    dimensions are broadcast; large ones (orders, shipments grow with the fact)
    sort-merge, with skewed partitions split. Dimensions with the fewest columns to add
    come first, so that most of the text isn't shuffled again by later joins.
    """
    out = fact
    extra: list[str] = []
    added: dict[str, list[str]] = {}
    for fk in spec.foreign_keys:
        d = spec.dimension(fk.dimension)
        # A column already taken from an earlier dimension (the shipment's
        # Order_ID) is not joined twice.
        cols = [c for c in d.columns if c != d.key_column and c not in extra]
        extra += cols
        added[fk.dimension] = cols
    for fk in sorted(spec.foreign_keys, key=lambda fk: len(added[fk.dimension])):
        out = out.join(dimensions[fk.dimension].select(fk.column, *added[fk.dimension]), fk.column, "inner")
    return out.select(*spec.fact_columns, *extra)


def star_denormalize(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wide row per accepted fact row with its customer, order, product and shipment."""
    raw = raw_tables(spark, source_dir)
    return denormalize(fact_rows(raw[ECOMMERCE_STAR.fact]), accepted_dimensions(raw))


def order_ship_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (order, shipment) pairs of accepted fact rows with both dates and row counts."""
    raw = raw_tables(spark, source_dir)
    dimensions = accepted_dimensions(raw)
    keys = fact_rows(raw[ECOMMERCE_STAR.fact]).select("Ord_id", "Ship_id", "Cust_id", "Prod_id")
    pairs = accepted_rows(keys, dimensions).groupBy("Ord_id", "Ship_id").agg(F.count(F.lit(1)).alias("fact_rows"))
    orders = dimensions["orders_dimen"].select("Ord_id", "Order_Date")
    ships = dimensions["shipping_dimen"].select("Ship_id", "Ship_Date")
    return (
        pairs.join(orders, "Ord_id", "inner")
        .join(ships, "Ship_id", "inner")
        .where(F.col("Order_Date").isNotNull() & F.col("Ship_Date").isNotNull())
    )


def ship_before_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order and shipment pairs whose shipment is dated before the order (reported, never rejected)."""
    pairs = order_ship_pairs(spark, source_dir)
    return pairs.where(F.col("Ship_Date") < F.col("Order_Date")).select(
        "Ord_id",
        "Ship_id",
        "Order_Date",
        "Ship_Date",
        F.datediff("Order_Date", "Ship_Date").cast("int").alias("days_early"),
        F.col("fact_rows").cast("bigint"),
    )


def order_ship_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days from order to shipment over the accepted star: pairs and fact rows per lag."""
    pairs = order_ship_pairs(spark, source_dir)
    return pairs.groupBy(F.datediff("Ship_Date", "Order_Date").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("fact_rows").cast("bigint").alias("fact_rows")
    )


# ------------------------------------------------------ reference SQL (DuckDB)


def _valid_rows_sql(dim: DimensionSpec) -> str:
    """Cleaned rows of a dimension whose key converts and whose dates parse."""
    cols, conds = [], [f"{sqlrules.key_for(dim.key_column)} IS NOT NULL"]
    for c in dim.columns:
        if c == dim.key_column:
            cols.append(f"{sqlrules.key_for(c)} AS {c}")
        elif any(r.column == c for r in dim.dates):
            cols.append(f"{sqlrules.parse_date(c)} AS {c}")
            conds.append(f"({c} IS NULL OR {sqlrules.parse_date(c)} IS NOT NULL)")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {dim.name} WHERE {' AND '.join(conds)}"


def accepted_dimension_sql(dim: DimensionSpec) -> str:
    """One row per key whose valid rows are all identical."""
    row = ", ".join(dim.columns)
    return (
        f"SELECT DISTINCT {row} FROM ({_valid_rows_sql(dim)}) v WHERE {dim.key_column} IN "
        f"(SELECT {dim.key_column} FROM ({_valid_rows_sql(dim)}) GROUP BY {dim.key_column} "
        f"HAVING count(DISTINCT row({row})) = 1)"
    )


def _accepted_fact_sql(spec: StarSpec = ECOMMERCE_STAR) -> str:
    ctes = [f"{d.name}_ok AS ({accepted_dimension_sql(d)})" for d in spec.dimensions]
    cols = []
    for c in spec.fact_columns:
        keyed = c in {r.column for r in spec.fact_keys}
        cols.append(f"{sqlrules.key_for(c)} AS {c}" if keyed else c)
    conds = [
        f"{sqlrules.key_for(fk.column)} IN (SELECT {spec.dimension(fk.dimension).key_column} FROM {fk.dimension}_ok)"
        for fk in spec.foreign_keys
    ]
    return (
        "WITH " + ",\n".join(ctes)
        + f"\nSELECT {', '.join(cols)} FROM {spec.fact}\nWHERE " + "\n  AND ".join(conds)
    )


ACCEPTED_FACT_SQL = _accepted_fact_sql()

STAR_WIDE_ROWS_SQL = (
    "WITH f AS (" + ACCEPTED_FACT_SQL + "),\n"
    + ",\n".join(f"{d.name}_ok AS ({accepted_dimension_sql(d)})" for d in ECOMMERCE_STAR.dimensions)
    + """
SELECT f.*, c.Customer_Name, c.Province, c.Region, c.Customer_Segment,
  o.Order_ID, o.Order_Date, o.Order_Priority,
  p.Product_Category, p.Product_Sub_Category, p.Product_Name,
  s.Ship_Mode, s.Ship_Date
FROM f JOIN cust_dimen_ok c USING (Cust_id) JOIN orders_dimen_ok o USING (Ord_id)
  JOIN prod_dimen_ok p USING (Prod_id) JOIN shipping_dimen_ok s USING (Ship_id)
"""
)

_PAIRS_SQL = (
    "WITH f AS (" + ACCEPTED_FACT_SQL + "),\n"
    f"o AS ({accepted_dimension_sql(ECOMMERCE_STAR.dimension('orders_dimen'))}),\n"
    f"s AS ({accepted_dimension_sql(ECOMMERCE_STAR.dimension('shipping_dimen'))}),\n"
    "p AS (SELECT Ord_id, Ship_id, count(*) AS fact_rows FROM f GROUP BY ALL)\n"
)

SHIPPED_BEFORE_ORDERED_SQL = _PAIRS_SQL + """
SELECT p.Ord_id, p.Ship_id, o.Order_Date, s.Ship_Date,
  CAST(o.Order_Date - s.Ship_Date AS INTEGER) AS days_early, p.fact_rows
FROM p JOIN o USING (Ord_id) JOIN s USING (Ship_id)
WHERE s.Ship_Date < o.Order_Date
"""

ORDER_TO_SHIP_DAYS_SQL = _PAIRS_SQL + """
SELECT CAST(s.Ship_Date - o.Order_Date AS INTEGER) AS lag_days, count(*) AS pairs,
  CAST(sum(p.fact_rows) AS BIGINT) AS fact_rows
FROM p JOIN o USING (Ord_id) JOIN s USING (Ship_id)
WHERE s.Ship_Date IS NOT NULL AND o.Order_Date IS NOT NULL
GROUP BY 1
"""


def _reconciliation_sql(spec: StarSpec = ECOMMERCE_STAR) -> str:
    parts = []
    for d in spec.dimensions:
        parts.append(
            f"SELECT '{d.name}' AS table_name, (SELECT count(*) FROM {d.name}) AS rows_in, "
            f"(SELECT count(*) FROM ({accepted_dimension_sql(d)})) AS rows_accepted, "
            f"(SELECT count(*) FROM {d.name}) - (SELECT count(*) FROM ({accepted_dimension_sql(d)})) AS rows_rejected, "
            "CAST(NULL AS DOUBLE) AS sales_in, CAST(NULL AS DOUBLE) AS sales_accepted"
        )
    parts.append(
        f"SELECT '{spec.fact}', (SELECT count(*) FROM {spec.fact}), (SELECT count(*) FROM ({ACCEPTED_FACT_SQL})), "
        f"(SELECT count(*) FROM {spec.fact}) - (SELECT count(*) FROM ({ACCEPTED_FACT_SQL})), "
        f"(SELECT sum(Sales) FROM {spec.fact}), (SELECT coalesce(sum(Sales), 0) FROM ({ACCEPTED_FACT_SQL}))"
    )
    return "\nUNION ALL\n".join(parts)


LOAD_RECONCILIATION_SQL = _reconciliation_sql()


def rejection_reasons(star: AcceptedStar, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Rejected rows per table and reason: which rule keeps most rows out of the star."""
    frames = [
        star.dimension_status[d.name].where(F.col(REASON).isNotNull()).select(F.lit(d.name).alias("table_name"), REASON)
        for d in spec.dimensions
    ]
    frames.append(star.fact_status.where(F.col(REASON).isNotNull()).select(F.lit(spec.fact).alias("table_name"), REASON))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("table_name", REASON).agg(F.count(F.lit(1)).alias("rows"))


def quarantine_reasons(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows a quarantining load rejects, counted per table and reason."""
    return rejection_reasons(accepted_star(spark, source_dir))


def _dimension_reasons_sql(dim: DimensionSpec) -> str:
    key = dim.key_column
    cleaned, raws, bad_date = [], [], []
    for c in dim.columns:
        if c == key:
            cleaned.append(f"{sqlrules.key_for(c)} AS {c}")
        elif any(r.column == c for r in dim.dates):
            cleaned.append(f"{sqlrules.parse_date(c)} AS {c}")
            raws.append(f"{c} AS raw_{c}")
            bad_date.append(f"(raw_{c} IS NOT NULL AND {c} IS NULL)")
        else:
            cleaned.append(c)
    cols = ", ".join(dim.columns)
    extra = "".join(f", {r}" for r in raws)
    return f"""
SELECT '{dim.name}' AS table_name, reason, count(*) AS rows FROM (
  SELECT CASE WHEN r.raw_key IS NULL THEN 'null_key'
              WHEN r.{key} IS NULL THEN 'bad_key'
              WHEN {' OR '.join(bad_date) or 'FALSE'} THEN 'bad_date'
              WHEN g.n_distinct > 1 THEN 'duplicate_key'
              WHEN r.rn > 1 THEN 'duplicate_copy' END AS reason
  FROM (SELECT *, row_number() OVER (PARTITION BY {cols}) AS rn
        FROM (SELECT {key} AS raw_key{extra}, {', '.join(cleaned)} FROM {dim.name})) r
  LEFT JOIN (SELECT {key}, count(DISTINCT row({cols})) AS n_distinct FROM ({_valid_rows_sql(dim)}) GROUP BY {key}) g
    ON r.{key} = g.{key})
WHERE reason IS NOT NULL GROUP BY reason
"""


def _fact_reasons_sql(spec: StarSpec = ECOMMERCE_STAR) -> str:
    cases = []
    for r in spec.fact_keys:
        c = r.column
        dim = spec.dimension(next(fk.dimension for fk in spec.foreign_keys if fk.column == c))
        cases.append(f"WHEN {c} IS NULL THEN 'null_key:{c}'")
        cases.append(f"WHEN {sqlrules.key_for(c)} IS NULL THEN 'bad_key:{c}'")
        cases.append(
            f"WHEN {sqlrules.key_for(c)} NOT IN (SELECT {dim.key_column} FROM ({accepted_dimension_sql(dim)})) THEN 'orphan:{c}'"
        )
    return (
        f"SELECT '{spec.fact}' AS table_name, reason, count(*) AS rows FROM (SELECT CASE "
        + " ".join(cases)
        + f" END AS reason FROM {spec.fact}) WHERE reason IS NOT NULL GROUP BY reason"
    )


REJECTION_REASONS_SQL = "\nUNION ALL\n".join(
    [_dimension_reasons_sql(d) for d in ECOMMERCE_STAR.dimensions] + [_fact_reasons_sql()]
)
