"""Clean and check each raw table of the star.

Dimension cleaning is one projection over the scan (key text to INT, date text
to DATE) plus one per-key count for duplicates. The count is a hash aggregate
with map-side partial counts; joining it back keeps the hot key's rows where
they are (adaptive execution splits a skewed partition or broadcasts the
counts when they are small).

Fact cleaning converts the four keys in the same single projection. Orphans are
found on aggregated keys: each key column's distinct values (read alone from
the columnar files) are anti-joined with the dimension's distinct keys. The
orphan keys are written as a side table, so its size is known when it is joined
back to the fact rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.dates import parse_date
from starload.functions.keys import KEY_BAD, KEY_NULL, key_state
from starload.plans import sqlrules
from starload.session import written
from starload.sources.tables import read_raw
from starload.spec import ECOMMERCE_STAR, DimensionSpec, StarSpec

KEY_STATE = "_key_state"
DATE_BAD = "_date_bad"
VIOLATION = "violation"


def _key_state_col(column: str) -> str:
    return f"_state_{column}"


def raw_name(column: str) -> str:
    """Where the uncleaned text of a cleaned column is kept."""
    return f"_raw_{column}"


def dimension_rows(raw: DataFrame, dim: DimensionSpec) -> DataFrame:
    """Row-level cleaning of a dimension: INT key, parsed dates, key state and
    a bad-date flag; columns stay in stored order, extra raw columns kept. The
    original text of each cleaned column stays under its ``raw_name``.

    The cleaned values are computed in their own projection and the flags
    read them from there, so each regex runs once per row.
    """
    key = dim.key_column
    tmp_key = f"_clean_{key}"
    cleaned = {tmp_key: dim.key.clean(F.col(key))}
    for rule in dim.dates:
        cleaned[f"_clean_{rule.column}"] = parse_date(F.col(rule.column), rule.order)
    step = raw.withColumns(cleaned)
    bad_date = F.lit(False)
    for rule in dim.dates:
        bad_date = bad_date | (F.col(rule.column).isNotNull() & F.col(f"_clean_{rule.column}").isNull())
    step = step.withColumns({KEY_STATE: key_state(F.col(key), F.col(tmp_key)), DATE_BAD: bad_date})
    replaced = {key: F.col(tmp_key)} | {r.column: F.col(f"_clean_{r.column}") for r in dim.dates}
    return step.withColumns(replaced | {raw_name(c): F.col(c) for c in replaced}).drop(*cleaned)


def key_row_counts(rows: DataFrame, key: str, name: str = "_key_rows") -> DataFrame:
    """Rows per non-null cleaned key (partial counts map-side)."""
    return rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(name))


def clean_dimension(raw: DataFrame, dim: DimensionSpec) -> DataFrame:
    """Cleaned dimension rows with ``violation``: the first of 'null_key',
    'bad_key', 'bad_date', 'duplicate_key' (key on more than one row), else null."""
    rows = dimension_rows(raw, dim)
    key = dim.key_column
    counts = key_row_counts(rows, key)
    flagged = rows.join(counts, key, "left")
    violation = (
        F.when(F.col(KEY_STATE) == KEY_NULL, F.lit("null_key"))
        .when(F.col(KEY_STATE) == KEY_BAD, F.lit("bad_key"))
        .when(F.col(DATE_BAD), F.lit("bad_date"))
        .when(F.col("_key_rows") > 1, F.lit("duplicate_key"))
    )
    out_cols = [c for c in raw.columns]
    return flagged.select(*out_cols, violation.alias(VIOLATION))


def dimension_keys(raw: DataFrame, dim: DimensionSpec) -> DataFrame:
    """Distinct non-null cleaned keys of a dimension (all rows count)."""
    key = dim.key_column
    return (
        raw.select(dim.key.clean(F.col(key)).alias("key_value"))
        .where(F.col("key_value").isNotNull())
        .distinct()
    )


def fact_rows(raw_fact: DataFrame, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Fact rows with the four keys cleaned to INT, one key state per key, and
    the original key texts under their ``raw_name``."""
    cleaned = {f"_clean_{r.column}": r.clean(F.col(r.column)) for r in spec.fact_keys}
    step = raw_fact.withColumns(cleaned)
    states = {
        _key_state_col(r.column): key_state(F.col(r.column), F.col(f"_clean_{r.column}")) for r in spec.fact_keys
    }
    step = step.withColumns(states | {raw_name(r.column): F.col(r.column) for r in spec.fact_keys})
    return step.withColumns({r.column: F.col(f"_clean_{r.column}") for r in spec.fact_keys}).drop(*cleaned)


def orphan_keys(fact: DataFrame, key: str, parent_keys: DataFrame) -> DataFrame:
    """Distinct non-null fact keys absent from ``parent_keys`` (``key_value``)."""
    fact_keys = fact.where(F.col(key).isNotNull()).select(F.col(key).alias("key_value")).distinct()
    return fact_keys.join(parent_keys, "key_value", "left_anti")


def flag_orphans(fact: DataFrame, spec: StarSpec, parent_keys: dict[str, DataFrame]) -> DataFrame:
    """Add ``_orphan_<col>`` per foreign key: the cleaned key is absent from the parent.

    Each orphan set comes from one narrow aggregation (the scan reads only
    that key column, and the partial aggregate reduces it to distinct keys
    before the shuffle), anti-joined with the parent's keys, and is written. A
    small written table is broadcast, so fact rows stay where they are; a large
    one is sort-merged with plain shuffles, whose skewed partitions are split.
    """
    return flag_orphans_from(fact, spec, written(orphan_table(fact, spec, parent_keys), "orphan-keys"))


def orphan_table(fact: DataFrame, spec: StarSpec, parent_keys: dict[str, DataFrame]) -> DataFrame:
    """All orphan keys in one small table: ``column_name, key_value``."""
    parts = [
        orphan_keys(fact, fk.column, parent_keys[fk.dimension]).select(F.lit(fk.column).alias("column_name"), "key_value")
        for fk in spec.foreign_keys
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def flag_orphans_from(fact: DataFrame, spec: StarSpec, orphans: DataFrame) -> DataFrame:
    """``_orphan_<col>`` flags from an already computed (written) orphan table."""
    out = fact
    for fk in spec.foreign_keys:
        one = orphans.where(F.col("column_name") == fk.column).select(
            F.col("key_value").alias(fk.column), F.lit(True).alias(f"_orphan_{fk.column}")
        )
        out = out.join(one, fk.column, "left")
    return out


def fact_violation(spec: StarSpec = ECOMMERCE_STAR) -> Column:
    """First failing check, column by column in ``spec.fact_keys`` order:
    null key, then bad key, then orphan."""
    expr = None
    for rule in spec.fact_keys:
        c = rule.column
        st = F.col(_key_state_col(c))
        for cond, label in (
            (st == KEY_NULL, f"null_key:{c}"),
            (st == KEY_BAD, f"bad_key:{c}"),
            (F.coalesce(F.col(f"_orphan_{c}"), F.lit(False)), f"orphan:{c}"),
        ):
            expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def clean_fact(raw_fact: DataFrame, parent_keys: dict[str, DataFrame], spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Fact rows with cleaned INT keys and ``violation`` against the given parent key sets."""
    rows = fact_rows(raw_fact, spec)
    flagged = flag_orphans(rows, spec, parent_keys)
    return flagged.select(*raw_fact.columns, fact_violation(spec).alias(VIOLATION))


# ---------------------------------------------------------------- jobs


def _clean_dim_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    dim = ECOMMERCE_STAR.dimension(name)
    return clean_dimension(read_raw(spark, source_dir, name), dim)


def clean_cust_dimen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with ``Cust_id`` as INT and a violation label per row."""
    return _clean_dim_job(spark, source_dir, "cust_dimen")


def clean_orders_dimen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order dimension with ``Ord_id`` as INT, ``Order_Date`` as DATE and a violation label."""
    return _clean_dim_job(spark, source_dir, "orders_dimen")


def clean_prod_dimen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension with ``Prod_id`` as INT and a violation label per row."""
    return _clean_dim_job(spark, source_dir, "prod_dimen")


def clean_shipping_dimen(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipment dimension with ``Ship_id`` as INT, ``Ship_Date`` as DATE and a violation label."""
    return _clean_dim_job(spark, source_dir, "shipping_dimen")


def all_dimension_keys(spark: SparkSession, source_dir: str, spec: StarSpec = ECOMMERCE_STAR) -> dict[str, DataFrame]:
    return {d.name: dimension_keys(read_raw(spark, source_dir, d.name), d) for d in spec.dimensions}


def clean_market_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with INT keys and the first null, bad or orphan key found."""
    raw = read_raw(spark, source_dir, "market_fact")
    return clean_fact(raw, all_dimension_keys(spark, source_dir))


# ------------------------------------------------------ reference SQL (DuckDB)


def _dimension_sql(dim: DimensionSpec) -> str:
    key = dim.key_column
    kexpr = sqlrules.key_for(key, f"r.{key}")
    cols = []
    date_bad = "FALSE"
    for c in dim.columns:
        if c == key:
            cols.append(f"r._k AS {key}")
        elif any(d.column == c for d in dim.dates):
            cols.append(f"{sqlrules.parse_date('r.' + c)} AS {c}")
            date_bad = f"(r.{c} IS NOT NULL AND {sqlrules.parse_date('r.' + c)} IS NULL)"
        else:
            cols.append(f"r.{c}")
    return f"""
WITH r AS (SELECT *, {kexpr} AS _k FROM {dim.name} r),
c AS (SELECT _k, count(*) AS n FROM r WHERE _k IS NOT NULL GROUP BY _k)
SELECT {', '.join(cols)},
  CASE WHEN r.{key} IS NULL THEN 'null_key'
       WHEN r._k IS NULL THEN 'bad_key'
       WHEN {date_bad} THEN 'bad_date'
       WHEN c.n > 1 THEN 'duplicate_key' END AS violation
FROM r LEFT JOIN c ON r._k = c._k
"""


CLEANED_CUSTOMERS_SQL = _dimension_sql(ECOMMERCE_STAR.dimension("cust_dimen"))
CLEANED_ORDERS_SQL = _dimension_sql(ECOMMERCE_STAR.dimension("orders_dimen"))
CLEANED_PRODUCTS_SQL = _dimension_sql(ECOMMERCE_STAR.dimension("prod_dimen"))
CLEANED_SHIPMENTS_SQL = _dimension_sql(ECOMMERCE_STAR.dimension("shipping_dimen"))


def dimension_keys_sql(dim: DimensionSpec) -> str:
    """Distinct non-null cleaned keys of a dimension, as ``k``."""
    k = sqlrules.key_for(dim.key_column)
    return f"SELECT DISTINCT {k} AS k FROM {dim.name} WHERE {k} IS NOT NULL"


def _fact_sql(spec: StarSpec = ECOMMERCE_STAR) -> str:
    keys = ", ".join(f"{sqlrules.key_for(r.column, 'f.' + r.column)} AS _k_{r.column}" for r in spec.fact_keys)
    ctes = [f"f AS (SELECT *, {keys} FROM {spec.fact} f)"]
    cases = []
    for fk in spec.foreign_keys:
        dim = spec.dimension(fk.dimension)
        ctes.append(f"d_{fk.column} AS ({dimension_keys_sql(dim)})")
    for r in spec.fact_keys:
        c = r.column
        cases.append(f"WHEN f.{c} IS NULL THEN 'null_key:{c}'")
        cases.append(f"WHEN f._k_{c} IS NULL THEN 'bad_key:{c}'")
        cases.append(f"WHEN f._k_{c} NOT IN (SELECT k FROM d_{c}) THEN 'orphan:{c}'")
    cols = [f"f._k_{c} AS {c}" if c in {r.column for r in spec.fact_keys} else f"f.{c}" for c in spec.fact_columns]
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT {', '.join(cols)},\n  CASE "
        + "\n    ".join(cases) + " END AS violation\nFROM f"
    )


CLEANED_FACT_SQL = _fact_sql()
