"""Key rule checks over the raw star: not null, convertible, unique, referenced.

Each check lists or counts the violations of one rule declared for the star
(``pk_1``..``pk_4`` on the dimensions, ``fk_1``..``fk_4`` from the fact) and
returns only aggregated keys or counts, never whole tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.constraints import distinct_keys, foreign_key_violations, primary_key_violations
from starload.operators.transforms import filter_rows, project_alias
from starload.plans import sqlrules
from starload.plans.cleaning import dimension_rows, fact_rows
from starload.plans.keyframes import all_key_columns, stack_keys
from starload.sources.tables import read_raw, read_raw_star
from starload.spec import ECOMMERCE_STAR, DimensionSpec, StarSpec

PK_TYPE = "PRIMARY_KEY_CONSTRAINT"
FK_TYPE = "FOREIGN_KEY_CONSTRAINT"
# Short constraint kinds of a catalog: check, foreign key, primary key, unique, default.
KIND_OF_TYPE = {
    "CHECK_CONSTRAINT": "C",
    "FOREIGN_KEY_CONSTRAINT": "F",
    "PRIMARY_KEY_CONSTRAINT": "PK",
    "UNIQUE_CONSTRAINT": "UQ",
    "DEFAULT_CONSTRAINT": "D",
}


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ------------------------------------------------------------- primary keys


def dimension_pk_violations(raw_dim: DataFrame, dim: DimensionSpec) -> DataFrame:
    rows = dimension_rows(raw_dim, dim).select(*raw_dim.columns)
    return primary_key_violations(rows, dim.key_column)


def _check_pk_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    dim = ECOMMERCE_STAR.dimension(name)
    return dimension_pk_violations(read_raw(spark, source_dir, name), dim)


def check_pk_cust(spark: SparkSession, source_dir: str) -> DataFrame:
    """pk_1: customer keys held by several rows, and the null-key rows."""
    return _check_pk_job(spark, source_dir, "cust_dimen")


def check_pk_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """pk_2: order keys held by several rows, and the null-key rows."""
    return _check_pk_job(spark, source_dir, "orders_dimen")


def check_pk_prod(spark: SparkSession, source_dir: str) -> DataFrame:
    """pk_3: product keys held by several rows, and the null-key rows."""
    return _check_pk_job(spark, source_dir, "prod_dimen")


def check_pk_ship(spark: SparkSession, source_dir: str) -> DataFrame:
    """pk_4: shipment keys held by several rows, and the null-key rows."""
    return _check_pk_job(spark, source_dir, "shipping_dimen")


# ------------------------------------------------------------- foreign keys


def _check_fk_job(spark: SparkSession, source_dir: str, column: str) -> DataFrame:
    fk = next(f for f in ECOMMERCE_STAR.foreign_keys if f.column == column)
    dim = ECOMMERCE_STAR.dimension(fk.dimension)
    fact = fact_rows(read_raw(spark, source_dir, ECOMMERCE_STAR.fact))
    parent = dimension_rows(read_raw(spark, source_dir, dim.name), dim)
    return foreign_key_violations(fact, column, parent, dim.key_column)


def check_fk_cust(spark: SparkSession, source_dir: str) -> DataFrame:
    """fk_1: fact customer keys missing from the customer dimension, with fact row counts."""
    return _check_fk_job(spark, source_dir, "Cust_id")


def check_fk_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """fk_2: fact order keys missing from the order dimension, with fact row counts."""
    return _check_fk_job(spark, source_dir, "Ord_id")


def check_fk_prod(spark: SparkSession, source_dir: str) -> DataFrame:
    """fk_3: fact product keys missing from the product dimension, with fact row counts."""
    return _check_fk_job(spark, source_dir, "Prod_id")


def check_fk_ship(spark: SparkSession, source_dir: str) -> DataFrame:
    """fk_4: fact shipment keys missing from the shipment dimension, with fact row counts."""
    return _check_fk_job(spark, source_dir, "Ship_id")


# ------------------------------------------------------- conversion reports


def retype_int_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct non-null raw key texts of all eight key columns that cannot
    become a 32-bit integer, with the rows holding each."""
    keys = all_key_columns(read_raw_star(spark, source_dir))
    return (
        keys.where(F.col("raw").isNotNull() & F.col("key").isNull())
        .groupBy("table_name", "column_name", F.col("raw").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def null_and_bad_counts(raw: dict[str, DataFrame], spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """``table_name, column_name, null_rows, bad_rows`` for the eight key columns.

    One global aggregate per table (always one row, so zero counts appear),
    then unpivoted; the fact's four keys share one scan.
    """
    frames = []
    tables = [(d.name, [d.key]) for d in spec.dimensions] + [(spec.fact, list(spec.fact_keys))]
    for table, rules in tables:
        aggs = []
        for r in rules:
            raw_c = F.col(r.column)
            aggs.append(F.count_if(raw_c.isNull()).alias(f"n_{r.column}"))
            aggs.append(F.count_if(raw_c.isNotNull() & r.clean(raw_c).isNull()).alias(f"b_{r.column}"))
        one = raw[table].agg(*aggs)
        entries = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(r.column).alias("column_name"),
                F.col(f"n_{r.column}").alias("null_rows"),
                F.col(f"b_{r.column}").alias("bad_rows"),
            )
            for r in rules
        ]
        frames.append(one.select(F.explode(F.array(*entries)).alias("e")).select("e.*"))
    return _union(frames)


def not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null and unconvertible raw keys per key column, zero counts included."""
    return null_and_bad_counts(read_raw_star(spark, source_dir))


def key_collisions_after_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension keys reached from two or more distinct raw texts (e.g. Cust_7 and Cust_007).

    Spellings are first reduced to distinct (key, text) pairs, so only the
    handful of texts per key is ever gathered into a list.
    """
    raw = read_raw_star(spark, source_dir)
    keys = _union([stack_keys(raw[d.name], d.name, [d.key]) for d in ECOMMERCE_STAR.dimensions])
    spellings = (
        keys.where(F.col("key").isNotNull())
        .groupBy("table_name", "key", "raw")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return (
        spellings.groupBy("table_name", F.col("key").alias("key_value"))
        .agg(
            F.count(F.lit(1)).alias("_texts"),
            F.sort_array(F.collect_list("raw")).alias("raw_values"),
            F.sum("rows").cast("bigint").alias("rows"),
        )
        .where(F.col("_texts") >= 2)
        .select("table_name", "key_value", "raw_values", "rows")
    )


# ------------------------------------------------------ constraint catalog


def pk_violation_count(raw_dim: DataFrame, dim: DimensionSpec) -> DataFrame:
    """One row: duplicated keys plus rows whose cleaned key is null."""
    per_key = raw_dim.groupBy(dim.key.clean(F.col(dim.key_column)).alias("k")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_key.agg(
        F.coalesce(
            F.sum(F.when(F.col("k").isNull(), F.col("n")).when(F.col("n") > 1, F.lit(1)).otherwise(F.lit(0))),
            F.lit(0),
        ).cast("bigint").alias("violations")
    )


def constraint_violations(raw: dict[str, DataFrame], spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """The star's eight constraints: ``name, type_desc, schema_name, table_name, violations``."""
    frames = []
    for d in spec.dimensions:
        frames.append(
            pk_violation_count(raw[d.name], d).select(
                F.lit(d.pk_name).alias("name"),
                F.lit(PK_TYPE).alias("type_desc"),
                F.lit(spec.schema_name).alias("schema_name"),
                F.lit(d.name).alias("table_name"),
                "violations",
            )
        )
    fact = fact_rows(raw[spec.fact], spec)
    for fk in spec.foreign_keys:
        d = spec.dimension(fk.dimension)
        parent = dimension_rows(raw[d.name], d)
        frames.append(
            foreign_key_violations(fact, fk.column, parent, d.key_column)
            .agg(F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("bigint").alias("violations"))
            .select(
                F.lit(fk.name).alias("name"),
                F.lit(FK_TYPE).alias("type_desc"),
                F.lit(spec.schema_name).alias("schema_name"),
                F.lit(spec.fact).alias("table_name"),
                "violations",
            )
        )
    return _union(frames)


def constraint_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every key constraint of the star with its current violation count."""
    return constraint_violations(read_raw_star(spark, source_dir))


def constraint_kind() -> F.Column:
    m = F.create_map(*[x for k, v in KIND_OF_TYPE.items() for x in (F.lit(k), F.lit(v))])
    return m[F.col("type_desc")]


def list_fact_constraints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Constraints whose parent is the fact table, of kind C, F, PK, UQ or D."""
    audit = constraint_audit(spark, source_dir)
    rows = project_alias(audit, "name", "type_desc", "schema_name", "table_name", kind=constraint_kind())
    picked = filter_rows(rows, equals={"table_name": ECOMMERCE_STAR.fact}, members={"kind": ["C", "F", "PK", "UQ", "D"]})
    return picked.select("name", "type_desc", "schema_name")


def unreferenced_dimension_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension: distinct keys and how many of them no fact row uses.

    Each dimension's distinct keys meet the distinct values of its one fact
    key column, each read alone and reduced before the shuffle.
    """
    raw = read_raw_star(spark, source_dir)
    fact = fact_rows(raw[ECOMMERCE_STAR.fact])
    frames = []
    for fk in ECOMMERCE_STAR.foreign_keys:
        d = ECOMMERCE_STAR.dimension(fk.dimension)
        dim_keys = distinct_keys(dimension_rows(raw[d.name], d), d.key_column)
        used = distinct_keys(fact, fk.column).withColumn("_used", F.lit(True))
        frames.append(
            dim_keys.join(used, "key_value", "left").agg(
                F.lit(d.name).alias("table_name"),
                F.count(F.lit(1)).alias("keys"),
                F.count_if(F.col("_used").isNull()).alias("unreferenced"),
            )
        )
    return _union(frames)


# ------------------------------------------------------ reference SQL (DuckDB)


def _cleaned_select(dim: DimensionSpec) -> str:
    cols = []
    for c in dim.columns:
        if c == dim.key_column:
            cols.append(f"{sqlrules.key_for(c)} AS {c}")
        elif any(r.column == c for r in dim.dates):
            cols.append(f"{sqlrules.parse_date(c)} AS {c}")
        else:
            cols.append(c)
    return f"SELECT {', '.join(cols)} FROM {dim.name}"


def _pk_sql(name: str) -> str:
    dim = ECOMMERCE_STAR.dimension(name)
    cols = ", ".join(dim.columns)
    return f"""
WITH r AS ({_cleaned_select(dim)}),
per_row AS (SELECT {cols}, count(*) AS n FROM r GROUP BY {cols}),
per_key AS (SELECT {dim.key_column} AS key_value, CAST(sum(n) AS BIGINT) AS rows,
                   count(*) AS distinct_rows FROM per_row GROUP BY {dim.key_column})
SELECT key_value, rows, distinct_rows FROM per_key WHERE key_value IS NULL OR rows > 1
"""


DUPLICATE_CUSTOMER_KEYS_SQL = _pk_sql("cust_dimen")
DUPLICATE_ORDER_KEYS_SQL = _pk_sql("orders_dimen")
DUPLICATE_PRODUCT_KEYS_SQL = _pk_sql("prod_dimen")
DUPLICATE_SHIPMENT_KEYS_SQL = _pk_sql("shipping_dimen")


def _fk_sql(column: str) -> str:
    fk = next(f for f in ECOMMERCE_STAR.foreign_keys if f.column == column)
    dim = ECOMMERCE_STAR.dimension(fk.dimension)
    return f"""
WITH f AS (SELECT {sqlrules.key_for(column)} AS k FROM {ECOMMERCE_STAR.fact}),
d AS (SELECT DISTINCT {sqlrules.key_for(dim.key_column)} AS k FROM {dim.name})
SELECT k AS key_value, count(*) AS fact_rows FROM f
WHERE k IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d WHERE d.k = f.k)
GROUP BY k
"""


ORPHAN_CUSTOMER_KEYS_SQL = _fk_sql("Cust_id")
ORPHAN_ORDER_KEYS_SQL = _fk_sql("Ord_id")
ORPHAN_PRODUCT_KEYS_SQL = _fk_sql("Prod_id")
ORPHAN_SHIPMENT_KEYS_SQL = _fk_sql("Ship_id")


def _key_columns_sql() -> list[tuple[str, str]]:
    out = [(d.name, d.key_column) for d in ECOMMERCE_STAR.dimensions]
    out += [(ECOMMERCE_STAR.fact, r.column) for r in ECOMMERCE_STAR.fact_keys]
    return out


UNCONVERTIBLE_KEY_TEXTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS raw_value, count(*) AS rows "
    f"FROM {t} WHERE {c} IS NOT NULL AND {sqlrules.key_for(c)} IS NULL GROUP BY {c}"
    for t, c in _key_columns_sql()
)

NULL_AND_BAD_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {sqlrules.key_for(c)} IS NULL) AS bad_rows FROM {t}"
    for t, c in _key_columns_sql()
)

KEY_COLLISIONS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{d.name}' AS table_name, k AS key_value, list_sort(list(DISTINCT raw)) AS raw_values, "
    f"count(*) AS rows FROM (SELECT {d.key_column} AS raw, {sqlrules.key_for(d.key_column)} AS k FROM {d.name}) "
    f"WHERE k IS NOT NULL GROUP BY k HAVING count(DISTINCT raw) >= 2"
    for d in ECOMMERCE_STAR.dimensions
)


def _audit_sql() -> str:
    parts = []
    for d in ECOMMERCE_STAR.dimensions:
        k = sqlrules.key_for(d.key_column)
        parts.append(
            f"SELECT '{d.pk_name}' AS name, '{PK_TYPE}' AS type_desc, 'dbo' AS schema_name, '{d.name}' AS table_name, "
            f"CAST(coalesce(sum(CASE WHEN k IS NULL THEN n WHEN n > 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS violations "
            f"FROM (SELECT {k} AS k, count(*) AS n FROM {d.name} GROUP BY 1)"
        )
    for fk in ECOMMERCE_STAR.foreign_keys:
        d = ECOMMERCE_STAR.dimension(fk.dimension)
        parts.append(
            f"SELECT '{fk.name}', '{FK_TYPE}', 'dbo', '{ECOMMERCE_STAR.fact}', "
            f"(SELECT count(*) FROM {ECOMMERCE_STAR.fact} f WHERE {sqlrules.key_for(fk.column, 'f.' + fk.column)} IS NOT NULL "
            f"AND {sqlrules.key_for(fk.column, 'f.' + fk.column)} NOT IN "
            f"(SELECT {sqlrules.key_for(d.key_column)} FROM {d.name} WHERE {sqlrules.key_for(d.key_column)} IS NOT NULL))"
        )
    return "\nUNION ALL\n".join(parts)


CONSTRAINT_AUDIT_SQL = _audit_sql()

FACT_CONSTRAINTS_SQL = f"""
SELECT name, type_desc, schema_name FROM ({CONSTRAINT_AUDIT_SQL})
WHERE table_name = 'market_fact'
  AND (CASE type_desc WHEN 'CHECK_CONSTRAINT' THEN 'C' WHEN 'FOREIGN_KEY_CONSTRAINT' THEN 'F'
       WHEN 'PRIMARY_KEY_CONSTRAINT' THEN 'PK' WHEN 'UNIQUE_CONSTRAINT' THEN 'UQ'
       WHEN 'DEFAULT_CONSTRAINT' THEN 'D' END) IN ('C', 'F', 'PK', 'UQ', 'D')
"""


def _unreferenced_sql() -> str:
    parts = []
    for fk in ECOMMERCE_STAR.foreign_keys:
        d = ECOMMERCE_STAR.dimension(fk.dimension)
        dk = sqlrules.key_for(d.key_column)
        fkx = sqlrules.key_for(fk.column)
        parts.append(
            f"SELECT '{d.name}' AS table_name, count(*) AS keys, "
            f"count(*) FILTER (WHERE k NOT IN (SELECT {fkx} FROM {ECOMMERCE_STAR.fact} WHERE {fkx} IS NOT NULL)) AS unreferenced "
            f"FROM (SELECT DISTINCT {dk} AS k FROM {d.name} WHERE {dk} IS NOT NULL)"
        )
    return "\nUNION ALL\n".join(parts)


UNREFERENCED_KEYS_SQL = _unreferenced_sql()


# ------------------------------------------------------ shipment to order links

LINK_STATUSES = ("null", "unknown", "mismatch", "ok")


def shipment_link_status(ships: DataFrame, orders: DataFrame, fact: DataFrame) -> DataFrame:
    """Each shipment row with ``status``: 'null' (no business order number),
    'unknown' (the number names no order), 'mismatch' (a fact row of this
    shipment names an order whose rows carry another number) or 'ok'.

    The fact is reduced to its distinct (shipment, order) key pairs before any
    join, and then to one (min, max) pair of linked order numbers per shipment.
    """
    ord_rule = ECOMMERCE_STAR.dimension("orders_dimen").key
    ship_rule = ECOMMERCE_STAR.dimension("shipping_dimen").key
    known = orders.where(F.col("Order_ID").isNotNull()).select(F.col("Order_ID").alias("_oid"), F.lit(True).alias("_known")).distinct()
    order_numbers = (
        orders.select(ord_rule.clean(F.col("Ord_id")).alias("k"), F.col("Order_ID").alias("x"))
        .where(F.col("k").isNotNull() & F.col("x").isNotNull())
        .distinct()
    )
    pairs = (
        fact.select(
            ship_rule.clean(F.col("Ship_id")).alias("s"), ord_rule.clean(F.col("Ord_id")).alias("k")
        )
        .where(F.col("s").isNotNull() & F.col("k").isNotNull())
        .distinct()
    )
    linked = pairs.join(order_numbers, "k").groupBy("s").agg(F.min("x").alias("_lo"), F.max("x").alias("_hi"))
    s = ships.withColumn("s", ship_rule.clean(F.col("Ship_id")))
    judged = s.join(known, s["Order_ID"] == known["_oid"], "left").join(linked, "s", "left")
    status = (
        F.when(F.col("Order_ID").isNull(), F.lit("null"))
        .when(F.col("_known").isNull(), F.lit("unknown"))
        .when((F.col("_lo") != F.col("Order_ID")) | (F.col("_hi") != F.col("Order_ID")), F.lit("mismatch"))
        .otherwise(F.lit("ok"))
    )
    return judged.withColumn("status", status)


def shipment_order_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shipments counted by how their business order number links to the orders and facts."""
    judged = shipment_link_status(
        read_raw(spark, source_dir, "shipping_dimen"),
        read_raw(spark, source_dir, "orders_dimen"),
        read_raw(spark, source_dir, "market_fact"),
    )
    one = judged.agg(*[F.count_if(F.col("status") == s).alias(s) for s in LINK_STATUSES])
    entries = [F.struct(F.lit(s).alias("status"), F.col(f"`{s}`").alias("shipments")) for s in LINK_STATUSES]
    return one.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


SHIPMENT_LINKS_SQL = f"""
WITH s AS (SELECT {sqlrules.key_for('Ship_id')} AS s, Order_ID FROM shipping_dimen),
om AS (SELECT DISTINCT {sqlrules.key_for('Ord_id')} AS k, Order_ID AS x FROM orders_dimen
       WHERE {sqlrules.key_for('Ord_id')} IS NOT NULL AND Order_ID IS NOT NULL),
p AS (SELECT DISTINCT {sqlrules.key_for('Ship_id')} AS s, {sqlrules.key_for('Ord_id')} AS k FROM market_fact),
l AS (SELECT DISTINCT p.s, om.x FROM p JOIN om ON p.k = om.k WHERE p.s IS NOT NULL),
j AS (SELECT CASE WHEN s.Order_ID IS NULL THEN 'null'
              WHEN s.Order_ID NOT IN (SELECT Order_ID FROM orders_dimen WHERE Order_ID IS NOT NULL) THEN 'unknown'
              WHEN EXISTS (SELECT 1 FROM l WHERE l.s = s.s AND l.x <> s.Order_ID) THEN 'mismatch'
              ELSE 'ok' END AS status FROM s),
names AS (SELECT * FROM (VALUES ('null'), ('unknown'), ('mismatch'), ('ok')) t(status))
SELECT names.status, count(j.status) AS shipments FROM names LEFT JOIN j ON names.status = j.status GROUP BY names.status
"""
