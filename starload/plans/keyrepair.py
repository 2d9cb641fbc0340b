"""Fill missing keys of quarantined fact rows from accepted rows of the same order or shipment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.publish import TableStore
from starload.plans import sqlrules
from starload.plans.acceptance import ACCEPTED_FACT_SQL, JSON_FORMAT, ROW_JSON, accepted_dimension_sql, accepted_rows
from starload.plans.cleaning import fact_rows
from starload.plans.loading import QUARANTINE, quarantined_star
from starload.session import written
from starload.sources.tables import RAW_SCHEMAS
from starload.spec import ECOMMERCE_STAR, StarSpec

#: Keys that an order or a shipment has in common; a product can't be told from either.
FILLED = ("Ord_id", "Ship_id", "Cust_id")


def agreed_keys(accepted: DataFrame, rows: DataFrame, by: str) -> DataFrame:
    """Per ``by`` key that ``rows`` name, the other keys on which all its accepted rows agree:
    one row with a struct ``of_<by>``, whose fields are null where they differ."""
    wanted = rows.select(by).where(F.col(by).isNotNull()).distinct()
    others = [c for c in FILLED if c != by]
    spans = [f(c).alias(f"{f.__name__}_{c}") for c in others for f in (F.min, F.max)]
    found = accepted.join(wanted, by, "left_semi").groupBy(by).agg(*spans)
    agreed = [F.when(F.col(f"min_{c}") == F.col(f"max_{c}"), F.col(f"min_{c}")).alias(c) for c in others]
    return found.select(by, F.struct(*agreed).alias(f"of_{by}"))


def fill_missing_keys(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """Those of ``rows`` (cleaned keys) of which a key was filled, with ``repaired``, the names of the filled keys.

    A row is compared with the accepted rows of its order or, if that is missing, of its
    shipment. Keys that are there never change, even if they are orphans."""
    rows = rows.where(" OR ".join(f"{c} IS NULL" for c in FILLED))
    known = rows.join(agreed_keys(accepted, rows, "Ord_id"), "Ord_id", "left").join(agreed_keys(accepted, rows, "Ship_id"), "Ship_id", "left")
    found = {
        "Ord_id": F.col("of_Ship_id.Ord_id"),
        "Ship_id": F.col("of_Ord_id.Ship_id"),
        "Cust_id": F.when(F.col("Ord_id").isNotNull(), F.col("of_Ord_id.Cust_id")).otherwise(F.col("of_Ship_id.Cust_id")),
    }
    names = F.concat_ws(",", *(F.when(F.col(c).isNull() & value.isNotNull(), c) for c, value in found.items()))
    filled = known.select(*(F.coalesce(c, found[c]).alias(c) if c in found else F.col(c) for c in rows.columns), names.alias("repaired"))
    return filled.where("repaired != ''")


def repair_quarantined_keys(store: TableStore, spec: StarSpec = ECOMMERCE_STAR) -> DataFrame:
    """Publish the quarantined fact rows whose keys are all known once missing ones are filled.

    They leave the quarantine; the others stay there as they are. Returns the published
    rows with ``repaired``. Only rows published before this call are evidence."""
    quarantine = store.current(QUARANTINE)["version"]
    held = store.spark.read.parquet(*store.version_paths(QUARANTINE, quarantine))
    raw = held.where(F.col("table_name") == spec.fact).select(ROW_JSON, F.from_json(ROW_JSON, RAW_SCHEMAS[spec.fact], JSON_FORMAT).alias("r")).select(ROW_JSON, "r.*")
    rows = written(fact_rows(raw, spec).select(ROW_JSON, *spec.fact_columns), "quarantined-fact")
    filled = fill_missing_keys(rows, store.read(spec.fact))
    passed = written(accepted_rows(filled, {d.name: store.read(d.name) for d in spec.dimensions}, spec), "repaired-fact")
    load_id = f"repair-{quarantine}"
    if load_id not in store.current(spec.fact)["load_ids"]:
        store.append(passed.select(*spec.fact_columns), spec.fact, load_id)
    # Rows with the same content have the same outcome, so the content tells which ones leave.
    gone = passed.select(F.lit(spec.fact).alias("table_name"), ROW_JSON).distinct()
    store.commit([store.stage(held.join(gone, ["table_name", ROW_JSON], "left_anti").select(held.columns), QUARANTINE)], load_id, adds=True, replaces=quarantine)
    return passed.select(*spec.fact_columns, "repaired")


def repair_fact_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined fact rows that become valid with keys of the same order or shipment."""
    return repair_quarantined_keys(quarantined_star(spark, source_dir, "repair_fact_keys"))


# ------------------------------------------------------ reference SQL (DuckDB)


def _repaired_sql(spec: StarSpec = ECOMMERCE_STAR) -> str:
    keys = {r.column for r in spec.fact_keys}
    cleaned = ", ".join(f"{sqlrules.key_for(c)} AS {c}" if c in keys else c for c in spec.fact_columns)
    agreed = lambda c: f"CASE WHEN min({c}) = max({c}) THEN min({c}) END AS {c}"
    found = {"Ord_id": "s.Ord_id", "Ship_id": "o.Ship_id", "Cust_id": "CASE WHEN q.Ord_id IS NULL THEN s.Cust_id ELSE o.Cust_id END"}
    columns = ", ".join(f"coalesce(q.{c}, {found[c]}) AS {c}" if c in found else f"q.{c}" for c in spec.fact_columns)
    names = ", ".join(f"CASE WHEN q.{c} IS NULL AND {value} IS NOT NULL THEN '{c}' END" for c, value in found.items())
    known = " AND ".join(f"{fk.column} IN (SELECT {fk.column} FROM ({accepted_dimension_sql(spec.dimension(fk.dimension))}))" for fk in spec.foreign_keys)
    return f"""
WITH f AS ({ACCEPTED_FACT_SQL}), q AS (SELECT {cleaned} FROM {spec.fact}),
o AS (SELECT Ord_id, {agreed('Ship_id')}, {agreed('Cust_id')} FROM f GROUP BY Ord_id),
s AS (SELECT Ship_id, {agreed('Ord_id')}, {agreed('Cust_id')} FROM f GROUP BY Ship_id),
r AS (SELECT {columns}, concat_ws(',', {names}) AS repaired
      FROM q LEFT JOIN o ON q.Ord_id = o.Ord_id LEFT JOIN s ON q.Ship_id = s.Ship_id)
SELECT * FROM r WHERE repaired != '' AND {known}
"""


REPAIRED_FACT_SQL = _repaired_sql()
