"""Load the star into published, key-ordered Parquet tables.

Two loads exist:

* ``run_load_star``: all or nothing. Conversion and key rules are checked on the
  key and date columns alone; only if all checks pass are the tables written
  and switched in, dimensions first, fact last. A failed load writes no table.
* ``run_load_star_quarantine``: publish the accepted part and write every
  rejected row, with its table, reason and original values, to a ``quarantine``
  table. Accepted dimensions are staged first and their keys read back. Fact
  rows are judged once and written with their reason, as dimension rows are; the
  quarantine and the published tables are made from these copies.

Each table is laid out in key order before it is written (range partitions,
sorted within), the fact by customer. Only a customer with more rows than a file
holds spreads over several files. A load is identified by a ``load_id``, by
default made from the delivered files; rerunning a stopped load with the same id
skips tables it already published, publishes those it had written completely and
finishes the rest, so no table ends up with rows twice or missing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions.keys import KEY_BAD, KEY_NULL
from starload.operators.publish import Staged, TableStore, final_name
from starload.operators.transforms import cluster_by_key
from starload.plans.acceptance import (
    REASON,
    ROW_JSON,
    accepted_star,
    dimension_status,
    judged_fact,
    raw_tables,
    rejected_rows,
)
from starload.plans.cleaning import DATE_BAD, KEY_STATE, _key_state_col, dimension_rows, fact_rows
from starload.session import new_work_dir, written
from starload.sources.tables import ROW_ID, table_path
from starload.spec import ECOMMERCE_STAR, DimensionSpec, StarSpec

QUARANTINE = "quarantine"
# Range columns that spread a customer who has more rows than a file over several files.
FACT_TIE_BREAKERS = ("Ord_id", "Ship_id", "Prod_id", "Loaded_At")
ROWS_PER_FILE = 4_000_000

StageHook = Callable[[str], None]


def _noop(_: str) -> None:
    return None


def customer_ordered(fact: DataFrame, key: str, num_files: int | None = None) -> DataFrame:
    """Fact rows in files of disjoint ranges of ``key``. A key spans files only
    when it has more rows than a file's share; there are fewer such keys than files.

    ``fact`` is read several times (key counts, range sampling, the rows), so it
    should be a stored table.
    """
    rows = fact.count()
    files = num_files or max(1, -(-rows // ROWS_PER_FILE))
    if files == 1:
        return cluster_by_key(fact, [key], num_files=1)
    large = [r[key] for r in fact.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > rows / files).collect()]
    ties = [F.when(F.col(key).isin(large), F.col(c)) for c in FACT_TIE_BREAKERS] if large else []
    return cluster_by_key(fact, [key], tie_breakers=ties, num_files=files)


def delivery_id(spark: SparkSession, source_dir: str, spec: StarSpec = ECOMMERCE_STAR) -> str:
    """A load id made from the paths, sizes and times of the delivered files, so
    a new delivery in the same folder is a new load. Only the files' listing is read."""
    paths = [table_path(source_dir, t) for t in spec.table_names]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    found = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"files-{found[0]}-{found[1]}"


# ------------------------------------------------------ quarantining load


def run_load_star_quarantine(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    store: TableStore,
    load_id: str,
    spec: StarSpec = ECOMMERCE_STAR,
    on_stage: StageHook = _noop,
) -> dict[str, str]:
    """Publish the accepted star and the quarantine; returns table -> version.

    Tables already published by this ``load_id`` (an earlier, stopped run)
    are kept as they are; the rest are staged, if that run hadn't done so, and switched in.
    """
    done = {}
    published = store.all_current()
    for t in [d.name for d in spec.dimensions] + [QUARANTINE, spec.fact]:
        cur = published.get(t)
        if cur is not None and load_id in cur["load_ids"]:
            done[t] = cur["version"]

    ready = {t: s for t, s in store.staged_by(load_id).items() if t not in done}
    staged: list[Staged] = []
    statuses = {}

    def judged_dimension(d: DimensionSpec) -> DataFrame:
        if d.name not in statuses:
            statuses[d.name] = written(dimension_status(raw[d.name], d)[1], f"judged-{d.name}")
        return statuses[d.name]

    for d in spec.dimensions:
        if d.name in ready:
            staged.append(ready[d.name])
        elif d.name not in done:
            on_stage(f"stage:{d.name}")
            accepted = judged_dimension(d).where(F.col(REASON).isNull()).select(*[c for c in raw[d.name].columns if c != ROW_ID])
            staged.append(store.stage(cluster_by_key(accepted, [d.key_column]), d.name, load_id=load_id))
            # Facts written before were judged by other dimension keys.
            ready = {t: s for t, s in ready.items() if t not in (QUARANTINE, spec.fact)}

    # Orphans are judged against the kept dimension keys, read back from the
    # staged (or already published) dimension files: one narrow column each.
    versions = {s.table: s.version for s in staged} | done
    kept = {
        d.name: spark.read.parquet(*store.version_paths(d.name, versions[d.name])).select(
            F.col(d.key_column).alias("key_value")
        )
        for d in spec.dimensions
    }
    if {QUARANTINE, spec.fact} - done.keys() - ready.keys():
        on_stage("stage:judged")
        judged = written(judged_fact(raw[spec.fact], kept, spec), "judged-fact")

    if QUARANTINE in ready:
        staged.append(ready[QUARANTINE])
    elif QUARANTINE not in done:
        rejected = judged.where(F.col(REASON).isNotNull()).select(F.lit(spec.fact).alias("table_name"), REASON, ROW_JSON)
        for d in spec.dimensions:
            cols = [c for c in raw[d.name].columns if c != ROW_ID]
            rejected = rejected.unionByName(rejected_rows(judged_dimension(d), d.name, cols))
        on_stage(f"stage:{QUARANTINE}")
        staged.append(store.stage(rejected, QUARANTINE, load_id=load_id))

    if spec.fact in ready:
        staged.append(ready[spec.fact])
    elif spec.fact not in done:
        accepted_fact = judged.where(F.col(REASON).isNull()).select(*spec.fact_columns)
        on_stage(f"stage:{spec.fact}")
        staged.append(store.stage(customer_ordered(accepted_fact, spec.cluster_key), spec.fact, load_id=load_id))

    # Dimensions first, then the quarantine, the fact last.
    for s in staged:
        on_stage(f"commit:{s.table}")
        store.commit([s], load_id)
    return {s.table: s.version for s in staged} | done


def load_star_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantining load into a fresh folder; returns the published fact table."""
    return quarantined_star(spark, source_dir, "load_star_quarantine").read(ECOMMERCE_STAR.fact)


def quarantined_star(spark: SparkSession, source_dir: str, label: str) -> TableStore:
    """A fresh store that holds the accepted star and the quarantine of ``source_dir``."""
    store = TableStore(spark, new_work_dir(spark, label))
    run_load_star_quarantine(spark, raw_tables(spark, source_dir), store, delivery_id(spark, source_dir))
    return store


def published_counts(store: TableStore, tables: list[str]) -> DataFrame:
    frames = [store.read(t).agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows")) for t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def resume_star_load(spark: SparkSession, source_dir: str, target: str, load_id: str | None = None) -> DataFrame:
    """Finish (or run) the quarantining load into ``target`` and count each published table.

    A run that stopped part-way leaves its finished tables published under the
    same load id; this run publishes only the rest. Without ``load_id`` the
    delivered files decide: the same files resume, changed ones load anew.
    """
    store = TableStore(spark, target)
    run_load_star_quarantine(spark, raw_tables(spark, source_dir), store, load_id or delivery_id(spark, source_dir))
    names = [d.name for d in ECOMMERCE_STAR.dimensions] + [ECOMMERCE_STAR.fact, QUARANTINE]
    return published_counts(store, names)


# ------------------------------------------------------ all-or-nothing load


def run_load_star(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    store: TableStore,
    load_id: str,
    spec: StarSpec = ECOMMERCE_STAR,
) -> list[tuple[str, int]]:
    """Clean and check the star; stage and publish it only if every check passes.

    Returns the ``(check_name, violations)`` pairs.
    """
    # Every check reads only the key and date columns it needs; nothing is written before all pass.
    counts: dict[str, int] = {}
    cleaned: dict[str, DataFrame] = {}
    for d in spec.dimensions:
        rows = dimension_rows(raw[d.name], d)
        found = rows.agg(
            F.count_if(F.col(KEY_STATE) == KEY_NULL).alias("null"),
            F.count_if(F.col(KEY_STATE) == KEY_BAD).alias("bad"),
            *[F.count_if(F.col(DATE_BAD)).alias("date") for _ in d.dates[:1]],
        ).first()
        counts[f"not_null:{d.name}.{d.key_column}"] = found["null"]
        counts[f"convert:{d.name}.{d.key_column}"] = found["bad"]
        for r in d.dates:
            counts[f"date:{d.name}.{r.column}"] = found["date"]
        cleaned[d.name] = rows.select(*[c for c in raw[d.name].columns if c != ROW_ID])

    rows = fact_rows(raw[spec.fact], spec)
    metrics = []
    for r in spec.fact_keys:
        st = F.col(_key_state_col(r.column))
        metrics += [F.count_if(st == KEY_NULL).alias(f"n_{r.column}"), F.count_if(st == KEY_BAD).alias(f"b_{r.column}")]
    found = rows.agg(*metrics).first()
    for r in spec.fact_keys:
        counts[f"not_null:{spec.fact}.{r.column}"] = found[f"n_{r.column}"]
        counts[f"convert:{spec.fact}.{r.column}"] = found[f"b_{r.column}"]
    cleaned[spec.fact] = rows.select(*spec.fact_columns)

    checks = []
    for d in spec.dimensions:
        per_key = cleaned[d.name].groupBy(F.col(d.key_column).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        checks.append(
            per_key.agg(
                F.lit(d.pk_name).alias("check_name"),
                F.coalesce(
                    F.sum(F.when(F.col("k").isNull(), F.col("n")).when(F.col("n") > 1, 1).otherwise(0)), F.lit(0)
                ).cast("bigint").alias("violations"),
            )
        )
    fact_keys = cleaned[spec.fact].select(
        F.explode(F.array(*[F.struct(F.lit(fk.column).alias("c"), F.col(fk.column).alias("k")) for fk in spec.foreign_keys])).alias("e")
    ).select("e.*").where(F.col("k").isNotNull()).groupBy("c", "k").agg(F.count(F.lit(1)).alias("n"))
    dim_keys = None
    for fk in spec.foreign_keys:
        d = spec.dimension(fk.dimension)
        part = cleaned[d.name].select(F.lit(fk.column).alias("c"), F.col(d.key_column).alias("k"))
        dim_keys = part if dim_keys is None else dim_keys.unionByName(part)
    orphans = fact_keys.join(dim_keys.where(F.col("k").isNotNull()).distinct(), ["c", "k"], "left_anti")
    for fk in spec.foreign_keys:
        checks.append(
            orphans.where(F.col("c") == fk.column).agg(
                F.lit(fk.name).alias("check_name"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("violations"),
            )
        )
    key_checks = checks[0]
    for c in checks[1:]:
        key_checks = key_checks.unionByName(c)
    for row in key_checks.collect():
        counts[row["check_name"]] = row["violations"]

    if all(v == 0 for v in counts.values()):
        staged = [store.stage(cluster_by_key(cleaned[d.name], [d.key_column]), d.name) for d in spec.dimensions]
        staged.append(store.stage(customer_ordered(cleaned[spec.fact], spec.cluster_key), spec.fact))
        store.commit(staged, load_id)
    return list(counts.items())


def load_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """All-or-nothing load into a fresh folder: its checks and whether the star was published."""
    store = TableStore(spark, new_work_dir(spark, "load_star"))
    results = run_load_star(spark, raw_tables(spark, source_dir), store, delivery_id(spark, source_dir))
    published = all(v == 0 for _, v in results)
    return spark.createDataFrame(
        [(name, int(v), published) for name, v in results],
        "check_name STRING, violations BIGINT, published BOOLEAN",
    )


# ------------------------------------------------------ publish and layout


def publish_tables(store: TableStore, tables: list[tuple[str, DataFrame]], keys: dict[str, str], load_id: str = "") -> list[Staged]:
    """Stage every table in key order under its final name, then switch them
    in the given order (pass dimensions first, fact last)."""
    staged = []
    for name, df in tables:
        order = customer_ordered if final_name(name) == ECOMMERCE_STAR.fact else lambda rows, key: cluster_by_key(rows, [key])
        staged.append(store.stage(order(df, keys[final_name(name)]), name))
    store.commit(staged, load_id)
    return staged


def published_star(spark: SparkSession, source_dir: str) -> tuple[TableStore, dict[str, str], list[Staged]]:
    """The accepted star published from its import names: store, key of each table, versions."""
    star = accepted_star(spark, source_dir)
    imported = [
        ("cust_dimen", star.dimensions["cust_dimen"]),
        ("orders_dimen", star.dimensions["orders_dimen"]),
        ("prod_dimen$", star.dimensions["prod_dimen"]),
        ("shipping_dimen", star.dimensions["shipping_dimen"]),
        ("market_fact$", written(star.fact, "accepted-fact")),
    ]
    keys = {d.name: d.key_column for d in ECOMMERCE_STAR.dimensions} | {ECOMMERCE_STAR.fact: ECOMMERCE_STAR.cluster_key}
    store = TableStore(spark, new_work_dir(spark, "publish_star"))
    return store, keys, publish_tables(store, imported, keys)


def publish_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the accepted star from its import names (``market_fact$``,
    ``prod_dimen$``) under final names, and read back rows and key range."""
    store, keys, staged = published_star(spark, source_dir)
    frames = []
    for s in staged:
        k = keys[s.table]
        frames.append(
            store.read(s.table).agg(
                F.lit(s.table).alias("table_name"),
                F.lit(k).alias("key_column"),
                F.count(F.lit(1)).alias("rows"),
                F.min(k).cast("int").alias("min_key"),
                F.max(k).cast("int").alias("max_key"),
            )
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_clustered_fact(
    spark: SparkSession, source_dir: str, store: TableStore, num_files: int | None = None
) -> DataFrame:
    fact = written(accepted_star(spark, source_dir).fact, "accepted-fact")
    staged = store.stage(customer_ordered(fact, ECOMMERCE_STAR.cluster_key, num_files), ECOMMERCE_STAR.fact)
    store.commit([staged])
    return store.read(ECOMMERCE_STAR.fact)


def cluster_fact_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accepted fact rewritten in customer order (files in disjoint key ranges), read back."""
    return write_clustered_fact(spark, source_dir, TableStore(spark, new_work_dir(spark, "cluster_fact")))


def file_layout(df: DataFrame, key: str) -> DataFrame:
    """Per data file: rows, key range, and whether it overlaps an earlier file's range.

    The per-file rows are few (one per file), so the running maximum over
    them is cheap.
    """
    from pyspark.sql import Window

    per_file = df.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("rows"), F.min(key).alias("min_key"), F.max(key).alias("max_key")
    )
    w = Window.orderBy("min_key", "max_key", "file_path").rowsBetween(Window.unboundedPreceding, -1)
    prev_max = F.max("max_key").over(w)
    return per_file.select(
        "file_path",
        "rows",
        F.col("min_key").cast("int").alias("min_key"),
        F.col("max_key").cast("int").alias("max_key"),
        F.coalesce(F.col("min_key") < prev_max, F.lit(False)).alias("overlaps_previous"),
    )


def layout_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the customer-clustered fact table is laid out, file by file."""
    fact = cluster_fact_by_customer(spark, source_dir)
    return file_layout(fact, ECOMMERCE_STAR.cluster_key)


def table_space(store: TableStore, tables: list[str]) -> DataFrame:
    """Rows, data files and bytes per published table, with a total row (null
    name). Files are listed, not read, so those without rows count too."""
    parts = None
    for t in tables:
        name, none = F.lit(final_name(t)).alias("table_name"), F.lit(0).cast("long")
        files = store.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(store.current_paths(t))
        rows = store.read(t).agg(name, F.count(F.lit(1)).alias("rows"), none.alias("files"), none.alias("bytes"))
        space = files.agg(name, none.alias("rows"), F.count("path").alias("files"), F.coalesce(F.sum("length"), none).alias("bytes"))
        parts = rows.unionByName(space) if parts is None else parts.unionByName(rows).unionByName(space)
    return parts.rollup("table_name").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("rows", "files", "bytes")])


def space_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows, files and bytes of the five tables a quarantining load publishes, and their total."""
    return table_space(quarantined_star(spark, source_dir, "space_report"), list(ECOMMERCE_STAR.table_names))
