"""Publish tables under final names so readers never see a half-written table.

Parquet folders have no transactions, so a table here is a series of
immutable version folders plus small manifest files::

    <root>/<table>/v-<version>/part-*.parquet      one complete version
    <root>/<table>/_manifest/<seq>-<id>/           points at the current version
    <root>/<table>/_staged/<version>/              a version is complete, and which load made it

A version folder is written in full (Spark's job commit makes its files
visible at once) before any manifest names it; a manifest is itself a tiny
Spark write, visible only once committed. A manifest either replaces the table
or adds one folder to it, and an added folder may take the place of named others.
Readers take the newest replacement and everything added since, less what was
replaced by name, so they never see a partial version, and appends made at the same
time all count. Manifests hold the columns of their folder, so a table whose parts
differ is read with the columns of all.
Swapping several tables is a sequence of such single-table switches, made in
the order the caller gives (dimensions first, fact last).

Everything goes through Spark's reader and writer, so the root may be any
storage Spark can write: HDFS, an object store or a shared disk.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST_SCHEMA = "seq STRING, version STRING, load_id STRING, table_name STRING, adds BOOLEAN, replaces STRING, columns STRING"


def final_name(name: str) -> str:
    """The published name of an imported table: a trailing '$' is dropped."""
    return name[:-1] if name.endswith("$") else name


@dataclass(frozen=True)
class Staged:
    table: str
    version: str
    columns: str = ""


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def version_path(self, table: str, version: str) -> str:
        return f"{self.root}/{table}/v-{version}"

    def _manifest_glob(self, table: str) -> str:
        return f"{self.root}/{table}/_manifest/*"

    def stage(self, df: DataFrame, table: str, version: str | None = None, load_id: str = "") -> Staged:
        """Write ``df`` as a new, not yet visible version of ``table``. With a ``load_id``
        the version is listed by ``staged_by``, so a load that stops can go on from it."""
        table = final_name(table)
        version = version or uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(self.version_path(table, version))
        staged = Staged(table, version, df.schema.json())
        if load_id:
            self._note((f"{time.time_ns():020d}", version, load_id, table, False, "", staged.columns), f"{self.root}/{table}/_staged/{version}")
        return staged

    def _note(self, entry: tuple, path: str) -> None:
        self.spark.createDataFrame([entry], MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(path)

    def staged_by(self, load_id: str) -> dict[str, Staged]:
        """The newest complete version of each table that ``load_id`` has staged."""
        try:
            notes = self.spark.read.schema(MANIFEST_SCHEMA).json(f"{self.root}/*/_staged/*").where(F.col("load_id") == load_id)
            newest = notes.groupBy("table_name").agg(F.max(F.struct("seq", "version", "columns")).alias("s")).collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["table_name"]: Staged(r["table_name"], r["s"]["version"], r["s"]["columns"]) for r in newest}

    def commit(self, staged: list[Staged], load_id: str = "", adds: bool = False, replaces: str = "") -> None:
        """Make staged versions current, one table after another, in list order.
        With ``adds`` they join the table's current rows instead of replacing them all;
        only the parts in ``replaces`` (comma-separated) make room."""
        for s in staged:
            seq = f"{time.time_ns():020d}"
            self._note((seq, s.version, load_id, s.table, adds, replaces, s.columns), f"{self.root}/{s.table}/_manifest/{seq}-{uuid.uuid4().hex[:8]}")

    def current(self, table: str) -> dict | None:
        """What makes up ``table`` now: its parts (``version``, comma-separated), their
        ``columns``, and the ``load_ids`` written since it was last replaced as a whole; or None."""
        return self._newest(self._manifest_glob(final_name(table))).get(final_name(table))

    def all_current(self) -> dict[str, dict]:
        """The same for every table in the store, from one read."""
        return self._newest(f"{self.root}/*/_manifest/*")

    def _newest(self, manifests: str) -> dict[str, dict]:
        """Wholly replaced versions are left behind by the aggregate; one row per table is collected."""
        entry, adds = F.struct("seq", "version", "load_id", "replaces", "columns"), F.coalesce("adds", F.lit(False))
        try:
            rows = (
                self.spark.read.schema(MANIFEST_SCHEMA)
                .json(manifests)
                .groupBy("table_name")
                .agg(F.max(F.when(~adds, entry)).alias("base"), F.collect_list(F.when(adds, entry)).alias("added"))
                .select("table_name", "base", F.filter("added", lambda a: F.col("base").isNull() | (a["seq"] > F.col("base.seq"))).alias("added"))
                .collect()
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        found = {}
        for r in rows:
            entries = ([r["base"]] if r["base"] else []) + sorted(r["added"])
            replaced = {v for e in entries for v in (e["replaces"] or "").split(",")}
            parts = [e for e in entries if e["version"] not in replaced]
            found[r["table_name"]] = {
                "version": ",".join(p["version"] for p in parts),
                "load_ids": [e["load_id"] for e in entries],
                "columns": [p["columns"] for p in parts],
            }
        return found

    def exists(self, table: str) -> bool:
        return self.current(table) is not None

    def version_paths(self, table: str, versions: str) -> list[str]:
        """Folders of a comma-separated list of parts."""
        return [self.version_path(final_name(table), v) for v in versions.split(",")]

    def _published(self, table: str) -> dict:
        current = self.current(table)
        if current is None:
            raise LookupError(f"table {final_name(table)} is not published under {self.root}")
        return current

    def current_paths(self, table: str) -> list[str]:
        return self.version_paths(table, self._published(table)["version"])

    def read(self, table: str) -> DataFrame:
        """The current version of a published table: the rows and columns of all of its
        parts. A column that a part lacks is null there."""
        current, fields = self._published(table), {}
        for columns in current["columns"]:
            for field in T.StructType.fromJson(json.loads(columns)) if columns else []:
                fields.setdefault(field.name, T.StructField(field.name, field.dataType))
        reader = self.spark.read
        return (reader.schema(T.StructType(list(fields.values()))) if fields else reader).parquet(*self.version_paths(table, current["version"]))

    def append(self, df: DataFrame, table: str, load_id: str = "") -> Staged:
        """Add ``df`` as a new part of ``table``; its other parts are neither read nor rewritten."""
        part = self.stage(df, table)
        self.commit([part], load_id, adds=True)
        return part
