"""Load the star from the files a shop delivers: CSV exports and workbooks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.publish import TableStore
from starload.plans.acceptance import raw_tables
from starload.plans.loading import delivery_id, run_load_star_quarantine
from starload.session import new_work_dir, written
from starload.sources.csv_files import read_csv_files, split_records
from starload.sources.tables import RAW_SCHEMAS, table_path
from starload.sources.workbook import read_workbooks
from starload.spec import ECOMMERCE_STAR, StarSpec

CORRUPT_LINES = "corrupt_lines"
#: Tells an unquoted empty field (null) from a quoted one (empty text).
_UNQUOTED_EMPTY = "\u0001"


def _typed(rows: DataFrame, table: str) -> DataFrame:
    return rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMAS[table].fields])


def import_files(spark: SparkSession, folder: str, workbook_tables: list[str], store: TableStore, spec: StarSpec = ECOMMERCE_STAR) -> str:
    """Turn ``folder/<table>/`` into raw Parquet tables and return their folder.

    Tables in ``workbook_tables`` are .xlsx files with a sheet named after the
    table, the others CSV files with a header. Lines that are no valid CSV
    record are published as ``corrupt_lines``. Every file is read once.
    """
    imported = new_work_dir(spark, "imported")
    corrupt = None
    for table in spec.table_names:
        columns = RAW_SCHEMAS[table].fieldNames()
        if table in workbook_tables:
            rows = read_workbooks(spark, f"{folder}/{table}", table, columns)
        else:
            read = read_csv_files(spark, f"{folder}/{table}", columns, multiLine="true", nullValue=_UNQUOTED_EMPTY, emptyValue="")
            rows, bad = split_records(written(read, f"csv-{table}"), columns)
            bad = bad.select(F.lit(table).alias("table_name"), "file_name", "line")
            corrupt = bad if corrupt is None else corrupt.unionByName(bad)
        _typed(rows, table).write.parquet(table_path(imported, table))
    if corrupt is not None:
        store.commit([store.stage(corrupt, CORRUPT_LINES)])
    return imported


def load_delivered_files(spark: SparkSession, folder: str, workbook_tables: list[str], store: TableStore) -> DataFrame:
    """Import, clean, check, quarantine and publish the star; returns the published fact table."""
    imported = import_files(spark, folder, workbook_tables, store)
    run_load_star_quarantine(spark, raw_tables(spark, imported), store, delivery_id(spark, imported))
    return store.read(ECOMMERCE_STAR.fact)
