"""How much of the stored tables a key filter can skip: the key ranges of their row
groups, and a copy of the fact table laid out for searches by several keys."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.publish import TableStore
from starload.operators.transforms import interleaved_ranks
from starload.plans.loading import ROWS_PER_FILE, published_star, write_clustered_fact
from starload.session import new_work_dir

RANGES = "table_name string, file_path string, row_group int, rows long, min_key int, max_key int"


def row_group_ranges(store: TableStore, table: str, key: str) -> DataFrame:
    """Rows and key range of every row group of a published table. Tasks read the
    files' footers, never their rows."""

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                system, name = fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)
                with system.open_input_file(name) as file:
                    footer = pq.ParquetFile(file).metadata
                column = footer.schema.to_arrow_schema().names.index(key)
                for i in range(footer.num_row_groups):
                    group = footer.row_group(i)
                    known = group.column(column).statistics
                    yield pd.DataFrame([(table, path, i, group.num_rows, known.min, known.max)], columns=["table_name", "file_path", "row_group", "rows", "min_key", "max_key"])

    files = store.spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(store.current_paths(table))
    return files.select("path").where(F.col("length") > 0).mapInPandas(ranges, RANGES)


def dimension_key_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key range of each file and row group of the published star."""
    store, keys, staged = published_star(spark, source_dir)
    out = None
    for s in staged:
        part = row_group_ranges(store, s.table, keys[s.table])
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------ search by several keys

SEARCH_KEYS = ["Cust_id", "Ord_id", "Prod_id"]
BY_SEVERAL_KEYS = "market_fact_by_keys"


def write_multi_key_copy(store: TableStore, fact: DataFrame, files: int | None = None) -> DataFrame:
    """Publish a second copy of ``fact`` (a stored table) whose files each hold a narrow
    range of every search key, and read it back with each row's file.

    Rows are range-partitioned along a space-filling curve over the keys' ranks; the keys
    themselves break ties, so a customer with many rows spreads over files by order."""
    files = files or max(72, -(-fact.count() // ROWS_PER_FILE))
    curve = fact.withColumn("place on curve", interleaved_ranks(fact, SEARCH_KEYS))
    order = ["place on curve", *SEARCH_KEYS, "Ship_id", "Loaded_At"]
    laid_out = curve.repartitionByRange(files, *order).sortWithinPartitions(*order).drop("place on curve")
    store.commit([store.stage(laid_out, BY_SEVERAL_KEYS)])
    return store.read(BY_SEVERAL_KEYS).select("*", F.col("_metadata.file_path").alias("file_path"))


def multi_key_layout(spark: SparkSession, source_dir: str) -> DataFrame:
    """The accepted fact rows in a copy laid out for searches by customer, order or product,
    beside the table clustered by customer."""
    store = TableStore(spark, new_work_dir(spark, "multi_key_layout"))
    return write_multi_key_copy(store, write_clustered_fact(spark, source_dir, store))
