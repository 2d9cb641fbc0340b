"""Reading source tables and writing intermediate ones.

An operator that reads a result more than once writes it as Parquet under the
shared work folder first. That cuts the lineage with files that outlive any
executor, so a lost executor costs its own tasks only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.session import new_work_dir


def source_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared work folder and read back."""
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_text(column: str) -> Column:
    """An id as text, to pass through Python: beside a null, pandas would turn integers
    into floating point and change those beyond 2**53."""
    return F.col(column).cast("string").alias(column)


def with_id_type(df: DataFrame, column: str, like: DataFrame) -> DataFrame:
    """``df`` with the ids of ``id_text`` in the type that ``like`` has for them."""
    return df.withColumn(column, F.col(column).cast(like.schema[column].dataType))


def row_key(docs: DataFrame) -> Column:
    """A number that tells rows of ``docs`` apart by id and text. It is never null; rows that repeat both share it."""
    return F.xxhash64(docs["doc_id"].isNull(), docs["doc_id"], F.coalesce(docs["text"], F.lit("")))


def broadcast_if_small(keys: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """A written table of narrow rows, marked for broadcast while it has at most
    ``most_rows`` rows (some 100 MB); beyond that Spark shuffles both sides of its join."""
    return F.broadcast(keys) if keys.count() <= most_rows else keys


def join_smaller(large: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Inner join that leaves ``large`` in place as long as ``keys`` can be broadcast."""
    return large.join(broadcast_if_small(keys), on)
