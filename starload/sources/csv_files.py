"""Load CSV export files as one table with an explicit all-text schema.

Spark's CSV reader does the parsing: a header row, doubled quotes inside
quoted fields (``escape='"'``), and a corrupt-record column that receives any
line with too few or too many fields or an unbalanced quote. Nothing is
inferred, so the data never chooses the types. Each row keeps the file it came
from, so corrupt lines can be quarantined with their source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt_record"


def read_csv_files(spark: SparkSession, path: str, columns: list[str], **options: str) -> DataFrame:
    """Rows of every CSV file under ``path``: the text ``columns``, ``file_name``
    and ``_corrupt_record`` (the raw line when it is not a valid record)."""
    schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in columns] + [T.StructField(CORRUPT, T.StringType(), True)]
    )
    opts = {"header": "true", "escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
    opts.update(options)
    df = spark.read.schema(schema).options(**opts).csv(path)
    return df.withColumn("file_name", F.col("_metadata.file_path"))


def split_records(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(valid records, corrupt lines with their file and partial parse).

    Spark refuses queries on raw CSV that read only the corrupt column, so the
    corrupt side keeps the partially parsed fields next to the raw line.
    """
    records = df.where(F.col(CORRUPT).isNull()).select(*columns, "file_name")
    corrupt = df.where(F.col(CORRUPT).isNotNull()).select("file_name", F.col(CORRUPT).alias("line"), *columns)
    return records, corrupt
