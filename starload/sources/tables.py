"""Raw export tables: explicit schemas and whole-table scans.

The raw exports are read with explicit schemas instead of inference, so the
data never chooses the types and no extra pass is spent guessing them. Each
table lives at ``<source_dir>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starload.spec import ECOMMERCE_STAR, StarSpec

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "cust_dimen": _schema(
        ("Cust_id", _S), ("Customer_Name", _S), ("Province", _S), ("Region", _S),
        ("Customer_Segment", _S),
    ),
    "orders_dimen": _schema(
        ("Ord_id", _S), ("Order_ID", _L), ("Order_Date", _S), ("Order_Priority", _S),
    ),
    "prod_dimen": _schema(
        ("Prod_id", _S), ("Product_Category", _S), ("Product_Sub_Category", _S),
        ("Product_Name", _S),
    ),
    "shipping_dimen": _schema(
        ("Ship_id", _S), ("Order_ID", _L), ("Ship_Mode", _S), ("Ship_Date", _S),
    ),
    "market_fact": _schema(
        ("Ord_id", _S), ("Prod_id", _S), ("Ship_id", _S), ("Cust_id", _S),
        ("Sales", _D), ("Discount", _D), ("Order_Quantity", _L), ("Profit", _D),
        ("Shipping_Cost", _D), ("Product_Base_Margin", _D),
        ("Loaded_At", T.TimestampNTZType()),
    ),
    "export_lines": _schema(
        ("file_name", _S), ("line_no", _L), ("line", _S),
        ("received_at", T.TimestampNTZType()),
    ),
    "customer_retirements": _schema(
        ("file_name", _S), ("Cust_id", _S), ("received_at", T.TimestampNTZType()),
    ),
}

ROW_ID = "_row_id"


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, source_dir: str, name: str, with_row_id: bool = False) -> DataFrame:
    """Read one raw export with its explicit schema.

    ``with_row_id`` adds ``_row_id``, a stable identity of each stored row
    (file and row position), used to keep exactly one of several identical
    copies without a per-key window.
    """
    df = spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(source_dir, name))
    if with_row_id:
        df = df.withColumn(
            ROW_ID,
            F.struct(
                F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.row_index").alias("row"),
            ),
        )
    return df


def read_raw_star(
    spark: SparkSession,
    source_dir: str,
    spec: StarSpec = ECOMMERCE_STAR,
    with_row_id: bool = False,
) -> dict[str, DataFrame]:
    """All raw tables of a star, keyed by their final names."""
    return {
        name: read_raw(spark, source_dir, name, with_row_id=with_row_id)
        for name in spec.table_names
    }


def table_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """``SELECT * FROM t``: every row and column as stored, no order implied."""
    return spark.read.format(fmt).load(path)


def scan_market_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw fact table whole, in stored column order, repeats kept."""
    return read_raw(spark, source_dir, "market_fact")
