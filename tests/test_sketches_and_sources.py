"""Sketch guarantees on skewed data, and workbook and CSV file sources."""

from pyspark.sql import functions as F

from starload.operators.sketches import approx_distinct, heavy_hitters
from starload.sources.workbook import ingest_workbooks, read_workbooks
from xlsx_files import workbook_bytes


def test_heavy_hitters_with_a_hot_key(spark):
    # A third of all rows hold key 0; the rest follow a long tail.
    n = 60000
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0))
        .when(F.col("id") % 7 == 0, F.lit(1))
        .otherwise((F.col("id") % 5000) + 10)
        .cast("int")
        .alias("k")
    ).repartition(6)
    exact = {r.k: r["count"] for r in df.groupBy("k").count().collect()}
    total = sum(exact.values())
    got = {r.key: r.rows_estimate for r in heavy_hitters(df, "k", 0.01, k=2000).collect()}
    for key, c in exact.items():
        if c >= 0.01 * total:
            assert key in got
        if c < 0.009 * total:
            assert key not in got
    for key, est in got.items():
        assert abs(est - exact[key]) <= 0.001 * total


def test_approx_distinct_error(spark):
    df = spark.range(200000).select((F.col("id") % 150000).alias("k"))
    est = df.agg(approx_distinct("k")).first()[0]
    assert abs(est - 150000) / 150000 < 0.02


def test_workbooks_shared_inline_and_missing_cells(spark, scratch_dir):
    header = ["Prod_id", "Product_Category", "Product_Sub_Category", "Product_Name"]
    a = [["Prod_1", "FURNITURE", "CHAIRS & CHAIRMATS", " Spaced name "], ["Prod_2", None, "TABLES", "Ünïcødé desk"]]
    b = [["Prod_3", "TECHNOLOGY", "PHONES, ACCESSORIES", 'Quote "x"'], ["Prod_1", "FURNITURE", "CHAIRS & CHAIRMATS", " Spaced name "]]
    with open(f"{scratch_dir}/a.xlsx", "wb") as f:
        f.write(workbook_bytes("prod_dimen", header, a, inline=False))
    with open(f"{scratch_dir}/b.xlsx", "wb") as f:
        f.write(workbook_bytes("prod_dimen", header, b, inline=True))
    with open(f"{scratch_dir}/other.xlsx", "wb") as f:
        f.write(workbook_bytes("something_else", header, a))
    got = sorted(map(tuple, read_workbooks(spark, scratch_dir, "prod_dimen", header).collect()), key=repr)
    assert got == sorted(map(tuple, a + b), key=repr)
    ingest_workbooks(spark, scratch_dir, "prod_dimen", header)
    assert spark.table("prod_dimen").count() == 4


def test_csv_files_flag_short_long_and_unbalanced_rows(spark, scratch_dir):
    from starload.sources.csv_files import read_csv_files, split_records

    cols = ["Cust_id", "Customer_Name", "Province", "Region", "Customer_Segment"]
    # Made-up customer file for the test, with one line of each fault.
    text = (
        "Cust_id,Customer_Name,Province,Region,Customer_Segment\n"
        'Cust_1,"Doe, Jane",North,EAST,CONSUMER\n'
        'Cust_2,"Say ""hi""",North,EAST,CONSUMER\r\n'
        "Cust_3,,North,,CONSUMER\n"
        "Cust_5,Short,Row\n"
        "Cust_6,Long,Row,EAST,CONSUMER,,extra\n"
        'Cust_7,"Never closes,North,EAST,CONSUMER\n'
    )
    with open(f"{scratch_dir}/a.csv", "w", encoding="utf-8", newline="") as f:
        f.write(text)
    records, corrupt = split_records(read_csv_files(spark, scratch_dir, cols), cols)
    got = sorted(tuple(r)[:5] for r in records.collect())
    assert got == [
        ("Cust_1", "Doe, Jane", "North", "EAST", "CONSUMER"),
        ("Cust_2", 'Say "hi"', "North", "EAST", "CONSUMER"),
        ("Cust_3", None, "North", None, "CONSUMER"),
    ]
    assert sorted(r.line[:6] for r in corrupt.collect()) == ["Cust_5", "Cust_6", "Cust_7"]
