"""Checked retypes, key constraints and transforms on small frames with odd rows."""

import pytest
from pyspark.sql import functions as F

from starload.operators.checked import ConstraintViolation, require_not_null, retype_date, retype_int
from starload.operators.constraints import foreign_key_violations, primary_key_violations
from starload.operators.transforms import cluster_by_key, filter_rows, project_alias, top_n


def test_retype_int_reports_bad_text_not_nulls(spark):
    df = spark.createDataFrame([("1",), ("007",), ("x",), (None,), ("2147483648",), ("",)], "k string")
    checked = retype_int(df, "k")
    assert sorted(r.k for r in checked.violations.collect()) == ["", "2147483648", "x"]
    assert sorted((r.k for r in checked.data.collect()), key=lambda v: (v is None, v)) == [1, 7, None, None, None, None]
    with pytest.raises(ConstraintViolation) as err:
        checked.enforce()
    assert err.value.count == 3


def test_retype_date_and_not_null(spark):
    df = spark.createDataFrame([("28-12-1990",), ("31-02-2010",), (None,)], "d string")
    checked = retype_date(df, "d")
    assert [r.d for r in checked.violations.collect()] == ["31-02-2010"]
    nn = require_not_null(df, ["d"])
    assert nn.violation_count() == 1
    ok = require_not_null(df.where("d is not null"), ["d"])
    assert ok.enforce().count() == 2


def test_primary_key_violations_brute_force(spark):
    rows = [(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "e"), (None, None)]
    df = spark.createDataFrame(rows, "k int, v string")
    got = {r.key_value: (r.rows, r.distinct_rows) for r in primary_key_violations(df, "k").collect()}
    assert got == {1: (2, 1), 2: (2, 2), None: (3, 2)}


def test_foreign_key_violations_brute_force(spark):
    child = spark.createDataFrame([(1,), (1,), (2,), (5,), (5,), (5,), (None,)], "k int")
    parent = spark.createDataFrame([(1,), (1,), (2,), (None,)], "k int")
    got = {r.key_value: r.fact_rows for r in foreign_key_violations(child, "k", parent, "k").collect()}
    assert got == {5: 3}


def test_transforms(spark):
    df = spark.createDataFrame([(i, "CRITICAL" if i % 2 else "LOW", None if i == 3 else i * 10) for i in range(10)], "i int, p string, v int")
    assert filter_rows(df, equals={"v": 20}, members={"p": ["LOW"]}).count() == 1
    assert filter_rows(df, members={"v": [30]}).count() == 0
    out = project_alias(df, "i", doubled=F.col("i") * 2)
    assert out.columns == ["i", "doubled"]
    assert [r.i for r in top_n(df, 3, [F.col("i").desc()]).collect()] == [9, 8, 7]


def test_cluster_by_key_sorted_disjoint_files(spark, scratch_dir):
    # One hot key holds a third of the rows; tie-breakers let it span files.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id")).cast("int").alias("k"),
        F.col("id").alias("tie"),
    )
    cluster_by_key(df, ["k"], tie_breakers=["tie"], num_files=6).write.parquet(f"{scratch_dir}/t")
    back = spark.read.parquet(f"{scratch_dir}/t")
    assert sorted(r.k for r in back.collect()) == sorted(r.k for r in df.collect())
    files = back.groupBy("_metadata.file_path").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).orderBy("lo", "hi").collect()
    assert len(files) == 6
    for a, b in zip(files, files[1:]):
        assert a.hi <= b.lo
    for f in back.select("k", F.col("_metadata.file_path").alias("f")).groupBy("f").agg(F.collect_list("k").alias("ks")).collect():
        assert f.ks == sorted(f.ks)


def test_repeated_rows_brute_force(spark):
    from collections import Counter

    from starload.plans.profiles import repeated_rows

    # (None, 'a') and ('a', None) hash alike when nulls are skipped; only exact copies may group.
    rows = [("a", None), (None, "a"), ("a", None), ("b", "c"), ("b", "c"), ("b", "c"), (None, None), (None, None), ("x", "y")]
    df = spark.createDataFrame(rows, "p string, q string")
    got = {(r.p, r.q): r.copies for r in repeated_rows(df).collect()}
    expected = {k: v for k, v in Counter(rows).items() if v >= 2}
    assert got == expected


def test_key_rules_enforce(spark):
    from starload.operators.constraints import check_foreign_key, check_primary_key

    parent = spark.createDataFrame([(1,), (2,), (2,)], "k int")
    child = spark.createDataFrame([(1,), (3,), (None,)], "k int")
    with pytest.raises(ConstraintViolation):
        check_primary_key(parent, "k", "pk_test").enforce()
    assert check_primary_key(parent.distinct(), "k", "pk_test").enforce().count() == 2
    with pytest.raises(ConstraintViolation) as err:
        check_foreign_key(child, "k", parent, "k", "fk_test").enforce()
    assert err.value.count == 1
