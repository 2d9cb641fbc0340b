"""Similar names, weighted samples, signed changes and the multi-key layout, against brute force."""

import random
from itertools import combinations

from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from starload.operators.changes import signed_changes, with_changes
from starload.operators.publish import TableStore
from starload.operators.sampling import priority_sample
from starload.plans.layout import SEARCH_KEYS, write_multi_key_copy
from starload.plans.samename import names_spelled_alike
from starload.session import written


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_spelled_alike(spark):
    rng = random.Random(4)
    names = ["a", "", " ", "ab", "É", "é ", "abc", None, "x" * 119, "x" * 121, "Kaö Li", "kao li", "kaö  li"] + ["MARY SMITH"] * 3000
    for length in (8, 14, 119, 122, 190):  # made-up names and misspellings of them
        for _ in range(6):
            name = [rng.choice("abcde ö𝒳") for _ in range(length)]
            names.append("".join(name))
            for _ in range(3):
                other = list(name)
                for _ in range(rng.randint(1, 3)):
                    at = rng.randrange(len(other))
                    other[at : at + rng.randint(0, 1)] = rng.choice(["", "z", "a"])
                names.append("".join(other))
    counts = {}
    for n in names:
        key = (n or "").strip(" ").lower()
        if key:
            counts[key] = counts.get(key, 0) + 1
    want = set()
    for a, b in combinations(sorted(counts), 2):
        if abs(len(a) - len(b)) <= 2 and (d := edit_distance(a, b)) <= 2:
            want.add((a, b, d, counts[a], counts[b]))
    got = names_spelled_alike(spark.createDataFrame([(n, "own column") for n in names], "Customer_Name string, name string"))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want) > 40


def test_forms_of_names_are_never_broadcast(spark):
    names = spark.createDataFrame([("mary smith",), ("mary smyth",)], "Customer_Name string")
    plan = names_spelled_alike(names)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "form" in line]
    assert len(joins) == 2 and all("SortMergeJoin" in line for line in joins)


def test_priority_sample(spark):
    rng = random.Random(1)
    rows = [(i, rng.paretovariate(1.2) * rng.choice([1, 1, 1, -1]), i % 3) for i in range(3000)] + [(1, 5.0, 0)] * 400
    rows += [(9, None, 0), (9, 0.0, 0), (9, float("nan"), 1)]
    table = spark.createDataFrame(rows, "i int, amount double, kind int").repartition(6).cache()
    usable = [r for r in rows if r[1] and r[1] == r[1]]
    size, total = sum(abs(r[1]) for r in usable), sum(r[1] for r in usable)
    draw = lambda t, seed, n=300: sorted(tuple(r) for r in priority_sample(t, "amount", n, seed, "stands_for").collect())
    samples = [draw(table, seed) for seed in range(12)]
    assert samples[0] == draw(table.orderBy("amount").repartition(3), 0) != samples[1]
    assert all(len(s) == 300 and all(abs(r[3]) >= abs(r[1]) and r[3] * r[1] > 0 for r in s) for s in samples)
    totals = [sum(r[3] for r in s) for s in samples]
    assert all(abs(t - total) < 0.25 * size for t in totals) and abs(sum(totals) / 12 - total) < 0.06 * size
    everything = draw(table, 3, 5000)
    assert len(everything) == len(usable) and all(r[1] == r[3] for r in everything)


def test_applying_changes_gives_the_new_version(spark):
    schema = "a int, b string"
    old = spark.createDataFrame([(1, "x"), (1, "x"), (2, None), (3, "y"), (None, None)], schema)
    new = spark.createDataFrame([(1, "x"), (2, None), (2, None), (4, "z"), (None, None)], schema)
    changes = signed_changes(old, new)
    assert {tuple(r) for r in changes.collect()} == {(1, "x", -1), (2, None, 1), (3, "y", -1), (4, "z", 1)}
    assert sorted(map(str, with_changes(old, changes).collect())) == sorted(map(str, new.collect()))
    assert signed_changes(old, old).count() == 0


def test_multi_key_layout_skips_files(spark, scratch_dir):
    key = lambda seed, n: (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n))).cast("int")
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 4 == 0, 7).otherwise(key(1, 900)).alias("Cust_id"), key(2, 5000).alias("Ord_id"), key(3, 300).alias("Prod_id"), key(4, 9).alias("Ship_id"), F.lit("2019-01-01").alias("Loaded_At")
    )
    fact = written(rows.unionByName(rows.limit(50)), "layout-test")
    copy = write_multi_key_copy(TableStore(spark, scratch_dir), fact).toPandas()
    assert sorted(map(tuple, copy[fact.columns].to_numpy().tolist())) == sorted(tuple(r) for r in fact.collect())
    assert copy["file_path"].nunique() >= 64
    for column in SEARCH_KEYS:
        ranges = copy.groupby("file_path")[column].agg(["min", "max"])
        keys = copy[column].unique()
        assert sum(((ranges["min"] <= k) & (ranges["max"] >= k)).mean() for k in keys) / len(keys) <= 0.6
