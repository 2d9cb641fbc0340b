"""Version history against a plain Python reference, with one very hot customer."""

import datetime as dt
import random

from starload.plans.customers import ATTRIBUTES, version_history


def reference(base, deliveries):
    out = []
    keys = {b[0] for b in base} | {d[0] for d in deliveries}
    for k in keys:
        seq = [(0, None, "", 0, b[1:]) for b in base if b[0] == k]
        seq += sorted((1, d[5], d[6], d[7], d[1:5]) for d in deliveries if d[0] == k)
        versions = []
        for src, at, _, _, attrs in seq:
            if not versions or versions[-1][1] != attrs:
                versions.append((at, attrs))
        for i, (at, attrs) in enumerate(versions):
            nxt = versions[i + 1][0] if i + 1 < len(versions) else None
            out.append((k, i + 1, *attrs, at, nxt, i + 1 == len(versions)))
    return sorted(out, key=repr)


def test_versions_match_reference(spark):
    # Made-up customers and deliveries for the test.
    rnd = random.Random(7)
    names = ["Ann", "Bo", None]
    base = [(1, "Ann", "P1", "EAST", "CONSUMER"), (2, "Bo", None, "WEST", "CORPORATE"), (3, None, None, None, None)]
    deliveries = []
    t0 = dt.datetime(2016, 1, 1)
    for f in range(40):
        at = t0 + dt.timedelta(days=f // 2)  # two files share each arrival time
        for line in range(2, 2 + rnd.randint(1, 6)):
            key = 1 if rnd.random() < 0.6 else rnd.choice([2, 3, 4])
            deliveries.append((key, rnd.choice(names), "P1", "EAST", "CONSUMER", at, f"f{f:02d}.csv", line))
    deliveries.append(deliveries[-1])  # an exact repeat of one line
    b = spark.createDataFrame(base, "Cust_id int, Customer_Name string, Province string, Region string, Customer_Segment string")
    d = spark.createDataFrame(
        deliveries,
        "Cust_id int, Customer_Name string, Province string, Region string, Customer_Segment string, "
        "received_at timestamp_ntz, file_name string, line_no bigint",
    )
    got = sorted(
        (
            (r.Cust_id, r.version, *[r[a] for a in ATTRIBUTES], r.valid_from, r.valid_to, r.is_current)
            for r in version_history(b, d).collect()
        ),
        key=repr,
    )
    assert got == reference(base, deliveries)
