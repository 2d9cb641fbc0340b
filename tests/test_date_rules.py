"""Date text rules under day-, month- and year-first orders."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.functions.dates import is_date, parse_date, two_digit_year

D = dt.date
CASES = [
    # text, day-first, month-first, year-first
    ("28-12-1990", D(1990, 12, 28), None, None),
    ("28/12/1990", D(1990, 12, 28), None, None),
    ("28.12.1990", D(1990, 12, 28), None, None),
    (" 28-12-1990 ", D(1990, 12, 28), None, None),
    ("28-12-1990 10:30:00", D(1990, 12, 28), None, None),
    ("12-28-1990", None, D(1990, 12, 28), None),
    ("1990-12-28", D(1990, 12, 28), D(1990, 12, 28), D(1990, 12, 28)),
    ("19901228", D(1990, 12, 28), D(1990, 12, 28), D(1990, 12, 28)),
    ("1-2-2010", D(2010, 2, 1), D(2010, 1, 2), None),
    ("01-02-49", D(2049, 2, 1), D(2049, 1, 2), None),
    ("01-02-50", D(1950, 2, 1), D(1950, 1, 2), None),
    ("29-02-00", D(2000, 2, 29), None, None),
    ("29-02-2012", D(2012, 2, 29), None, None),
    ("29-02-2011", None, None, None),
    ("31-02-2010", None, None, None),
    ("31-04-2017", None, None, None),
    ("00-01-2017", None, None, None),
    ("1990", None, None, None),
    ("n/a", None, None, None),
    ("TBD", None, None, None),
    ("0", None, None, None),
    ("", None, None, None),
    ("0000-01-01", None, None, None),
    (None, None, None, None),
]


def _eval(spark, expr):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_day_first(spark):
    assert _eval(spark, lambda c: parse_date(c, "dmy")) == [c[1] for c in CASES]


def test_month_first(spark):
    assert _eval(spark, lambda c: parse_date(c, "mdy")) == [c[2] for c in CASES]


def test_year_first(spark):
    assert _eval(spark, lambda c: parse_date(c, "ymd")) == [c[3] for c in CASES]


def test_flag_agrees_with_parse(spark):
    assert _eval(spark, lambda c: is_date(c)) == [0 if c[1] is None else 1 for c in CASES]


def test_two_digit_years(spark):
    expected = [c[0] in ("01-02-49", "01-02-50", "29-02-00") for c in CASES]
    assert _eval(spark, lambda c: two_digit_year(c)) == expected


@settings(max_examples=25, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.dates(min_value=D(1950, 1, 1), max_value=D(2049, 12, 31)),
            st.sampled_from(["%d-%m-%Y", "%d/%m/%Y", "%d.%m.%Y", "%Y-%m-%d", "%Y%m%d", "%d-%m-%y"]),
        ),
        min_size=1,
        max_size=15,
    )
)
def test_format_then_parse_round_trip(spark, items):
    df = spark.createDataFrame([(i, d.strftime(f)) for i, (d, f) in enumerate(items)], "i int, s string")
    got = [r[0] for r in df.orderBy("i").select(parse_date("s")).collect()]
    assert got == [d for d, _ in items]
