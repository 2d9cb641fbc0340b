"""Key text rules: token removal, positional prefix, digit test and shapes."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.functions.keys import (
    clean_positional_key,
    clean_token_key,
    drop_prefix,
    id_shape,
    strip_token,
    text_length,
)

TOKEN_CASES = [
    ("Cust_1", 1),
    ("cust_1", 1),
    ("CUST_1", 1),
    ("Cust_Cust_7", 7),
    ("1Cust_2", 12),
    ("Cust_007", 7),
    (" Cust_ 12 ", 12),
    ("42", 42),
    ("Cust_2147483647", 2147483647),
    ("Cust_00000000002147483647", 2147483647),
    ("Cust_2147483648", None),
    ("Cust_99999999999", None),
    ("Cust_", None),
    ("", None),
    ("Cust_x7", None),
    ("Cust_1.0", None),
    ("Cust_+7", None),
    ("Cust_-7", None),
    ("Cust_\t7", None),
    ("Cust_٣", None),
    ("Cust_0", 0),
    ("Cust_000", 0),
    (None, None),
]

ORD_CASES = [
    ("Ord_1", 1),
    ("Ord_1  ", 1),
    ("ORD_7", 7),
    ("XXXX9", 9),
    ("12345", 5),
    ("123", None),
    (" Ord_9", None),
    ("Ord_ 5", 5),
    ("Ord_x3", None),
    ("Ord_1.5", None),
    ("", None),
    (None, None),
]


def _eval(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_token_rule(spark):
    got = _eval(spark, [v for v, _ in TOKEN_CASES], lambda c: clean_token_key(c, "Cust_"))
    assert got == [e for _, e in TOKEN_CASES]


def test_positional_rule(spark):
    got = _eval(spark, [v for v, _ in ORD_CASES], lambda c: clean_positional_key(c, 4))
    assert got == [e for _, e in ORD_CASES]


def test_strip_token_keeps_everything_else(spark):
    values = ["1Cust_2", "Cust_Cust_7", " Cust_12 ", "cUsT_5", "Prod_9", None, "Name Cust_ A"]
    got = _eval(spark, values, lambda c: strip_token(c, "Cust_"))
    assert got == ["12", "7", " 12 ", "5", "Prod_9", None, "Name  A"]


def test_drop_prefix_and_length(spark):
    values = ["Ord_1", "Ord_1  ", "12345", "Ord", " Ord_9", None]
    assert _eval(spark, values, text_length) == [5, 5, 5, 3, 6, None]
    assert _eval(spark, values, lambda c: drop_prefix(c, 4)) == ["1", "1  ", "5", "", "_9", None]
    with pytest.raises(ValueError):
        drop_prefix(F.col("s"), -1)


def test_id_shape(spark):
    values = ["Cust_7", "Cust_007", "cust_0", " Cust_12 ", "Cust_x7", "7", "Ord_1.05", None, "Cust_"]
    got = _eval(spark, values, id_shape)
    assert got == ["Cust_N", "Cust_0N", "cust_N", " Cust_N ", "Cust_xN", "N", "Ord_N.0N", None, "Cust_"]


@settings(max_examples=30, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.integers(min_value=0, max_value=2**31 - 1),
            st.sampled_from(["Cust_", "cust_", "CUST_", ""]),
            st.integers(min_value=0, max_value=3),
            st.sampled_from(["", " ", "  "]),
        ),
        min_size=1,
        max_size=20,
    )
)
def test_prefix_then_clean_round_trip(spark, items):
    texts = [f"{pad}{prefix}{'0' * zeros}{n}{pad}" for n, prefix, zeros, pad in items]
    got = _eval(spark, texts, lambda c: clean_token_key(c, "Cust_"))
    assert got == [n for n, *_ in items]
