"""Date text rules: parse day-first (or month-first, or year-first) text to DATE.

The raw exports write dates mostly as ``dd-mm-yyyy`` but also with one-digit
parts, ``/`` or ``.`` separators, two-digit years, a trailing time of day,
surrounding spaces and junk. One rule serves both the date flag and the
conversion, so they can never disagree:

1. trim spaces and cut from the first inner space on (drops a time of day);
2. turn ``/`` and ``.`` into ``-``;
3. accept, by the chosen order, ``d-m-yyyy`` / ``d-m-yy`` (dmy),
   ``m-d-yyyy`` / ``m-d-yy`` (mdy), and always ``yyyy-m-d`` and ``yyyymmdd``;
4. a two-digit year 00-49 means 20yy and 50-99 means 19yy;
5. only real calendar dates are accepted; anything else is null.

Everything is a native Column expression: a few regex rewrites to ISO text
and one strict ``try_to_date``, so nothing raises even under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_ORDERS = ("dmy", "mdy", "ymd")

# Rewrites from each accepted shape to ISO ``yyyy-m-d``, applied in order.
# No rewrite's output matches a later pattern (ISO starts with four digits),
# so each text is rewritten at most once. Two-digit years 00-49 become 20yy
# and 50-99 become 19yy.
_D = "([0-9]{1,2})"
_REWRITES = {
    "dmy": [
        (rf"^{_D}-{_D}-([0-9]{{4}})\z", "$3-$2-$1"),
        (rf"^{_D}-{_D}-([0-4][0-9])\z", "20$3-$2-$1"),
        (rf"^{_D}-{_D}-([5-9][0-9])\z", "19$3-$2-$1"),
    ],
    "mdy": [
        (rf"^{_D}-{_D}-([0-9]{{4}})\z", "$3-$1-$2"),
        (rf"^{_D}-{_D}-([0-4][0-9])\z", "20$3-$1-$2"),
        (rf"^{_D}-{_D}-([5-9][0-9])\z", "19$3-$1-$2"),
    ],
    "ymd": [],
}
_COMPACT = (r"^([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3")
_ISO = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_SHORT2 = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_order(order: str) -> str:
    """Validate a date order name: 'dmy', 'mdy' or 'ymd'."""
    if order not in DATE_ORDERS:
        raise ValueError(f"unknown date order {order!r}; use one of {DATE_ORDERS}")
    return order


def normalize_date_text(c: Column | str) -> Column:
    """Trim, cut from the first inner space on, and map '/' and '.' to '-'."""
    head = F.substring_index(F.trim(_col(c)), " ", 1)
    return F.translate(head, "/.", "--")


def iso_date_text(c: Column | str, order: str = "dmy") -> Column:
    """The normalised text rewritten to ``yyyy-m-d`` when it has an accepted shape."""
    t = normalize_date_text(c)
    for pattern, repl in _REWRITES[date_order(order)] + [_COMPACT]:
        t = F.regexp_replace(t, pattern, repl)
    return t


def parse_date(c: Column | str, order: str = "dmy") -> Column:
    """Text to DATE by the date rule; null when null or not a real date.

    The strict parser rejects impossible days such as 31-02 or 29-02 of a
    common year; year 0000 is not a calendar year and is rejected too.
    """
    # Other texts become empty, which is no date. The rewrites are named once, as Spark
    # runs them again at every mention.
    return F.try_to_date(F.regexp_extract(iso_date_text(c, order), _ISO, 0), "yyyy-M-d")


def is_date(c: Column | str, order: str = "dmy") -> Column:
    """1 when the text parses to a date by the rule, else 0 (null included)."""
    return F.coalesce(parse_date(c, order).isNotNull(), F.lit(False)).cast("int")


def two_digit_year(c: Column | str, order: str = "dmy") -> Column:
    """True when the text parses to a date and its year was written with two digits."""
    short = normalize_date_text(c).rlike(_SHORT2) if order != "ymd" else F.lit(False)
    return F.coalesce(short & parse_date(c, order).isNotNull(), F.lit(False))
