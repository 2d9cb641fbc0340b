"""Key text rules: turn raw id text such as ``Cust_007`` into a 32-bit integer.

Every function here returns a native Spark ``Column``; nothing runs in Python,
so the expressions stay inside whole-stage code generation and collapse into
one projection over the scan.

Two rules exist, because the raw exports spell their keys in two ways:

* token rule (``Cust_``, ``Prod_``, ``SHP_``): remove every occurrence of the
  token ignoring case, trim spaces, and require one or more ASCII digits whose
  value fits a signed 32-bit integer;
* positional rule (``Ord_``): cut trailing spaces, drop the first four
  characters whatever they are, trim, then apply the same digit test.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key states produced by ``key_state``.
KEY_OK = "ok"
KEY_NULL = "null"
KEY_BAD = "bad"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_token(c: Column | str, token: str, ignore_case: bool = True) -> Column:
    """Remove every occurrence of ``token`` (a replace, not a prefix trim).

    ``1Cust_2`` becomes ``12`` and ``Cust_Cust_7`` becomes ``7``; text without
    the token and null are returned unchanged.
    """
    flags = "(?i)" if ignore_case else ""
    return F.regexp_replace(_col(c), F.lit(flags + re.escape(token)), F.lit(""))


def text_length(c: Column | str) -> Column:
    """Length in characters, not counting trailing spaces; null for null."""
    return F.length(F.rtrim(_col(c)))


def drop_prefix(c: Column | str, n: int) -> Column:
    """Drop the first ``n`` characters, never looking at what they are.

    The rest is at most ``text_length`` characters long, so trailing spaces
    beyond that length are cut. Text of ``n`` characters or fewer becomes the
    empty string. Not idempotent: apply it to raw text only.
    """
    if n < 0:
        raise ValueError("n must be >= 0")
    c = _col(c)
    return F.substring(c, F.lit(n + 1), text_length(c))


def digits_to_int(c: Column | str) -> Column:
    """ASCII digits (leading zeros allowed) to INT; null when not digits or above 2**31-1.

    A cast alone would also take a sign in front and white space on either side;
    between two zeros it takes digits only. The second zero makes the value ten times
    as large. The text is named only twice, as Spark repeats its rules at every mention
    and compiles long expressions badly.
    """
    c = _col(c)
    value = F.concat(F.lit("0"), c, F.lit("0")).try_cast("bigint") / 10
    return F.when(c != "", value.try_cast("int"))


def token_key_text(c: Column | str, token: str) -> Column:
    """Text left for the digit test under the token rule.

    Lower-casing both sides makes a plain replace ignore case; it may change
    other letters, but any letter left over makes the key bad either way.
    """
    return F.trim(F.replace(F.lower(_col(c)), F.lit(token.lower()), F.lit("")))


def positional_key_text(c: Column | str, n: int = 4) -> Column:
    """Text left for the digit test under the positional rule."""
    return F.trim(drop_prefix(c, n))


def clean_token_key(c: Column | str, token: str) -> Column:
    """Cleaned INT key under the token rule (null when null or bad)."""
    return digits_to_int(token_key_text(c, token))


def clean_positional_key(c: Column | str, n: int = 4) -> Column:
    """Cleaned INT key under the positional rule (null when null or bad)."""
    return digits_to_int(positional_key_text(c, n))


def key_state(raw: Column | str, cleaned: Column) -> Column:
    """'null' for a null raw key, 'bad' when it does not convert, else 'ok'."""
    raw = _col(raw)
    return (
        F.when(raw.isNull(), F.lit(KEY_NULL))
        .when(cleaned.isNull(), F.lit(KEY_BAD))
        .otherwise(F.lit(KEY_OK))
    )


def id_shape(c: Column | str) -> Column:
    """Spelling shape of a key text: each maximal digit run becomes ``N``,
    or ``0N`` when the run starts with 0 and is longer than one digit."""
    c = _col(c)
    # Runs starting with 1-9, and a lone 0, become N first; every digit run
    # left afterwards starts with 0 and is longer than one digit.
    single = F.regexp_replace(c, r"(?<![0-9])(?:[1-9][0-9]*|0(?![0-9]))", "N")
    return F.regexp_replace(single, r"[0-9]+", "0N")
