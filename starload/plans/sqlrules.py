"""The key and date rules written once more, as plain SQL text (DuckDB dialect).

The reference SQL constants beside each job are built from these fragments.
They restate the rules independently of the Column expressions in
``starload.functions``, so a test comparing the two catches a slip in either.
"""

from __future__ import annotations


def token_key_text(expr: str, token: str) -> str:
    return f"trim(regexp_replace({expr}, '(?i){token}', '', 'g'))"


def positional_key_text(expr: str, n: int = 4) -> str:
    return f"trim(substring({expr}, {n + 1}, length(rtrim({expr}))))"


def digits_to_int(text: str) -> str:
    core = f"ltrim({text}, '0')"
    return (
        f"(CASE WHEN regexp_full_match({text}, '[0-9]+') "
        f"AND (length({core}) < 10 OR (length({core}) = 10 AND {core} <= '2147483647')) "
        f"THEN CAST(CASE WHEN {core} = '' THEN '0' ELSE {core} END AS INTEGER) END)"
    )


def token_key(expr: str, token: str) -> str:
    return digits_to_int(token_key_text(expr, token))


def positional_key(expr: str, n: int = 4) -> str:
    return digits_to_int(positional_key_text(expr, n))


def key_for(column: str, expr: str | None = None) -> str:
    """Cleaned key SQL for one of the star's key columns."""
    e = expr or column
    if column == "Ord_id":
        return positional_key(e)
    token = {"Cust_id": "Cust_", "Prod_id": "Prod_", "Ship_id": "SHP_"}[column]
    return token_key(e, token)


def _norm(expr: str) -> str:
    return f"replace(replace(split_part(trim({expr}), ' ', 1), '/', '-'), '.', '-')"


_ISO = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
_COMPACT = "[0-9]{8}"
_SHORT4 = "[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}"
_SHORT2 = "[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}"


def _ymd_parts(expr: str, order: str) -> tuple[str, str, str, str]:
    """SQL for year, month, day and the two-digit-year flag under an order."""
    n = _norm(expr)
    p1 = f"CAST(split_part({n}, '-', 1) AS INTEGER)"
    p2 = f"CAST(split_part({n}, '-', 2) AS INTEGER)"
    p3 = f"CAST(split_part({n}, '-', 3) AS INTEGER)"
    cy = f"CAST(substring({n}, 1, 4) AS INTEGER)"
    cm = f"CAST(substring({n}, 5, 2) AS INTEGER)"
    cd = f"CAST(substring({n}, 7, 2) AS INTEGER)"
    yy = f"(CASE WHEN {p3} < 50 THEN {p3} + 2000 ELSE {p3} + 1900 END)"
    iso = f"regexp_full_match({n}, '{_ISO}')"
    compact = f"regexp_full_match({n}, '{_COMPACT}')"
    s4 = f"regexp_full_match({n}, '{_SHORT4}')" if order != "ymd" else "FALSE"
    s2 = f"regexp_full_match({n}, '{_SHORT2}')" if order != "ymd" else "FALSE"
    first_is_day = order == "dmy"
    sd, sm = (p1, p2) if first_is_day else (p2, p1)
    year = f"(CASE WHEN {iso} THEN {p1} WHEN {compact} THEN {cy} WHEN {s4} THEN {p3} WHEN {s2} THEN {yy} END)"
    month = f"(CASE WHEN {iso} THEN {p2} WHEN {compact} THEN {cm} WHEN {s4} THEN {sm} WHEN {s2} THEN {sm} END)"
    day = f"(CASE WHEN {iso} THEN {p3} WHEN {compact} THEN {cd} WHEN {s4} THEN {sd} WHEN {s2} THEN {sd} END)"
    two = f"(NOT {iso} AND NOT {compact} AND {s2})"
    return year, month, day, two


def parse_date(expr: str, order: str = "dmy") -> str:
    y, m, d, _ = _ymd_parts(expr, order)
    return (
        f"CAST(try_strptime(printf('%04d-%02d-%02d', {y}, {m}, {d}), '%Y-%m-%d') AS DATE)"
    )


def is_date(expr: str, order: str = "dmy") -> str:
    return f"(CASE WHEN {parse_date(expr, order)} IS NULL THEN 0 ELSE 1 END)"


def two_digit_year(expr: str, order: str = "dmy") -> str:
    _, _, _, two = _ymd_parts(expr, order)
    return f"coalesce({parse_date(expr, order)} IS NOT NULL AND {two}, FALSE)"
