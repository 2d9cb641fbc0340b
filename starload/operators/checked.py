"""Retypes and not-null rules that report their violations instead of failing late.

Spark neither enforces NOT NULL on Parquet nor fails a cast lazily in a way a
pipeline can count, so each rule returns a ``Checked``: the converted data and
the violating rows, both lazy. ``enforce()`` runs one aggregate and raises
with a count and a small sample when anything violates the rule.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.dates import parse_date
from starload.functions.keys import digits_to_int

SAMPLE_ROWS = 5


class ConstraintViolation(Exception):
    """Raised by ``Checked.enforce`` when a rule does not hold."""

    def __init__(self, rule: str, count: int, sample: list) -> None:
        super().__init__(f"{rule}: {count} violating rows, e.g. {sample}")
        self.rule = rule
        self.count = count
        self.sample = sample


@dataclass(frozen=True)
class Checked:
    """Converted ``data`` plus the ``violations`` that block the conversion."""

    rule: str
    data: DataFrame
    violations: DataFrame

    def violation_count(self) -> int:
        return self.violations.count()

    def enforce(self) -> DataFrame:
        n = self.violation_count()
        if n:
            sample = [r.asDict() for r in self.violations.limit(SAMPLE_ROWS).collect()]
            raise ConstraintViolation(self.rule, n, sample)
        return self.data


def _convert(df: DataFrame, column: str, converted: Column, rule: str) -> Checked:
    tmp = f"__{column}_converted"
    staged = df.withColumn(tmp, converted)
    bad = staged.where(F.col(column).isNotNull() & F.col(tmp).isNull()).drop(tmp)
    data = staged.withColumn(column, F.col(tmp)).drop(tmp)
    return Checked(rule, data, bad)


def retype_int(df: DataFrame, column: str, to: str = "int") -> Checked:
    """Convert a digit-text column to INT (or BIGINT); non-null text that does
    not convert is a violation, null stays null."""
    if to == "int":
        converted = digits_to_int(F.col(column))
    elif to == "bigint":
        converted = F.when(F.col(column).rlike(r"^[0-9]+\z"), F.col(column).try_cast("bigint"))
    else:
        raise ValueError("to must be 'int' or 'bigint'")
    return _convert(df, column, converted, f"retype_int:{column}")


def retype_date(df: DataFrame, column: str, order: str = "dmy") -> Checked:
    """Convert date text to DATE by the date rule; unparsable non-null text is a violation."""
    return _convert(df, column, parse_date(F.col(column), order), f"retype_date:{column}")


def require_not_null(df: DataFrame, columns: list[str] | tuple[str, ...]) -> Checked:
    """Rows holding a null in any of ``columns`` violate the rule."""
    cond = F.lit(False)
    for c in columns:
        cond = cond | F.col(c).isNull()
    return Checked(f"not_null:{','.join(columns)}", df, df.where(cond))


def count_nulls_and_bad(df: DataFrame, raw: str, converted: Column) -> DataFrame:
    """One-row aggregate: rows with a null raw value and rows that fail conversion."""
    return df.agg(
        F.count_if(F.col(raw).isNull()).alias("null_rows"),
        F.count_if(F.col(raw).isNotNull() & converted.isNull()).alias("bad_rows"),
    )
