"""Parse delivered CSV files, given as raw text lines, into typed records.

The rule, per line:

* line 1 of each file is the header and yields no record;
* one trailing carriage return is removed; blank lines are skipped;
* fields are split on commas; a field starting with a double quote runs to
  its closing quote, a doubled quote inside standing for one quote;
* a line of exactly five fields is a record; any other line is corrupt:
  ``unbalanced_quote`` when the quoting is broken, else ``short_row`` or
  ``long_row``;
* an empty unquoted field is null; values are not trimmed.

The grammar is checked and the fields are cut out by Java regular expressions
inside the JVM, so parsing runs in whole-stage code generation with no Python
in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A closed quoted field.
# Possessive repeats keep the matcher from recursing, however long a field is.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'

CUSTOMER_EXPORT_COLUMNS = ("Cust_id", "Customer_Name", "Province", "Region", "Customer_Segment")
CUSTOMER_EXPORT_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CUSTOMER_EXPORT_COLUMNS])


def _record_pattern(n: int) -> str:
    return "^" + ",".join([f"({_QUOTED}|[^,\"][^,]*+|)"] * n) + r"\z"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def without_quoted(text: Column) -> Column:
    """The line with every well-formed quoted field emptied."""
    return F.regexp_replace(text, rf"(^|,){_QUOTED}(?=,|\z)", "$1")


def field_count(text: Column) -> Column:
    """Number of fields of a well-formed line: separators outside quotes, and one."""
    bare = without_quoted(text)
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def unquote(field: Column) -> Column:
    """Quoted field to its text, empty unquoted field to null, others unchanged."""
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    return (
        F.when(field.startswith('"'), F.regexp_replace(inner, '""', '"'))
        .when(field == "", F.lit(None).cast("string"))
        .otherwise(field)
    )


def classify_lines(lines: DataFrame, columns: tuple[str, ...] = CUSTOMER_EXPORT_COLUMNS) -> DataFrame:
    """Every data line with ``_status``: 'record', 'blank', 'unbalanced_quote',
    'short_row' or 'long_row'; header lines (line_no 1) are dropped."""
    text = strip_line_end(F.col("line"))
    n = field_count(text)
    status = (
        F.when(text == "", F.lit("blank"))
        .when(without_quoted(text).rlike('(^|,)"'), F.lit("unbalanced_quote"))
        .when(n < len(columns), F.lit("short_row"))
        .when(n > len(columns), F.lit("long_row"))
        .otherwise(F.lit("record"))
    )
    return lines.where(F.col("line_no") != 1).withColumns({"_text": text, "_status": status})


def parse_records(lines: DataFrame, columns: tuple[str, ...] = CUSTOMER_EXPORT_COLUMNS) -> DataFrame:
    """Records of five text fields: ``file_name, line_no, <fields>, received_at``."""
    pattern = _record_pattern(len(columns))
    classified = classify_lines(lines, columns).where(F.col("_status") == "record")
    fields = [unquote(F.regexp_extract("_text", pattern, i + 1)).alias(c) for i, c in enumerate(columns)]
    return classified.select("file_name", "line_no", *fields, "received_at")


def corrupt_lines(lines: DataFrame, columns: tuple[str, ...] = CUSTOMER_EXPORT_COLUMNS) -> DataFrame:
    """Lines that are not valid records: ``file_name, line_no, line, reason``."""
    classified = classify_lines(lines, columns)
    return classified.where(~F.col("_status").isin("record", "blank")).select(
        "file_name", "line_no", "line", F.col("_status").alias("reason")
    )
