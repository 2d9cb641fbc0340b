"""CSV line parsing against a character-by-character reference parser."""

import os

import pyarrow.parquet as pq

from paths import data_root
from starload.sources.csv_lines import corrupt_lines, parse_records


def reference_parse(line: str):
    """Fields of one CSV line by a plain state machine, or None when a quoted field never closes,
    or 'junk' when text follows a closing quote."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            i += 1
            buf = []
            while True:
                if i >= n:
                    return None
                if line[i] == '"':
                    if i + 1 < n and line[i + 1] == '"':
                        buf.append('"')
                        i += 2
                        continue
                    i += 1
                    break
                buf.append(line[i])
                i += 1
            fields.append("".join(buf))
            if i < n and line[i] != ",":
                return "junk"
        else:
            j = line.find(",", i)
            j = n if j < 0 else j
            fields.append(line[i:j] or None)
            i = j
        if i >= n:
            return fields
        i += 1  # the comma
        if i == n:
            fields.append(None)
            return fields


def expected(rows):
    records, corrupt = [], []
    for file_name, line_no, line, received_at in rows:
        if line_no == 1:
            continue
        text = line[:-1] if line.endswith("\r") else line
        if text == "":
            continue
        parsed = reference_parse(text)
        if parsed is None or parsed == "junk":
            corrupt.append((file_name, line_no, line, "unbalanced_quote"))
        elif len(parsed) != 5:
            corrupt.append((file_name, line_no, line, "short_row" if len(parsed) < 5 else "long_row"))
        else:
            records.append((file_name, line_no, *parsed))
    return sorted(records, key=repr), sorted(corrupt, key=repr)


# Made-up delivery lines for the test: quoting, doubled quotes, empty fields,
# carriage returns, a byte-order mark on the header, blank, short, long and
# unbalanced lines.
CRAFTED = [
    ("a.csv", 1, "﻿Cust_id,Customer_Name,Province,Region,Customer_Segment", None),
    ("a.csv", 2, 'Cust_1,"Doe, Jane",North,EAST,CONSUMER', None),
    ("a.csv", 3, 'Cust_2,"Say ""hi""",North,EAST,CONSUMER\r', None),
    ("a.csv", 4, "Cust_3,,North,,CONSUMER", None),
    ("a.csv", 5, 'Cust_4,"",North,EAST,""', None),
    ("a.csv", 6, "", None),
    ("a.csv", 7, "\r", None),
    ("a.csv", 8, "Cust_5,Short,Row", None),
    ("a.csv", 9, "Cust_6,Long,Row,EAST,CONSUMER,,extra", None),
    ("a.csv", 10, 'Cust_7,"Never closes,North,EAST,CONSUMER', None),
    ("a.csv", 11, " Cust_8 , spaced ,North,EAST,CONSUMER ", None),
    ("a.csv", 12, 'Cust_9,O"Brien,North,EAST,CONSUMER', None),
    ("a.csv", 13, ",,,,", None),
    ("a.csv", 14, "Cust_10,Ünïcødé Ñame,Nörth,EAST,CONSUMER", None),
]


def _check(spark, rows):
    schema = "file_name string, line_no bigint, line string, received_at timestamp_ntz"
    df = spark.createDataFrame(rows, schema)
    got_records = sorted((tuple(r)[:7] for r in parse_records(df).collect()), key=repr)
    got_corrupt = sorted((tuple(r) for r in corrupt_lines(df).collect()), key=repr)
    exp_records, exp_corrupt = expected(rows)
    assert got_records == exp_records
    assert got_corrupt == exp_corrupt


def test_crafted_lines(spark):
    _check(spark, CRAFTED)


def test_delivered_lines(spark):
    for folder in ("sf0.01", "odd"):
        path = os.path.join(data_root(), folder, "export_lines.parquet")
        if os.path.exists(path):
            t = pq.read_table(path).to_pylist()
            rows = [(r["file_name"], r["line_no"], r["line"], r["received_at"]) for r in t]
            _check(spark, rows)


def test_very_long_fields_do_not_stop_the_job(spark):
    """Made-up lines with extreme quoting, as a broken export might hold them."""
    from starload.sources.csv_lines import classify_lines

    lines = {
        2: '"' + "x" * 50_000 + '",b,c,d,e',
        3: '"' + '""' * 5_000 + '",b,c,d,e',
        4: '"' + "x" * 50_000 + ",b,c,d,e",
        5: "," * 5_000,
        6: 'a,"b,c",d,"e""f",g',
        7: 'a,"b"c,d,e,f',
    }
    df = spark.createDataFrame([("f", n, text) for n, text in lines.items()], "file_name string, line_no long, line string")
    found = {r["line_no"]: r["_status"] for r in classify_lines(df).collect()}
    assert found == {2: "record", 3: "record", 4: "unbalanced_quote", 5: "long_row", 6: "record", 7: "unbalanced_quote"}
