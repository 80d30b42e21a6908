"""CSV line parsing against a character-by-character parser."""

import datetime as dt
import re

import pandas as pd
import pytest

from starmart.plans import ingest
from starmart.sources import csv_lines
from tests.brute_force import parse_csv_line

ORDER_KINDS = ["bigint", "text", "text", "text", "int", "date"]
PRODUCT_KINDS = ["text", "text", "text", "money"]


def _expected(base, table, header, kinds):
    lines = pd.read_parquet(f"{base}/{table}.parquet")
    out = {}
    for r in lines.itertuples():
        parsed = parse_csv_line(r.line, header, kinds)
        if parsed is not None:
            out[r.line_id] = (*parsed[0], parsed[1])
    return out


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_orders_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = _expected(base, "order_csv_lines", csv_lines.ORDER_HEADER, ORDER_KINDS)
    got = {r[0]: tuple(r[1:]) for r in ingest.csv_orders_ingest(spark, base).collect()}
    assert got == expected
    assert any(v[-1] for v in got.values()) and not all(v[-1] for v in got.values())


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_products_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    expected = _expected(base, "product_csv_lines", csv_lines.PRODUCT_HEADER, PRODUCT_KINDS)
    got = {r[0]: tuple(r[1:]) for r in ingest.csv_products_ingest(spark, base).collect()}
    assert got == expected


def test_edge_lines(spark):
    rows = [
        (1, "f", 1, "﻿" + csv_lines.ORDER_HEADER),
        (2, "f", 2, ""),
        (3, "f", 3, "\r"),
        (4, "f", 4, '1,C1,"A, ""B""",P1,007,2024-02-29\r'),
        (5, "f", 5, '2,C1,"open,P1,1,2024-01-01'),
        (6, "f", 6, '3,C1,Ci"ty,P1,1,2024-01-01'),
        (7, "f", 7, "4, C1 ,,P1,+2,2023-02-29"),
        (8, "f", 8, "5,C1,A,P1,1,2024-01-01,EXTRA"),
        (9, "f", 9, "99999999999999999999,C1,A,P1,1,2024-01-01"),
        (10, "f", 10, "6,C1,A,P1,,"),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    got = {r.line_id: r for r in csv_lines.parse_lines(lines, csv_lines.ORDER_HEADER, csv_lines.ORDER_FIELDS).collect()}
    assert sorted(got) == [4, 5, 6, 7, 8, 9, 10]
    assert (got[4].customer_city, got[4].quantity, got[4].malformed) == ('A, "B"', 7, False)
    assert got[5].malformed and got[6].malformed and got[8].malformed and got[9].malformed
    assert got[7].malformed
    assert (got[10].quantity, got[10].order_date, got[10].malformed) == (None, None, False)


def _parsed(spark, texts):
    rows = [(i, "f", i, text) for i, text in enumerate(texts)]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line_no int, line string")
    parsed = csv_lines.parse_lines(lines, csv_lines.ORDER_HEADER, csv_lines.ORDER_FIELDS)
    return [r for _, r in sorted((r.line_id, r) for r in parsed.collect())]


def test_long_quoted_fields(spark):
    long, quotes = "x,y " * 25_000, '""' * 50_000
    got = _parsed(spark, [f'1,C1,"{long}",P1,1,2024-01-01', f'2,C1,"{quotes}",P1,1,2024-01-01', f',"{long}'])
    assert [r.malformed for r in got] == [False, False, True]
    assert got[0].customer_city == long and got[1].customer_city == '"' * 50_000


def test_line_terminators_inside_a_line_are_content(spark):
    got = _parsed(
        spark,
        ["1,C1,A,P1,1,2024-01-01\r\r", "2,C1,A,P1,1,2024-01-01\u2028", '3,C1,"A"\u2028,P1,1,2024-01-01', "4,C1,A,P1,1\u0085,2024-01-01"],
    )
    assert all(r.malformed for r in got)


@pytest.mark.parametrize("folder", ["tiny", "odd"])
def test_normalize_dates_match_brute_force(spark, request, folder):
    base = request.getfixturevalue(folder)
    lines = pd.read_parquet(f"{base}/order_csv_lines.parquet")
    expected = {}
    for r in lines.itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        fields = csv_split(text)
        if text and text.lstrip("\ufeff") != csv_lines.ORDER_HEADER and len(fields) == 6:
            raw = fields[5]
            value = (raw[1:-1].replace('""', '"') if raw.startswith('"') else raw) or None
            expected[r.line_id] = (value, iso_date(value))
    got = {r.line_id: (r.date_text, r.order_date) for r in ingest.normalize_dates(spark, base).collect()}
    assert got == expected


def csv_split(text):
    fields, quoted = [""], False
    for c in text:
        quoted ^= c == '"'
        if c == "," and not quoted:
            fields.append("")
        else:
            fields[-1] += c
    return fields


def iso_date(text):
    if text is None or not re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None
