"""CSV deliveries: the Spark results equal a brute-force parse of the same lines."""

from __future__ import annotations

import csv
import datetime as dt
import math
import re

from tests.compare import assert_same_rows
from tripmart.functions.parsing import parse_csv_line
from tripmart.operators.audits import malformed_csv_lines
from tripmart import schema as S
from tripmart.plans import catalog
from tripmart.sources import landing, tables

INT = re.compile(r"[+-]?[0-9]+")
DOUBLE = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|Inf|-Inf")
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")
KIND = {"IntegerType": "int", "DoubleType": "double", "TimestampNTZType": "time"}


def _kind(field) -> str:
    return KIND.get(type(field.dataType).__name__, "text")


def _parses(text: str, kind: str) -> bool:
    if kind == "int":
        return bool(INT.fullmatch(text)) and -(2**31) <= int(text) < 2**31
    if kind == "double":
        return bool(DOUBLE.fullmatch(text))
    if kind == "time":
        return bool(TIME.fullmatch(text))
    return True


def _value(text: str, kind: str):
    if text == "" or not _parses(text, kind):
        return None
    if kind == "int":
        return int(text)
    if kind == "double":
        specials = {"NaN": math.nan, "Inf": math.inf, "-Inf": -math.inf}
        return specials[text] if text in specials else float(text)
    if kind == "time":
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
    return text


def _lines(spark, root):
    rows = tables.trip_csv_lines(spark, root).collect()
    for r in rows:
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        if r.line_no > 1 and line != "":
            yield r.source_file, r.line_no, next(csv.reader([line]))


def test_malformed_lines_match_brute_force(spark, sf001):
    kinds = [_kind(f) for f in S.RAW_SCHEMA.fields]
    expected = []
    for path, no, fields in _lines(spark, sf001):
        if len(fields) != len(kinds):
            expected.append((path, no, len(fields), "field_count"))
        elif any(t != "" and not _parses(t, k) for t, k in zip(fields, kinds)):
            expected.append((path, no, len(fields), "bad_value"))
    got = catalog.csv_malformed_lines(spark, sf001).collect()
    assert expected, "the data holds malformed lines"
    assert_same_rows(got, expected, "csv_malformed_lines")


def test_csv_rows_match_brute_force(spark, sf001):
    kinds = [_kind(f) for f in S.RAW_SCHEMA.fields]
    expected = []
    for path, _, fields in _lines(spark, sf001):
        padded = (fields + [""] * len(kinds))[: len(kinds)]
        expected.append(tuple(_value(t, k) for t, k in zip(padded, kinds)) + (path,))
    got = catalog.delivered_csv_rows(spark, sf001).select(*S.RAW_COLUMNS, S.SOURCE_FILE).collect()
    assert_same_rows(got, expected, "csv rows")


def test_numbers_and_quotes_that_the_parser_bends(spark):
    """Made-up lines: the parser would take these spellings, and quotes inside a field enclose nothing."""
    row = "2,2024-03-05 20:26:23,2024-03-05 20:37:03,1,2.73,1,N,126,44,1,14.92,0.0,0.5,0.0,0.0,1.0,18.92,2.5,0.0"
    cases = {row: None, row.replace("2.73", "Inf"): None, row.replace(",N,", ',"a,b",'): None}
    cases |= {row.replace("2.73", bad): "bad_value" for bad in ("1.5d", "1.5f", " 1.5", "0x1p3", "Infinity")}
    cases[row.replace(",N,", ',N"x,y"z,')] = "field_count"
    lines = spark.createDataFrame([("f", i + 2, line) for i, line in enumerate(cases)], "source_file string, line_no long, line string")
    found = {r.line_no: r.problem for r in malformed_csv_lines(lines).collect()}
    assert found == {i + 2: problem for i, problem in enumerate(cases.values()) if problem}


def test_malformed_lines_are_parsed_once(spark, capsys):
    """One parser for the typed fields and one for their texts, not one for each field."""
    lines = spark.createDataFrame([("1,2", 2, "f")], "line string, line_no long, source_file string")
    malformed_csv_lines(lines).explain("extended")
    optimised = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert 1 <= optimised.count("from_csv(") <= 4


def test_lines_and_files_agree_on_numbers(spark, tmp_path):
    """Made-up distances: what the report calls a bad value loads as null, from lines and from files."""
    row = "2,2024-03-05 20:26:23,2024-03-05 20:37:03,1,{},1,N,126,44,1,14.92,0.0,0.5,0.0,0.0,1.0,18.92,2.5,0.0"
    texts = ["2.73", "1e2", "-.5", "7.", "Inf", "-Inf", "NaN", "1.5d", "1.5f", "0x1p3", "Infinity", "nan", "1_5"]
    (tmp_path / "trips.csv").write_text("\n".join(["header", *map(row.format, texts)]) + "\n")
    lines = spark.createDataFrame([("f", i + 2, row.format(t)) for i, t in enumerate(texts)],
                                  "source_file string, line_no long, line string")
    bad = {r.line_no - 2 for r in malformed_csv_lines(lines).collect()}
    expected = [(_value(t, "double"),) for t in texts]
    assert bad == {i for i, (v,) in enumerate(expected) if v is None} and len(bad) == 6
    from_lines = lines.select(parse_csv_line("line", S.RAW_SCHEMA)[S.DISTANCE]).collect()
    from_files = landing.read_landing_csv_files(spark, str(tmp_path / "trips.csv")).select(S.DISTANCE).collect()
    assert_same_rows(from_lines, expected, "lines")
    assert_same_rows(from_files, expected, "files")
