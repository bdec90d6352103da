"""Parsing headered CSV lines: headers by name, quotes, BOM, carriage
returns, empty and malformed lines."""

import random

from pyspark.sql import functions as F

from table_checks import duck, same_rows
from skylag.plans import ingest
from skylag.sources import csv_lines
from skylag.spec import FLIGHT_COLUMNS

STD = ",".join(FLIGHT_COLUMNS)
REORDERED = list(reversed(FLIGHT_COLUMNS))


def _values(carrier="K5", origin="ABC", arr="12"):
    v = {c: "0" for c in FLIGHT_COLUMNS}
    v.update({"Year": "2025", "Month": "1", "DayofMonth": "3", "UniqueCarrier": carrier, "Origin": origin,
              "ArrDelay": arr, "FlightNum": "0123", "CancellationCode": "NA", "TailNum": ""})
    return v


def _lines(spark):
    v = _values()
    rows = [
        ("a.csv", 1, STD),
        ("a.csv", 2, ",".join(v[c] for c in FLIGHT_COLUMNS)),
        ("a.csv", 3, ""),
        ("a.csv", 4, ",".join(v[c] for c in FLIGHT_COLUMNS[:-1])),          # one field too few
        ("a.csv", 5, ",".join(v[c] for c in FLIGHT_COLUMNS) + ",x"),        # one too many
        ("a.csv", 6, ",".join(v[c] for c in FLIGHT_COLUMNS)),               # repeated line
        # reordered, quoted header with a byte-order mark and carriage returns
        ("b.csv", 1, "﻿" + ",".join(f'"{c}"' for c in REORDERED) + "\r"),
        ("b.csv", 2, ",".join('"' + v[c] + '"' if c in ("UniqueCarrier", "Origin") else v[c]
                              for c in REORDERED) + "\r"),
        ("b.csv", 3, "\r"),
        # quoting with two opening quotes, as some exporters write it
        ("c.csv", 1, STD),
        ("c.csv", 2, ",".join('""' + v[c] if c in ("UniqueCarrier", "Origin") else v[c] for c in FLIGHT_COLUMNS)),
        # a header missing a name: the file is rejected
        ("d.csv", 1, ",".join(FLIGHT_COLUMNS[:-1])),
        ("d.csv", 2, ",".join(v[c] for c in FLIGHT_COLUMNS[:-1])),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_parse_lines(spark):
    parsed = csv_lines.parse_lines(_lines(spark))
    rows = {(r.file_name, r.line_no): r for r in parsed.rows.collect()}
    assert sorted(rows) == [("a.csv", 2), ("a.csv", 6), ("b.csv", 2), ("c.csv", 2)]
    for r in rows.values():
        assert (r.UniqueCarrier, r.Origin, r.ArrDelay, r.FlightNum, r.Year) == ("K5", "ABC", "12", "0123", "2025")
        assert r.CancellationCode is None and r.TailNum is None
    bad = {(r.file_name, r.line_no): (r.n_fields, r.expected) for r in parsed.malformed.collect()}
    assert bad == {("a.csv", 4): (28, 29), ("a.csv", 5): (30, 29)}
    heads = {r.file_name: (r.n_lines, r.header_ok, r.same_names, r.has_all) for r in csv_lines.file_headers(_lines(spark)).collect()}
    assert heads == {"a.csv": (6, True, True, True), "b.csv": (3, False, True, True),
                     "c.csv": (2, True, True, True), "d.csv": (2, False, False, False)}


def read_by_character(text):
    """Fields of a line, read one character after the other."""
    fields, quoted = [""], False
    for c in text:
        if c == '"':
            quoted = not quoted
        elif c == "," and not quoted:
            fields.append("")
        else:
            fields[-1] += c
    return fields


def test_fields_equal_those_read_by_character(spark):
    rng = random.Random(8)
    texts = ['a,"b,c",d', '"x"', "", '""K6M,1', 'a,"7', '"'] + ["".join(rng.choices('ab,,"', k=rng.randint(1, 15))) for _ in range(500)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", csv_lines.split_fields(F.col("t")).alias("fields")).collect()
    assert {r.t: r.fields for r in rows} == {t: read_by_character(t) for t in texts}


def test_an_unclosed_quote_runs_to_the_end_of_the_line(spark):
    last, middle = [[_values()[c] for c in FLIGHT_COLUMNS] for _ in range(2)]
    last[28], middle[10] = '"7', '"K5'  # made up: closing quotes are missing
    lines = spark.createDataFrame([("a.csv", 1, STD), ("a.csv", 2, ",".join(last)), ("a.csv", 3, ",".join(middle))],
                                  "file_name string, line_no bigint, line string")
    parsed = csv_lines.parse_lines(lines)
    assert [(r.line_no, r.LateAircraftDelay) for r in parsed.rows.collect()] == [(2, "7")]
    assert [(r.line_no, r.n_fields, r.expected) for r in parsed.malformed.collect()] == [(3, 11, 29)]


def test_a_file_read_by_several_tasks_keeps_its_line_numbers(spark, tmp_path):
    for name, n in (("a.csv", 5000), ("b.csv", 3000)):
        (tmp_path / name).write_text("".join(f"{name} line {i}\n" for i in range(1, n + 1)))
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "20000")
    try:
        lines = csv_lines.lines_from_files(spark, str(tmp_path))
        found = {(r.file_name, r.line_no): r.line for r in lines.collect()}
    finally:
        spark.conf.set(size, before)
    assert found == {(name, i): f"{name} line {i}" for name, n in (("a.csv", 5000), ("b.csv", 3000)) for i in range(1, n + 1)}


def test_lines_from_files(spark, tmp_path):
    v = _values()
    (tmp_path / "f1.csv").write_text(STD + "\n" + ",".join(v[c] for c in FLIGHT_COLUMNS) + "\n")
    lines = csv_lines.lines_from_files(spark, str(tmp_path))
    got = sorted((r.file_name, r.line_no) for r in lines.collect())
    assert got == [("f1.csv", 1), ("f1.csv", 2)]
    assert csv_lines.parse_lines(lines).rows.count() == 1


def test_ingest_matches_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        for fn, sql in [(ingest.csv_scan, ingest.CSV_SCAN_SQL),
                        (ingest.malformed_line_quarantine, ingest.MALFORMED_LINES_SQL),
                        (ingest.csv_header_check, ingest.CSV_HEADER_CHECK_SQL),
                        (ingest.csv_ingest_job, ingest.CSV_INGEST_SQL)]:
            a, b = same_rows(fn(spark, d).collect(), duck(d, sql))
            assert a == b, (d, fn.__name__)


def test_every_line_accounted_for(spark, mid_dir):
    from skylag.sources.tables import read_ontime_lines
    lines = read_ontime_lines(spark, mid_dir)
    parsed = csv_lines.parse_lines(lines)
    n_headers = lines.where("line_no = 1").count()
    n_empty = lines.where("line_no > 1 AND regexp_replace(line, '\\r$', '') = ''").count()
    assert parsed.rows.count() + parsed.malformed.count() + n_headers + n_empty == lines.count()
