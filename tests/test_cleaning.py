"""Cleaning filters, column drops and the data-quality reports."""

from pyspark.sql import functions as F

from table_checks import duck, same_rows
from skylag.operators import audit, cleaning
from skylag.plans import history
from skylag.spec import FLIGHT_COLUMNS


def _raw(spark, rows):
    """Raw flights with every column 'NA' except the ones given per row."""
    full = []
    for r in rows:
        base = {c: "NA" for c in FLIGHT_COLUMNS}
        base.update(r)
        full.append(tuple(base[c] for c in FLIGHT_COLUMNS))
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in FLIGHT_COLUMNS))


def test_row_filters_and_audit(spark):
    common = {"Year": "2024", "Month": "1", "DayofMonth": "2", "DayOfWeek": "2", "DepTime": "930",
              "DepDelay": "1", "TaxiOut": "10", "UniqueCarrier": "K5", "Origin": "ABC", "FlightNum": "1"}
    cases = [  # Diverted, Cancelled, ArrDelay -> kept, counted by the null-label audit
        ("0", "0", "-5", True, False),
        ("0", "0", "NA", False, True),
        ("1", "0", "NA", False, False),
        ("0", "1", "NA", False, False),
        (None, "0", "10", False, False),
        ("0", None, "10", False, False),
    ]
    raw = _raw(spark, [{**common, "Diverted": d, "Cancelled": c, "ArrDelay": a} for d, c, a, _, _ in cases])
    typed = cleaning.cast_int_columns(raw)
    clean = cleaning.clean_flights(typed)
    assert clean.columns == list(cleaning.DEFAULT_SPEC.clean_columns)
    assert [r.ArrDelay for r in clean.collect()] == [-5]
    assert clean.first().DepTime == 570
    assert audit.null_label_count(typed).first().n == 1
    counts = audit.row_filter_breakdown(typed).first()
    assert (counts.n_raw, counts.n_not_diverted, counts.n_not_cancelled, counts.n_clean) == (6, 4, 2, 1)
    preview = audit.null_label_preview(typed).collect()
    assert len(preview) == 1 and preview[0].DepTime == "930"


def test_unlabelled_rows_kept_on_request(spark):
    raw = _raw(spark, [{"Diverted": "0", "Cancelled": "0", "ArrDelay": "NA", "FlightNum": "1"}])
    typed = cleaning.cast_int_columns(raw)
    assert cleaning.clean_flights(typed).count() == 0
    assert cleaning.clean_flights(typed, require_label=False).count() == 1


def test_repeated_rows_report_counts_copies(spark):
    rows = [{"FlightNum": "1"}, {"FlightNum": "1"}, {"FlightNum": "2"}, {"FlightNum": "3", "Origin": None},
            {"FlightNum": "3", "Origin": None}, {"FlightNum": "3", "Origin": None}, {"FlightNum": "4", "Origin": " A"},
            {"FlightNum": "4", "Origin": "A"}]
    got = {(r.FlightNum, r.Origin, r.n) for r in audit.repeated_row_report(_raw(spark, rows)).collect()}
    assert got == {("1", "NA", 2), ("3", None, 3)}


def test_repeated_rows_are_found_without_shuffling_the_others(spark, small_dir, capsys):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        history.repeated_row_report(spark, small_dir).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_reports_match_sql(spark, mid_dir):
    checks = [
        (history.typed_ontime, history.TYPED_ONTIME_SQL),
        (history.departure_minutes, history.DEPARTURE_MINUTES_SQL),
        (history.clean_ontime, history.CLEAN_FLIGHTS_SQL),
        (history.null_label_count, history.NULL_LABEL_COUNT_SQL),
        (history.row_filter_breakdown, history.ROW_FILTER_BREAKDOWN_SQL),
        (history.column_null_audit, history.COLUMN_NULL_AUDIT_SQL),
        (history.cast_failure_report, history.CAST_FAILURE_REPORT_SQL),
        (history.repeated_row_report, history.REPEATED_ROW_REPORT_SQL),
        (history.null_feature_check, history.NULL_FEATURE_ROWS_SQL),
    ]
    for fn, sql in checks:
        a, b = same_rows(fn(spark, mid_dir).collect(), duck(mid_dir, sql))
        assert a == b, fn.__name__


def test_reports_match_sql_on_odd_rows(spark, odd_dir):
    for fn, sql in [(history.clean_ontime, history.CLEAN_FLIGHTS_SQL),
                    (history.column_null_audit, history.COLUMN_NULL_AUDIT_SQL),
                    (history.repeated_row_report, history.REPEATED_ROW_REPORT_SQL)]:
        a, b = same_rows(fn(spark, odd_dir).collect(), duck(odd_dir, sql))
        assert a == b, fn.__name__


def test_clean_job_writes_table(spark, small_dir, tmp_path):
    out = str(tmp_path / "clean")
    df = history.clean_flights_job(spark, small_dir, output=out)
    assert df.count() == history.clean_ontime(spark, small_dir).count()
    assert df.where(F.col("ArrDelay").isNull()).count() == 0
