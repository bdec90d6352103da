"""Scoring new flights with a saved model: the predict command and its
variants, error reports and checks of the new flights' categories.

New flights come from headered CSV files (stored as lines, see
:mod:`skylag.sources.csv_lines`).  The model is a saved ``PipelineModel``;
when a job is given no model folder it first trains the ridge model
(regParam 0.1) on the historical flights of the same data folder and saves
it under the session's checkpoint folder, so that scoring always goes
through a save and a load.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.operators import cleaning, features, models
from skylag.operators.evaluation import NoLabelledRowsError, evaluate_rmse, rmse_table
from skylag.plans import history
from skylag.operators.partitioning import spread
from skylag.plans.training import fit_chain, train_job
from skylag.workspace import new_work_dir, persisted, written_table
from skylag.sources import csv_lines
from skylag.sources.sinks import latest_model_path, load_model, read_predictions_csv, save_model, write_predictions_csv
from skylag.sources.tables import read_ontime_lines
from skylag.spec import DEFAULT_SPEC, FlightSpec

SOURCE = ("file_name", "line_no")


def new_flights(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC,
                require_label: bool = True, lines: DataFrame | str | None = None) -> DataFrame:
    """Clean flights of the new CSV files, with ``file_name`` and ``line_no``.
    ``lines`` is a table of lines or the path of CSV files to read instead of
    the line table under ``data_dir``.

    With ``require_label`` (the shipped behaviour) flights without an arrival
    delay are dropped; without it, every flight neither diverted nor
    cancelled is kept so that flights still in the air can be scored.
    """
    if lines is None:
        lines = read_ontime_lines(spark, data_dir)
    elif isinstance(lines, str):
        lines = csv_lines.lines_from_files(spark, lines)
    parsed = csv_lines.parse_lines(lines, spec)
    typed = cleaning.cast_int_columns(parsed.rows, spec)
    return cleaning.clean_flights(typed, spec, require_label=require_label, keep=SOURCE)


def train_and_save(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC,
                   path: str | None = None, reg_param: float = 0.1) -> str:
    """Fit the ridge chain on all clean historical flights (vocabularies on
    every clean row, rows with a missing feature skipped) and save it."""
    clean = history.clean_ontime(spark, data_dir, spec)
    with persisted(spread(clean)) as rows:
        model = fit_chain(rows, models.glm(reg_param, spec), spec)
    return save_model(model, path or new_work_dir(spark, "glm-model"))


def _model(spark: SparkSession, data_dir: str, model_path: str | None, spec: FlightSpec) -> PipelineModel:
    return load_model(model_path or train_and_save(spark, data_dir, spec))


def score(model: PipelineModel, rows: DataFrame, columns: list[str], spec: FlightSpec = DEFAULT_SPEC,
          skip_missing: bool = True) -> DataFrame:
    """Append predictions and keep ``columns`` plus ``prediction``.  Rows with
    a missing feature are left out, or with ``skip_missing=False`` fail the job,
    whichever way the chain was fitted."""
    if skip_missing:
        rows = rows.where(cleaning.has_all_features(spec))
    else:
        next(s for s in model.stages if isinstance(s, VectorAssembler)).setHandleInvalid("error")
    return model.transform(rows).select(*columns, spec.prediction)


def predict_job(spark: SparkSession, data_dir: str, model_path: str | None = None, output: str | None = None,
                spec: FlightSpec = DEFAULT_SPEC, require_label: bool = True, skip_missing: bool = True,
                lines: DataFrame | str | None = None) -> DataFrame:
    """The predict command: score the clean flights of the new CSV files and
    return ``FlightNum, prediction``.

    With ``output`` the rows are also written as headered CSV parts to
    ``<output>/<model uid>_pred`` (replacing an earlier run) and the written
    files are returned; without it nothing is written.  ``lines`` is a table of
    lines or the path of CSV files to score instead of those under ``data_dir``.
    """
    model = _model(spark, data_dir, model_path, spec)
    rows = score(model, new_flights(spark, data_dir, spec, require_label, lines), list(spec.id_columns), spec, skip_missing)
    if output is None:
        return rows
    path = write_predictions_csv(rows, output, model.uid)
    return read_predictions_csv(spark, path, f"{spec.flight_id} string, {spec.prediction} double")


def predict_unlabelled_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                           output: str | None = None, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Score every new flight neither diverted nor cancelled, landed or not."""
    return predict_job(spark, data_dir, model_path, output, spec, require_label=False)


def predict_evaluate_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                         output: str | None = None, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """The predict command with evaluation: ``FlightNum, ArrDelay,
    prediction``, with ``<model uid> RMSE: <value>`` printed.

    The rows are written first (to ``<output>/<model uid>_pred``, by default
    under the session's checkpoint folder) and the RMSE is computed from the
    written files, so the input is read and scored once.  No labelled row
    fails the job with a clear error.
    """
    model = _model(spark, data_dir, model_path, spec)
    rows = score(model, new_flights(spark, data_dir, spec), [*spec.id_columns, spec.label], spec)
    path = write_predictions_csv(rows, output or new_work_dir(spark, "predictions"), model.uid)
    written = read_predictions_csv(
        spark, path, f"{spec.flight_id} string, {spec.label} int, {spec.prediction} double")
    evaluate_rmse(written, model.uid, spec)
    return written


def predict_keyed_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      output: str | None = None, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Predictions with the columns that name the flight and its source line,
    since ``FlightNum`` alone is not unique.  They are written to
    ``<output>/<model uid>_pred``, by default under the checkpoint folder."""
    model = _model(spark, data_dir, model_path, spec)
    cols = ["file_name", "line_no", "Year", "Month", "DayofMonth", "UniqueCarrier", spec.flight_id, "Origin"]
    rows = score(model, new_flights(spark, data_dir, spec), cols, spec)
    path = write_predictions_csv(rows, output or new_work_dir(spark, "predictions"), model.uid)
    return read_predictions_csv(
        spark, path, "file_name string, line_no bigint, Year int, Month int, DayofMonth int, "
                     f"UniqueCarrier string, {spec.flight_id} string, Origin string, {spec.prediction} double")


def predict_saved_model_job(spark: SparkSession, data_dir: str, export: str | None = None, output: str | None = None,
                            spec: FlightSpec = DEFAULT_SPEC, skip_missing: bool = True,
                            lines: DataFrame | str | None = None) -> DataFrame:
    """Score new flights with the newest chain that the train command saved in
    ``export``: ``file_name, line_no, FlightNum, prediction``.

    Nothing is fitted here.  Only without ``export`` does the train command run
    first.  The file written holds ``FlightNum`` and ``prediction``.
    """
    if export is None:
        export = new_work_dir(spark, "export")
        train_job(spark, data_dir, export=export, spec=spec)
    model = load_model(latest_model_path(spark, export))
    rows = written_table(score(model, new_flights(spark, data_dir, spec, lines=lines), [*SOURCE, spec.flight_id], spec, skip_missing), "scored")
    write_predictions_csv(rows.drop(*SOURCE), output or new_work_dir(spark, "predictions"), model.uid)
    return rows


BREAKDOWN_COLUMNS = ("UniqueCarrier", "Origin", "Dest", "Month", "DayOfWeek")


def prediction_error_breakdown(spark: SparkSession, data_dir: str, model_path: str | None = None,
                               spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Error and bias of the model per carrier, airport, month and weekday of the
    new flights: ``column, value, n, mean_error, rmse``."""
    model = _model(spark, data_dir, model_path, spec)
    rows = score(model, new_flights(spark, data_dir, spec), [*BREAKDOWN_COLUMNS, spec.label], spec)
    error = F.col(spec.prediction) - F.col(spec.label)
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in BREAKDOWN_COLUMNS])
    return (rows.select(error.alias("error"), F.inline(values)).groupBy("column", "value")
            .agg(F.count(F.lit(1)).alias("n"), F.avg("error").alias("mean_error"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse")))


DRIFT_NUMBERS = ("Year", "Month", "DayofMonth", "DayOfWeek", "DepTime", "DepDelay", "TaxiOut", "ArrDelay")
DRIFT_CODES = ("UniqueCarrier", "Origin")


def feature_drift_report(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """How far features and label of the new flights are from the training
    flights: ``feature, n_train, n_new, mean_train, mean_new, distance``.

    Distance is the Kolmogorov-Smirnov statistic for numbers and half the summed
    difference of shares for codes.  Rows are first counted per value, so what
    is sorted grows with the values, not the flights.
    """
    def counted(rows: DataFrame, side: str) -> DataFrame:
        values = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("code"))
                           for c in DRIFT_NUMBERS],
                         *[F.struct(F.lit(c).alias("feature"), F.lit(None).cast("double").alias("number"), F.col(c).alias("code"))
                           for c in DRIFT_CODES])
        return rows.select(F.inline(values)).groupBy("feature", "number", "code").agg(F.count(F.lit(1)).alias("n")).withColumn("side", F.lit(side))

    both = counted(history.clean_ontime(spark, data_dir, spec), "train").unionByName(counted(new_flights(spark, data_dir, spec), "new"))
    known = F.when(F.coalesce(F.col("number").cast("string"), F.col("code")).isNotNull(), F.col("n")).otherwise(0)
    values = both.groupBy("feature", "number", "code").agg(
        *[F.coalesce(F.sum(F.when(F.col("side") == s, known)), F.lit(0)).alias(s) for s in ("train", "new")])
    whole = Window.partitionBy("feature")
    upto = whole.orderBy("number", "code")
    share = {s: F.col(s) / F.nullif(F.sum(s).over(whole), F.lit(0)) for s in ("train", "new")}
    below = {s: F.sum(s).over(upto) / F.nullif(F.sum(s).over(whole), F.lit(0)) for s in ("train", "new")}
    gaps = values.select("*", F.abs(share["train"] - share["new"]).alias("apart"), F.abs(below["train"] - below["new"]).alias("gap"))
    is_code = F.col("feature").isin(*DRIFT_CODES)
    mean = lambda s: F.when(~is_code, F.sum(F.col("number") * F.col(s)) / F.nullif(F.sum(s), F.lit(0))).alias(f"mean_{s}")
    return gaps.groupBy("feature").agg(
        F.sum("train").alias("n_train"), F.sum("new").alias("n_new"), mean("train"), mean("new"),
        F.when(is_code, F.sum("apart") / 2).otherwise(F.max("gap")).alias("distance"))


def prediction_csv_roundtrip(spark: SparkSession, data_dir: str, model_path: str | None = None,
                             output: str | None = None, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Write the predict command's rows as headered CSV and read them back
    (``FlightNum`` as text, ``prediction`` as double)."""
    return predict_job(spark, data_dir, model_path, output or new_work_dir(spark, "predictions"), spec)


def evaluate_rmse_job(spark: SparkSession, data_dir: str, model_path: str | None = None,
                      spec: FlightSpec = DEFAULT_SPEC, model_name: str = "GLM") -> DataFrame:
    """One row ``(model, n, rmse)`` over the scored new flights with a label.
    Fails with :class:`NoLabelledRowsError` when there is none."""
    model = _model(spark, data_dir, model_path, spec)
    rows = score(model, new_flights(spark, data_dir, spec), [spec.label], spec)
    row = rmse_table(rows, model_name, spec).first()
    if row is None or row["n"] == 0:
        raise NoLabelledRowsError(f"cannot evaluate {model_name}: no scored rows with a label")
    return spark.createDataFrame([(row["model"], int(row["n"]), float(row["rmse"]))],
                                 "model string, n bigint, rmse double")


def constant_baseline_rmse(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """RMSE on the new flights of always predicting the mean training delay:
    the floor every model must beat."""
    train = history.clean_ontime(spark, data_dir, spec).where(cleaning.has_all_features(spec))
    mean_train = train.agg(F.avg(F.col(spec.label).cast("double")).alias("m")).first()["m"]
    new = new_flights(spark, data_dir, spec).where(cleaning.has_all_features(spec))
    err = F.col(spec.label).cast("double") - F.lit(mean_train)
    return new.agg(F.lit(mean_train).cast("double").alias("mean_train"), F.count(F.lit(1)).alias("n"),
                   F.sqrt(F.avg(err * err)).alias("rmse"))


def _vocab_model(spark: SparkSession, data_dir: str, spec: FlightSpec) -> PipelineModel:
    clean = history.clean_ontime(spark, data_dir, spec)
    return Pipeline(stages=[features.string_indexer(spec), features.one_hot_encoder(spec)]).fit(clean)


def string_index_apply(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Category indices of the new flights from the historical vocabularies;
    null and unseen values get the vocabulary size."""
    indexer = features.string_indexer(spec).fit(history.clean_ontime(spark, data_dir, spec))
    new = new_flights(spark, data_dir, spec)
    return indexer.transform(new).select(*SOURCE, spec.flight_id, *[spec.encoded(c) for c in spec.categories])


def _new_value_counts(spark: SparkSession, data_dir: str, spec: FlightSpec) -> DataFrame:
    new = new_flights(spark, data_dir, spec)
    return features.category_values(new, spec.categories).groupBy("column", "value").agg(
        F.count(F.lit(1)).alias("n"))


def unseen_category_rate(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Per category column: new rows, rows with a null value and rows whose
    value the historical vocabulary does not hold.

    The new rows are first counted per distinct value, so the join with the
    vocabulary is between two small tables."""
    counts = _new_value_counts(spark, data_dir, spec)
    vocab = features.vocabulary(history.clean_ontime(spark, data_dir, spec), spec).select(
        "column", "value", F.lit(True).alias("seen"))
    joined = counts.join(vocab, ["column", "value"], "left")
    return joined.groupBy("column").agg(
        F.sum("n").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull() & F.col("seen").isNull(), F.col("n"))),
                   F.lit(0)).cast("long").alias("n_unseen"))


def one_hot_encode(spark: SparkSession, data_dir: str, spec: FlightSpec = DEFAULT_SPEC) -> DataFrame:
    """Indicator encoding of the new flights' category values.

    One row per (column, value) among the new rows, null included: the
    vector size k, the position of its single 1 (null for all zeros: null
    or unseen values) and the number of new rows with that value.  The fitted
    indexer and encoder are applied to the distinct values only.
    """
    chain = _vocab_model(spark, data_dir, spec)
    counts = _new_value_counts(spark, data_dir, spec)
    probe = counts.select("column", "value", "n",
                          *[F.when(F.col("column") == c, F.col("value")).alias(c) for c in spec.categories])
    enc = chain.transform(probe)
    vec = F.coalesce(*[F.when(F.col("column") == c, vector_to_array(F.col(c + "Vec"))) for c in spec.categories])
    pos = F.array_position(F.col("_v"), F.lit(1.0))
    return enc.select("column", "value", "n", vec.alias("_v")).select(
        "column", "value", F.size("_v").cast("int").alias("size"),
        F.when(pos > 0, (pos - 1).cast("int")).alias("one_at"), "n")


def _unseen_sql() -> str:
    from skylag.plans.history import CLEAN_FLIGHTS_SQL
    from skylag.plans.ingest import CSV_INGEST_SQL

    parts = []
    for c in ("UniqueCarrier", "Origin", "Dest"):
        parts.append(f"""SELECT '{c}' AS "column", count(*) AS n_rows,
       count(*) FILTER (WHERE n.{c} IS NULL) AS n_null,
       count(*) FILTER (WHERE n.{c} IS NOT NULL AND n.{c} NOT IN (SELECT {c} FROM h WHERE {c} IS NOT NULL)) AS n_unseen
FROM n""")
    return (f"WITH h AS ({CLEAN_FLIGHTS_SQL}),\n"
            f"n AS (SELECT * FROM ({CSV_INGEST_SQL}) s WHERE Diverted = 0 AND Cancelled = 0 AND ArrDelay IS NOT NULL)\n"
            + "\nUNION ALL\n".join(parts))


# Reference SQL (DuckDB) for the unseen-category counts, over views
# ``ontime`` and ``ontime_lines``.
UNSEEN_CATEGORY_RATE_SQL = _unseen_sql()
