"""Declared schemas and readers for the visit-log tables.

Every table is read by name from a folder of Parquet files (``<dir>/<name>.parquet``)
or from a header CSV export.  Schemas are declared, never inferred, so a file
whose types drift fails at the scan instead of deep inside a job.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()

# Raw export columns shared by the labelled and the scoring export, in file order.
_VISIT_HEAD = [
    ("visit_id", _L), ("student_id", _S), ("semester", _S), ("expected_graduation", _S),
    ("degree_type", _S), ("gender", _S), ("class_standing", _S), ("major", _S),
    ("course_name", _S), ("course_number", _S), ("course_type", _S),
    ("course_code_by_thousands", _I), ("check_in_date", _S), ("check_in_time", _S),
]
_VISIT_TARGETS = [("check_out_time", _S), ("duration_in_min", _D)]
_VISIT_TAIL = [
    ("semester_week", _I), ("term_credit_hours", _D), ("total_credit_hours_earned", _D),
    ("term_gpa", _D), ("cumulative_gpa", _D), ("change_in_gpa", _D),
]


def _struct(fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


VISITS_SCHEMA = _struct(_VISIT_HEAD + _VISIT_TARGETS + _VISIT_TAIL)
SCORING_SCHEMA = _struct(_VISIT_HEAD + _VISIT_TAIL)
WEATHER_SCHEMA = _struct([("datetime", T.TimestampNTZType())] + [
    (f"hourly_{n}", _D) for n in ("temperature_2m", "relative_humidity_2m", "precipitation",
                                  "rain", "snowfall", "cloud_cover", "wind_speed_10m")])
MODEL_RUNS_SCHEMA = _struct([
    ("run_id", _L), ("target", _S), ("model_family", _S), ("run_kind", _S),
    ("created_at", T.TimestampNTZType()), ("params", _S), ("seed", _I), ("train_share", _D),
    ("n_folds", _I), ("cv_rmse", _D), ("holdout_rmse", _D), ("status", _S)])
FOLD_METRICS_SCHEMA = _struct([
    ("run_id", _L), ("config_id", _L), ("fold", _I), ("metric", _S), ("estimate", _D), ("params", _S)])
RUN_PREDICTIONS_SCHEMA = _struct([("run_id", _L), ("visit_id", _L), ("prediction", _D)])
CLUSTER_POINTS_SCHEMA = _struct([("point_id", _L), ("x", _D), ("y", _D)])

SCHEMAS = {
    "visits": VISITS_SCHEMA,
    "visits_to_score": SCORING_SCHEMA,
    "weather_hourly": WEATHER_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "fold_metrics": FOLD_METRICS_SCHEMA,
    "run_predictions": RUN_PREDICTIONS_SCHEMA,
    "cluster_points": CLUSTER_POINTS_SCHEMA,
}

WEATHER_COLUMNS = [f.name for f in WEATHER_SCHEMA.fields if f.name != "datetime"]


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema (parquet scan).

    Declaring the schema skips footer inference and keeps column pruning and
    filter pushdown intact.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def read_columns(spark: SparkSession, data_dir: str, name: str, columns: list[str]) -> DataFrame:
    """Read only ``columns`` of a table; the scan's ReadSchema carries just these."""
    return read_table(spark, data_dir, name).select(*columns)


def read_csv_export(spark: SparkSession, path: str, schema: T.StructType | None = None,
                    null_value: str = "NA") -> DataFrame:
    """Read a header CSV export; empty fields and ``NA`` are null.

    With ``schema=None`` the columns are read as text, never inferred.  A missing
    path raises at analysis time.
    """
    reader = spark.read.option("header", True).option("nullValue", null_value)\
        .option("emptyValue", None).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)
