"""Loading helpers shared by the query plans: each plan reads tables by name from a folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from visitlens.operators.visits import clean_visits, labelled_visits, with_check_in
from visitlens.session import checkpoint_table
from visitlens.sources.tables import read_table, table_path


def visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, parsed labelled visits (every visit kept; parse failures null)."""
    return clean_visits(read_table(spark, data_dir, "visits"))


def scoring_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct, parsed visits of the scoring export (no check-out, no target)."""
    return clean_visits(read_table(spark, data_dir, "visits_to_score"))


def checked_in_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits whose check-in date and time parse."""
    return with_check_in(visits(spark, data_dir))


def duration_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visits with a recomputable, non-negative duration."""
    return labelled_visits(read_table(spark, data_dir, "visits"))


def seconds_sql(c: str) -> str:
    """DuckDB text: ``H:MM:SS``/``HH:MM:SS`` column → seconds since midnight, else null."""
    return (f"CASE WHEN regexp_full_match({c}, '[0-9]{{1,2}}:[0-5][0-9]:[0-5][0-9]') "
            f"AND CAST(split_part({c}, ':', 1) AS INTEGER) <= 23 THEN "
            f"CAST(split_part({c}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({c}, ':', 2) AS INTEGER) * 60 "
            f"+ CAST(split_part({c}, ':', 3) AS INTEGER) END")


def date_sql(d: str) -> str:
    """DuckDB text: strict ``M/d/yyyy``, ``M/d/yy`` (20yy) or ``yyyy-MM-dd`` → date, else null."""
    return (f"CASE WHEN regexp_full_match({d}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
            f"THEN CAST(try_strptime({d}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_full_match({d}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}') "
            f"THEN CAST(try_strptime(regexp_replace({d}, '/([0-9]{{2}})$', '/20\\1'), '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_full_match({d}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({d}, '%Y-%m-%d') AS DATE) END")


def parsed_visits_sql(table: str = "visits", with_out: bool = True) -> str:
    """DuckDB text of the distinct, parsed visit table, for checking plans against SQL.

    Same rules as :func:`visitlens.operators.visits.parse_visits`.
    """
    out = seconds_sql("check_out_time") if with_out else "CAST(NULL AS INTEGER)"
    return (f"(SELECT *, CAST(out_sec - in_sec AS DOUBLE) / 60.0 AS duration FROM ("
            f"SELECT *, {date_sql('check_in_date')} AS in_date, {seconds_sql('check_in_time')} AS in_sec, "
            f"{out} AS out_sec FROM (SELECT DISTINCT ON (visit_id) * FROM {table})))")


PARSED_VISITS_SQL = parsed_visits_sql()
PARSED_SCORING_SQL = parsed_visits_sql("visits_to_score", with_out=False)
LABELLED_VISITS_SQL = (f"(SELECT * FROM {PARSED_VISITS_SQL} "
                       f"WHERE duration IS NOT NULL AND duration >= 0)")


_SHARED: dict[tuple, DataFrame] = {}


def file_key(spark: SparkSession, path: str) -> tuple:
    """(path, length, modification time) of every file under ``path``: changes when the data do."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.listFiles(hpath, True)
    out = []
    while found.hasNext():
        st = found.next()
        out.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(out))


def shared_checkpoint(spark: SparkSession, data_dir: str, tables: tuple[str, ...], tag: tuple,
                      build: Callable[[], DataFrame]) -> DataFrame:
    """A derived table checkpointed once per session and reused by every query that needs it.

    The key is the session, the files of ``tables`` under ``data_dir`` (paths,
    sizes, modification times) and ``tag``; new or changed files give a new
    checkpoint.  Use for tables that several queries pass over, such as the
    labelled model split or the ordered duration series.
    """
    key = (spark.sparkContext.applicationId, tuple(file_key(spark, table_path(data_dir, t)) for t in tables), tag)
    if key not in _SHARED:
        _SHARED[key] = checkpoint_table(build())
    return _SHARED[key]
