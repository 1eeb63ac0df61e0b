"""Streaming hourly check-ins across a restart, and export ingest with quarantine."""

from __future__ import annotations

import collections
import datetime
import os

import pyarrow as pa
import pyarrow.parquet as pq
from visitlens.sources.tables import VISITS_SCHEMA
from visitlens.streaming import checkins as SC


def _visit(vid, date, time, student="s1"):
    row = {f.name: None for f in VISITS_SCHEMA.fields}
    row.update(visit_id=vid, student_id=student, check_in_date=date, check_in_time=time, check_out_time="23:00:00")
    return tuple(row[f.name] for f in VISITS_SCHEMA.fields)


_ARROW = {"string": pa.string(), "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64()}


def _write(rows, path):
    """One flat Parquet file, as an export job drops it into a folder."""
    schema = pa.schema([(f.name, _ARROW[f.dataType.simpleString()]) for f in VISITS_SCHEMA.fields])
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema), path)


def _expected(rows):
    seen, counts = set(), collections.Counter()
    for r in rows:
        vid, date, time = r[0], r[12], r[13]
        if vid in seen:
            continue
        seen.add(vid)
        try:
            m, d, y = date.split("/")
            day = datetime.date(int(y), int(m), int(d))
            hour = int(time.split(":")[0])
        except (AttributeError, ValueError):
            continue
        counts[(day, hour)] += 1
    return dict(counts)


def test_stream_restart_counts_late_rows_once(spark, tmp_path):
    """Made-up visits: a second file brings repeats of earlier rows and late check-ins."""
    src = tmp_path / "src"
    first = [_visit(i, "3/1/2019", f"{8 + i % 3}:15:00") for i in range(12)] + [_visit(99, "bad", "10:00:00")]
    second = [first[0], first[5],                                     # repeats of counted rows
              _visit(200, "2/27/2019", "09:00:00"), _visit(201, "2/27/2019", "09:30:00"),   # late rows
              _visit(201, "2/27/2019", "09:30:00"), _visit(202, "3/1/2019", "8:59:59")]
    _write(first, str(src / "visits-1.parquet"))
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    got1 = {(r[0], r[1]): r[2] for r in SC.run_hourly_checkins(spark, str(src), out, ckpt, "*.parquet").collect()}
    assert got1 == _expected(first)
    _write(second, str(src / "visits-2.parquet"))
    got2 = {(r[0], r[1]): r[2] for r in SC.run_hourly_checkins(spark, str(src), out, ckpt, "*.parquet").collect()}
    assert got2 == _expected(first + second)
    again = {(r[0], r[1]): r[2] for r in SC.run_hourly_checkins(spark, str(src), out, ckpt, "*.parquet").collect()}
    assert again == got2


def test_csv_export_round_trip(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F
    from visitlens.sources.tables import read_csv_export, read_table
    src = read_table(spark, small_dir, "visits")
    path = str(tmp_path / "visits_csv")
    src.write.option("header", True).option("nullValue", "NA").option("ignoreLeadingWhiteSpace", False)\
        .option("ignoreTrailingWhiteSpace", False).csv(path)
    back = read_csv_export(spark, path, VISITS_SCHEMA)
    assert back.schema == src.schema
    # An empty field reads as null, like NA; every other value comes back unchanged.
    want = src.select(*[F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
                        if f.dataType.simpleString() == "string" else F.col(f.name) for f in VISITS_SCHEMA.fields])
    assert want.exceptAll(back).count() == 0 and back.exceptAll(want).count() == 0


def test_table_as_file_or_folder_gives_the_same_counts(spark, small_dir, tmp_path):
    table = spark.read.parquet(os.path.join(small_dir, "visits.parquet"))
    table.repartition(3).write.parquet(str(tmp_path / "visits.parquet"))
    rows = [sorted(map(tuple, SC.live_hourly_checkins(spark, folder, str(tmp_path / out)).collect()))
            for folder, out in ((small_dir, "a"), (str(tmp_path), "b"))]
    assert rows[0] == rows[1] and rows[0]


def test_small_files_share_a_trigger(spark, tmp_path):
    """Made-up visits in five files: one snapshot is published; with a byte for each trigger, one for each file."""
    rows = [_visit(i % 17, "3/1/2019", f"{8 + i % 17 % 3}:15:00") for i in range(25)]
    for i in range(5):
        _write(rows[i::5], str(tmp_path / "src" / f"visits-{i}.parquet"))
    for name, size, snapshots in (("a", {}, 1), ("b", {"bytes_per_trigger": 1}, 5)):
        out = tmp_path / name
        got = SC.run_hourly_checkins(spark, str(tmp_path / "src"), str(out), str(tmp_path / f"ckpt-{name}"), "*.parquet", **size)
        assert {(r[0], r[1]): r[2] for r in got.collect()} == _expected(rows)
        assert len(list(out.glob("_COMMITTED-*"))) == snapshots
