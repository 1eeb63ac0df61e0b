"""Hourly check-in counts kept current while visit rows stream in.

The visit export is read as a file stream.  Rows are parsed with the same
built-in expressions as the batch jobs, rows whose check-in does not parse are
dropped, and repeated ``visit_id`` rows are removed with streaming
de-duplication state, so a repeat never counts twice, in the same batch or a
later one.  Counts per (check-in date, hour) are a streaming aggregate in
``complete`` mode: every trigger emits the whole (hours-sized) table, so a late
row simply updates its own hour, whatever its arrival time.  ``foreachBatch``
publishes each emitted table as a new snapshot (:mod:`visitlens.sources.snapshots`);
a batch replayed after a failure publishes the same table again.
The checkpoint keeps source offsets and state, so a restarted query resumes
after the last committed batch without counting anything twice.

No watermark is set: late rows must still count in their hour, so the
de-duplication state keeps every visit id seen (bounded by the number of
visits; a RocksDB state store keeps it on executor disk).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.visits import parse_visits
from visitlens.plans.common import PARSED_VISITS_SQL
from visitlens.plans.runs import _default_location
from visitlens.sources import snapshots as SN
from visitlens.sources.tables import VISITS_SCHEMA

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
BYTES_PER_TRIGGER = 256 * 2**20  # of files; a trigger's own cost, for state and snapshot, does not depend on how many there are
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _digest(text: str) -> str:
    """A short stable name for a path (the same in every process)."""
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:12]


def hourly_counts(stream: DataFrame) -> DataFrame:
    """Streaming plan: parsed, de-duplicated visits counted per check-in date and hour."""
    parsed = parse_visits(stream).filter(F.col("in_date").isNotNull() & F.col("in_sec").isNotNull())
    distinct = parsed.select("visit_id", "in_date", "in_sec").dropDuplicates(["visit_id"])
    return distinct.groupBy(F.col("in_date").alias("check_in_date"),
                            F.floor(F.col("in_sec") / 3600).cast("int").alias("hour"))\
        .agg(F.count(F.lit(1)).alias("checkins"))


def run_hourly_checkins(spark: SparkSession, source_dir: str, out_dir: str, checkpoint: str,
                        pattern: str = "visits.parquet", bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Process every file of ``source_dir`` matching ``pattern`` not yet processed, then stop.

    A match that is a folder, as a cluster writes a table, stands for its part files.  Every trigger takes
    files of up to ``bytes_per_trigger`` in all, at least one, so their number depends on the data, not on how it was cut.

    Rerunning with the same ``checkpoint`` picks up only new files and keeps
    the counts exact.  Returns the current hourly table.
    """
    stream = (spark.readStream.schema(VISITS_SCHEMA).option("maxBytesPerTrigger", bytes_per_trigger)
              .parquet(f"{source_dir.rstrip('/')}/{{{pattern}}}"))  # the stream takes one file only as a match of a pattern

    def publish(batch: DataFrame, batch_id: int) -> None:
        SN.write_snapshot(spark, batch.coalesce(1), out_dir, prefix=f"batch-{batch_id:012d}")

    # The de-duplication state holds every visit id seen: keep it in RocksDB on
    # executor disk unless the session already chose a state store.
    chosen = spark.conf.get(_STATE_STORE, None)
    if chosen is None:
        spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        query = (hourly_counts(stream).writeStream.outputMode("complete").foreachBatch(publish)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True)
                 .queryName(f"hourly_checkins_{_digest(out_dir)}").start())
        query.awaitTermination()
    finally:
        if chosen is None:
            spark.conf.unset(_STATE_STORE)
    latest = SN.read_latest(spark, out_dir)
    if latest is None:
        return spark.createDataFrame([], "check_in_date date, hour int, checkins bigint")
    return latest.select("check_in_date", "hour", F.col("checkins").cast("long"))


def live_hourly_checkins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check-ins per date and hour after streaming the whole visit export."""
    root = out_dir or _default_location(spark, os.path.join("streams", "hourly_checkins",
                                                            _digest(os.path.abspath(data_dir))))
    return run_hourly_checkins(spark, data_dir, os.path.join(root, "table"), os.path.join(root, "checkpoint"))


LIVE_HOURLY_CHECKINS_SQL = """
SELECT in_date AS check_in_date, CAST(in_sec // 3600 AS INTEGER) AS hour, count(*) AS checkins
FROM {parsed}
WHERE in_date IS NOT NULL AND in_sec IS NOT NULL
GROUP BY 1, 2
""".format(parsed=PARSED_VISITS_SQL)
