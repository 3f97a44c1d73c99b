"""Lines that arrive over several batches, on deliveries made up for these tests."""

from datetime import datetime

from pyspark.sql import functions as F
from netsift.schema import CATEGORICAL, FEATURES
from netsift.streaming.jobs import stream_ingest_capture_files, stream_window_counts

GOOD = ",".join("tcp" if name in CATEGORICAL else "1" for name in FEATURES) + ",normal."
SCHEMA = "line_id long, file_name string, line_no int, received_at timestamp, line string"


def delivered(spark, rows):
    return spark.createDataFrame([(i, f, n, datetime(2026, 11, day), line) for i, f, n, day, line in rows], SCHEMA)


def test_a_stream_picks_up_new_files_after_a_restart(spark, tmp_path):
    folder, state = str(tmp_path), str(tmp_path / "state")
    rows = [(k, "a", k, 2, GOOD) for k in range(10)]
    delivered(spark, rows[:6]).coalesce(1).write.parquet(f"{folder}/capture_lines.parquet")
    assert stream_ingest_capture_files(spark, folder, state).count() == 6
    delivered(spark, rows[4:]).coalesce(1).write.mode("append").parquet(f"{folder}/capture_lines.parquet")
    assert stream_ingest_capture_files(spark, folder, state).count() == 10


def test_a_table_in_part_files_streams_whole(spark, sf0001, tmp_path):
    spark.read.parquet(f"{sf0001}/conn_log.parquet").repartition(3).write.parquet(str(tmp_path / "conn_log.parquet"))
    total = lambda folder, state: stream_window_counts(spark, folder, str(tmp_path / state)).agg(F.sum("n")).first()[0]
    assert total(str(tmp_path), "parts") == total(sf0001, "single") > 0
