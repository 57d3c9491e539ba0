"""The archive of queue readings: each valid message once, its processing time kept."""

import datetime as dt

from driftline.plans.event_time import raw_lines_to_sliding_max
from driftline.plans.queue import archive_queue_readings, parse_sensor_lines, valid_readings


def test_second_run_adds_nothing_and_keeps_processing_times(spark, odd, tmp_path):
    start = dt.datetime.now() - dt.timedelta(seconds=1)
    first = sorted(map(tuple, archive_queue_readings(spark, odd, archive_dir=str(tmp_path / "a")).collect()))
    end = dt.datetime.now() + dt.timedelta(seconds=1)
    again = sorted(map(tuple, archive_queue_readings(spark, odd, archive_dir=str(tmp_path / "a")).collect()))
    assert again == first
    want = valid_readings(spark, odd).select("topic", "slot", "msg_offset", "id", "ts", "temp").collect()
    assert [row[:-1] for row in first] == sorted(map(tuple, want))
    assert all(start <= row[-1] <= end for row in first)


def test_bad_lines_are_set_aside_on_the_way_to_windows(spark, odd, tmp_path):
    raw_lines_to_sliding_max(spark, odd, out_dir=f"{tmp_path}/parsed")
    want = parse_sensor_lines(spark, odd).where("NOT ok").select("topic", "slot", "msg_offset", "line")
    got = spark.read.parquet(f"{tmp_path}/parsed/ok=false").select(want.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) and got.count() > 0
