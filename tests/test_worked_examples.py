"""Jobs on small hand-made inputs with known answers.

The rows below are made up for the tests: one or two sensors with chosen
event times, arrival times and temperatures that hit window edges, exact
thresholds, late rows and ties.
"""

import datetime as dt
import tempfile

import pytest

from driftline.plans import event_time, readings
from driftline.plans.queue import parse_sensor_lines

UTC = dt.timezone.utc


@pytest.fixture
def readings_folder(spark):
    def make(rows):
        """rows: (id, ts, temp[, pt seconds]); arrival order is list order."""
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        data = []
        for i, r in enumerate(rows):
            pt = dt.datetime.fromtimestamp(r[3], UTC) if len(r) > 3 else dt.datetime.fromtimestamp(1000 + i, UTC)
            data.append((i, r[0], r[1], r[2], pt, "gw-a"))
        spark.createDataFrame(data, "seq long, id string, ts long, temp double, pt timestamp, feed string") \
            .coalesce(1).write.parquet(f"{folder}/sensor_readings.parquet")
        return folder

    return make


def windows(df, *cols):
    return sorted((int(r["window_start"].replace(tzinfo=UTC).timestamp()),) + tuple(r[c] for c in cols) for r in df.collect())


TIMES = [103, 103, 102, 105, 110, 116]


def test_tumble_slide_session_counts(spark, readings_folder):
    folder = readings_folder([("s", t, 20.0) for t in TIMES])
    assert windows(event_time.tumble_event_count(spark, folder), "n") == [(100, 3), (105, 1), (110, 1), (115, 1)]
    assert windows(event_time.slide_event_count(spark, folder), "n") == [(95, 3), (100, 4), (105, 2), (110, 2), (115, 1)]
    sessions = sorted(
        (int(r["window_start"].replace(tzinfo=UTC).timestamp()), int(r["window_end"].replace(tzinfo=UTC).timestamp()), r["n"])
        for r in event_time.session_event_count(spark, folder).collect()
    )
    assert sessions == [(102, 115, 5), (116, 121, 1)]


def test_over_counts(spark, readings_folder):
    folder = readings_folder([("s", t, 20.0) for t in TIMES])
    assert [r["n"] for r in readings.over_event_time_count(spark, folder).orderBy("seq").collect()] == [3, 3, 1, 4, 5, 6]
    folder = readings_folder([("s", t, 20.0, t) for t in TIMES])
    assert [r["n"] for r in readings.over_proc_time_range_count(spark, folder).orderBy("seq").collect()] == [3, 3, 1, 4, 5, 2]


def test_count_windows(spark, readings_folder):
    folder = readings_folder([("s", t, 20.0) for t in TIMES])
    tumble = readings.count_window_tumble(spark, folder).collect()
    assert [(r["window_no"], r["first_seq"], r["last_seq"], r["n"]) for r in tumble] == [(0, 0, 4, 5)]
    slide = readings.count_window_slide(spark, folder).orderBy("emit_seq").collect()
    assert [r["n"] for r in slide] == [2, 4, 5]


def test_lateness(spark, readings_folder):
    folder = readings_folder([("s", t, 20.0) for t in [101, 107, 103, 109, 104, 106]])
    totals = windows(event_time.allowed_lateness_tumble(spark, folder), "n", "late_n")
    assert totals == [(100, 2, 1), (105, 3, 0)]
    late = event_time.late_rows_side_output(spark, folder).collect()
    assert [(r["ts"], r["wm"]) for r in late] == [(104, 107)]
    firings = windows(event_time.allowed_lateness_firings(spark, folder), "firing_no", "n", "trigger_seq")
    assert firings == [(100, 0, 1, None), (100, 1, 2, 2), (105, 0, 3, None)]
    rate = event_time.late_row_rate_per_sensor(spark, folder).first()
    assert (rate["on_time"], rate["late_accepted"], rate["too_late"]) == (4, 1, 1)


def test_running_maxima_jumps_and_changelogs(spark, readings_folder):
    folder = readings_folder([("s", 100, 20.0), ("s", 103, 30.0), ("s", 102, 5.0), ("s", 104, 30.0)])
    a4 = [(r["ts"], r["max_temp"]) for r in readings.running_max_temp(spark, folder).orderBy("seq").collect()]
    assert a4 == [(100, 20.0), (100, 30.0), (100, 30.0), (100, 30.0)]
    a5 = [(r["ts"], r["temp"]) for r in readings.running_max_by_temp(spark, folder).orderBy("seq").collect()]
    assert a5 == [(100, 20.0), (103, 30.0), (103, 30.0), (103, 30.0)]
    a6 = [(r["ts"], r["max_temp"]) for r in readings.running_max_latest_ts(spark, folder).orderBy("seq").collect()]
    assert a6 == [(100, 20.0), (103, 30.0), (102, 30.0), (104, 30.0)]
    jumps = [r["seq"] for r in readings.temp_jump_alert(spark, folder).orderBy("seq").collect()]
    assert jumps == [2, 3]
    changes = sorted((r["seq"], r["is_insert"], r["min_temp"]) for r in readings.min_temp_changelog(spark, folder).collect())
    assert changes == [(0, True, 20.0), (2, False, 20.0), (2, True, 5.0)]
    top = sorted((r["rnk"], r["temp"]) for r in readings.two_highest_temps_per_sensor(spark, folder).collect())
    assert top == [(1, 30.0), (2, 30.0)]
    log = sorted((r["seq"], r["is_insert"], r["rnk"], r["temp"]) for r in readings.two_highest_changelog(spark, folder).collect())
    assert log == [(0, True, 1, 20.0), (1, False, 1, 20.0), (1, True, 1, 30.0), (1, True, 2, 20.0),
                   (3, False, 2, 20.0), (3, True, 2, 30.0)]
    avg = readings.avg_temp_per_sensor(spark, folder).first()
    assert avg["avg_temp"] == pytest.approx(21.25)


def test_negative_values_rank_normally(spark, readings_folder):
    folder = readings_folder([("s", 100, -5.0), ("s", 101, -1.0)])
    top = sorted((r["rnk"], r["temp"]) for r in readings.two_highest_temps_per_sensor(spark, folder).collect())
    assert top == [(1, -1.0), (2, -5.0)]


def test_routing_at_exactly_30(spark, readings_folder):
    folder = readings_folder([("s", 100, 29.9), ("s", 101, 30.0), ("s", 102, 30.1)])
    side = {r["temp"]: r["branch"] for r in readings.route_below_30_side_output(spark, folder).collect()}
    assert side == {29.9: "lower_30", 30.0: "main", 30.1: "main"}
    kinds = {r["temp"]: (r["kind"], r["ts"]) for r in readings.connect_high_low(spark, folder).collect()}
    assert kinds == {29.9: ("low", 100), 30.0: ("low", 101), 30.1: ("high", None)}


def test_parse_rule_and_strict_mode(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up queue payloads: clean, extra field, blank, short, non-numeric, millisecond time, padded with CR
    lines = ["a,1749888000,1.5", "a,1749888001,1.5,extra", "", "a,100", "a,x,1.5", "b,1749888000000,2.0",
             " c , 1749888002 ,\t.5\r", "d,1749888003,1e2", "e,1749888004,n/a", "f,+1749888005,-3"]
    rows = [("t", 0, i, dt.datetime(2025, 6, 14, 8, 0, i), None, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "topic string, slot int, msg_offset long, arrived timestamp, msg_key string, line string") \
        .coalesce(1).write.parquet(f"{folder}/sensor_lines.parquet")
    got = {r["msg_offset"]: (r["ok"], r["id"], r["ts"], r["temp"]) for r in parse_sensor_lines(spark, folder).collect()}
    assert got[0] == (True, "a", 1749888000, 1.5)
    assert got[1] == (True, "a", 1749888001, 1.5)
    assert [got[i][0] for i in (2, 3, 4, 5, 8)] == [False] * 5
    assert got[6] == (True, " c ", 1749888002, 0.5)
    assert got[7] == (True, "d", 1749888003, 100.0)
    assert got[9] == (True, "f", 1749888005, -3.0)
    with pytest.raises(Exception):
        parse_sensor_lines(spark, folder, strict=True).collect()
