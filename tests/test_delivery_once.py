"""Delivery that is repeated or cut short leaves each row once."""

import json

import pytest
from driftline.session import new_work_dir
from driftline.sinks.parts import write_part_once
from driftline.sinks.search_index import bulk_bodies, post_documents
from driftline.sources.files import read_csv_table


def test_a_part_is_written_once(spark):
    part = new_work_dir(spark, "parts") + "/out/batch=3"
    rows = spark.range(1)
    assert write_part_once(spark, rows, part)
    fs = spark._jvm.org.apache.hadoop.fs.Path(part).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.rename(spark._jvm.org.apache.hadoop.fs.Path(part + "/_SUCCESS"), spark._jvm.org.apache.hadoop.fs.Path(part + "/_moved"))
    assert not write_part_once(spark, rows, part)
    assert spark.read.parquet(part).count() == 1


def test_an_attempt_cut_short_is_not_read(spark):
    root = new_work_dir(spark, "parts")
    spark.range(5).write.parquet(f"{root}/_attempt-0")
    write_part_once(spark, spark.range(2), f"{root}/batch=0")
    assert spark.read.parquet(root).count() == 2


def test_bulk_requests_are_bounded_and_replies_read():
    rows = [{"action": "{}", "doc": "x" * 40} for _ in range(10)]
    assert [len(b) for b in bulk_bodies(iter(rows), 100)] == [88] * 5
    sent = []

    def accept(url, body):
        sent.append((url, body))
        return b'{"errors": false, "items": []}'

    post_documents(iter(rows), "index", accept)
    assert len(sent) == 1 and sent[0][1].count(b"\n") == 20

    def reject(url, body):
        return json.dumps({"errors": True, "items": [{"index": {"status": 200}}, {"index": {"status": 400, "error": "bad"}}]}).encode()

    with pytest.raises(RuntimeError, match="rejected 1 documents.*bad"):
        post_documents(iter(rows), "index", reject)


def test_malformed_lines_go_whatever_is_read(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,1,2.0\nb,notatime,3.0\n")
    assert read_csv_table(spark, str(tmp_path)).agg({"temp": "max"}).first()[0] == 2.0
