"""Replaying a batch into a sink changes nothing."""

import tempfile
from driftline.sinks.keyed_log import KeyedLog
from driftline.sinks.queue import publish, read_topic
from driftline.sinks.search_index import index_documents, send_bulk_batch


def frame(spark):
    # made-up readings; two ids differ only by a trailing blank
    rows = [("sensor_1", 21.5), ("sensor_1 ", 3.0), ("sensor_2", -4.0)]
    return spark.createDataFrame(rows, "id string, temp double")


def test_replayed_batches_are_written_once(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    df = frame(spark)
    for _ in range(2):
        publish(df.selectExpr("CAST(NULL AS STRING) AS key", "id AS value"), "out", folder=folder, batch_id=7)
        KeyedLog(f"{folder}/log", ["id"]).write(spark, df, 7)
        send_bulk_batch(spark, df.selectExpr("id", "to_json(struct(id, temp)) AS doc"), f"{folder}/index", 7,
                        doc_col="doc", id_col="id", keep=["id"])
    assert read_topic(spark, "out", folder).count() == 3
    assert KeyedLog(f"{folder}/log", ["id"]).contents(spark).count() == 3
    assert index_documents(spark, f"{folder}/index", "id").count() == 3
