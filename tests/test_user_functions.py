"""User-function surface: table aggregate, aggregate, scalar and table functions."""

import pytest

from driftline.functions.udf import TempAverage, TopTwo, aggregate_with, flat_aggregate_with, java_split
from driftline.plans.readings import two_highest_temps_per_sensor


@pytest.mark.parametrize("which", ["small", "odd"])
def test_top_two_table_aggregate_equals_native_ranking(spark, request, which):
    folder = request.getfixturevalue(which)
    df = spark.read.parquet(f"{folder}/sensor_readings.parquet").filter("id IS NOT NULL AND temp IS NOT NULL")
    got = sorted((r["id"], r["rnk"], r["temp"]) for r in flat_aggregate_with(df, "id", "temp", TopTwo).collect())
    want = sorted(map(tuple, two_highest_temps_per_sensor(spark, folder).collect()))
    assert got == want


def test_top_two_examples(spark):
    rows = [("a", 20.0), ("a", 30.0), ("a", 5.0), ("a", 30.0), ("b", -5.0), ("b", -1.0), ("c", 7.0)]
    df = spark.createDataFrame(rows, "id string, temp double").repartition(3)
    got = sorted(map(tuple, flat_aggregate_with(df, "id", "temp", TopTwo).collect()))
    assert got == [("a", 1, 30.0), ("a", 2, 30.0), ("b", 1, -1.0), ("b", 2, -5.0), ("c", 1, 7.0)]


def test_average_skips_nulls_and_survives_partitioning(spark):
    rows = [("a", 20.0), ("a", 30.0), ("a", 5.0), ("a", None), ("b", None)]
    for parts in (1, 4):
        df = spark.createDataFrame(rows, "id string, temp double").repartition(parts)
        got = {r["id"]: (r["avg_temp"], r["n"]) for r in aggregate_with(df, "id", "temp", TempAverage).collect()}
        assert got["a"] == (pytest.approx(55.0 / 3), 3)
        assert got["b"] == (None, 0)


@pytest.mark.parametrize(
    "text,sep,expected",
    [("a  b ", " ", ["a", "", "b"]), (" a", " ", ["", "a"]), ("", " ", [""]), ("  ", " ", []),
     ("sensor_1", "_", ["sensor", "1"]), ("a,,b,,", ",", ["a", "", "b"])],
)
def test_java_split(text, sep, expected):
    assert java_split(text, sep) == expected


def test_strlen_sql_function(spark):
    from driftline.functions.udf import register_str_len

    register_str_len(spark, "strLen")
    assert spark.sql("SELECT strLen('sensor_1') AS n, strLen('sé') AS m").first() == (8, 2)
    register_str_len(spark, "strLen16", utf16=True)
    assert spark.sql("SELECT strLen16('a\U0001F600') AS n").first()[0] == 3


def test_csv_table_source_reads_declared_schema(spark):
    import tempfile

    from driftline.sources.files import read_csv_table

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # made-up headerless sensor lines, one of them malformed
    with open(f"{folder}/part.csv", "w") as fh:
        fh.write("sensor_1,1749888000,21.5\nsensor_2,1749888001,-3.0\nbad,line,x\n")
    df = read_csv_table(spark, folder, view="sensor_csv_file")
    assert sorted(map(tuple, spark.sql("SELECT id, min(temp) FROM sensor_csv_file GROUP BY id").collect())) == [
        ("sensor_1", 21.5), ("sensor_2", -3.0)
    ]
    assert df.schema.simpleString() == "struct<id:string,ts:bigint,temp:double>"


def test_python_and_native_split_parts_agree(spark):
    from driftline.functions.udf import register_split_parts

    register_split_parts(spark, "split_parts_native")
    register_split_parts(spark, "split_parts_py", native=False)
    # made-up ids with leading, doubled and trailing underscores
    ids = ["sensor_1", "_a__b_", "", "__", "sénsor_1042_b", None]
    spark.createDataFrame([(i, v) for i, v in enumerate(ids)], "seq long, id string").createOrReplaceTempView("ids_t")
    q = "SELECT r.seq, p.pos, p.part, p.len FROM ids_t r, LATERAL {}(r.id) p"
    native = sorted(map(tuple, spark.sql(q.format("split_parts_native")).collect()))
    python = sorted(map(tuple, spark.sql(q.format("split_parts_py")).collect()))
    assert native == python
    assert [r for r in native if r[0] == 0] == [(0, 0, "sensor", 6), (0, 1, "1", 1)]
    assert [r for r in native if r[0] == 3] == []


def test_bulk_requests_carry_action_and_document_lines(spark):
    import json
    import tempfile

    from driftline.sinks.search_index import read_requests, send_bulk

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs = spark.createDataFrame([("sensor_1", '{"sensor_1":"21.5"}'), ("sensor_2", '{"sensor_2":"-3.0"}')], "id string, doc string")
    send_bulk(docs, "doc", id_col="id", index="maxima", folder=f"{folder}/with_id", keep=["id"])
    send_bulk(docs, "doc", index="readings", folder=f"{folder}/append")
    with_id = {r["id"]: json.loads(r["action"]) for r in read_requests(spark, f"{folder}/with_id").collect()}
    assert with_id["sensor_1"] == {"index": {"_index": "maxima", "_id": "sensor_1"}}
    appended = [json.loads(r["action"]) for r in read_requests(spark, f"{folder}/append").collect()]
    assert appended == [{"index": {"_index": "readings"}}] * 2


class RecordingClient:
    """A key-value client made up for the test: it appends every batch it
    receives to a file, one JSON object per batch."""

    def __init__(self, folder):
        import uuid

        self.path = f"{folder}/{uuid.uuid4().hex}.jsonl"
        self.fh = open(self.path, "a")

    def set_many(self, pairs):
        import json

        self.fh.write(json.dumps(pairs) + "\n")

    def close(self):
        self.fh.close()


def test_kv_writes_go_out_in_batches(spark):
    import glob
    import json
    import tempfile

    from driftline.sinks.kv_store import write_in_batches

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [(f"line {i % 700}", f"line {i % 700}") for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, v string").repartition(4)
    write_in_batches(df, lambda: RecordingClient(folder), batch_size=100)
    batches = [json.loads(line) for path in glob.glob(f"{folder}/*.jsonl") for line in open(path)]
    assert all(len(b) <= 100 for b in batches)
    store = {}
    for b in batches:
        store.update(b)
    assert len(store) == 700 and all(k == v for k, v in store.items())


class Calls:
    """Table aggregate that counts how often it was handed values."""

    acc_schema, emit_schema = "calls bigint, n bigint", "calls bigint, n bigint"
    create = staticmethod(lambda: (0, 0))
    accumulate = staticmethod(lambda acc, values: (acc[0] + 1, acc[1] + len(values)))
    merge = staticmethod(lambda a, b: (a[0] + b[0], a[1] + b[1]))
    emit = staticmethod(lambda acc: [acc])


def test_table_aggregate_gets_many_values_per_call(spark):
    from driftline.functions.udf import flat_aggregate_with

    df = spark.range(0, 60_000, 1, 1).selectExpr("'a' AS k", "id AS v")
    assert [tuple(r) for r in flat_aggregate_with(df, "k", "v", Calls).collect()] == [("a", 1, 60_000)]
