"""Per-sensor state machines with timers on the arrival clock."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftline.operators.alerts import ARMED, PREVIOUS, no_drop_alerts
from driftline.operators.arrival import micros
from driftline.session import configure
from driftline.sources.tables import sensor_readings


def _alerts(spark: SparkSession, folder: str, seconds: int, mode: str) -> DataFrame:
    configure(spark)
    df = sensor_readings(spark, folder).filter(F.col("id").isNotNull() & F.col("temp").isNotNull())
    df = df.withColumn("_t", micros("pt"))
    out = no_drop_alerts(df, "id", "_t", "temp", ["seq"], seconds * 1_000_000, mode)
    return out.select("id", F.timestamp_micros("alert_at").alias("alert_at"), "baseline")


def no_drop_alert(spark: SparkSession, folder: str, seconds: int = 10) -> DataFrame:
    """Alert when a sensor's temperature rises and does not drop below that
    level within ``seconds`` of arrival time (baseline set when armed)."""
    return _alerts(spark, folder, seconds, ARMED)


def no_drop_alert_previous(spark: SparkSession, folder: str, seconds: int = 10) -> DataFrame:
    """Variant where the comparison level is always the previous reading."""
    return _alerts(spark, folder, seconds, PREVIOUS)
