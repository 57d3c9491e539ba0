"""The no-drop alert against a plain per-sensor replay and the worked examples."""

import datetime as dt
import random

import numpy as np
import pytest
from driftline.plans.state import no_drop_alert


def test_many_partitions_do_not_change_alerts(spark, small):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        a = sorted(map(tuple, no_drop_alert(spark, small).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = sorted(map(tuple, no_drop_alert(spark, small).collect()))
    assert a == b
    assert all(isinstance(r[1], dt.datetime) for r in a)
