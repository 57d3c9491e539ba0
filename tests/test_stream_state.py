"""What streams keep per sensor stays as small as a delay, however much a micro-batch brings."""

from types import SimpleNamespace

import pandas as pd
from driftline.streaming.timers import TimerEcho


class Held:
    """A list or value state in memory."""

    def __init__(self):
        self.rows, self.most = [], 0

    def exists(self):
        return bool(self.rows)

    def get(self):
        return self.rows

    def clear(self):
        self.rows = []

    def put(self, rows):
        self.rows = rows
        self.most = max(self.most, len(rows))

    def appendList(self, rows):
        self.put(self.rows + rows)

    def update(self, row):
        self.rows = row


def started(processor):
    states = {}
    make = lambda name, schema: states.setdefault(name, Held())
    processor.init(SimpleNamespace(getListState=make, getValueState=make, registerTimer=lambda at: None))
    return states


def test_only_timers_of_the_last_delay_are_kept(spark):
    processor = TimerEcho(2000)
    states = started(processor)
    # a made-up hour with a reading every second
    pt = pd.Series(pd.to_datetime(range(3600), unit="s"))
    out = pd.concat(processor.handleInputRows(("a",), iter([pd.DataFrame({"pt": pt, "seq": range(3600)})]), None))
    assert (out["kind"] == "timer").sum() == 3598
    assert states["pending"].most == 2
