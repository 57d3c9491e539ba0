"""Key-value delivery in pipelined batches from the executors.

Each task opens one client (``make_client``), sends its ``(key, value)``
rows in batches of ``batch_size`` (one round trip per batch, as a pipelined
``SET``/``MSET`` does) and closes the client when done, also on failure.
Later writes of a key overwrite earlier ones, so replaying a batch leaves the
store unchanged. The client is any object with ``set_many(dict)`` and
``close()``; for Redis it wraps a pipeline.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame


def write_in_batches(
    df: DataFrame, make_client: Callable[[], object], key: str = "k", value: str = "v", batch_size: int = 500
) -> None:
    """Write ``df``'s key and value columns to the store, batch by batch."""

    def send(rows: Iterator) -> None:
        client = make_client()
        try:
            pending: dict = {}
            for r in rows:
                pending[r[key]] = r[value]
                if len(pending) >= batch_size:
                    client.set_many(pending)
                    pending = {}
            if pending:
                client.set_many(pending)
        finally:
            client.close()

    df.select(key, value).foreachPartition(send)


class RedisClient:
    """``set_many`` over a Redis pipeline (needs the ``redis`` package)."""

    def __init__(self, host: str = "localhost", port: int = 6379):
        import redis

        self._conn = redis.Redis(host=host, port=port)

    def set_many(self, pairs: dict) -> None:
        pipe = self._conn.pipeline(transaction=False)
        for k, v in pairs.items():
            pipe.set(k, v)
        pipe.execute()

    def close(self) -> None:
        self._conn.close()
