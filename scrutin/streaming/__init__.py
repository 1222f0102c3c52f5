"""Long-running Structured Streaming jobs.

Every job takes a streaming ``records`` frame, a checkpoint folder and a
trigger, writes through ``foreachBatch`` into keyed tables whose per-batch
writes are idempotent, and returns the started ``StreamingQuery``. A restart
from the checkpoint resumes after the last committed batch; a replayed batch
overwrites its own output, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep operator state in RocksDB (off-heap, spills to disk) rather than in
    executor memory; per-minute windows over every commune and candidate
    outgrow the heap on a national election."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


def with_trigger(writer: DataStreamWriter, trigger: dict | None) -> "_Starter":
    """Apply a trigger given as keyword arguments, e.g. ``{"availableNow": True}``
    (the default) or ``{"processingTime": "30 seconds"}``; call ``start()`` on
    the result."""
    trigger = trigger or {"availableNow": True}
    return _Starter(writer.trigger(**trigger), bool(trigger.get("availableNow")))


class _Starter:
    """Starts a configured writer.

    A bounded run (``availableNow``) skips the maintenance-only micro-batches
    that Spark adds after the data to advance watermarks: in update mode they
    evict state but emit nothing. The setting is restored as soon as the query
    has started, since each query copies the session's configuration.
    """

    def __init__(self, writer: DataStreamWriter, bounded: bool):
        self.writer, self.bounded = writer, bounded

    def start(self) -> StreamingQuery:
        spark = SparkSession.getActiveSession()
        if not self.bounded or spark is None:
            return self.writer.start()
        settings = {NO_DATA_BATCHES: "false"}
        previous = {k: spark.conf.get(k) for k in settings}
        for k, v in settings.items():
            spark.conf.set(k, v)
        try:
            return self.writer.start()
        finally:
            for k, v in previous.items():
                spark.conf.set(k, v)

