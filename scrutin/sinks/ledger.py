"""Which messages a job has processed, kept as ranges of offsets.

A log without gaps takes one range for each of its partitions, however many
messages it holds. Each micro-batch writes the ranges of the messages it took up,
under its own number, so a replayed batch takes up the same ones again.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrutin.operators.quality import distinct_messages
from scrutin.operators.ranges import merged_ranges, offset_block, offset_ranges
from scrutin.sinks.files import stored_meanwhile
from scrutin.sinks.keyed import KeyedTable

LOG = ["topic", "partition"]
RANGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("first", T.LongType()),
        T.StructField("last", T.LongType()),
    ]
)


class _RangeTable(KeyedTable):
    """Ranges of all batches; compaction joins those that touch."""

    def latest(self, versions: DataFrame) -> DataFrame:
        return merged_ranges(versions, LOG, "batch_id")

    def read(self) -> DataFrame:
        return self.latest(self.versions()).select(*self.columns)


class MessageLedger:
    def __init__(self, spark: SparkSession, root: str):
        self.table = _RangeTable(spark, root, RANGE_SCHEMA, [*LOG, "first"], bucket_by=LOG)

    def fresh(self, messages: DataFrame, batch_id: int) -> DataFrame:
        """The rows of ``messages`` that no other batch has taken up, each message
        once. Columns must be the same in all copies of a message.

        Only ranges that reach into a block of the batch's own offsets are looked
        at, so the look-up is as small as the batch."""
        once = distinct_messages(messages)
        if not self.table.has_other_batches(batch_id):
            return once
        earlier = merged_ranges(self.table.versions().where(F.col("batch_id") != batch_id).select(*LOG, "first", "last"), LOG)
        block = offset_block().alias("_block")
        reach = (F.col("_block") >= offset_block("first")) & (F.col("_block") <= offset_block("last"))
        seen = (
            messages.select(*LOG, block).distinct()
            .join(earlier, LOG).where(reach)
            .groupBy(*LOG, "_block").agg(F.collect_list(F.struct("first", "last")).alias("_seen"))
        )
        taken = F.exists("_seen", lambda r: (F.col("offset") >= r["first"]) & (F.col("offset") <= r["last"]))
        return once.select("*", block).join(seen, [*LOG, "_block"], "left").where(~F.coalesce(taken, F.lit(False))).select(*messages.columns)

    @contextmanager
    def taking(self, messages: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """``fresh`` messages, stored for the ``with`` block, at whose end they are
        recorded as taken up unless it fails."""
        with stored_meanwhile(self.fresh(messages, batch_id), f"{self.table.root}/taking") as fresh:
            yield fresh
            self.record(fresh, batch_id)

    def record(self, taken: DataFrame, batch_id: int) -> None:
        """Note the messages that a batch has taken up."""
        self.table.write_batch(offset_ranges(taken), batch_id)

    def ranges(self) -> DataFrame:
        return self.table.read()
