"""Final per-minute counts, and the votes that come too late for them.

A minute closes when a given lateness has passed since its end. Whether a vote is
late depends on its own message time alone, so neither batches nor other messages
change it. A minute's count is published once every partition of the log has moved
beyond its closing, which is the earliest moment at which it is sure to be complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scrutin.functions.time import MINUTE_MS, parse_instant
from scrutin.operators import counts as C
from scrutin.operators import quality as Q
from scrutin.schemas import MESSAGE_KEY
from scrutin.sinks.keyed import KeyedTable, SumTable
from scrutin.sinks.ledger import LOG, MessageLedger
from scrutin.streaming import with_trigger
from scrutin.streaming.validation import MESSAGE_FIELDS

DEFAULT_LATENESS = "1 hour"

LATE_VOTE_SCHEMA = T.StructType(
    MESSAGE_FIELDS
    + [
        T.StructField("city_code", T.StringType()),
        T.StructField("candidate_id", T.StringType()),
        T.StructField("minute", T.TimestampType()),
        T.StructField("seconds_late", T.DoubleType()),
    ]
)
MINUTE_VOTES_SCHEMA = T.StructType(
    [
        T.StructField("city_code", T.StringType()),
        T.StructField("candidate_id", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("votes_in_minute", T.LongType()),
    ]
)
CLOCK_SCHEMA = T.StructType([*MESSAGE_FIELDS[:2], T.StructField("newest", T.TimestampType())])


def vote_lateness(events: DataFrame, lateness: str) -> DataFrame:
    """Add ``minute``, ``closes`` and ``late`` to decoded votes. A vote without a
    readable event time is placed by its arrival and never late."""
    minute = F.date_trunc("minute", C.event_time_column())
    timed = events.withColumn("minute", minute).withColumn("closes", F.col("minute") + F.expr(f"INTERVAL 1 MINUTE + INTERVAL {lateness}"))
    late = parse_instant(F.col("event_time")).isNotNull() & (F.col("timestamp") >= F.col("closes"))
    return timed.withColumn("late", F.coalesce(late, F.lit(False)))


class ClosingCounts:
    """The tables of one closing job.

    ``late`` has the late votes, ``counted`` what came in time for each minute,
    and ``published`` the final counts. A vote that comes in time by its own clock,
    but after its minute was published, is added there, so that none is lost."""

    def __init__(self, spark: SparkSession, root: str, lateness: str = DEFAULT_LATENESS):
        key = ["city_code", "candidate_id", "window_start"]
        self.root, self.lateness = root, lateness
        self.ledger = MessageLedger(spark, f"{root}/ledger")
        self.late = KeyedTable(spark, f"{root}/late", LATE_VOTE_SCHEMA, MESSAGE_KEY, identical_versions=True)
        self.counted = SumTable(spark, f"{root}/counted", MINUTE_VOTES_SCHEMA, key)
        self.published = SumTable(spark, f"{root}/published", MINUTE_VOTES_SCHEMA, key)
        self.clock = KeyedTable(spark, f"{root}/clock", CLOCK_SCHEMA, LOG)

    def _time(self, before: int) -> object:
        """The time that every partition had reached before a batch."""
        newest = self.clock.versions().where(F.col("batch_id") < before).groupBy(*LOG).agg(F.max("newest").alias("newest"))
        return newest.agg(F.min("newest")).first()[0]

    def write(self, votes: DataFrame, batch_id: int) -> None:
        """Take up one batch of classified messages."""
        votes = votes.withColumn("valid", F.col("outcome") == Q.VALID)
        votes = votes.select(*MESSAGE_KEY, "timestamp", "valid", "city_code", "candidate_id", "minute", "closes", "late")
        with self.ledger.taking(votes, batch_id) as fresh:
            seconds = (F.unix_micros("timestamp") - F.unix_micros("closes")) / 1_000_000
            self.late.write_batch(fresh.where("valid AND late").withColumn("seconds_late", seconds), batch_id)
            start = F.unix_millis("minute").alias("window_start")
            timely = fresh.where("valid AND NOT late AND city_code IS NOT NULL")
            added = timely.groupBy("city_code", "candidate_id", start).agg(F.count(F.lit(1)).alias("votes_in_minute"))
            self.counted.write_batch(added, batch_id)
            self.clock.write_batch(fresh.groupBy(*LOG).agg(F.max("timestamp").alias("newest")), batch_id)
            self._publish(batch_id)

    def _publish(self, batch_id: int) -> None:
        before, now = self._time(batch_id), self._time(batch_id + 1)
        closes = F.timestamp_millis(F.col("window_start") + MINUTE_MS) + F.expr(f"INTERVAL {self.lateness}")
        closed = F.coalesce(closes <= F.lit(before), F.lit(False))
        closing = ~closed & F.coalesce(closes <= F.lit(now), F.lit(False))
        rows = self.counted.versions().where(F.col("batch_id") <= batch_id)
        due = rows.where(closing | (closed & (F.col("batch_id") == batch_id)))
        self.published.write_batch(self.published.latest(due), batch_id)


def start_closing(records: DataFrame, known_ids: DataFrame, tables: ClosingCounts, trigger: dict | None = None) -> StreamingQuery:
    """Publish final minute counts and set late votes aside, from a stream of
    messages. A restarted job goes on where it stopped."""

    def write(batch: DataFrame, batch_id: int) -> None:
        events = Q.decoded_outcomes(Q.classify_messages(batch, known_ids))
        tables.write(vote_lateness(events, tables.lateness), batch_id)

    writer = records.writeStream.foreachBatch(write).option("checkpointLocation", f"{tables.root}/checkpoint")
    return with_trigger(writer, trigger).start()
