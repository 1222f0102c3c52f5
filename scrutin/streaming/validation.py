"""Continuous validation: every raw message lands in exactly one of the
valid, rejected or quarantined outputs, with its outcome recorded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scrutin.operators import quality as Q
from scrutin.schemas import MESSAGE_KEY, REJECT_FIELDS, VOTE_SCHEMA
from scrutin.sinks.files import stored_meanwhile
from scrutin.sinks.keyed import KeyedTable
from scrutin.streaming import with_trigger

MESSAGE_FIELDS = [
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
]

OUTCOME_SCHEMA = T.StructType(
    MESSAGE_FIELDS + [T.StructField("outcome", T.StringType()), T.StructField("error_reason", T.StringType())]
)
VALID_FEED_SCHEMA = T.StructType(
    MESSAGE_FIELDS + [T.StructField("key", T.StringType()), T.StructField("value", T.StringType())]
)
REJECTED_FEED_SCHEMA = T.StructType(
    MESSAGE_FIELDS
    + [VOTE_SCHEMA[f] for f in REJECT_FIELDS]
    + [T.StructField("error_reason", T.StringType())]
)
QUARANTINE_SCHEMA = T.StructType(
    MESSAGE_FIELDS + [T.StructField("key", T.BinaryType()), T.StructField("value", T.BinaryType())]
)
METRICS_SCHEMA = T.StructType(
    [T.StructField(name, T.LongType()) for name in ("batch", "input_rows", "messages", "valid", "rejected", "quarantined")]
)


@dataclass
class ValidationTables:
    """The four outputs of the validation job, each keyed by message, and the
    counters of each micro-batch."""

    outcomes: KeyedTable
    valid: KeyedTable
    rejected: KeyedTable
    quarantined: KeyedTable
    metrics: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "ValidationTables":
        def table(name, schema):
            return KeyedTable(spark, f"{root}/{name}", schema, MESSAGE_KEY, identical_versions=True)

        return cls(
            outcomes=table("outcomes", OUTCOME_SCHEMA),
            valid=table("valid", VALID_FEED_SCHEMA),
            rejected=table("rejected", REJECTED_FEED_SCHEMA),
            quarantined=table("quarantined", QUARANTINE_SCHEMA),
            metrics=KeyedTable(spark, f"{root}/metrics", METRICS_SCHEMA, ["batch"]),
        )


def start_validation(
    records: DataFrame,
    known_ids: DataFrame,
    tables: ValidationTables,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Classify each micro-batch once and write the four outputs from it.

    Its counters are stored with it, exact copies counted once.
    """
    routed = Q.routed_messages(Q.classify_messages(records, known_ids))

    def write(batch: DataFrame, batch_id: int) -> None:
        with stored_meanwhile(batch, f"{tables.outcomes.root}/routed") as routed:
            tables.outcomes.write_batch(Q.outcomes(routed), batch_id)
            tables.valid.write_batch(Q.routed_feed(routed, Q.VALID), batch_id)
            tables.rejected.write_batch(Q.routed_feed(routed, Q.REJECTED), batch_id)
            tables.quarantined.write_batch(Q.routed_feed(routed, Q.QUARANTINED), batch_id)
            tables.metrics.write_batch(Q.batch_metrics(routed).withColumn("batch", F.lit(batch_id).cast("long")), batch_id)

    writer = routed.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()
