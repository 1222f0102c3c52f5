"""Periodic report refresh while serving tables keep loading.

Each trigger stores the report as a new snapshot. It is built from totals, which
``ReportTotals`` moves by what each changed count differs from its last version,
so that a refresh costs as much as has changed and not as much as there is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scrutin.operators.report import serving_rollup
from scrutin.schemas import CITY_MINUTE_KEY, CITY_MINUTE_SCHEMA
from scrutin.sinks.keyed import KeyedTable, SumTable
from scrutin.streaming import with_trigger


ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("grain", T.LongType()),
        T.StructField("candidate_id", T.StringType()),
        T.StructField("city_code", T.StringType()),
        T.StructField("minute_bucket", T.StringType()),
        T.StructField("votes", T.LongType()),
        T.StructField("rows", T.LongType()),
    ]
)
COMPACT_EVERY = 100


class ReportTotals:
    """The sums of ``serving_rollup``, kept while single counts change.

    A changed count adds its new value and takes away the one it had before, which
    may leave less. A batch holds one version of a count, as the changes of an
    aggregate do."""

    def __init__(self, spark: SparkSession, root: str):
        self.served = KeyedTable(spark, f"{root}/served", CITY_MINUTE_SCHEMA, CITY_MINUTE_KEY)
        self.sums = SumTable(spark, f"{root}/sums", ROLLUP_SCHEMA, ["grain", "candidate_id", "city_code", "minute_bucket"])

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        changes = changes.persist()
        try:
            old = self.served.state_of(changes, before=batch_id)
            signed = changes.withColumn("row", F.lit(1)).unionByName(
                old.select(*CITY_MINUTE_KEY, (-F.col("votes_count")).alias("votes_count"), F.lit(-1).alias("row"))
            )
            self.sums.write_batch(serving_rollup(signed, F.sum("row")), batch_id)
            self.served.write_batch(changes, batch_id)
        finally:
            changes.unpersist()
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            for table in (self.sums, self.served):
                table.compact(before=batch_id)

    def read(self) -> DataFrame:
        return self.sums.read()


def start_report_refresh(
    changes: DataFrame,
    build_report: Callable[[], DataFrame],
    table: KeyedTable,
    checkpoint: str,
    every: str | None = "30 seconds",
    after_write: Callable[[], None] | None = None,
    before_report: Callable[[DataFrame, int], None] | None = None,
) -> StreamingQuery:
    """Rebuild the report at most once per ``every`` while changes arrive;
    ``every=None`` processes what is available once and stops.
    ``before_report`` is given the changes of each batch and its number.
    ``after_write`` runs once each snapshot is stored (for example to release
    data persisted by ``build_report``)."""

    def refresh(batch: DataFrame, batch_id: int) -> None:
        try:
            if before_report is not None:
                before_report(batch, batch_id)
            report = build_report().withColumn("refresh_id", F.lit(batch_id).cast("long"))
            table.write_batch(report, batch_id)
        finally:
            if after_write is not None:
                after_write()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = changes.writeStream.foreachBatch(refresh)
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()


def latest_snapshot(table: KeyedTable) -> DataFrame:
    """Rows of the most recent refresh."""
    versions = table.versions()
    last = versions.agg(F.max("batch_id").alias("batch_id"))
    return versions.join(F.broadcast(last), "batch_id", "left_semi").drop("batch_id")
