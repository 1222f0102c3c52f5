"""Continuous loading of aggregate changelogs into the serving tables.

Each micro-batch is cleaned, routed by topic, normalised, collapsed to the
latest version per key within the batch, and appended to the keyed tables.
Versions are ranked by their source position (timestamp, partition, offset),
so the served state does not depend on batch boundaries, and a replayed or
re-read batch changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scrutin.operators import changelog as L
from scrutin.operators import serving as V
from scrutin.schemas import (
    CANDIDATE_CITY_KEY,
    CANDIDATE_CITY_SCHEMA,
    CITY_MINUTE_KEY,
    CITY_MINUTE_SCHEMA,
    DEPARTMENT_BLOCK_KEY,
    DEPARTMENT_BLOCK_SCHEMA,
)
from scrutin.sinks.keyed import KeyedTable
from scrutin.streaming import with_trigger

VERSION_SCHEMA = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
    ]
)


@dataclass
class ServingTables:
    """The three serving tables: commune-first and candidate-first per-minute
    counts (same rows, two clustering orders) and department-block totals."""

    city_minute: KeyedTable
    candidate_city: KeyedTable
    department_block: KeyedTable

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "ServingTables":
        def table(name, schema, keys):
            return KeyedTable(spark, f"{root}/{name}", schema, keys, L.VERSION_ORDER, VERSION_SCHEMA)

        return cls(
            city_minute=table("votes_by_city_minute", CITY_MINUTE_SCHEMA, CITY_MINUTE_KEY),
            candidate_city=table("votes_by_candidate_city", CANDIDATE_CITY_SCHEMA, CANDIDATE_CITY_KEY),
            department_block=table("votes_by_department_block", DEPARTMENT_BLOCK_SCHEMA, DEPARTMENT_BLOCK_KEY),
        )

    def city_history(self, city: str, n: int = 100) -> DataFrame:
        """One commune's rows, newest minute first, out of one bucket of the
        commune-first table."""
        return V.city_history(self.city_minute.rows_of(city), city, n)

    def candidate_breakdown(self, candidate: str, n: int = 100) -> DataFrame:
        """One candidate's rows by commune, out of one bucket of the
        candidate-first table."""
        return V.candidate_breakdown(self.candidate_city.rows_of(candidate), candidate, n)

    def department_blocks(self, department: str) -> DataFrame:
        """One department's block totals, out of one bucket."""
        return V.department_blocks(self.department_block.rows_of(department), department)


def load_batch(batch: DataFrame, batch_id: int, tables: ServingTables) -> None:
    """Upsert one batch of changelog records into the serving tables."""
    cleaned = L.clean_changelog(batch).persist()
    try:
        city = L.latest_per_key(
            L.normalize_city_updates(L.city_records(cleaned)), CITY_MINUTE_KEY, keep_order=True
        ).persist()
        try:
            tables.city_minute.write_batch(city, batch_id)
            tables.candidate_city.write_batch(city, batch_id)
        finally:
            city.unpersist()
        dept = L.latest_per_key(
            L.normalize_department_updates(L.department_records(cleaned)), DEPARTMENT_BLOCK_KEY, keep_order=True
        )
        tables.department_block.write_batch(dept, batch_id)
    finally:
        cleaned.unpersist()


def write_latest(latest: DataFrame, batch_id: int, tables: ServingTables) -> None:
    """Write one batch of ``newly_latest`` versions of both kinds."""
    latest = latest.persist()
    try:
        city = latest.where(F.col("city_code").isNotNull())
        tables.city_minute.write_batch(city, batch_id)
        tables.candidate_city.write_batch(city, batch_id)
        tables.department_block.write_batch(latest.where(F.col("department_code").isNotNull()), batch_id)
    finally:
        latest.unpersist()


def start_serving_load(
    records: DataFrame, tables: ServingTables, checkpoint: str, trigger: dict | None = None, remember_latest: bool = False
) -> StreamingQuery:
    """Load changelog records as they come.

    With ``remember_latest`` the stream keeps the latest version of each key in its
    state and writes no version that is older than one it has written. This suits
    sources that repeat or delay many versions; the state holds one entry a key
    (see ``use_rocksdb_state``). Without it the stream has no state, and reads of
    the tables leave superseded versions out. A checkpoint belongs to one of the two."""
    if remember_latest:
        updates = L.normalize_updates(L.clean_changelog(records))
        latest = L.newly_latest(updates, DEPARTMENT_BLOCK_KEY + CITY_MINUTE_KEY)
        writer = latest.writeStream.outputMode("update").foreachBatch(lambda b, i: write_latest(b, i, tables))
    else:
        writer = records.writeStream.foreachBatch(lambda b, i: load_batch(b, i, tables))
    return with_trigger(writer.option("checkpointLocation", checkpoint), trigger).start()
