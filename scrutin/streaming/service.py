"""Election night as concurrent streaming queries over one message source.

``start_election_night`` starts, from one stream of raw vote messages:

* the validation job (valid, rejected and quarantined outputs);
* one counting job, which parses each message once for all of its counts: per
  candidate and per rejection reason, per department and block (the department
  serving table, without the empty department), and per commune, candidate and
  event-time minute (the commune-first and candidate-first serving tables).

Both have their own checkpoint under ``root``, so each restarts
independently after a failure and replays only its own last batch.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from scrutin.operators import counts as C
from scrutin.schemas import (
    CANDIDATE_CITY_KEY,
    CANDIDATE_CITY_SCHEMA,
    CITY_MINUTE_KEY,
    CITY_MINUTE_SCHEMA,
    DEPARTMENT_BLOCK_KEY,
    DEPARTMENT_BLOCK_SCHEMA,
)
from scrutin.session import bounded_broadcast
from scrutin.sinks.keyed import SumTable
from scrutin.sinks.ledger import MessageLedger
from scrutin.streaming import counts as S
from scrutin.streaming.validation import ValidationTables, start_validation

COMPACT_EVERY = 100

CANDIDATE_COUNTS = T.StructType(
    [T.StructField("candidate_id", T.StringType()), T.StructField("total_votes", T.LongType())]
)
REASON_COUNTS = T.StructType(
    [T.StructField("error_reason", T.StringType()), T.StructField("rejected_count", T.LongType())]
)


@dataclass
class ElectionNight:
    """Handles on the running queries and the tables they maintain."""

    root: str
    validation: ValidationTables
    by_candidate: SumTable
    by_reason: SumTable
    city_minute: SumTable
    candidate_city: SumTable
    department_block: SumTable
    queries: list[StreamingQuery] = field(default_factory=list)

    def await_all(self) -> None:
        """Wait for every query (all end by themselves with ``availableNow``);
        if one fails, stop the others and raise its error."""
        try:
            for q in self.queries:
                q.awaitTermination()
        finally:
            self.stop()

    def stop(self) -> None:
        for q in self.queries:
            if q.isActive:
                q.stop()


def start_election_night(
    spark: SparkSession,
    records: DataFrame,
    candidates: DataFrame,
    communes: DataFrame,
    root: str,
    trigger: dict | None = None,
    compact_every: int | None = COMPACT_EVERY,
) -> ElectionNight:
    """Start every continuous query of the night over ``records`` (a stream in
    the records envelope). ``candidates`` and ``communes`` hold one row per
    key; they are broadcast once their size is checked. The counting tables are
    compacted after every ``compact_every`` micro-batches."""
    candidates = bounded_broadcast(candidates)
    communes = bounded_broadcast(communes)
    ids = candidates.select("candidate_id")

    def table(name, schema, keys):
        return SumTable(spark, f"{root}/{name}", schema, keys)

    night = ElectionNight(
        root=root,
        validation=ValidationTables.at(spark, f"{root}/validation"),
        by_candidate=table("counts/by_candidate", CANDIDATE_COUNTS, ["candidate_id"]),
        by_reason=table("counts/by_reason", REASON_COUNTS, ["error_reason"]),
        city_minute=table("serving/votes_by_city_minute", CITY_MINUTE_SCHEMA, CITY_MINUTE_KEY),
        candidate_city=table("serving/votes_by_candidate_city", CANDIDATE_CITY_SCHEMA, CANDIDATE_CITY_KEY),
        department_block=table("serving/votes_by_department_block", DEPARTMENT_BLOCK_SCHEMA, DEPARTMENT_BLOCK_KEY),
    )

    def checkpoint(name: str) -> str:
        return f"{root}/checkpoints/{name}"

    def department_rows(batch: DataFrame) -> DataFrame:
        return C.one_count(batch, C.BY_DEPARTMENT_BLOCK).where(F.col("department_code") != "").select(
            "department_code",
            F.col("candidate_block").alias("block"),
            F.col("total_votes").alias("votes_count"),
        )

    def minute_rows(batch: DataFrame) -> DataFrame:
        return C.one_count(batch, C.BY_CITY_MINUTE).select(
            "city_code",
            F.col("window_start").cast("string").alias("minute_bucket"),
            "candidate_id",
            F.col("votes_in_minute").alias("votes_count"),
        )

    writes = [
        (night.by_candidate, lambda b: C.one_count(b, C.BY_CANDIDATE)),
        (night.by_reason, lambda b: C.one_count(b, C.BY_REASON)),
        (night.department_block, department_rows),
        (night.city_minute, minute_rows),
        (night.candidate_city, minute_rows),
    ]
    night.queries.append(start_validation(records, ids, night.validation, checkpoint("validation"), trigger))
    night.queries.append(
        S.start_counting(
            records, ids, MessageLedger(spark, f"{root}/counts/ledger"), S.add_to(*writes), checkpoint("counts"), trigger,
            dimensions=(communes, candidates), tables=tuple(t for t, _ in writes), compact_every=compact_every,
        )
    )
    return night
