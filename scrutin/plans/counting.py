"""Counting jobs: running counts, per-minute windows and their changelogs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrutin.functions.time import MINUTE_MS
from scrutin.operators import counts as C
from scrutin.operators import quality as Q
from scrutin.operators.enrich import enrich_votes as enrich
from scrutin.operators.enrich import enriched_columns
from scrutin.operators.report import department_leaders
from scrutin.plans.common import candidate_dimension, commune_dimension, known_candidate_ids, valid_votes
from scrutin.plans.validation import run_validation
from scrutin.schemas import (
    CANDIDATE_CITY_KEY,
    CANDIDATE_CITY_SCHEMA,
    CITY_MINUTE_KEY,
    CITY_MINUTE_SCHEMA,
    DEPARTMENT_BLOCK_KEY,
    DEPARTMENT_BLOCK_SCHEMA,
    MESSAGE_KEY,
)
from scrutin.session import bounded_broadcast, ensure_utc, fresh_folder
from scrutin.sinks import changelog as K
from scrutin.sinks.keyed import KeyedTable, SumTable
from scrutin.sinks.ledger import MessageLedger
from scrutin.sources.records import stream_table, vote_records
from scrutin.streaming import use_rocksdb_state
from scrutin.streaming import counts as S
from scrutin.streaming.closing import DEFAULT_LATENESS, ClosingCounts, start_closing

CANDIDATE_COUNT_SCHEMA = T.StructType(
    [T.StructField("candidate_id", T.StringType()), T.StructField("total_votes", T.LongType())]
)
REASON_COUNT_SCHEMA = T.StructType(
    [T.StructField("error_reason", T.StringType()), T.StructField("rejected_count", T.LongType())]
)
DEPARTMENT_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("department_code", T.StringType()),
        T.StructField("candidate_block", T.StringType()),
        T.StructField("total_votes", T.LongType()),
    ]
)
# Replays write to the serving tables beside the batches of the counting job, under
# numbers that it does not reach.
REPLAY_BATCHES = 10**12

MINUTE_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("city_code", T.StringType()),
        T.StructField("candidate_id", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("window_end", T.LongType()),
        T.StructField("votes_in_minute", T.LongType()),
    ]
)
RECORD_TEXT_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
COMBINED_COUNT_SCHEMA = T.StructType(
    [
        T.StructField("count", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("item", T.StringType()),
        T.StructField("window_start", T.LongType()),
        T.StructField("n", T.LongType()),
    ]
)


class _Run:
    """Folders and inputs of one run of a counting job. A job that is given the
    ``folder`` of an earlier run goes on from where that stopped."""

    def __init__(self, spark: SparkSession, data_dir: str, purpose: str, folder: str | None = None):
        ensure_utc(spark)
        use_rocksdb_state(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.root = folder or fresh_folder(spark, purpose)
        self.ids = known_candidate_ids(spark, data_dir)

    def records(self) -> DataFrame:
        return stream_table(self.spark, self.data_dir, "vote_records")

    def table(self, name: str, schema: T.StructType, keys: list[str]) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.root}/{name}", schema, keys)

    def sums(self, name: str, schema: T.StructType, keys: list[str]) -> SumTable:
        return SumTable(self.spark, f"{self.root}/{name}", schema, keys)

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    def count(self, write, trigger: dict | None, *counts: str) -> None:
        """Run the counting job to the end of the available messages."""
        located = C.BY_DEPARTMENT_BLOCK in counts
        S.start_counting(
            self.records(), self.ids, MessageLedger(self.spark, f"{self.root}/ledger"), write, self.checkpoint("counts"), trigger,
            counts, _dimensions(self) if located else None,
        ).awaitTermination()


def _dimensions(run: _Run) -> tuple[DataFrame, DataFrame]:
    return (
        bounded_broadcast(commune_dimension(run.spark, run.data_dir)),
        bounded_broadcast(candidate_dimension(run.spark, run.data_dir)),
    )


def running_votes_by_candidate(spark: SparkSession, data_dir: str, trigger: dict | None = None, folder: str | None = None) -> DataFrame:
    """Streaming count of valid votes per candidate (latest state)."""
    run = _Run(spark, data_dir, "votes-by-candidate", folder)
    table = run.sums("counts", CANDIDATE_COUNT_SCHEMA, ["candidate_id"])
    run.count(S.add_to((table, lambda b: C.one_count(b, C.BY_CANDIDATE))), trigger, C.BY_CANDIDATE)
    return table.read()


def running_rejections_by_reason(spark: SparkSession, data_dir: str, trigger: dict | None = None, folder: str | None = None) -> DataFrame:
    """Streaming count of rejected votes per first failing rule."""
    run = _Run(spark, data_dir, "rejections-by-reason", folder)
    table = run.sums("counts", REASON_COUNT_SCHEMA, ["error_reason"])
    run.count(S.add_to((table, lambda b: C.one_count(b, C.BY_REASON))), trigger, C.BY_REASON)
    return table.read()


def running_votes_by_department_block(
    spark: SparkSession, data_dir: str, trigger: dict | None = None, folder: str | None = None
) -> DataFrame:
    """Streaming valid-vote count per department and block, also added to the
    department-block serving table (without the empty department)."""
    run = _Run(spark, data_dir, "votes-by-department-block", folder)
    counts_table = run.sums("counts", DEPARTMENT_COUNT_SCHEMA, ["department_code", "candidate_block"])
    serving = run.sums("votes_by_department_block", DEPARTMENT_BLOCK_SCHEMA, DEPARTMENT_BLOCK_KEY)

    def served(added: DataFrame) -> DataFrame:
        return C.one_count(added, C.BY_DEPARTMENT_BLOCK).where(F.col("department_code") != "").select(
            "department_code",
            F.col("candidate_block").alias("block"),
            F.col("total_votes").alias("votes_count"),
        )

    write = S.add_to((counts_table, lambda b: C.one_count(b, C.BY_DEPARTMENT_BLOCK)), (serving, served))
    run.count(write, trigger, C.BY_DEPARTMENT_BLOCK)
    return counts_table.read()


def _serving_rows(minute_counts: DataFrame) -> DataFrame:
    return minute_counts.select(
        "city_code",
        F.col("window_start").cast("string").alias("minute_bucket"),
        "candidate_id",
        F.col("votes_in_minute").alias("votes_count"),
    )


def _from_serving(table: KeyedTable) -> DataFrame:
    start = F.col("minute_bucket").cast("long")
    return table.read().select(
        "city_code",
        "candidate_id",
        start.alias("window_start"),
        (start + F.lit(MINUTE_MS)).alias("window_end"),
        F.col("votes_count").alias("votes_in_minute"),
    )


def run_minute_counts(
    spark: SparkSession, data_dir: str, trigger: dict | None = None, folder: str | None = None
) -> tuple[SumTable, SumTable]:
    """Streaming per-minute event-time counts in the commune-first and the
    candidate-first serving table."""
    run = _Run(spark, data_dir, "votes-by-city-minute", folder)
    by_city = run.sums("votes_by_city_minute", CITY_MINUTE_SCHEMA, CITY_MINUTE_KEY)
    by_candidate = run.sums("votes_by_candidate_city", CANDIDATE_CITY_SCHEMA, CANDIDATE_CITY_KEY)

    def rows(added: DataFrame) -> DataFrame:
        return _serving_rows(C.one_count(added, C.BY_CITY_MINUTE))

    run.count(S.add_to((by_city, rows), (by_candidate, rows)), trigger, C.BY_CITY_MINUTE)
    return by_city, by_candidate


def votes_by_city_minute(spark: SparkSession, data_dir: str, trigger: dict | None = None, folder: str | None = None) -> DataFrame:
    """Streaming per-minute event-time counts, read from the commune-first serving
    table."""
    return _from_serving(run_minute_counts(spark, data_dir, trigger, folder)[0])


def late_vote_windows(
    spark: SparkSession, data_dir: str, lateness: str = S.DEFAULT_LATENESS, trigger: dict | None = None, folder: str | None = None
) -> DataFrame:
    """Streaming per-minute counts that retire a window once the event-time
    watermark passes it, dropping votes that arrive later."""
    run = _Run(spark, data_dir, "late-vote-windows", folder)
    table = run.table("counts", MINUTE_COUNT_SCHEMA, ["city_code", "candidate_id", "window_start"])
    counts = S.late_minute_counts_stream(run.records(), run.ids, lateness)
    S.start_update_query(counts, table, run.checkpoint("counts"), trigger).awaitTermination()
    return table.read()


def late_vote_feed(
    spark: SparkSession, data_dir: str, lateness: str = DEFAULT_LATENESS, trigger: dict | None = None, folder: str | None = None
) -> DataFrame:
    """Valid votes that arrive after their minute was closed, with how late they
    are. The same job publishes each minute's final count when it closes."""
    run = _Run(spark, data_dir, "closing", folder)
    tables = ClosingCounts(spark, run.root, lateness)
    start_closing(run.records(), run.ids, tables, trigger).awaitTermination()
    return tables.late.read()


def replay_rejected_votes(spark: SparkSession, data_dir: str, candidate_id: str = "C99", folder: str | None = None) -> DataFrame:
    """Register a candidate who was missing from the list and count the votes that
    were rejected for it; returns what that adds to each commune and minute.

    Starts from the outcomes of the validation job and the serving tables of the
    counting job. Only messages rejected for an unknown candidate are read again. A
    ledger keeps them, so a second run with the same ``folder`` adds nothing."""
    run = _Run(spark, data_dir, "replay", folder)
    outcomes = run_validation(spark, data_dir, folder=f"{run.root}/validation").outcomes.read()
    serving = run_minute_counts(spark, data_dir, folder=f"{run.root}/counts")
    ledger = MessageLedger(spark, f"{run.root}/replayed")
    done = ledger.table.committed_batches()
    batch_id = REPLAY_BATCHES + len(done)

    listed = run.ids.where(F.col("candidate_id") == candidate_id)
    registered = spark.createDataFrame([(candidate_id,)], "candidate_id string").join(listed, "candidate_id", "left_anti")
    rejected = outcomes.where(F.col("error_reason") == Q.UNKNOWN_CANDIDATE).select(*MESSAGE_KEY)
    records = vote_records(spark, data_dir).join(rejected, MESSAGE_KEY, "left_semi")
    votes = Q.valid_events(Q.classify_messages(records, bounded_broadcast(registered)))
    with ledger.taking(votes.select(*MESSAGE_KEY, "timestamp", "event_time", "city_code", "candidate_id"), batch_id) as fresh:
        added = KeyedTable(spark, f"{run.root}/added", MINUTE_COUNT_SCHEMA, ["city_code", "candidate_id", "window_start"])
        added.write_batch(C.votes_by_city_minute(fresh), batch_id)
        now = added.versions().where(F.col("batch_id") == batch_id).select(*added.columns)
        for table in serving:
            table.write_batch(_serving_rows(now), batch_id)
    return now


def votes_by_city_record_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-minute counts windowed on message arrival time (batch)."""
    valid = valid_votes(spark, data_dir, ["city_code", "candidate_id", "timestamp"])
    return C.votes_by_city_minute(valid, F.col("timestamp"))


def enrich_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid votes completed with the commune and candidate fields they lack."""
    valid = valid_votes(
        spark,
        data_dir,
        [
            "fields",
            "city_code",
            "city_name",
            "department_code",
            "region_code",
            "candidate_id",
            "candidate_name",
            "candidate_party",
            "candidate_block",
        ],
    )
    enriched = enrich(valid, commune_dimension(spark, data_dir), candidate_dimension(spark, data_dir))
    return enriched_columns(enriched)


def department_leader_from_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading block of each department, with its share of the department's
    valid votes, computed from the raw messages (empty department left out)."""
    counts = C.votes_by_department_block(enrich_votes(spark, data_dir))
    blocks = counts.where(F.col("department_code") != "").select(
        "department_code",
        F.col("candidate_block").alias("block"),
        F.col("total_votes").alias("votes_count"),
    )
    return department_leaders(blocks)


def publish_count_changelog(spark: SparkSession, data_dir: str, trigger: dict | None = None, folder: str | None = None) -> DataFrame:
    """Publish the four running aggregates as keyed changelog records and return
    the last version of each group.

    Every batch writes the new totals of the groups that it changes. A commune and
    candidate have one record key for all minutes, so their records are told apart
    by the start of the minute."""
    run = _Run(spark, data_dir, "count-changelog", folder)
    group = ["count", "code", "item", "window_start"]
    totals = run.sums("totals", COMBINED_COUNT_SCHEMA, group)
    encoders = {
        C.BY_CANDIDATE: K.candidate_records,
        C.BY_REASON: K.reason_records,
        C.BY_DEPARTMENT_BLOCK: K.department_records,
        C.BY_CITY_MINUTE: lambda counts: K.city_minute_records(counts, "window_start"),
    }
    schema = T.StructType([*RECORD_TEXT_SCHEMA.fields, T.StructField("window_start", T.LongType())])
    changelog = KeyedTable(spark, f"{run.root}/changelog", schema, ["topic", "key", "window_start"], bucket_by=["topic", "key"])

    def write(added: DataFrame, batch_id: int) -> None:
        totals.write_batch(added, batch_id)
        changed = totals.state_of(added).persist()
        try:
            records = (encode(C.one_count(changed, name)) for name, encode in encoders.items())
            every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), records)
            changelog.write_batch(every, batch_id)
        finally:
            changed.unpersist()

    run.count(write, trigger, *C.ALL_COUNTS)
    return changelog.read().select(*RECORD_TEXT_SCHEMA.fieldNames())
