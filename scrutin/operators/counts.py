"""Running counts over valid and rejected votes.

Each is a plain ``groupBy().agg()``: on a batch it is a two-phase hash
aggregate (map-side partial counts, then one shuffle of the partial rows), on
a stream the same plan keeps its state in the state store. A hot commune or
candidate is absorbed by the partial aggregation. Rows whose group key is
NULL are left out, as a keyed changelog cannot carry them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scrutin.functions.time import MINUTE_MS, event_instant


def votes_by_candidate(valid: DataFrame) -> DataFrame:
    return (
        valid.where(F.col("candidate_id").isNotNull())
        .groupBy("candidate_id")
        .agg(F.count(F.lit(1)).alias("total_votes"))
    )


def rejections_by_reason(rejected: DataFrame) -> DataFrame:
    return (
        rejected.where(F.col("error_reason").isNotNull())
        .groupBy("error_reason")
        .agg(F.count(F.lit(1)).alias("rejected_count"))
    )


def votes_by_department_block(enriched: DataFrame) -> DataFrame:
    """Valid votes per department and block; ``""`` is a group of its own."""
    return (
        enriched.where(F.col("department_code").isNotNull() & F.col("candidate_block").isNotNull())
        .groupBy("department_code", "candidate_block")
        .agg(F.count(F.lit(1)).alias("total_votes"))
    )


def event_time_column() -> Column:
    """Vote time: ``event_time`` when it is an ISO-8601 instant, else the
    message timestamp."""
    return event_instant(F.col("event_time"), F.col("timestamp"))


def votes_by_city_minute(valid: DataFrame, time_col: Column | None = None) -> DataFrame:
    """Valid votes per commune, candidate and tumbling one-minute window.

    ``time_col`` defaults to the vote's event time; pass
    ``F.col("timestamp")`` to window on message arrival instead. Window
    bounds are epoch milliseconds. A NULL commune is dropped, ``""`` kept.
    """
    ts = time_col if time_col is not None else event_time_column()
    return windowed_counts(valid.withColumn("_vote_ts", ts), "_vote_ts")


def windowed_counts(valid: DataFrame, ts_col: str) -> DataFrame:
    """Per-minute counts over an existing timestamp column (which may carry a
    watermark, letting a stream retire finished windows)."""
    return (
        valid.where(F.col("city_code").isNotNull() & F.col(ts_col).isNotNull())
        .groupBy("city_code", "candidate_id", F.window(ts_col, "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("votes_in_minute"))
        .select(
            "city_code",
            "candidate_id",
            F.unix_millis(F.col("w.start")).alias("window_start"),
            F.unix_millis(F.col("w.end")).alias("window_end"),
            "votes_in_minute",
        )
    )


# The counts that ``combined_counts`` keeps together.
BY_CANDIDATE, BY_REASON, BY_DEPARTMENT_BLOCK, BY_CITY_MINUTE = "candidate", "reason", "department_block", "city_minute"
ALL_COUNTS = (BY_CANDIDATE, BY_REASON, BY_DEPARTMENT_BLOCK, BY_CITY_MINUTE)


def count_entries(counts: tuple[str, ...] = ALL_COUNTS) -> Column:
    """Those of ``counts`` that one enriched message belongs to, as an array of
    ``(count, code, item, window_start)``: a rejected vote counts for its reason, a
    valid one for its candidate, department and block, and commune and minute."""
    c = F.col
    minute = F.unix_millis(F.date_trunc("minute", event_time_column()))

    def entry(name: str, condition: Column, code: Column, item: Column | None = None, start: Column | None = None) -> Column:
        parts = F.struct(
            F.lit(name).alias("count"),
            code.alias("code"),
            (F.lit(None) if item is None else item).cast("string").alias("item"),
            (F.lit(None) if start is None else start).cast("long").alias("window_start"),
        )
        return F.when(condition, parts)

    valid = c("error_reason").isNull()
    entries = {
        BY_REASON: lambda name: entry(name, ~valid, c("error_reason")),
        BY_CANDIDATE: lambda name: entry(name, valid & c("candidate_id").isNotNull(), c("candidate_id")),
        BY_DEPARTMENT_BLOCK: lambda name: entry(
            name,
            valid & c("department_code").isNotNull() & c("candidate_block").isNotNull(),
            c("department_code"),
            c("candidate_block"),
        ),
        BY_CITY_MINUTE: lambda name: entry(name, valid & c("city_code").isNotNull() & minute.isNotNull(), c("city_code"), c("candidate_id"), minute),
    }
    return F.array_compact(F.array(*(entries[name](name) for name in counts)))


def combined_counts(entries: DataFrame) -> DataFrame:
    """All counts of ``entries(entries)`` in one aggregate."""
    return entries.select(F.explode("entries").alias("e")).groupBy("e.count", "e.code", "e.item", "e.window_start").agg(F.count(F.lit(1)).alias("n"))


def one_count(combined: DataFrame, name: str) -> DataFrame:
    """One of the ``combined_counts``, in the columns of the function that
    computes it alone."""
    c = F.col
    columns = {
        BY_CANDIDATE: [c("code").alias("candidate_id"), c("n").alias("total_votes")],
        BY_REASON: [c("code").alias("error_reason"), c("n").alias("rejected_count")],
        BY_DEPARTMENT_BLOCK: [c("code").alias("department_code"), c("item").alias("candidate_block"), c("n").alias("total_votes")],
        BY_CITY_MINUTE: [
            c("code").alias("city_code"),
            c("item").alias("candidate_id"),
            "window_start",
            (c("window_start") + MINUTE_MS).alias("window_end"),
            c("n").alias("votes_in_minute"),
        ],
    }
    return combined.where(c("count") == name).select(*columns[name])
