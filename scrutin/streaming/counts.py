"""Running counts over vote messages.

A counting job takes up each message once, however late it comes or how often it
is sent again under its old offset. What it has taken up is kept as ranges of
offsets (``scrutin.sinks.ledger``), so its memory does not grow with the number of
messages. Each micro-batch writes what it adds to every count; a count is the sum
of these. A replayed batch writes the same again in place of the first time.

Per-minute counts with a bound on lateness use Spark's own state instead, which a
watermark keeps small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from scrutin.operators import counts as C
from scrutin.operators import quality as Q
from scrutin.operators.enrich import enrich_votes
from scrutin.schemas import MESSAGE_KEY
from scrutin.sinks.files import stored_meanwhile
from scrutin.sinks.keyed import KeyedTable, SumTable
from scrutin.sinks.ledger import MessageLedger
from scrutin.streaming import with_trigger

# Late-data bound of the windowed counts that retire old windows.
DEFAULT_LATENESS = "24 hours"


def _once(df: DataFrame, horizon: str | None) -> DataFrame:
    """Each message once. Every message key is remembered, on disk in RocksDB,
    which is exact. A ``horizon`` bounds that state but loses votes: a message
    further behind the newest one than this is dropped, copy or not."""
    if horizon is None:
        return df.dropDuplicates(MESSAGE_KEY)
    return df.withWatermark("timestamp", horizon).dropDuplicatesWithinWatermark(MESSAGE_KEY)


def valid_vote_stream(
    records: DataFrame, known_ids: DataFrame, horizon: str | None = None
) -> DataFrame:
    """Decoded valid votes, each message once."""
    return _once(Q.valid_events(Q.classify_messages(records, known_ids)), horizon)


def start_counting(
    records: DataFrame,
    known_ids: DataFrame,
    ledger: MessageLedger,
    write: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    counts: tuple[str, ...] = C.ALL_COUNTS,
    dimensions: tuple[DataFrame, DataFrame] | None = None,
    tables: tuple[KeyedTable, ...] = (),
    compact_every: int | None = None,
) -> StreamingQuery:
    """Count the messages of a stream. ``write`` is given what each batch adds to
    the ``counts``, as ``combined_counts`` returns it, and the batch's number.

    Counts by department and block need ``dimensions`` (communes, candidates).
    After every ``compact_every`` batches the ledger and ``tables`` are compacted,
    up to the batch before, as the last one may yet be replayed."""

    def count(batch: DataFrame, batch_id: int) -> None:
        events = Q.decoded_outcomes(Q.classify_messages(batch, known_ids))
        if dimensions:
            events = enrich_votes(events, *dimensions)
        entries = F.when(F.col("outcome") != Q.QUARANTINED, C.count_entries(counts)).alias("entries")
        with ledger.taking(events.select(*MESSAGE_KEY, entries), batch_id) as fresh:
            with stored_meanwhile(C.combined_counts(fresh), f"{ledger.table.root}/added") as added:
                write(added, batch_id)
        if compact_every and batch_id % compact_every == 0:
            for table in (ledger.table, *tables):
                table.compact(before=batch_id)

    writer = records.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    return with_trigger(writer, trigger).start()


def add_to(*tables: tuple[SumTable, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """Write what a batch adds to several tables, each through its own projection."""

    def write(added: DataFrame, batch_id: int) -> None:
        for table, project in tables:
            table.write_batch(project(added), batch_id)

    return write


def start_update_query(
    counts: DataFrame, table: KeyedTable, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Run an aggregation in ``update`` mode, upserting each batch's changed
    groups into ``table``."""
    writer = (
        counts.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: table.write_batch(batch, batch_id))
        .option("checkpointLocation", checkpoint)
    )
    return with_trigger(writer, trigger).start()


def late_minute_counts_stream(
    records: DataFrame, known_ids: DataFrame, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Per-minute counts that accept a late vote until the watermark (event
    time minus ``lateness``) passes its window, then retire the window and
    drop later arrivals for it.

    One event-time watermark serves both the de-duplication of copies (which
    share their event time) and the retirement of windows. A device clock that
    runs ahead must not move it for everyone: an event time more than
    ``lateness`` after the message's own time gives way to the latter.
    """
    valid = Q.valid_events(Q.classify_messages(records, known_ids))
    at, bound = C.event_time_column(), F.col("timestamp") + F.expr(f"INTERVAL {lateness}")
    timed = valid.withColumn("_vote_ts", F.when(at <= bound, at).otherwise(F.col("timestamp"))).withWatermark("_vote_ts", lateness)
    once = timed.dropDuplicatesWithinWatermark(MESSAGE_KEY)
    return C.windowed_counts(once, "_vote_ts")
