"""File snapshots: JSON Lines archives and dimension exports.

Every writer targets a folder (one file per task) so writes parallelise and
a retried task replaces its own file. Readers take an explicit schema.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from scrutin.schemas import VOTE_SCHEMA
from scrutin.sinks.keyed import _file_system
from scrutin.sources.dimensions import CSV_OPTIONS


@contextmanager
def stored_meanwhile(rows: DataFrame, folder: str) -> Iterator[DataFrame]:
    """``rows`` as Parquet in a new folder below ``folder``, which is removed after
    the ``with`` block.

    For wide rows that several outputs are made of. A cached frame is read back in
    the partitions it was computed in; of files each output reads only its own
    columns, in pieces of bounded size."""
    path = f"{folder}/{uuid.uuid4().hex}"
    try:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        fs, made = _file_system(rows.sparkSession, path)
        fs.delete(made, True)


def write_json_lines(df: DataFrame, path: str) -> None:
    """UTF-8 JSON Lines; non-ASCII text is written as is, null fields omitted
    (they read back as null)."""
    df.write.mode("overwrite").option("encoding", "UTF-8").json(path)


def archive_events(events: DataFrame, path: str) -> None:
    """Archive decoded vote events (the sixteen declared fields) as JSON Lines."""
    write_json_lines(events.select(*VOTE_SCHEMA.fieldNames()), path)


def read_event_archive(spark, path: str) -> DataFrame:
    return spark.read.schema(VOTE_SCHEMA).json(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Header CSV that round-trips text exactly (see ``CSV_OPTIONS``)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when two frames hold the same rows with the same multiplicities.

    Computed as two distributed ``exceptAll`` passes; only the emptiness of
    each difference reaches the driver.
    """
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
