"""Keyed upsert tables on plain Parquet.

No transactional table format is assumed, so an upsert is expressed as an
append-only log of versions plus a read that keeps the latest version of
each key:

``<root>/log/batch_id=N/``   rows written by micro-batch N (overwritten
                             whole if the batch is replayed, so a replay
                             changes nothing); read only once Spark's
                             ``_SUCCESS`` marker shows the write committed
``<root>/snapshot/.../``     compacted rows, one folder for each bucket of
                             keys, sorted by key and with Bloom filters, so
                             that a look-up skips row groups without its key
``<root>/index/upto=N``      which folder holds each bucket once every batch
                             <= N is compacted

A compaction writes only the buckets whose keys have changed and leaves the
folders of all others in place. Its index is written last, so readers see either
the old state or the new one.

The latest version of a key is the row with the largest ``order`` columns:
``batch_id`` for counts produced by our own aggregations, or the source
position (timestamp, partition, offset) for loaded changelogs - which makes
the table independent of how records were split into batches.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrutin.operators.changelog import latest_per_key
from scrutin.session import spread_by_key


BUCKETS = 32


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _fs_listing(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, p = _file_system(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _read_text(spark: SparkSession, path: str) -> str:
    fs, p = _file_system(spark, path)
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """A small file that appears under its name only when complete."""
    fs, part = _file_system(spark, f"{path.rsplit('/', 1)[0]}/_{uuid.uuid4().hex}")
    stream = fs.create(part)
    stream.write(text.encode())
    stream.close()
    fs.rename(part, _file_system(spark, path)[1])


class KeyedTable:
    """A serving table keyed by ``keys`` holding the latest ``values``.

    ``order`` names the columns that rank versions; they are stored with
    each row. ``batch_id`` is always available as an order column. With
    ``identical_versions`` every version of a key is known to hold the same
    values (outputs keyed by message, where a replay re-derives the same
    row), and reads use a hash ``distinct`` instead of ranking versions.
    ``bucket_by`` names the key columns that decide a row's bucket, by default
    the first, so that all rows of one commune or candidate lie together.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: T.StructType,
        keys: list[str],
        order: list[str] | None = None,
        order_schema: T.StructType | None = None,
        identical_versions: bool = False,
        bucket_by: list[str] | None = None,
        buckets: int = BUCKETS,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.order = order or ["batch_id"]
        self.identical_versions = identical_versions
        self.bucket_by = bucket_by or keys[:1]
        self.buckets = buckets
        extra = [f for f in (order_schema.fields if order_schema else []) if f.name != "batch_id"]
        self._stored = T.StructType(list(schema.fields) + extra)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    def _stored_columns(self) -> list[str]:
        return self._stored.fieldNames()

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        """Upsert one micro-batch of versions (idempotent per ``batch_id``)."""
        (
            updates.select(*self._stored_columns())
            .write.mode("overwrite")
            .parquet(f"{self.root}/log/batch_id={batch_id}")
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets)).cast("int")

    def _compacted(self) -> tuple[int | None, dict[int, str]]:
        """(last compacted batch, folder of each bucket)."""
        done = [int(n.split("=", 1)[1]) for n in _fs_listing(self.spark, f"{self.root}/index") if n.startswith("upto=")]
        if not done:
            return None, {}
        folders = json.loads(_read_text(self.spark, f"{self.root}/index/upto={max(done)}"))
        return max(done), {int(b): folder for b, folder in folders.items()}

    def committed_batches(self, after: int | None = None) -> list[int]:
        """Ids of the logged micro-batches whose write has committed, only
        those above ``after`` (batches folded into a snapshot are not
        inspected, so a read costs one listing per batch since the last
        compaction)."""
        log = f"{self.root}/log"
        ids = [int(n.split("=", 1)[1]) for n in _fs_listing(self.spark, log) if n.startswith("batch_id=")]
        ids = [i for i in ids if after is None or i > after]
        return sorted(i for i in ids if "_SUCCESS" in _fs_listing(self.spark, f"{log}/batch_id={i}"))

    def has_other_batches(self, batch_id: int) -> bool:
        """Whether any batch but this one has been written."""
        upto, _ = self._compacted()
        return upto is not None or any(i != batch_id for i in self.committed_batches())

    def _rows(self, folders: list[str], batches: list[int]) -> DataFrame:
        schema = T.StructType(list(self._stored.fields) + [T.StructField("batch_id", T.LongType())])
        parts = []
        if folders:
            parts.append(self.spark.read.schema(schema).parquet(*folders))
        if batches:
            log = f"{self.root}/log"
            paths = [f"{log}/batch_id={i}" for i in batches]
            parts.append(self.spark.read.schema(schema).option("basePath", log).parquet(*paths))
        if not parts:
            return self.spark.createDataFrame([], schema)
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def versions(self) -> DataFrame:
        """Every stored version: the compacted buckets plus the committed log
        batches after them."""
        upto, folders = self._compacted()
        return self._rows(list(folders.values()), self.committed_batches(after=upto))

    def latest(self, versions: DataFrame) -> DataFrame:
        """One row per key out of ``versions``, with the columns that rank it."""
        return latest_per_key(versions, self.keys, self.order, keep_order=True)

    def read(self) -> DataFrame:
        """Current state: one row per key, the latest version."""
        if self.identical_versions:
            return spread_by_key(self.versions().select(*self.columns), self.keys).distinct()
        return latest_per_key(self.versions(), self.keys, self.order).select(*self.columns)

    def rows_of(self, *bucket_key) -> DataFrame:
        """Current rows whose ``bucket_by`` columns have these values. Reads one
        bucket, and of its files only what may hold the key."""
        upto, folders = self._compacted()
        values = [F.lit(v).cast(self.schema[c].dataType).alias(c) for c, v in zip(self.bucket_by, bucket_key, strict=True)]
        bucket = self.spark.sql("SELECT 1").select(*values).select(self._bucket()).first()[0]
        rows = self._rows([folders[bucket]] if bucket in folders else [], self.committed_batches(after=upto))
        for c, v in zip(self.bucket_by, values):
            rows = rows.where(F.col(c) == v)
        return self.latest(rows).select(*self.columns)

    def state_of(self, changed: DataFrame, before: int | None = None) -> DataFrame:
        """Current rows of the keys in ``changed``, a small frame; with ``before``
        as they were before that batch."""
        same = [F.col(f"v.{k}").eqNullSafe(F.col(f"k.{k}")) for k in self.keys]
        keys = changed.select(*self.keys).distinct().alias("k")
        versions = self.versions() if before is None else self.versions().where(F.col("batch_id") < before)
        return self.latest(versions.alias("v").join(keys, same, "left_semi")).select(*self.columns)

    def compact(self, before: int | None = None) -> int | None:
        """Fold logged batches, those below ``before`` where that is given, into the
        buckets of their keys; returns the last batch folded so far.

        Readers switch over once the index is complete; what it replaces stays
        where it is."""
        upto, folders = self._compacted()
        batches = [i for i in self.committed_batches(after=upto) if before is None or i < before]
        if not batches:
            return upto
        logged = self._rows([], batches)
        changed = [r[0] for r in logged.select(self._bucket()).distinct().collect()]
        if changed:
            target = f"{self.root}/snapshot/upto={batches[-1]}-{uuid.uuid4().hex[:12]}"
            rows = self._rows([folders[b] for b in changed if b in folders], batches)
            (
                self.latest(rows).withColumn("_bucket", self._bucket())
                .repartitionByRange("_bucket", *self.keys)
                .sortWithinPartitions("_bucket", *self.keys)
                .write.partitionBy("_bucket")
                .options(**{f"parquet.bloom.filter.enabled#{c}": "true" for c in self.bucket_by})
                .parquet(target)
            )
            folders |= {b: f"{target}/_bucket={b}" for b in changed}
        _write_text(self.spark, f"{self.root}/index/upto={batches[-1]}", json.dumps(folders))
        return batches[-1]


class SumTable(KeyedTable):
    """A keyed table whose batches hold what they add to each key; the current
    value is the sum. All columns but the keys are numbers to add up."""

    def latest(self, versions: DataFrame) -> DataFrame:
        sums = [F.sum(c).cast("long").alias(c) for c in self.columns if c not in self.keys]
        return versions.groupBy(*self.keys).agg(*sums, F.max("batch_id").alias("batch_id"))

    def read(self) -> DataFrame:
        return self.latest(self.versions()).select(*self.columns)
