"""Session-level helpers: time zone, shared work folders, guarded broadcasts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Dimension tables are broadcast only below this many rows; above it the
# planner falls back to a shuffled join. Communes, the largest dimension,
# number about 35,000 in a national election.
DEFAULT_BROADCAST_ROWS = 1_000_000


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC and let JSON objects repeat a field name.

    Window bounds, epoch-millisecond conversions and report labels are all
    expressed in UTC; a session in another zone would shift labels only. Of a
    repeated field the last value counts, as for most JSON readers.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def shared_root(spark: SparkSession) -> str:
    """Folder shared by every executor, from ``spark.checkpoint.dir``.

    Streaming checkpoints, serving tables and exports of the named jobs live
    under it. When the setting is absent on a local-mode session (tests,
    laptops) a fresh folder is created and registered; on a cluster the
    setting is required, because a machine-local folder would not survive the
    loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        root = spark.sparkContext._jsc.sc().getCheckpointDir().get()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the shared root for one run of a job.
    Spark creates the folder with the first write to it."""
    return f"{shared_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


_CHECKED = "_scrutin_broadcast_checked"


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Above the bound the frame
    is returned unchanged and Catalyst plans a shuffled join instead. The
    outcome is remembered on the frame, so a dimension used by several
    lookups of one report is checked once.
    """
    memo = getattr(df, _CHECKED, None)
    if memo is not None:
        rows, bound, source = memo  # rows is exact when rows <= bound
        if rows <= bound or max_rows <= bound:
            return F.broadcast(source) if rows <= max_rows else source
    n = df.limit(max_rows + 1).count()
    out = F.broadcast(df) if n <= max_rows else df
    for frame in (df, out):
        setattr(frame, _CHECKED, (n, max_rows, df))
    return out


def spread_small_input(df: DataFrame) -> DataFrame:
    """Spread an input that arrives in fewer partitions than the cluster has
    task slots (a small file, or one large row group) over all of them.

    Per-message decoding is CPU-bound, so a one-task scan would leave every
    other core idle. The round-robin shuffle happens only for such small
    inputs; a large input already splits into many more partitions than
    there are slots and is returned unchanged, with no extra shuffle.
    """
    slots, parts = input_partitions(df)
    return df.repartition(slots) if parts is not None and parts < slots else df


def spread_by_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deal ``df`` by ``keys`` to as many partitions as it is read in, where the
    session has fewer shuffle partitions; what one task reads then stays the same
    however large ``df`` is. An aggregate by these keys needs no second shuffle."""
    _, parts = input_partitions(df)
    shuffled = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, *keys) if parts is not None and parts > shuffled else df


def input_partitions(df: DataFrame) -> tuple[int, int | None]:
    """(task slots of the cluster, partitions of ``df``'s plan); the count is
    None where the session cannot plan it up front (e.g. Spark Connect)."""
    try:
        return df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions()
    except Exception:  # sessions without a local SparkContext
        return 0, None
