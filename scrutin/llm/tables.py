"""Reading, sampling and storing tables for the text operators."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrutin.session import shared_root, table_path


def ship_package(spark: SparkSession) -> None:
    """Let Spark hand this package to its Python workers, which need not have it
    installed. Once a session; does nothing if it was submitted as a zip."""
    package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    context = spark.sparkContext
    if getattr(context, "_ships_text_operators", False) or not os.path.isdir(package):
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="run-"), f"{os.path.basename(package)}.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for folder, _, names in os.walk(package):
            for name in names:
                if name.endswith((".py", ".sql")):
                    path = os.path.join(folder, name)
                    out.write(path, os.path.relpath(path, os.path.dirname(package)))
    context.addPyFile(archive)
    context._ships_text_operators = True


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(table_path(data_dir, "documents"))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet to the folder that all executors share
    (``spark.checkpoint.dir``) and read back, so that later steps neither repeat
    its work nor depend on the executors that did it."""
    path = f"{shared_root(df.sparkSession)}/{purpose}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def row_by_row(spark: SparkSession) -> Iterator[None]:
    """Hand rows to Python one at a time, for tables whose rows are large. Holds for
    what Spark executes inside the ``with`` block."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def fold_of(doc_id: Column, folds: int) -> Column:
    """A stable fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(folds))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, folds: int, held_out: int) -> DataFrame:
    """Texts with a 0/1 label for fitting a classifier: ``(place, text, label)``.

    At most ``rows`` labelled ids outside the held-out fold are taken, in the
    order of a hash, so the choice is random yet repeatable. An id labelled more
    than once counts as 1 if any of its labels does. The sample's size bounds
    the broadcast; the texts stay where they are read."""
    chosen = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & (fold_of(F.col("doc_id"), folds) != held_out))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .select("doc_id", "label", F.xxhash64("doc_id").alias("place"))
        .orderBy("place", "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("place", "text", "label")
