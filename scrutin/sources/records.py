"""Raw message sources in the ``records`` envelope.

Batch and streaming reads return the same six columns as Spark's Kafka
source (key, value, topic, partition, offset, timestamp), so every operator
downstream is indifferent to where the messages came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scrutin.schemas import RECORD_SCHEMA
from scrutin.session import input_partitions, table_path


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Batch read of a Parquet message table."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def stream_records(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    schema=RECORD_SCHEMA,
) -> DataFrame:
    """Streaming read of Parquet message files landing in ``folder``.

    Each new file becomes part of a micro-batch; ``max_files_per_trigger``
    bounds the batch size when a backlog is drained.
    """
    reader = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _file_system(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p)


def _is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, schema=RECORD_SCHEMA) -> DataFrame:
    """Streaming read of one named table of a data folder: ``<name>.parquet``
    as a folder of part files that keeps growing, or as a single file.

    A single file is a bounded input; when it splits into fewer partitions
    than there are task slots, its micro-batch is spread over all of them
    (see ``spread_small_input``) before any per-message work.
    """
    path = table_path(data_dir, name)
    if _is_folder(spark, path):
        return stream_records(spark, path, schema=schema)
    stream = stream_records(spark, data_dir.rstrip("/"), file_glob=f"{name}.parquet", schema=schema)
    slots, parts = input_partitions(spark.read.schema(schema).parquet(path))
    return stream.repartition(slots) if parts is not None and parts < slots else stream


def split_into_files(records: DataFrame, folder: str, most_messages: int) -> None:
    """Write messages as files of at most ``most_messages``.

    A file is the smallest step of a stream. A backlog that lies in a few huge files
    is landed this way once; ``stream_records`` then takes it up in bounded
    micro-batches (``max_files_per_trigger``), and a stopped job goes on in the midst
    of it. Does nothing if ``folder`` is complete. One that a failed write has left
    behind is an error: take another."""
    spark = records.sparkSession
    if not _exists(spark, f"{folder}/_SUCCESS"):
        records.write.option("maxRecordsPerFile", most_messages).parquet(folder)


def kafka_records(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str] | str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming read of message topics from a Kafka cluster.

    Needs the ``spark-sql-kafka`` package on the classpath. The columns are
    projected to the ``records`` envelope so the rest of the pipeline is
    shared with the file-based sources.
    """
    topics = ",".join(topics) if isinstance(topics, list) else topics
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topics)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    return reader.load().select(*[f.name for f in RECORD_SCHEMA.fields])


def vote_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, "vote_records"))


def count_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, "count_changelog"))
