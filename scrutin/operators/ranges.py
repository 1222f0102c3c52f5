"""Message offsets as ranges without gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets are first joined to ranges within blocks of this many, so that one busy
# partition of the log is still spread over many tasks.
BLOCK_OFFSETS = 4096


def merged_ranges(ranges: DataFrame, by: list[str], *kept: str) -> DataFrame:
    """``ranges(*by, first, last)`` with those that touch or overlap made one. Of
    each column in ``kept`` the largest value stays."""
    order = Window.partitionBy(*by).orderBy("first", "last")
    reach = F.max("last").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.withColumn("_apart", F.when(F.col("first") <= reach + 1, 0).otherwise(1))
    numbered = apart.withColumn("_range", F.sum("_apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    ends = [F.min("first").alias("first"), F.max("last").alias("last"), *(F.max(c).alias(c) for c in kept)]
    return numbered.groupBy(*by, "_range").agg(*ends).drop("_range")


def offset_block(offset: str = "offset"):
    return F.floor(F.col(offset) / BLOCK_OFFSETS)


def offset_ranges(messages: DataFrame) -> DataFrame:
    """``(topic, partition, first, last)`` of the offsets in ``messages``."""
    log = ["topic", "partition"]
    single = messages.select(*log, offset_block().alias("_block"), F.col("offset").alias("first"), F.col("offset").alias("last"))
    return merged_ranges(merged_ranges(single, [*log, "_block"]).drop("_block"), log)
