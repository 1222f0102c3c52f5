"""Delivery lag between a vote's event time and its message time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrutin.functions.time import parse_instant

DEFAULT_QUANTILES = (0.5, 0.9, 0.99, 0.999)


def lag_seconds(valid: DataFrame) -> DataFrame:
    """Seconds from ``event_time`` to the message timestamp (may be negative);
    rows whose event time is not an ISO-8601 instant are left out."""
    event = parse_instant(F.col("event_time"))
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(event)).cast("double") / F.lit(1e6)
    return valid.select(lag.alias("lag_seconds")).where(F.col("lag_seconds").isNotNull())


def lag_quantiles(valid: DataFrame, quantiles=DEFAULT_QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles with rank error at most ``1 / accuracy`` of the
    row count; each returned value is an observed lag. One mergeable sketch
    per partition, so the cost does not depend on skew."""
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return (
        lag_seconds(valid)
        .agg(F.percentile_approx("lag_seconds", qs, accuracy).alias("_v"))
        .select(F.posexplode("_v").alias("_i", "lag_seconds"))
        .select(F.element_at(qs, F.col("_i") + 1).alias("q"), "lag_seconds")
    )
