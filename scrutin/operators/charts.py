"""Points of the report's charts, in drawing order, with labels and colours."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.functions.labels import BLOCK_COLORS, PARTY_COLORS, block_label, color_of
from scrutin.operators import report as R

_ALL_COLORS = 1 << 24
_STEP = 0x9E3779  # odd, so that multiples of it run through all colours


def spare_color(number: Column, taken: list[str]) -> Column:
    """Colour ``number`` (from 0) of those not in ``taken``; no two are equal."""
    inverse = pow(_STEP, -1, _ALL_COLORS)
    # Numbers whose colour is taken are passed over.
    skipped = sorted({int(color[1:], 16) * inverse % _ALL_COLORS for color in taken})
    passed = sum(((number >= at - before).cast("int") for before, at in enumerate(skipped)), F.lit(0))
    return F.concat(F.lit("#"), F.lpad(F.hex((number + passed) * _STEP % _ALL_COLORS), 6, "0"))


def own_colors(rows: DataFrame, item: str, colors: dict[str, str]) -> DataFrame:
    """``rows`` with ``color``: that of ``colors``, or one that no other item has."""
    known = color_of(colors, F.col(item))
    order = Window.partitionBy(known.isNull()).orderBy(item)
    spare = spare_color(F.row_number().over(order).cast("long") - 1, list(colors.values()))
    return rows.withColumn("color", F.coalesce(known, spare))


def chart_points(city_minute: DataFrame, candidates: DataFrame, communes: DataFrame) -> DataFrame:
    """``(chart, position, label, value, color)``: votes by block, party, minute,
    leading commune and candidate. Each chart has few points, all from sums of the
    serving table."""
    per_candidate = R.candidate_totals(city_minute)

    def chart(name: str, rows: DataFrame, label: Column, *order: Column) -> DataFrame:
        position = F.row_number().over(Window.orderBy(*order)).alias("position")
        color = F.col("color") if "color" in rows.columns else F.lit(None).cast("string")
        return rows.select(F.lit(name).alias("chart"), position, label.alias("label"), F.col("votes").alias("value"), color.alias("color"))

    most = F.desc("votes")
    blocks = own_colors(R.blocks_from_totals(per_candidate, candidates), "block", BLOCK_COLORS)
    parties = own_colors(R.parties_from_totals(per_candidate, candidates), "party", PARTY_COLORS)
    minute = F.date_format("minute", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    charts = [
        chart("blocks", blocks, block_label(F.col("block")), most, F.asc("block")),
        chart("parties", parties, F.col("party"), most, F.asc("party")),
        chart("minutes", R.votes_per_minute(city_minute), minute, F.asc("minute")),
        chart("communes", R.top_communes(city_minute, communes), F.col("commune_name"), most, F.asc("city_code")),
        chart("candidates", R.ranking_from_totals(per_candidate, candidates), F.col("candidate_name"), most, F.asc("candidate_id")),
    ]
    return reduce(DataFrame.unionByName, charts)
