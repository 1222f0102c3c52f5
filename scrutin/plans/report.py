"""Report jobs over the serving tables: headline figures, rankings, time
series, department map, and the whole election-night dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrutin.functions.counts import thousands
from scrutin.functions.labels import block_color, block_label, normalize_block, party_color
from scrutin.functions.time import iso_utc, minute_label, parse_bucket
from scrutin.operators import outcome as O
from scrutin.operators import report as R
from scrutin.operators.charts import chart_points
from scrutin.operators.quality import rejection_kpis, validation_counts
from scrutin.operators import serving as V
from scrutin.plans.common import candidate_dimension, commune_dimension
from scrutin.schemas import CITY_MINUTE_KEY, CITY_MINUTE_SCHEMA, DEPARTMENT_BLOCK_SCHEMA
from scrutin.session import bounded_broadcast, ensure_utc, fresh_folder
from scrutin.sinks.keyed import KeyedTable
from scrutin.sources.dimensions import candidates_table, departments_table, flatten_departments
from scrutin.sources.records import stream_table
from scrutin.sources.serving import answered_from_footers, city_minute_counts, department_block_counts
from scrutin.streaming.refresh import ReportTotals, latest_snapshot, start_report_refresh
from scrutin.streaming.service import start_election_night


def _cm(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_utc(spark)
    return city_minute_counts(spark, data_dir)


def total_valid_votes(spark, data_dir):
    """Headline total of the commune-minute table."""
    return R.total_valid_votes(_cm(spark, data_dir))


def votes_by_block(spark, data_dir):
    return R.votes_by_block(_cm(spark, data_dir), candidate_dimension(spark, data_dir))


def votes_by_party(spark, data_dir):
    return R.votes_by_party(_cm(spark, data_dir), candidate_dimension(spark, data_dir))


def votes_per_minute(spark, data_dir):
    return R.votes_per_minute(_cm(spark, data_dir))


def top_candidate(spark, data_dir):
    return R.top_candidate(_cm(spark, data_dir), candidate_dimension(spark, data_dir))


def candidate_ranking(spark, data_dir):
    return R.candidate_ranking(_cm(spark, data_dir), candidate_dimension(spark, data_dir))


def top_communes(spark, data_dir, k: int = 10):
    return R.top_communes(_cm(spark, data_dir), commune_dimension(spark, data_dir), k)


def map_fallback_communes(spark, data_dir, k: int = 15):
    return R.map_fallback_communes(
        _cm(spark, data_dir), department_block_counts(spark, data_dir), commune_dimension(spark, data_dir), k
    )


def serving_row_counts(spark, data_dir):
    with answered_from_footers(spark):
        tables = {"city_minute_counts": _cm(spark, data_dir), "department_block_counts": department_block_counts(spark, data_dir)}
    return V.row_counts(tables)


def serving_preview(spark, data_dir, n: int = 20):
    return V.preview(_cm(spark, data_dir), CITY_MINUTE_KEY, n)


def department_totals(spark, data_dir):
    return R.department_totals(department_block_counts(spark, data_dir))


def dominant_block(spark, data_dir):
    return R.dominant_block(department_block_counts(spark, data_dir))


def department_leader_share(spark, data_dir):
    return R.department_leaders(department_block_counts(spark, data_dir))


def department_summary(spark, data_dir):
    return R.department_summary(department_block_counts(spark, data_dir))


def department_map_layer(spark, data_dir):
    shapes = flatten_departments(departments_table(spark, data_dir))
    return R.department_map_layer(shapes, department_block_counts(spark, data_dir))


def commune_leader_share(spark, data_dir):
    return R.commune_leaders(_cm(spark, data_dir))


def commune_turnout(spark, data_dir):
    return R.commune_turnout(_cm(spark, data_dir), commune_dimension(spark, data_dir))


def department_turnout(spark, data_dir):
    """Valid votes per department over the population of its communes."""
    return R.department_turnout(_cm(spark, data_dir), commune_dimension(spark, data_dir))


def city_history(spark, data_dir, city: str | None = None, n: int = 100):
    return V.city_history(_cm(spark, data_dir), city, n)


def candidate_breakdown(spark, data_dir, candidate: str = "C04", n: int = 100):
    return V.candidate_breakdown(_cm(spark, data_dir), candidate, n)


def department_blocks(spark, data_dir, department: str = "13"):
    return V.department_blocks(department_block_counts(spark, data_dir), department)


def first_round_outcome(spark, data_dir):
    """Who is elected in each commune, and who may stand in a second round."""
    return O.first_round_outcome(_cm(spark, data_dir))


def projected_result(spark, data_dir, at: str = "2026-03-15 14:00:00"):
    """The national result as it looks at a moment of the day."""
    return O.projected_result(_cm(spark, data_dir), commune_dimension(spark, data_dir), F.lit(at).cast("timestamp"))


def report_charts(spark, data_dir):
    """Every chart of the report as ordered points with label, value and colour.
    Of several rows of one candidate, each attribute's smallest value is shown."""
    smallest = [F.min(c).alias(c) for c in ("candidate_name", "party", "political_block")]
    candidates = candidates_table(spark, data_dir).groupBy("candidate_id").agg(*smallest)
    return chart_points(_cm(spark, data_dir), candidates, commune_dimension(spark, data_dir))


# ---------------------------------------------------------------- dashboard

PANEL_COLUMNS = ["panel", "position", "item", "label", "value", "detail"]

REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("panel", T.StringType()),
        T.StructField("position", T.IntegerType()),
        T.StructField("item", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("detail", T.StringType()),
        T.StructField("refresh_id", T.LongType()),
    ]
)


def _panel(df: DataFrame, name: str, order: list, item, label, value, detail=None) -> DataFrame:
    """Long-form rows of one panel: position follows the panel's own order.

    Panels are small (one row per block, party, minute, department or
    top-k entry), so the un-partitioned window runs on a handful of rows.
    """
    pos = F.row_number().over(Window.orderBy(*order))
    return df.select(
        F.lit(name).alias("panel"),
        pos.alias("position"),
        item.cast("string").alias("item"),
        label.cast("string").alias("label"),
        value.cast("double").alias("value"),
        (detail if detail is not None else F.lit(None)).cast("string").alias("detail"),
    )


# Row limits of the top-k panels.
PANEL_LIMITS = {"top_candidate": 1, "top_communes": 10, "map_fallback_communes": 15}
PANEL_PARTS = 256
# Panels listed in item order rather than by descending value.
ITEM_ORDERED_PANELS = ("votes_per_minute", "serving_row_counts")


def commune_minute_panels(
    spark: SparkSession,
    rollup: DataFrame,
    department_blocks: DataFrame,
    candidates: DataFrame,
    communes: DataFrame,
) -> DataFrame:
    """The panels built on the commune-minute table, from its ``serving_rollup``.

    That scans the table once; each rollup row is looked up
    against the broadcast dimensions and exploded into the panel entries it
    contributes to (a candidate row feeds the block, party, ranking and
    headline panels, a commune row the top-commune panels, a minute-bucket
    row the time series). One aggregation merges entries per (panel, item)
    and one window numbers the rows of each panel. Because the rollup is
    referenced once, Spark executes it once.
    """
    c = F.col
    cand = bounded_broadcast(
        candidates.select(
            c("candidate_id").alias("_cid"),
            c("candidate_name").alias("_name"),
            c("party").alias("_party"),
            c("political_block").alias("_block"),
        )
    )
    com = bounded_broadcast(communes.select(c("code").alias("_code"), c("nom").alias("_nom")))
    rows = (
        rollup
        .join(cand, c("candidate_id") == c("_cid"), "left")
        .join(com, c("city_code") == c("_code"), "left")
    )

    def entry(panel, item, label, value):
        return F.struct(
            F.lit(panel).alias("panel"),
            item.cast("string").alias("item"),
            label.cast("string").alias("label"),
            value.cast("long").alias("value"),
        )

    cid, city, votes = c("candidate_id"), c("city_code"), c("votes")
    name = F.coalesce(c("_name"), cid)
    party = F.coalesce(c("_party"), cid)
    block = normalize_block(F.coalesce(c("_block"), F.lit("autre")))
    nom = F.coalesce(c("_nom"), city)
    minute = parse_bucket(c("minute_bucket"))
    per_candidate = [
        entry("votes_by_block", block, block_label(block), votes),
        entry("votes_by_party", party, party, votes),
        entry("candidate_ranking", cid, name, votes),
        entry("top_candidate", cid, name, votes),
    ]
    per_commune = [entry("top_communes", city, nom, votes)]
    if department_blocks.isEmpty():
        per_commune.append(entry("map_fallback_communes", city, nom, votes))
    overall = [
        entry("total_valid_votes", F.lit("total"), F.lit("Total votes"), votes),
        entry("serving_row_counts", F.lit("city_minute_counts"), F.lit("city_minute_counts"), c("rows")),
    ]
    entries = (
        F.when(c("grain") == R.BY_CANDIDATE, F.array(*per_candidate))
        .when(c("grain") == R.BY_COMMUNE, F.array(*per_commune))
        .when(
            (c("grain") == R.BY_MINUTE_BUCKET) & minute.isNotNull(),
            F.array(entry("votes_per_minute", iso_utc(minute), minute_label(minute), votes)),
        )
        .when(c("grain") == R.OVERALL, F.array(*overall))
    )
    exploded = rows.select(F.explode(entries).alias("e")).select("e.*")
    # Entries that exist even when the table is empty: a zero total, a zero
    # row count, the "N/A" headline (it loses to any real candidate), and the
    # row count of the department table.
    empty_table = spark.createDataFrame(
        [
            ("total_valid_votes", "total", "Total votes", 0),
            ("serving_row_counts", "city_minute_counts", "city_minute_counts", 0),
            ("top_candidate", None, "N/A", 0),
        ],
        "panel string, item string, label string, value long",
    )
    department_rows = department_blocks.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit("serving_row_counts").alias("panel"),
        F.lit("department_block_counts").alias("item"),
        F.lit("department_block_counts").alias("label"),
        "value",
    )
    merged = (
        exploded.unionByName(empty_table, allowMissingColumns=True)
        .unionByName(department_rows, allowMissingColumns=True)
        .groupBy("panel", "item")
        .agg(F.max("label").alias("label"), F.sum("value").alias("value"))
    )
    order = F.when(c("panel").isin(*ITEM_ORDERED_PANELS), F.lit(0)).otherwise(-c("value"))
    ranked = [order, F.asc_nulls_last("item")]
    position = F.row_number().over(Window.partitionBy("panel").orderBy(*ranked))
    # The first of a panel are among the first of its parts, so no task ranks
    # every commune.
    part = F.pmod(F.xxhash64("item"), F.lit(PANEL_PARTS))
    in_part = F.row_number().over(Window.partitionBy("panel", "_part").orderBy(*ranked))
    limit = F.try_element_at(F.create_map(*[F.lit(x) for kv in PANEL_LIMITS.items() for x in kv]), c("panel"))
    detail = (
        F.when(c("panel") == "total_valid_votes", thousands(c("value")))
        .when(c("panel") == "votes_by_block", block_color(c("item")))
        .when(c("panel") == "votes_by_party", party_color(c("item")))
    )
    return (
        merged.withColumn("_part", part)
        .withColumn("_in_part", in_part)
        .where(limit.isNull() | (c("_in_part") <= limit))
        .withColumn("position", position)
        .where(limit.isNull() | (c("position") <= limit))
        .select(
            "panel",
            c("position").cast("int").alias("position"),
            "item",
            "label",
            c("value").cast("double").alias("value"),
            detail.cast("string").alias("detail"),
        )
    )


def dashboard_panels(
    city_minute: DataFrame,
    department_blocks: DataFrame,
    candidates: DataFrame,
    communes: DataFrame,
    shapes: DataFrame,
) -> DataFrame:
    """Every panel of the election-night report as one long-form frame:
    the commune-minute panels (one scan of that table) plus the department
    table and map (from the department-block table)."""
    return panels_from_rollup(R.serving_rollup(city_minute), department_blocks, candidates, communes, shapes)


def panels_from_rollup(
    rollup: DataFrame, department_blocks: DataFrame, candidates: DataFrame, communes: DataFrame, shapes: DataFrame
) -> DataFrame:
    """``dashboard_panels`` from the sums of ``serving_rollup`` instead of the
    commune-minute table itself."""
    c = F.col
    spark = rollup.sparkSession
    summary = R.department_summary(department_blocks)
    layer = R.department_map_layer(shapes, department_blocks)
    return commune_minute_panels(spark, rollup, department_blocks, candidates, communes).unionByName(
        _panel(
            summary, "department_summary", [F.desc("votes"), "department_code"],
            c("department_code"), c("leader_label"), c("votes"),
        )
    ).unionByName(
        _panel(
            layer, "department_map", ["code", "nom", "block"], c("code"), c("nom"), c("intensity"),
            F.concat_ws("|", c("color"), c("block"), c("share").cast("string")),
        )
    )


def _dashboard_inputs(spark: SparkSession, data_dir: str) -> tuple:
    ensure_utc(spark)
    return (
        city_minute_counts(spark, data_dir),
        department_block_counts(spark, data_dir),
        candidate_dimension(spark, data_dir),
        commune_dimension(spark, data_dir),
        flatten_departments(departments_table(spark, data_dir)),
    )


def election_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full report: KPIs, block and party totals, minute series,
    department table and map, top communes and candidates."""
    return dashboard_panels(*_dashboard_inputs(spark, data_dir))


def rejection_panel(outcomes: DataFrame) -> DataFrame:
    """Rejected votes and their share of all validated votes."""
    kpis = rejection_kpis(validation_counts(outcomes))
    entries = F.array(
        F.struct(F.lit(1).alias("position"), F.lit("rejected_votes").alias("item"), F.lit("Rejected votes").alias("label"), F.col("rejected_votes").cast("double").alias("value")),
        F.struct(F.lit(2).alias("position"), F.lit("rejection_rate").alias("item"), F.lit("Rejection rate").alias("label"), F.col("rejection_rate").alias("value")),
    )
    rows = kpis.select(F.explode(entries).alias("e")).select(F.lit("rejections").alias("panel"), "e.*")
    return rows.withColumn("detail", F.lit(None).cast("string"))


def live_election_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The election-night report computed end to end from raw messages: start
    every continuous query over ``vote_records`` (validation, running counts,
    per-minute and department serving tables), let them drain the input, and
    build the dashboard from the serving tables they maintain."""
    ensure_utc(spark)
    candidates = candidate_dimension(spark, data_dir)
    communes = commune_dimension(spark, data_dir)
    night = start_election_night(
        spark,
        stream_table(spark, data_dir, "vote_records"),
        candidates,
        communes,
        fresh_folder(spark, "election-night"),
    )
    night.await_all()
    shapes = flatten_departments(departments_table(spark, data_dir))
    panels = dashboard_panels(night.city_minute.read(), night.department_block.read(), candidates, communes, shapes)
    return panels.unionByName(rejection_panel(night.validation.outcomes.read()))


def report_refresh_stream(spark: SparkSession, data_dir: str, every: str | None = None, folder: str | None = None) -> DataFrame:
    """Keep the dashboard up to date while the serving tables change (at most one
    refresh per ``every``, e.g. ``"30 seconds"``) and return the latest version.

    A refresh reads only the commune-minute counts that have changed and moves the
    report's totals by the difference; the small department table is read whole.
    Without ``every`` it runs once over what is available. With it the call blocks
    while the stream runs, so services start it in the background with
    ``scrutin.streaming.refresh.start_report_refresh`` instead. Given the
    ``folder`` of an earlier run, it goes on from there."""
    ensure_utc(spark)
    root = folder or fresh_folder(spark, "report-refresh")
    table = KeyedTable(spark, f"{root}/report", REFRESH_SCHEMA, ["panel", "position"])
    totals = ReportTotals(spark, f"{root}/totals")
    _, *others = _dashboard_inputs(spark, data_dir)
    counts = stream_table(spark, data_dir, "city_minute_counts", CITY_MINUTE_SCHEMA)
    departments = stream_table(spark, data_dir, "department_block_counts", DEPARTMENT_BLOCK_SCHEMA).select(F.lit(None).cast("string").alias("city_code"))
    query = start_report_refresh(
        counts.unionByName(departments, allowMissingColumns=True),
        lambda: panels_from_rollup(totals.read(), *others), table, f"{root}/checkpoint", every,
        before_report=lambda changes, batch_id: totals.apply(changes.where(F.col("city_code").isNotNull()), batch_id),
    )
    query.awaitTermination()
    return latest_snapshot(table).select(*PANEL_COLUMNS, "refresh_id")
