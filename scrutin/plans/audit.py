"""Jobs that look into the count: faulty terminals, double votes, differences
between messages and serving tables, and the course of the race."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from scrutin.functions import json as J
from scrutin.functions.counts import null_as_zero
from scrutin.functions.time import parse_bucket
from scrutin.operators import counts as C
from scrutin.operators import quality as Q
from scrutin.plans.common import classified_votes, known_candidate_ids, valid_votes
from scrutin.schemas import CITY_MINUTE_KEY, CITY_MINUTE_SCHEMA, MESSAGE_KEY
from scrutin.session import ensure_utc, fresh_folder
from scrutin.sinks.keyed import SumTable
from scrutin.sinks.ledger import MessageLedger
from scrutin.sources.dimensions import communes_table
from scrutin.sources.records import stream_table
from scrutin.sources.serving import city_minute_counts
from scrutin.streaming import with_trigger

SESSION_SCHEMA = T.StructType(
    [T.StructField("session", T.IntegerType())]
    + [T.StructField(name, T.LongType()) for name in ("messages", "valid", "rejected", "quarantined")]
)


def forward_rejected_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rejected vote event whole, unknown fields included, with its reason
    added, written as keyed records for repair and read back."""
    path = f"{fresh_folder(spark, 'rejected')}/records"
    Q.distinct_messages(Q.rejected_records(classified_votes(spark, data_dir))).write.parquet(path)
    return spark.read.parquet(path)


def polling_station_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, valid votes and rejections by reason of each polling station. A
    station is known by its commune and its own id."""
    reasons = {r.lower(): F.count_if(F.col("error_reason") == r).alias(r.lower()) for r in (Q.INVALID_SIGNATURE, Q.MISSING_VOTE_ID, Q.UNKNOWN_CANDIDATE)}
    station = [Q.wire_field(f).alias(f) for f in ("city_code", "polling_station_id")]
    votes = classified_votes(spark, data_dir).where(F.col("outcome") != Q.QUARANTINED)
    once = Q.distinct_messages(votes.select(*MESSAGE_KEY, *station, "outcome", "error_reason"))
    return (
        once.groupBy("city_code", "polling_station_id")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if(F.col("outcome") == Q.VALID).alias("valid"), *reasons.values())
        .withColumn("rejection_rate", (F.col("messages") - F.col("valid")) / F.col("messages"))
    )


def double_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voters with more than one different valid vote. A payload that was sent
    again, byte for byte, is the same vote."""
    voter = F.try_variant_get(F.try_parse_json("payload"), "$.voter_hash", "variant")
    valid = classified_votes(spark, data_dir).where(F.col("outcome") == Q.VALID)
    votes = valid.select(
        F.when(J.is_json_string(voter), J.variant_text(voter)).alias("voter_hash"),
        F.sha2("value", 256).alias("vote"),
        Q.wire_field("candidate_id").alias("candidate_id"),
        F.nullif(Q.wire_field("city_code"), F.lit("")).alias("city_code"),
        "timestamp",
    ).where(F.col("voter_hash") != "")
    # Equal payloads have equal fields, so resent votes fold before the voter does.
    sent = votes.groupBy("voter_hash", "vote", "candidate_id", "city_code").agg(
        F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    return (
        sent.groupBy("voter_hash")
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.size(F.collect_set("candidate_id")).cast("long").alias("candidates"),
            F.size(F.collect_set("city_code")).cast("long").alias("communes"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .where(F.col("votes") > 1)
    )


def recount_serving_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the commune-minute table differs from a recount of all messages."""
    group = ["city_code", "candidate_id", "minute"]
    zero = F.lit(0).cast("long")
    recount = C.votes_by_city_minute(valid_votes(spark, data_dir, ["city_code", "candidate_id", "event_time", "timestamp"])).select(
        "city_code", "candidate_id", F.timestamp_millis("window_start").alias("minute"), F.col("votes_in_minute").alias("recounted_votes"), zero.alias("served_votes")
    )
    served = city_minute_counts(spark, data_dir).select(
        "city_code", "candidate_id", parse_bucket(F.col("minute_bucket")).alias("minute"), zero.alias("recounted_votes"), null_as_zero(F.col("votes_count")).alias("served_votes")
    )
    return (
        recount.unionByName(served)
        .groupBy(*group)
        .agg(F.sum("recounted_votes").alias("recounted_votes"), F.sum("served_votes").alias("served_votes"))
        .withColumn("difference", F.col("served_votes") - F.col("recounted_votes"))
        .where(F.col("difference") != 0)
    )


def territorial_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Votes, share and rank of every candidate in each commune, department,
    region and the country."""

    def smallest(column: str):
        return F.min(F.nullif(F.col(column), F.lit("")))

    places = (
        communes_table(spark, data_dir)
        .where((F.col("code") != "") & (F.col("nom") != ""))
        .groupBy(F.col("code").alias("city_code"))
        .agg(smallest("codeDepartement").alias("department"), smallest("codeRegion").alias("region"))
    )
    votes = F.sum(null_as_zero(F.col("votes_count"))).cast("long").alias("votes")
    by_commune = city_minute_counts(spark, data_dir).groupBy("city_code", "candidate_id").agg(votes)
    levels = {"commune": F.col("city_code"), "department": F.col("department"), "region": F.col("region"), "country": F.lit("")}
    territories = F.array(*(F.struct(F.lit(level).alias("level"), code.alias("territory_code")) for level, code in levels.items()))
    totals = (
        by_commune.join(places, "city_code", "left")
        .select(F.explode(territories).alias("t"), "candidate_id", "votes")
        .select("t.*", "candidate_id", "votes")
        .where(F.col("territory_code").isNotNull())
        .groupBy("level", "territory_code", "candidate_id")
        .agg(F.sum("votes").alias("votes"))
    )
    territory = Window.partitionBy("level", "territory_code")
    cast = F.sum("votes").over(territory)
    return totals.withColumn("share", F.when(cast != 0, F.col("votes") / cast).otherwise(F.lit(0.0))).withColumn(
        "rank", F.rank().over(territory.orderBy(F.desc("votes"))).cast("int")
    )


def commune_lead_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every minute at which another candidate took the lead in a commune."""
    ensure_utc(spark)
    votes = F.sum(null_as_zero(F.col("votes_count"))).cast("long")
    counted = (
        city_minute_counts(spark, data_dir)
        .select("city_code", "candidate_id", parse_bucket(F.col("minute_bucket")).alias("minute"), "votes_count")
        .where(F.col("minute").isNotNull())
        .groupBy("city_code", "minute", "candidate_id")
        .agg(votes.alias("votes"))
    )
    # A candidate without votes in a minute keeps its total, so each minute of a
    # commune needs a row for each of the commune's few candidates.
    running = counted.groupBy("city_code").agg(F.collect_set("candidate_id").alias("running"))
    minutes = counted.groupBy("city_code", "minute").agg(F.map_from_entries(F.collect_list(F.struct("candidate_id", "votes"))).alias("cast"))
    every = minutes.join(running, "city_code").select("city_code", "minute", F.explode("running").alias("candidate_id"), "cast")
    so_far = Window.partitionBy("city_code", "candidate_id").orderBy("minute")
    totals = every.withColumn("total", F.sum(F.coalesce(F.try_element_at("cast", F.col("candidate_id")), F.lit(0))).over(so_far))
    standing = F.sort_array(F.collect_list(F.struct("total", "candidate_id")), asc=False)
    top = totals.groupBy("city_code", "minute").agg(standing.alias("s")).select(
        "city_code", "minute", F.col("s")[0]["candidate_id"].alias("first"), F.col("s")[0]["total"].alias("votes"),
        F.coalesce(F.get("s", F.lit(1))["total"], F.lit(0)).alias("second"),
    )
    led = top.where((F.col("votes") > 0) & (F.col("votes") > F.col("second")))
    before = F.lag("first").over(Window.partitionBy("city_code").orderBy("minute"))
    return (
        led.withColumn("previous_candidate_id", before)
        .where(~F.col("first").eqNullSafe(F.col("previous_candidate_id")))
        .select("city_code", "minute", F.col("first").alias("candidate_id"), "previous_candidate_id", "votes", (F.col("votes") - F.col("second")).alias("margin"))
    )


def resume_election_night(spark: SparkSession, data_dir: str, stop_at: str = "2026-03-15 13:00:00", folder: str | None = None) -> DataFrame:
    """Count votes in two sessions of one job. The first is offered the messages
    from before ``stop_at`` and stops; the second is offered all of them and takes
    up only those that the first has not processed.

    The job's position is a ledger of offset ranges. Each micro-batch leaves out
    what the ledger holds, then stores how many messages had which outcome and the
    votes it adds to each minute."""
    ensure_utc(spark)
    root = folder or fresh_folder(spark, "night")
    ledger = MessageLedger(spark, f"{root}/ledger")
    judged = SumTable(spark, f"{root}/sessions", SESSION_SCHEMA, ["session"])
    minutes = SumTable(spark, f"{root}/minutes", CITY_MINUTE_SCHEMA, CITY_MINUTE_KEY)
    ids = known_candidate_ids(spark, data_dir)
    sessions = []
    for number, offered in ((1, F.col("timestamp") < F.lit(stop_at).cast("timestamp")), (2, F.lit(True))):

        def count(batch: DataFrame, batch_id: int, session: int = number) -> None:
            place = session * 1_000_000_000 + batch_id
            events = Q.decoded_outcomes(Q.classify_messages(batch, ids))
            entries = F.when(F.col("outcome") == Q.VALID, C.count_entries((C.BY_CITY_MINUTE,))).alias("entries")
            with ledger.taking(events.select(*MESSAGE_KEY, "outcome", entries), place) as fresh:
                judged.write_batch(Q.validation_counts(fresh).withColumn("session", F.lit(session)), place)
                added = C.one_count(C.combined_counts(fresh), C.BY_CITY_MINUTE)
                minutes.write_batch(added.select("city_code", F.col("window_start").cast("string").alias("minute_bucket"), "candidate_id", F.col("votes_in_minute").alias("votes_count")), place)

        records = stream_table(spark, data_dir, "vote_records").where(offered)
        writer = records.writeStream.foreachBatch(count).option("checkpointLocation", f"{root}/checkpoints/{number}")
        with_trigger(writer, None).start().awaitTermination()
        own = judged.versions().where(F.col("session") == number)
        own = own.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in judged.columns if c != "session"))
        served = minutes.read().agg(F.count(F.lit(1)).alias("served_rows"), F.coalesce(F.sum("votes_count"), F.lit(0)).alias("served_votes"))
        sessions.append(own.join(served).select(F.lit(number).alias("session"), "*"))
    return sessions[0].unionByName(sessions[1])
