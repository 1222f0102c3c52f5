"""What the counts mean: who is elected or goes on to a second round, and how the
country will have voted once every commune has reported."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scrutin.functions.counts import null_as_zero
from scrutin.functions.time import parse_bucket

ELECTED, NOT_ELECTED, QUALIFIED, ELIMINATED = "elected", "not_elected", "qualified", "eliminated"


def first_round_outcome(city_minute: DataFrame) -> DataFrame:
    """``(city_code, candidate_id, votes, share, outcome)`` for each candidate of
    every commune with votes.

    More than half of the votes elects a candidate. Without that, those with a
    tenth go on, or where fewer than two have it the first two and all level with
    the second. Votes are summed before communes are looked at, so each is a few
    rows, however many votes it cast."""
    votes = F.sum(null_as_zero(F.col("votes_count"))).cast("long").alias("votes")
    commune = Window.partitionBy("city_code")
    ranked = commune.orderBy(F.desc("votes")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    cast, own = F.col("cast"), F.col("votes")
    standing = (
        city_minute.groupBy("city_code", "candidate_id").agg(votes)
        .withColumn("second", F.nth_value("votes", 2).over(ranked))
        .withColumn("first", F.max("votes").over(commune))
        .withColumn("cast", F.sum("votes").over(commune))
        .where(cast > 0)
    )
    standing = standing.withColumn("tenths", F.count_if(own * 10 >= cast).over(commune))
    goes_on = (own * 10 >= cast) | ((F.col("tenths") < 2) & (own >= F.col("second")))
    outcome = (
        F.when(own * 2 > cast, ELECTED)
        .when(F.col("first") * 2 > cast, NOT_ELECTED)
        .when(goes_on, QUALIFIED)
        .otherwise(ELIMINATED)
    )
    return standing.select("city_code", "candidate_id", "votes", (own / cast).alias("share"), outcome.alias("outcome"))


def projected_result(city_minute: DataFrame, communes: DataFrame, at: Column) -> DataFrame:
    """``(candidate_id, votes, counted_share, projected_share)`` from the votes of
    minutes before ``at``.

    A commune that has reported speaks for its department in proportion to its
    population, and so do departments for the country. How many of its votes a
    commune has sent so far does not matter, nor does it which departments report
    first. Communes without a department or population are left out."""
    located = communes.where(F.col("codeDepartement").isNotNull() & (F.col("population") > 0)).select(
        F.col("code").alias("city_code"), F.col("codeDepartement").alias("department"), "population"
    )
    votes = F.sum(null_as_zero(F.col("votes_count"))).cast("long").alias("votes")
    so_far = city_minute.where(parse_bucket(F.col("minute_bucket")) < at).groupBy("city_code", "candidate_id").agg(votes)
    commune = so_far.groupBy("city_code").agg(F.sum("votes").alias("cast")).where(F.col("cast") > 0)
    counted = located.join(commune, "city_code", "left")
    departments = counted.groupBy("department").agg(
        F.sum("population").alias("people"), F.sum(F.when(F.col("cast").isNotNull(), F.col("population"))).alias("heard")
    ).where(F.col("heard").isNotNull())
    whole = departments.agg(F.sum("people").alias("country"))
    # What one commune's shares weigh in the country; the last factor is the same for all.
    weight = (F.col("population") / F.col("heard") * F.col("people")).alias("weight")
    weights = counted.where(F.col("cast").isNotNull()).join(departments, "department").select("city_code", "cast", weight)
    shares = so_far.join(weights, "city_code").groupBy("candidate_id").agg(
        F.sum("votes").alias("votes"), F.sum(F.col("votes") / F.col("cast") * F.col("weight")).alias("part")
    )
    total = shares.agg(F.sum("votes").alias("all_votes"))
    return (
        shares.where(F.col("votes") > 0).join(F.broadcast(total)).join(F.broadcast(whole))
        .select("candidate_id", "votes", (F.col("votes") / F.col("all_votes")).alias("counted_share"), (F.col("part") / F.col("country")).alias("projected_share"))
    )
