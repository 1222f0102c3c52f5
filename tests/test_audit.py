"""Audit jobs against brute force over the small and the odd tables."""

import json
from collections import Counter, defaultdict

import pytest

import bruteforce as B
from scrutin.plans import audit, counting, report, validation


def test_forwarded_rejects_stay_whole(spark, odd_dir):
    rows = audit.forward_rejected_votes(spark, odd_dir).collect()
    assert len(rows) == validation.validation_counts(spark, odd_dir).first().rejected
    sent = {(r.topic, r.partition, r.offset): r.value for r in spark.read.parquet(f"{odd_dir}/vote_records.parquet").collect()}
    reasons = {(r.topic, r.partition, r.offset): r.error_reason for r in validation.message_outcomes(spark, odd_dir).collect()}
    for r in rows:
        key = (r.topic, r.partition, r.offset)
        assert json.loads(r.value) == json.loads(bytes(sent[key])) | {"error_reason": reasons[key]}
        assert r.value.startswith(bytes(sent[key]).decode().rstrip()[:-1])


def test_station_counts_add_up(spark, odd_dir):
    rows = audit.polling_station_quality(spark, odd_dir).collect()
    total = validation.validation_counts(spark, odd_dir).first()
    assert sum(r.valid for r in rows) == total.valid
    assert sum(r.messages for r in rows) == total.valid + total.rejected
    assert all(r.messages == r.valid + r.invalid_signature + r.missing_vote_id + r.unknown_candidate for r in rows)


def test_double_votes(spark, sf_mid):
    recs, cands = B.load(sf_mid, "vote_records"), B.load(sf_mid, "candidates")
    votes = defaultdict(set)
    for _, o, _ in B.valid_votes(recs, cands):
        if isinstance(o.get("voter_hash"), str) and o["voter_hash"]:
            votes[o["voter_hash"]].add(json.dumps(o))
    want = {v: len(sent) for v, sent in votes.items() if len(sent) > 1}
    assert {r.voter_hash: r.votes for r in audit.double_votes(spark, sf_mid).collect()} == want


def test_recount_explains_the_difference(spark, sf_small):
    difference = sum(r.difference for r in audit.recount_serving_votes(spark, sf_small).collect())
    served = report.total_valid_votes(spark, sf_small).first()[0]
    assert difference == served - sum(r.votes_in_minute for r in counting.votes_by_city_minute(spark, sf_small).collect())


def test_territories_sum_up(spark, odd_dir):
    rows = audit.territorial_results(spark, odd_dir).collect()
    assert len({(r.level, r.territory_code, r.candidate_id) for r in rows}) == len(rows)
    votes = Counter()
    for r in rows:
        votes[r.level] += r.votes
    assert votes["country"] == votes["commune"] == report.total_valid_votes(spark, odd_dir).first()[0]
    assert all(r["rank"] == 1 + sum(o.votes > r.votes for o in rows if o.level == "country") for r in rows if r.level == "country")


def test_lead_changes(spark, sf_small):
    counts = defaultdict(Counter)
    buckets = report.votes_per_minute  # the same reading of minutes
    assert buckets(spark, sf_small).count()
    from pyspark.sql import functions as F

    from scrutin.functions.time import parse_bucket

    served = spark.read.parquet(f"{sf_small}/city_minute_counts.parquet")
    for r in served.withColumn("minute", parse_bucket(F.col("minute_bucket"))).where("minute is not null").collect():
        counts[r.city_code, r.minute][r.candidate_id] += r.votes_count or 0
    want, totals, leader = set(), defaultdict(Counter), {}
    for city, minute in sorted(counts):
        totals[city].update(counts[city, minute])
        first, second = [*totals[city].most_common(2), (None, 0)][:2]
        if first[1] > second[1] and leader.get(city) != first[0]:
            want.add((city, minute, first[0], leader.get(city), first[1], first[1] - second[1]))
            leader[city] = first[0]
    assert {tuple(r) for r in audit.commune_lead_changes(spark, sf_small).collect()} == want


@pytest.mark.parametrize("stop_at", ["2026-03-15 13:00:00", "2026-03-14 00:00:00"])
def test_a_stopped_night_goes_on(spark, sf_small, scratch, stop_at):
    first, second = (r.asDict() for r in audit.resume_election_night(spark, sf_small, stop_at, f"{scratch}/night").orderBy("session").collect())
    total = validation.validation_counts(spark, sf_small).first().asDict()
    assert {k: first[k] + second[k] for k in total} == total
    served = counting.votes_by_city_minute(spark, sf_small).collect()
    assert (second["served_rows"], second["served_votes"]) == (len(served), sum(r.votes_in_minute for r in served))
    again = audit.resume_election_night(spark, sf_small, stop_at, f"{scratch}/night").orderBy("session").collect()
    assert again[1].served_votes == second["served_votes"]
