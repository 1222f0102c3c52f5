"""All continuous queries of the night started together over one stream."""

import os

import bruteforce as B
import pytest
from streams import land_in_files
from scrutin.plans import counting, report
from scrutin.plans.common import candidate_dimension, commune_dimension
from scrutin.sources.records import stream_records
from scrutin.streaming.service import start_election_night


def test_tables_maintained_together_match_the_specification(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    land_in_files(odd_dir, "vote_records", landing, parts=3, copies_from_previous=20)
    night = start_election_night(
        spark,
        stream_records(spark, landing, max_files_per_trigger=1),
        candidate_dimension(spark, odd_dir),
        commune_dimension(spark, odd_dir),
        os.path.join(scratch, "night"),
        compact_every=2,
    )
    night.await_all()
    # The first two of the three batches are compacted.
    assert [n for n in os.listdir(os.path.join(scratch, "night", "counts", "by_candidate", "index")) if n[0] != "."] == ["upto=1"]
    recs, cands, coms = B.load(odd_dir, "vote_records"), B.load(odd_dir, "candidates"), B.load(odd_dir, "communes")

    by_candidate = {}
    for _, o, _ in B.valid_votes(recs, cands):
        by_candidate[o["candidate_id"]] = by_candidate.get(o["candidate_id"], 0) + 1
    assert {r.candidate_id: r.total_votes for r in night.by_candidate.read().collect()} == by_candidate

    minutes = {(c, str(s), k): n for (c, k, s, _), n in B.minute_counts(recs, cands).items()}
    got = {(r.city_code, r.minute_bucket, r.candidate_id): r.votes_count for r in night.city_minute.read().collect()}
    assert got == minutes
    assert night.candidate_city.read().count() == len(minutes)

    departments = {k: n for k, n in B.department_block_counts(recs, cands, coms).items() if k[0] != ""}
    got = {(r.department_code, r.block): r.votes_count for r in night.department_block.read().collect()}
    assert got == departments

    ids = B.known_ids(cands)
    outcomes = {k: B.classify(B.decode(r["value"]), ids) for k, r in B.messages(recs).items()}
    got = {(r.topic, r.partition, r.offset): (r.outcome, r.error_reason) for r in night.validation.outcomes.read().collect()}
    assert got == outcomes


def test_live_report_totals(spark, sf_small):
    rows = {(r.panel, r.item): r.value for r in report.live_election_report(spark, sf_small).collect()}
    recs, cands = B.load(sf_small, "vote_records"), B.load(sf_small, "candidates")
    # Per-minute counts leave out valid votes without a commune code.
    located = [o for _, o, _ in B.valid_votes(recs, cands) if B.as_text(o.get("city_code")) is not None]
    assert rows[("total_valid_votes", "total")] == len(located)


@pytest.mark.parametrize("job", [report.live_election_report, counting.replay_rejected_votes])
def test_counted_batches_are_not_cached(spark, sf_small, monkeypatch, job):
    """A cached batch is read back whole by one task for each of its partitions."""

    def persist(self, *level):
        raise AssertionError(f"cached {self.columns}")

    monkeypatch.setattr(type(spark.range(1)), "persist", persist)
    assert job(spark, sf_small).count() > 0
