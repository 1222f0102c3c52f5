"""Running counts, per-minute windows, late data and changelog publishing."""

import datetime as dt
import json
import os
from collections import Counter

import bruteforce as B
from scrutin.operators import counts as C
from scrutin.operators import quality as Q
from scrutin.operators.enrich import enrich_votes
from scrutin.plans import counting
from scrutin.plans.common import candidate_dimension, classified_votes, commune_dimension, valid_votes
from scrutin.schemas import MESSAGE_KEY, RECORD_SCHEMA
from scrutin.sinks import changelog as K
from scrutin.sinks.keyed import KeyedTable, SumTable
from scrutin.sinks.ledger import MessageLedger
from scrutin.sources.records import stream_records
from scrutin.streaming import counts as S
from scrutin.plans.counting import MINUTE_COUNT_SCHEMA


# Rows built inline in this file are made up for the test.


def test_minute_window_bounds(spark):
    rows = [
        ("2026-03-15T10:00:59.999Z",),
        ("2026-03-15T10:01:00Z",),
        ("2026-03-15T11:00:30+01:00",),
        ("15/03/2026 10:02:10",),
    ]
    df = spark.createDataFrame(
        [("01004", "C01", e, dt.datetime(2026, 3, 15, 10, 2, 30)) for (e,) in rows],
        "city_code string, candidate_id string, event_time string, timestamp timestamp",
    )
    got = sorted((r.window_start, r.window_end, r.votes_in_minute) for r in C.votes_by_city_minute(df).collect())
    assert got == [
        (1773568800000, 1773568860000, 2),
        (1773568860000, 1773568920000, 1),
        (1773568920000, 1773568980000, 1),
    ]


def test_counting_jobs_match_bruteforce(spark, odd_dir):
    recs, cands, coms = B.load(odd_dir, "vote_records"), B.load(odd_dir, "candidates"), B.load(odd_dir, "communes")
    valid = B.valid_votes(recs, cands)
    by_candidate = {}
    for _, o, _ in valid:
        by_candidate[o["candidate_id"]] = by_candidate.get(o["candidate_id"], 0) + 1
    got = {r.candidate_id: r.total_votes for r in counting.running_votes_by_candidate(spark, odd_dir).collect()}
    assert got == by_candidate
    assert sum(got.values()) == B.validation_counts(recs, cands)["valid"]
    ids = B.known_ids(cands)
    reasons = {}
    for r in B.messages(recs).values():
        outcome, reason = B.classify(B.decode(r["value"]), ids)
        if outcome == "rejected":
            reasons[reason] = reasons.get(reason, 0) + 1
    got = {r.error_reason: r.rejected_count for r in counting.running_rejections_by_reason(spark, odd_dir).collect()}
    assert got == reasons
    got = {(r.department_code, r.candidate_block): r.total_votes for r in counting.running_votes_by_department_block(spark, odd_dir).collect()}
    assert got == dict(B.department_block_counts(recs, cands, coms))
    got = {tuple(r[:4]): r[4] for r in counting.votes_by_city_minute(spark, odd_dir).collect()}
    assert got == dict(B.minute_counts(recs, cands))
    got = {tuple(r[:4]): r[4] for r in counting.votes_by_city_record_minute(spark, odd_dir).collect()}
    assert got == dict(B.minute_counts(recs, cands, use_event_time=False))


def test_enrichment_matches_bruteforce(spark, odd_dir):
    want = B.enrich(B.load(odd_dir, "vote_records"), B.load(odd_dir, "candidates"), B.load(odd_dir, "communes"))
    got = {
        (r.topic, r.partition, r.offset): {k: r[k] for k in r.asDict() if k not in ("topic", "partition", "offset")}
        for r in counting.enrich_votes(spark, odd_dir).collect()
    }
    assert got == want


def test_department_leader_from_votes(spark, odd_dir):
    counts = B.department_block_counts(B.load(odd_dir, "vote_records"), B.load(odd_dir, "candidates"), B.load(odd_dir, "communes"))
    per_dept = {}
    for (d, b), n in counts.items():
        if d != "":
            per_dept.setdefault(d, []).append((b, n))
    got = {r.department_code: r for r in counting.department_leader_from_votes(spark, odd_dir).collect()}
    assert set(got) == set(per_dept)
    for d, blocks in per_dept.items():
        block, votes = min(blocks, key=lambda x: (-x[1], x[0]))
        total = sum(n for _, n in blocks)
        assert (got[d].block, got[d].votes, got[d].total) == (block, votes, total)
        assert abs(got[d].share - votes / total) < 1e-12


def test_changelog_records_are_compact_utf8_json(spark):
    counts = spark.createDataFrame(
        [("2A", "écologiste", 3)], "department_code string, candidate_block string, total_votes long"
    )
    row = K.department_records(counts).first()
    assert row.key == '{"DEPARTMENT_CODE":"2A","CANDIDATE_BLOCK":"écologiste"}'
    assert row.value == '{"DEPARTMENT_CODE_V":"2A","BLOCK_V":"écologiste","TOTAL_VOTES":3}'
    minutes = spark.createDataFrame(
        [("01004", "C01", 1773568800000, 1773568860000, 2)],
        "city_code string, candidate_id string, window_start long, window_end long, votes_in_minute long",
    )
    value = json.loads(K.city_minute_records(minutes).first().value)
    assert list(value) == ["CITY_CODE_V", "CANDIDATE_ID_V", "WINDOW_START", "WINDOW_END", "VOTES_IN_MINUTE"]


def test_publish_changelog_shows_final_versions(spark, sf_small):
    recs, cands = B.load(sf_small, "vote_records"), B.load(sf_small, "candidates")
    rows = counting.publish_count_changelog(spark, sf_small).collect()
    got = {(r.topic, r.key): json.loads(r.value) for r in rows}
    by_candidate = {}
    for _, o, _ in B.valid_votes(recs, cands):
        by_candidate[o["candidate_id"]] = by_candidate.get(o["candidate_id"], 0) + 1
    for cid, n in by_candidate.items():
        assert got[("VOTE_COUNT_BY_CANDIDATE", cid)] == {"CANDIDATE_ID_V": cid, "TOTAL_VOTES": n}
    minutes = B.minute_counts(recs, cands)
    city = [(r, json.loads(r.value)) for r in rows if r.topic == "VOTE_COUNT_BY_CITY_MINUTE"]
    want = Counter()
    for (c, k, start, end), n in minutes.items():
        key = json.dumps({"CITY_CODE": c, "CANDIDATE_ID": k}, separators=(",", ":"), ensure_ascii=False)
        want[key, start, end, n] += 1
    assert Counter((r.key, v["WINDOW_START"], v["WINDOW_END"], v["VOTES_IN_MINUTE"]) for r, v in city) == want
    reasons = {r.error_reason: r.rejected_count for r in counting.running_rejections_by_reason(spark, sf_small).collect()}
    assert {k[1]: v["REJECTED_COUNT"] for k, v in got.items() if k[0] == "REJECTED_BY_REASON"} == reasons


def test_late_votes_are_dropped_after_the_bound(spark, scratch):
    # Four landing files, one per micro-batch; payloads are made up.
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    batches = [["10:00:10"], ["10:00:20", "10:10:00"], ["10:11:00"], ["10:00:30", "10:09:30"]]
    offset = 0
    for i, times in enumerate(batches):
        rows = []
        for t in times:
            value = json.dumps(
                {"vote_id": f"v{offset}", "signature_ok": True, "candidate_id": "C01", "city_code": "01004",
                 "event_time": f"2026-03-15T{t}Z"}
            ).encode()
            rows.append((b"01004", value, "vote_events_raw", 0, offset, dt.datetime(2026, 3, 15, 10, 12, i)))
            offset += 1
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
    ids = spark.createDataFrame([("C01",)], "candidate_id string")
    table = KeyedTable(spark, os.path.join(scratch, "t"), MINUTE_COUNT_SCHEMA, ["city_code", "candidate_id", "window_start"])
    counts = S.late_minute_counts_stream(stream_records(spark, landing, max_files_per_trigger=1), ids, "5 minutes")
    S.start_update_query(counts, table, os.path.join(scratch, "ckpt")).awaitTermination()
    got = {r.window_start: r.votes_in_minute for r in table.read().collect()}
    base = 1773568800000
    assert got == {base: 2, base + 9 * 60000: 1, base + 10 * 60000: 1, base + 11 * 60000: 1}


def test_count_streams_survive_restart_replay_and_copies(spark, odd_dir, scratch):
    from streams import hide, land_in_files, reveal

    from scrutin.plans.counting import CANDIDATE_COUNT_SCHEMA

    landing = os.path.join(scratch, "landing")
    files = land_in_files(odd_dir, "vote_records", landing, parts=3, copies_from_previous=40)
    held = hide(files[1:], os.path.join(scratch, "held"))
    ids = spark.read.parquet(f"{odd_dir}/candidates.parquet").select("candidate_id").where("candidate_id is not null").distinct()
    table = KeyedTable(spark, os.path.join(scratch, "t"), CANDIDATE_COUNT_SCHEMA, ["candidate_id"])
    ckpt = os.path.join(scratch, "ckpt")

    def run():
        valid = S.valid_vote_stream(stream_records(spark, landing, max_files_per_trigger=1), ids)
        S.start_update_query(C.votes_by_candidate(valid), table, ckpt).awaitTermination()

    run()
    reveal(held)
    run()
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    run()
    want = {}
    for _, o, _ in B.valid_votes(B.load(odd_dir, "vote_records"), B.load(odd_dir, "candidates")):
        want[o["candidate_id"]] = want.get(o["candidate_id"], 0) + 1
    assert {r.candidate_id: r.total_votes for r in table.read().collect()} == want


def test_votes_hours_behind_are_counted(spark, scratch, sf_small):
    # Made-up votes, one landing file per micro-batch. Two batches after the
    # newest message comes one from three hours before, then a copy of the first.
    landing = os.path.join(scratch, "landing")

    def row(offset, hour, **changes):
        vote = {"vote_id": f"v{offset}", "signature_ok": True, "candidate_id": "C01", "city_code": "01004", "department_code": "01"}
        value = json.dumps(vote | changes).encode()
        return (b"01004", value, "vote_events_raw", 0, offset, dt.datetime(2026, 3, 15, hour, 0, 0))

    def bad(offset, hour):
        return row(offset, hour, signature_ok=False)

    batches = [[row(0, 8), bad(10, 8)], [row(1, 11), bad(11, 11)], [row(2, 11)], [row(3, 12)], [row(4, 8), bad(12, 8)], [row(0, 8), bad(10, 8)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
    ids = spark.createDataFrame([("C01",)], "candidate_id string")
    dimensions = tuple(f(spark, sf_small) for f in (commune_dimension, candidate_dimension))
    table = SumTable(spark, os.path.join(scratch, "t"), counting.COMBINED_COUNT_SCHEMA, ["count", "code", "item", "window_start"])
    ledger = MessageLedger(spark, os.path.join(scratch, "ledger"))

    def run(compact_every):
        records = stream_records(spark, landing, max_files_per_trigger=1)
        S.start_counting(
            records, ids, ledger, table.write_batch, os.path.join(scratch, "checkpoint"), dimensions=dimensions, tables=(table,), compact_every=compact_every
        ).awaitTermination()
        counts = Counter()
        for r in table.read().collect():
            counts[r["count"]] += r.n
        return counts

    want = {C.BY_CANDIDATE: 5, C.BY_REASON: 3, C.BY_CITY_MINUTE: 5, C.BY_DEPARTMENT_BLOCK: 5}
    assert run(2) == want
    assert sorted((r["first"], r["last"]) for r in ledger.ranges().collect()) == [(0, 4), (10, 12)]
    # A batch whose end was not noted is done again after a restart.
    commits = os.path.join(scratch, "checkpoint", "commits")
    for name in ("5", ".5.crc"):
        os.remove(os.path.join(commits, name))
    assert run(1) == want


def test_a_clock_ahead_does_not_close_windows(spark, scratch):
    # Made-up votes; the second claims to come from 2099.
    landing = os.path.join(scratch, "landing")
    for i, time in enumerate(["2026-03-15T10:00:10Z", "2099-01-01T00:00:00Z", "2026-03-15T10:01:00Z", "2026-03-15T10:02:00Z", "2026-03-15T10:03:00Z"]):
        vote = {"vote_id": f"v{i}", "signature_ok": True, "candidate_id": "C01", "city_code": "01004", "event_time": time}
        rows = [(b"01004", json.dumps(vote).encode(), "vote_events_raw", 0, i, dt.datetime(2026, 3, 15, 10, i, 30))]
        spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"b{i}"))
    ids = spark.createDataFrame([("C01",)], "candidate_id string")
    table = KeyedTable(spark, os.path.join(scratch, "t"), counting.MINUTE_COUNT_SCHEMA, ["city_code", "candidate_id", "window_start"])
    counts = S.late_minute_counts_stream(stream_records(spark, landing, max_files_per_trigger=1), ids)
    S.start_update_query(counts, table, os.path.join(scratch, "c")).awaitTermination()
    assert sum(r.votes_in_minute for r in table.read().collect()) == 5


def test_late_vote_windows_job_keeps_everything_within_one_batch(spark, sf_small):
    late = {tuple(r) for r in counting.late_vote_windows(spark, sf_small).collect()}
    exact = {tuple(r) for r in counting.votes_by_city_minute(spark, sf_small).collect()}
    assert late == exact


def test_combined_counts_equal_those_computed_alone(spark, odd_dir, sf_small):
    for folder in (odd_dir, sf_small):
        classified = classified_votes(spark, folder)
        communes, candidates = commune_dimension(spark, folder), candidate_dimension(spark, folder)
        enriched = enrich_votes(Q.judged_events(classified), communes, candidates).withColumn("entries", C.count_entries())
        combined = C.combined_counts(enriched.select(*MESSAGE_KEY, "entries").distinct())
        valid = valid_votes(spark, folder)
        rejected = Q.outcomes(classified).where("outcome = 'rejected'").distinct()
        alone = {
            C.BY_CANDIDATE: C.votes_by_candidate(valid),
            C.BY_REASON: C.rejections_by_reason(rejected),
            C.BY_DEPARTMENT_BLOCK: C.votes_by_department_block(enrich_votes(valid, communes, candidates)),
            C.BY_CITY_MINUTE: C.votes_by_city_minute(valid),
        }
        for name, counts in alone.items():
            got = C.one_count(combined, name)
            assert got.columns == counts.columns
            assert sorted(map(tuple, got.collect())) == sorted(map(tuple, counts.collect())), name
