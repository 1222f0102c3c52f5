"""Vote validation: rule order, JSON typing, quarantine, streaming restarts."""

import json
import os

import pytest

import bruteforce as B
from streams import hide, land_in_files, reveal
from scrutin.operators import quality as Q
from scrutin.plans import validation
from scrutin.schemas import RECORD_SCHEMA
from scrutin.sources.records import stream_records
from scrutin.streaming.validation import ValidationTables, start_validation

# Payloads below are made up for the test; ids and hashes are not real.
GOOD = {"vote_id": "a", "candidate_id": "C01", "signature_ok": True, "city_code": "01004"}


def payload(**changes):
    p = dict(GOOD)
    for k, v in changes.items():
        if v is _ABSENT:
            p.pop(k, None)
        else:
            p[k] = v
    return json.dumps(p, ensure_ascii=False).encode("utf-8")


_ABSENT = object()

CASES = [
    (payload(), "valid", None),
    (payload(signature_ok=False, vote_id="", candidate_id="C99"), "rejected", "INVALID_SIGNATURE"),
    (payload(signature_ok=_ABSENT), "rejected", "INVALID_SIGNATURE"),
    (payload(signature_ok=None), "rejected", "INVALID_SIGNATURE"),
    (payload(signature_ok="true"), "rejected", "INVALID_SIGNATURE"),
    (payload(signature_ok=1), "rejected", "INVALID_SIGNATURE"),
    (payload(vote_id="", candidate_id="C99"), "rejected", "MISSING_VOTE_ID"),
    (payload(vote_id=_ABSENT), "rejected", "MISSING_VOTE_ID"),
    (payload(vote_id=None), "rejected", "MISSING_VOTE_ID"),
    (payload(vote_id=0), "rejected", "MISSING_VOTE_ID"),
    (payload(vote_id=0.0), "rejected", "MISSING_VOTE_ID"),
    (payload(vote_id=False), "rejected", "MISSING_VOTE_ID"),
    (payload(vote_id=[]), "rejected", "MISSING_VOTE_ID"),
    (payload(vote_id={}), "rejected", "MISSING_VOTE_ID"),
    (payload(vote_id=" "), "valid", None),
    (payload(vote_id="0"), "valid", None),
    (payload(vote_id=7), "valid", None),
    (payload(vote_id=[0]), "valid", None),
    (payload(candidate_id=_ABSENT), "rejected", "UNKNOWN_CANDIDATE"),
    (payload(candidate_id=None), "rejected", "UNKNOWN_CANDIDATE"),
    (payload(candidate_id="C99"), "rejected", "UNKNOWN_CANDIDATE"),
    (payload(candidate_id="c01"), "rejected", "UNKNOWN_CANDIDATE"),
    (payload(candidate_id=" C01"), "rejected", "UNKNOWN_CANDIDATE"),
    (payload(city_code=""), "valid", None),
    (b"{bad", "quarantined", None),
    (b"[1]", "quarantined", None),
    (payload() + b" trailing", "quarantined", None),
    (payload() + payload(), "quarantined", None),
    (payload() + b"," + payload(), "quarantined", None),
    (payload().replace(b'"', b"'"), "quarantined", None),
    (payload(channel="a b").replace(b"a b", b"a\tb"), "quarantined", None),
    (b" \n" + payload() + b"\n", "valid", None),
    (payload()[:-1] + b', "channel": "app", "channel": "booth"}', "valid", None),
    (b"null", "quarantined", None),
    (b'"text"', "quarantined", None),
    (b"", "quarantined", None),
    (None, "quarantined", None),
    (b"\xff\xfe{}", "quarantined", None),
    (b'{"vote_id": "', "quarantined", None),
]


@pytest.fixture()
def ids(spark):
    return spark.createDataFrame([("C01",), ("C02",)], "candidate_id string")


def records_of(spark, values):
    rows = [(b"k", v, "vote_events_raw", 0, i, None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_rules_apply_in_order(spark, ids):
    got = {
        r.offset: (r.outcome, r.error_reason)
        for r in Q.classify_messages(records_of(spark, [c[0] for c in CASES]), ids).collect()
    }
    for i, (value, outcome, reason) in enumerate(CASES):
        assert got[i] == (outcome, reason), value


def test_valid_feed_keeps_payload_and_keys_by_commune(spark, ids):
    values = [
        b'{"vote_id":"a","candidate_id":"C01","signature_ok":true,"city_code":"75056","x":{"y":1}}',
        payload(city_code=""),
        payload(city_code=75056),
        payload(city_code=_ABSENT),
    ]
    feed = Q.valid_feed(Q.classify_messages(records_of(spark, values), ids)).orderBy("offset").collect()
    assert [r.key for r in feed] == ["75056", "UNKNOWN", "UNKNOWN", "UNKNOWN"]
    assert feed[0].value == values[0].decode()


def test_decoding_keeps_text_and_json_types(spark, ids):
    value = json.dumps(
        {"vote_id": 12, "city_code": "01004", "city_name": "Saint-Étienne  ", "signature_ok": "true",
         "department_code": "", "terminal_fw": "4.6.8"},
        ensure_ascii=True,
    ).encode()
    row = Q.classify_messages(records_of(spark, [value]), ids).select(*Q.event_columns()).first()
    assert row.vote_id == "12"
    assert row.city_code == "01004"
    assert row.city_name == "Saint-Étienne  "
    assert row.signature_ok is None
    assert row.department_code == ""
    assert row.region_code is None


@pytest.mark.parametrize("which", ["sf_small", "odd_dir"])
def test_validation_job_matches_bruteforce(spark, request, which):
    data_dir = request.getfixturevalue(which)
    recs, cands = B.load(data_dir, "vote_records"), B.load(data_dir, "candidates")
    ids = B.known_ids(cands)
    want = {k: B.classify(B.decode(r["value"]), ids) for k, r in B.messages(recs).items()}
    tables = validation.run_validation(spark, data_dir)
    got = {(r.topic, r.partition, r.offset): (r.outcome, r.error_reason) for r in tables.outcomes.read().collect()}
    assert got == want
    counts = Q.validation_counts(tables.outcomes.read()).first().asDict()
    assert counts == B.validation_counts(recs, cands)
    assert counts["messages"] == counts["valid"] + counts["rejected"] + counts["quarantined"]
    assert tables.valid.read().count() == counts["valid"]
    assert tables.rejected.read().count() == counts["rejected"]
    assert tables.quarantined.read().count() == counts["quarantined"]
    rejected = {(r.topic, r.partition, r.offset): r.error_reason for r in tables.rejected.read().collect()}
    assert rejected == {k: v[1] for k, v in want.items() if v[0] == "rejected"}


def test_stream_restart_and_replay_match_batch(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    files = land_in_files(odd_dir, "vote_records", landing, parts=3, copies_from_previous=25)
    held = hide(files[2:], os.path.join(scratch, "held"))
    ids = spark.read.parquet(f"{odd_dir}/candidates.parquet").select("candidate_id").where("candidate_id is not null").distinct()
    tables = ValidationTables.at(spark, os.path.join(scratch, "out"))
    ckpt = os.path.join(scratch, "ckpt")

    def run():
        start_validation(stream_records(spark, landing, max_files_per_trigger=1), ids, tables, ckpt).awaitTermination()

    run()
    reveal(held)
    run()  # resumes after the committed batches and reads only the new file
    # Simulate a crash between writing the last batch and committing it.
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    run()
    assert last == 2
    batch = Q.distinct_messages(Q.outcomes(Q.classify_messages(spark.read.parquet(f"{odd_dir}/vote_records.parquet"), ids)))
    assert sorted(map(tuple, tables.outcomes.read().collect()), key=str) == sorted(
        map(tuple, batch.collect()), key=str
    )


def test_counters_are_stored_with_each_batch(spark, sf_small, scratch):
    ids = spark.read.parquet(f"{sf_small}/candidates.parquet").select("candidate_id").distinct()
    tables = ValidationTables.at(spark, os.path.join(scratch, "out"))
    landing = os.path.join(scratch, "landing")
    land_in_files(sf_small, "vote_records", landing, parts=1)
    start_validation(stream_records(spark, landing), ids, tables, os.path.join(scratch, "ckpt")).awaitTermination()
    assert sum(m.messages for m in tables.metrics.read().collect()) == tables.outcomes.read().count()


def test_batches_are_not_cached(spark, sf_small, scratch, monkeypatch):
    """A cached batch is read back whole by one task for each of its partitions."""
    frame = type(spark.range(1))
    monkeypatch.setattr(frame, "persist", lambda self, *level: pytest.fail(f"cached {self.columns}"))
    landing = os.path.join(scratch, "landing")
    land_in_files(sf_small, "vote_records", landing, parts=1)
    ids = spark.read.parquet(f"{sf_small}/candidates.parquet").select("candidate_id").distinct()
    tables = ValidationTables.at(spark, os.path.join(scratch, "out"))
    start_validation(stream_records(spark, landing), ids, tables, os.path.join(scratch, "ckpt")).awaitTermination()
    assert tables.valid.read().count() > 0
    assert os.listdir(os.path.join(scratch, "out", "outcomes", "routed")) == []


def test_rejection_kpis_rate(spark):
    counts = spark.createDataFrame([(10, 9, 1, 0), (0, 0, 0, 0)], "messages long, valid long, rejected long, quarantined long")
    rows = Q.rejection_kpis(counts).collect()
    assert rows[0].rejection_rate == pytest.approx(0.1)
    assert rows[1].rejection_rate is None


def test_archive_round_trip(spark, odd_dir):
    got = validation.archive_votes_jsonl(spark, odd_dir)
    valid = B.valid_votes(B.load(odd_dir, "vote_records"), B.load(odd_dir, "candidates"))
    assert got.count() == len(valid)
    want = sorted(
        tuple(B.as_text(o.get(f)) if f != "signature_ok" else o.get(f) for f in B.VOTE_FIELDS) for _, o, _ in valid
    )
    rows = sorted(tuple(r) for r in got.collect())
    assert [r[3:5] for r in rows] == [w[3:5] for w in want]
    assert sorted(r[0] for r in rows) == sorted(w[0] for w in want)


def test_lag_quantiles_within_rank_error(spark, odd_dir):
    got = {r.q: r.lag_seconds for r in validation.ingest_lag_percentiles(spark, odd_dir).collect()}
    lags = []
    for _, o, r in B.valid_votes(B.load(odd_dir, "vote_records"), B.load(odd_dir, "candidates")):
        t = B.parse_instant(o.get("event_time"))
        if t is not None:
            lags.append(round((r["timestamp"] - t).total_seconds(), 6))
    lags.sort()
    n = len(lags)
    import math

    for q, v in got.items():
        target = math.ceil(q * n)
        lo, hi = max(1, math.floor(target - 0.001 * n)), min(n, math.ceil(target + 0.001 * n))
        assert round(v, 6) in lags[lo - 1 : hi], q


def test_batch_counters_match_bruteforce(spark, odd_dir):
    recs, cands = B.load(odd_dir, "vote_records"), B.load(odd_dir, "candidates")
    want = B.validation_counts(recs, cands)
    assert validation.validation_counts(spark, odd_dir).first().asDict() == want
    kpi = validation.rejection_kpis(spark, odd_dir).first()
    assert (kpi.valid_votes, kpi.rejected_votes) == (want["valid"], want["rejected"])
    assert kpi.rejection_rate == pytest.approx(want["rejected"] / (want["valid"] + want["rejected"]))


def test_stream_metrics_add_up(spark, sf_small):
    rows = validation.validation_stream_metrics(spark, sf_small).collect()
    assert rows
    for r in rows:
        assert r.messages == r.valid + r.rejected + r.quarantined <= r.input_rows
    assert sum(r.input_rows for r in rows) == spark.read.parquet(f"{sf_small}/vote_records.parquet").count()
    counts = validation.validation_counts(spark, sf_small).first()
    assert [sum(r[c] for r in rows) for c in counts.asDict()] == list(counts)


def _expected_event(obj):
    return tuple(
        (obj.get(f) if isinstance(obj.get(f), bool) else None) if f == "signature_ok" else B.as_text(obj.get(f))
        for f in B.VOTE_FIELDS
    )


def test_feeds_match_bruteforce_row_for_row(spark, odd_dir):
    recs, cands = B.load(odd_dir, "vote_records"), B.load(odd_dir, "candidates")
    ids = B.known_ids(cands)
    msgs = B.messages(recs)
    tables = validation.run_validation(spark, odd_dir)

    want_valid, want_rejected, want_quarantined = {}, {}, {}
    reject_fields = ["vote_id", "election_id", "event_time", "city_code", "polling_station_id", "candidate_id",
                     "channel", "signature_ok", "voter_hash", "ingestion_ts"]
    for k, r in msgs.items():
        obj = B.decode(r["value"])
        outcome, reason = B.classify(obj, ids)
        if outcome == "quarantined":
            want_quarantined[k] = (r["key"], r["value"])
        elif outcome == "valid":
            city = obj.get("city_code")
            key = city if isinstance(city, str) and city != "" else "UNKNOWN"
            want_valid[k] = (key, r["value"].decode("utf-8"))
        else:
            event = dict(zip(B.VOTE_FIELDS, _expected_event(obj)))
            want_rejected[k] = tuple(event[f] for f in reject_fields) + (reason,)

    got_valid = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in tables.valid.read().collect()}
    assert got_valid == want_valid
    got_rejected = {(r[0], r[1], r[2]): tuple(r[3:]) for r in tables.rejected.read().collect()}
    assert got_rejected == want_rejected
    got_q = {(r.topic, r.partition, r.offset): (r.key, r.value) for r in tables.quarantined.read().collect()}
    assert got_q == want_quarantined

    want_decoded = {k: _expected_event(B.decode(r["value"])) for k, r in msgs.items() if B.decode(r["value"]) is not None}
    got_decoded = {(r[0], r[1], r[2]): tuple(r[3:]) for r in validation.decode_vote_events(spark, odd_dir).collect()}
    assert got_decoded == want_decoded


def test_non_string_values_keep_their_json_text(spark, ids):
    # Made-up payload with numbers and containers in string fields.
    value = b'{"vote_id": 0.0, "city_code": 75056, "candidate_id": ["C01"], "election_id": 1.50, "channel": null}'
    row = Q.classify_messages(records_of(spark, [value]), ids).select(*Q.event_columns()).first()
    assert (row.vote_id, row.city_code, row.candidate_id, row.election_id, row.channel) == ("0.0", "75056", '["C01"]', "1.50", None)
