"""Late votes, replays, refreshes, charts and the profile of fields."""

import json
import os
from collections import Counter, defaultdict
from datetime import datetime

import bruteforce as B
from pyspark.sql import functions as F
from streams import hide, land_in_files, reveal

from scrutin.operators import changelog as L
from scrutin.operators import quality as Q
from scrutin.operators.charts import own_colors
from scrutin.operators.profile import message_shapes
from scrutin.operators.report import serving_rollup
from scrutin.plans import counting, report, validation
from scrutin.schemas import CITY_MINUTE_SCHEMA, RECORD_SCHEMA, VOTE_FIELDS
from scrutin.sources.records import stream_records
from scrutin.streaming.closing import ClosingCounts, start_closing
from scrutin.streaming.refresh import ReportTotals

# Rows built inline in this file are made up for the test.


def test_numbers_as_received(spark):
    payloads = {
        '{"extra":{"channel":1e9},"channel":1e5}': ("1e5", None),
        '{"channel":1e5,"channel": 2.50 }': ("2.50", None),
        '{"channel":1E400,"vote_id":1E400}': ("1E400", "1E400"),
        '{"list":[{"vote_id":3}],"vote_id":-0.10}': (None, "-0.10"),
        '{"a":"\\"channel\\":3e1","channel":"2.5","vote_id":7}': ("2.5", "7"),
        '{"channel":12345678901234567890123,"vote_id":true}': ("12345678901234567890123", "true"),
    }
    records = spark.createDataFrame([(p.encode(),) for p in payloads], "value binary")
    got = Q.parse_messages(records).select("payload", Q.wire_field("channel"), Q.wire_field("vote_id")).collect()
    assert {r[0]: (r[1], r[2]) for r in got} == payloads


def test_window_starts_are_spelled_out(spark):
    values = {
        '{"WINDOW_START":17735581800000.0}': "17735581800000.0",
        '{"WINDOW_START":0.00001}': "0.00001",
        '{"WINDOW_START":"1.0E-5"}': "1.0E-5",
        '{"WINDOWSTART":"","WINDOW_START":2e0}': "2.0",
        '{"window_start":1773558180000}': "1773558180000",
        '{"other":1}': "",
    }
    cleaned = L.clean_changelog(spark.createDataFrame([(v.encode(),) for v in values], "value binary"))
    got = cleaned.select("payload", L.window_start(F.col("fields_map"), F.col("payload"))).collect()
    assert {r[0]: r[1] for r in got} == values


def test_late_votes_and_final_counts_are_all_votes(spark, sf_small, scratch):
    landing = os.path.join(scratch, "landing")
    files = land_in_files(sf_small, "vote_records", landing, parts=4, copies_from_previous=30)
    held = hide(files[2:], os.path.join(scratch, "held"))
    ids = spark.read.parquet(f"{sf_small}/candidates.parquet").select("candidate_id").where("candidate_id is not null").distinct()
    tables = ClosingCounts(spark, os.path.join(scratch, "closing"))

    def run():
        start_closing(stream_records(spark, landing, max_files_per_trigger=1), ids, tables).awaitTermination()

    run()
    early = {tuple(r) for r in tables.published.read().collect()}
    reveal(held)
    run()
    commits = os.path.join(tables.root, "checkpoint", "commits")
    for name in ("3", ".3.crc"):  # as if stopped before the last batch was noted
        os.remove(os.path.join(commits, name))
    run()
    final = {tuple(r) for r in tables.published.read().collect()}
    assert early and early <= final  # a published count stays as it is
    late = tables.late.read().collect()
    assert late and all(r.seconds_late >= 0 for r in late)
    votes = Counter({tuple(r)[:3]: r.votes_in_minute for r in tables.counted.read().collect()})
    for city, candidate, start, n in final:
        assert votes[city, candidate, start] == n
    for r in late:
        if r.city_code is not None:
            votes[r.city_code, r.candidate_id, int(r.minute.timestamp()) * 1000] += 1
    want = counting.votes_by_city_minute(spark, sf_small).collect()
    assert votes == {(r.city_code, r.candidate_id, r.window_start): r.votes_in_minute for r in want}
    key = ["topic", "partition", "offset"]
    assert {tuple(r) for r in counting.late_vote_feed(spark, sf_small).collect()} == {tuple(r) for r in late}
    longer = counting.late_vote_feed(spark, sf_small, "2 hours").select(*key)
    assert {tuple(r) for r in longer.collect()} < {tuple(r[k] for k in key) for r in late}


def test_replaying_a_registered_candidate(spark, sf_small, scratch):
    recs, cands = B.load(sf_small, "vote_records"), B.load(sf_small, "candidates")
    before = B.minute_counts(recs, cands)
    after = B.minute_counts(recs, [*cands, dict(cands[0], candidate_id="C99")])
    folder = os.path.join(scratch, "replay")
    added = counting.replay_rejected_votes(spark, sf_small, folder=folder).collect()
    assert {tuple(r)[:4]: r.votes_in_minute for r in added} == {k: n for k, n in after.items() if k not in before}
    assert counting.replay_rejected_votes(spark, sf_small, folder=folder).count() == 0
    served = counting.votes_by_city_minute(spark, sf_small, folder=os.path.join(folder, "counts")).collect()
    assert {tuple(r)[:4]: r.votes_in_minute for r in served} == dict(after)
    assert counting.replay_rejected_votes(spark, sf_small, "C01").count() == 0


def test_totals_follow_changed_counts(spark, scratch):
    totals = ReportTotals(spark, os.path.join(scratch, "totals"))
    state = {}
    batches = [
        {("01004", "1773558180000", "C01"): 5, ("01004", "1773558180000", "C02"): None, ("2A004", "", "C01"): 2},
        {("01004", "1773558180000", "C01"): 3, ("01004", "1773558240000", "C01"): 1},
        {("2A004", "", "C01"): 0, ("01004", "1773558180000", "C02"): 4},
    ]
    for batch_id, changes in enumerate(batches):
        state |= changes
        frame = spark.createDataFrame([(*k, n) for k, n in changes.items()], CITY_MINUTE_SCHEMA)
        for _ in range(2):  # the second time as if replayed
            totals.apply(frame, batch_id)
            whole = serving_rollup(spark.createDataFrame([(*k, n) for k, n in state.items()], CITY_MINUTE_SCHEMA))
            assert {tuple(r) for r in totals.read().collect()} == {tuple(r[c] for c in totals.sums.columns) for r in whole.collect()}


def test_refreshed_report_equals_the_dashboard(spark, odd_dir):
    refreshed = report.report_refresh_stream(spark, odd_dir).drop("refresh_id").collect()
    assert Counter(map(tuple, refreshed)) == Counter(map(tuple, report.election_dashboard(spark, odd_dir).collect()))


def test_charts(spark, odd_dir):
    charts = defaultdict(list)
    for r in sorted(report.report_charts(spark, odd_dir).collect(), key=lambda r: r.position):
        charts[r.chart].append(r)
    total = report.total_valid_votes(spark, odd_dir).first()[0]
    for name in ("blocks", "parties", "candidates"):
        assert sum(r.value for r in charts[name]) == total
    for name in ("blocks", "parties"):
        assert len({r.color for r in charts[name]}) == len(charts[name])
    assert all([r.position for r in rows] == list(range(1, len(rows) + 1)) for rows in charts.values())
    assert [r.value for r in charts["minutes"]] == [r.votes for r in report.votes_per_minute(spark, odd_dir).collect()]
    assert [r.label for r in charts["communes"]] == [r.commune_name for r in report.top_communes(spark, odd_dir).collect()]


def test_spare_colors_pass_over_taken_ones(spark):
    taken = {"a": "#000000", "b": "#9E3779", "c": "#3C6EF2"}  # the first three that would be given
    rows = spark.createDataFrame([(x,) for x in "abcdefgh"], "item string")
    colors = {r.item: r.color for r in own_colors(rows, "item", taken).collect()}
    assert len(set(colors.values())) == 8 and {k: colors[k] for k in taken} == taken


def test_field_profile(spark, odd_dir):
    kinds = {str: "string", bool: "boolean", int: "number", float: "number", type(None): "null", dict: "object", list: "array"}
    want, empty = Counter(), Counter()
    for r in B.messages(B.load(odd_dir, "vote_records")).values():
        event = B.decode(r["value"])
        if isinstance(event, dict):
            for name in {*event, *VOTE_FIELDS}:
                kind = kinds[type(event[name])] if name in event else "absent"
                want[name, kind] += 1
                empty[name, kind] += event.get(name) == ""
    rows = validation.event_field_profile(spark, odd_dir).collect()
    assert {(r.field, r.json_type): (r.messages, r.empty) for r in rows} == {k: (n, empty[k]) for k, n in want.items()}
    decoded = validation.decode_vote_events(spark, odd_dir).count()
    assert all(sum(r.messages for r in rows if r.field == f) == decoded for f in VOTE_FIELDS)


def test_profile_keeps_little_of_a_message(spark):
    """Copies are looked for among shapes, which hold no name of a declared field."""
    # Payloads made up for the test.
    values = [b'{"vote_id": "", "city_code": null, "rank": 1, "rank": "x"}', b'{"vote_id": "7", "signature_ok": true}', b"[]"]
    rows = [(None, v, "votes", 0, i, datetime(2027, 4, 11)) for i, v in enumerate(values)]
    shapes = message_shapes(spark.createDataFrame(rows, RECORD_SCHEMA)).orderBy("offset").collect()
    letters = [dict(zip(VOTE_FIELDS, r.declared, strict=True)) for r in shapes]
    assert [{f: x for f, x in one.items() if x != "-"} for one in letters] == [{"vote_id": "e", "city_code": "v"}, {"vote_id": "s", "signature_ok": "b"}]
    assert [list(map(tuple, r.others)) for r in shapes] == [[("rank", "s")], []]
