"""Changelog loading: alias lists, key recovery, latest version wins,
restarts and replays leave the serving tables unchanged."""

import datetime as dt
import os

import pytest

import bruteforce as B
from streams import hide, land_in_files, reveal
from scrutin.operators import changelog as L
from scrutin.plans import loading
from scrutin.schemas import RECORD_SCHEMA
from scrutin.sources.records import stream_records
from scrutin.streaming import loading as stream
from scrutin.streaming.loading import ServingTables, start_serving_load

# Changelog records below, including the malformed ones, are made up for the test.
T0 = dt.datetime(2026, 3, 15, 10, 0, 0)


def records(spark, rows):
    """(topic, key bytes, value bytes) in arrival order -> record envelope."""
    data = [
        (key, value, topic, 0, i, T0 + dt.timedelta(seconds=i)) for i, (topic, key, value) in enumerate(rows)
    ]
    return spark.createDataFrame(data, RECORD_SCHEMA)


CITY = L.CITY_MINUTE_TOPIC
DEPT = L.DEPARTMENT_TOPIC


def city_state(spark, rows):
    cleaned = L.clean_changelog(L.city_records(records(spark, rows)))
    state = L.latest_per_key(L.normalize_city_updates(cleaned), ["city_code", "minute_bucket", "candidate_id"])
    return {(r.city_code, r.minute_bucket, r.candidate_id): r.votes_count for r in state.collect()}


def dept_state(spark, rows):
    cleaned = L.clean_changelog(L.department_records(records(spark, rows)))
    state = L.latest_per_key(L.normalize_department_updates(cleaned), ["department_code", "block"])
    return {(r.department_code, r.block): r.votes_count for r in state.collect()}


def test_versions_replace_and_tombstones_delete_nothing(spark):
    v = lambda n: f'{{"CITY_CODE_V":"75056","CANDIDATE_ID_V":"C01","WINDOW_START":1773568800000,"VOTES_IN_MINUTE":{n}}}'.encode()
    rows = [(CITY, b"k", v(1)), (CITY, b"k", v(2)), (CITY, b"k", v(5)), (CITY, b"k", None), (CITY, b"k", b"{bad")]
    assert city_state(spark, rows) == {("75056", "1773568800000", "C01"): 5}
    # A later, lower revision still replaces the earlier one.
    assert city_state(spark, rows + [(CITY, b"k", v(4))]) == {("75056", "1773568800000", "C01"): 4}


def test_aliases_defaults_and_key_recovery(spark):
    rows = [
        (CITY, b"k", b'{"city_code_v":"01004","candidate_id_v":"C02","window_start":1,"votes_in_minute":"7.9"}'),
        (CITY, b"k", b'{"CITY_CODE_V":"","city_code":"01005","CANDIDATE_ID":"C03","VOTES_IN_MINUTE":"n/a"}'),
        (CITY, b'{"CITY_CODE":"75056","CANDIDATE_ID":"C03"}', b'{"WINDOWSTART":2,"VOTES_IN_MINUTE":3}'),
        (CITY, b'{"CITY_CODE":"2A004","CANDIDATE_ID":"C03"}', b'{"WINDOWSTART":2,"VOTES_IN_MINUTE":3}'),
        (CITY, b'{"CITY_CODE":"75057","CANDIDATE_ID":"C04"}\x00\x00\x01\x9c\xf0', b'{"WINDOWSTART":3,"VOTES_IN_MINUTE":1}'),
    ]
    assert city_state(spark, rows) == {
        ("01004", "1", "C02"): 7,
        ("01005", "", "C03"): 0,
        ("75056", "2", "C03"): 3,
    }


def test_department_defaults(spark):
    rows = [
        (DEPT, b"k", b'{"DEPARTMENT_CODE_V":"13"}'),
        (DEPT, b"k", b'{"department_code":"2A","CANDIDATE_BLOCK":"centre","total_votes":"7"}'),
        (DEPT, b"k", b'{"DEPARTMENT_CODE_V":"","BLOCK_V":"droite","TOTAL_VOTES":9}'),
        (DEPT, b"k", b"[1]"),
    ]
    assert dept_state(spark, rows) == {("13", "autre"): 0, ("2A", "centre"): 7}


def test_loading_job_matches_bruteforce(spark, odd_dir):
    city, dept = B.load_changelog(B.load(odd_dir, "count_changelog"))
    tables = loading.run_serving_load(spark, odd_dir)
    got_city = {(r.city_code, r.minute_bucket, r.candidate_id): r.votes_count for r in tables.city_minute.read().collect()}
    got_cand = {(r.city_code, r.minute_bucket, r.candidate_id): r.votes_count for r in tables.candidate_city.read().collect()}
    got_dept = {(r.department_code, r.block): r.votes_count for r in tables.department_block.read().collect()}
    assert got_city == city
    assert got_cand == city
    assert got_dept == dept


def test_stream_restart_replay_and_compaction(spark, sf_small, scratch):
    landing = os.path.join(scratch, "landing")
    files = land_in_files(sf_small, "count_changelog", landing, parts=3, copies_from_previous=10)
    held = hide(files[1:], os.path.join(scratch, "held"))
    tables = ServingTables.at(spark, os.path.join(scratch, "serving"))
    ckpt = os.path.join(scratch, "ckpt")

    def run():
        start_serving_load(stream_records(spark, landing, max_files_per_trigger=1), tables, ckpt).awaitTermination()

    run()
    tables.city_minute.compact()
    reveal(held)
    run()
    commits = os.path.join(ckpt, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        os.remove(os.path.join(commits, name))
    run()
    city, dept = B.load_changelog(B.load(sf_small, "count_changelog"))
    got = {(r.city_code, r.minute_bucket, r.candidate_id): r.votes_count for r in tables.city_minute.read().collect()}
    assert got == city
    assert {(r.department_code, r.block): r.votes_count for r in tables.department_block.read().collect()} == dept
    tables.city_minute.compact()
    got = {(r.city_code, r.minute_bucket, r.candidate_id): r.votes_count for r in tables.city_minute.read().collect()}
    assert got == city


def test_remembered_versions_are_never_superseded_when_written(spark, scratch):
    def version(votes, second, offset, code="75056"):
        value = f'{{"CITY_CODE_V":"{code}","CANDIDATE_ID_V":"C01","WINDOW_START":60000,"VOTES_IN_MINUTE":{votes}}}'
        return (b"k", value.encode(), CITY, 0, offset, T0 + dt.timedelta(seconds=second))

    total = (b"k", b'{"DEPARTMENT_CODE_V":"13","BLOCK_V":"droite","TOTAL_VOTES":9}', DEPT, 0, 1, T0)
    batches = [
        [version(5, 50, 5), version(4, 40, 4), total],
        [version(3, 30, 3), version(5, 50, 5), total],  # an older version and copies
        [version(2, 60, 6), version(1, 10, 1, "13055")],  # a later, lower count; a new key
    ]
    tables, landing = ServingTables.at(spark, f"{scratch}/serving"), f"{scratch}/landing"
    for batch in batches:  # each run resumes from the state of the one before
        spark.createDataFrame(batch, RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_serving_load(stream_records(spark, landing), tables, f"{scratch}/ckpt", remember_latest=True).awaitTermination()

    written = {(r.batch_id, r.city_code, r.votes_count) for r in tables.city_minute.versions().collect()}
    assert written == {(0, "75056", 5), (2, "75056", 2), (2, "13055", 1)}
    assert [(r.batch_id, r.votes_count) for r in tables.department_block.versions().collect()] == [(0, 9)]
    assert {(r.city_code, r.votes_count) for r in tables.candidate_city.read().collect()} == {("75056", 2), ("13055", 1)}


def test_remembered_versions_match_bruteforce(spark, odd_dir, scratch):
    landing = os.path.join(scratch, "landing")
    land_in_files(odd_dir, "count_changelog", landing, parts=3, copies_from_previous=10)
    tables = ServingTables.at(spark, os.path.join(scratch, "serving"))
    records = stream_records(spark, landing, max_files_per_trigger=1)
    start_serving_load(records, tables, os.path.join(scratch, "ckpt"), remember_latest=True).awaitTermination()
    city, dept = B.load_changelog(B.load(odd_dir, "count_changelog"))
    for table in (tables.city_minute, tables.candidate_city):
        assert {(r.city_code, r.minute_bucket, r.candidate_id): r.votes_count for r in table.read().collect()} == city
    assert {(r.department_code, r.block): r.votes_count for r in tables.department_block.read().collect()} == dept


def test_compaction_report_keeps_state(spark, odd_dir):
    rows = {r.table_name: r for r in loading.compact_serving_tables(spark, odd_dir).collect()}
    city, dept = B.load_changelog(B.load(odd_dir, "count_changelog"))
    assert rows["votes_by_city_minute"].rows == len(city) == rows["votes_by_candidate_city"].rows
    assert rows["votes_by_department_block"].rows == len(dept)
    for r in rows.values():
        assert r.versions_after == r.rows <= r.versions_before


def test_one_large_file_is_loaded_in_bounded_steps_and_resumed(spark, sf_small, scratch, monkeypatch):
    sizes, load_batch = {}, stream.load_batch

    def failing(batch, batch_id, tables):
        if batch_id == 2 and 2 not in sizes:
            sizes[2] = 0
            raise RuntimeError("stopped by the test")
        load_batch(batch, batch_id, tables)
        sizes[batch_id] = batch.count()

    monkeypatch.setattr(stream, "load_batch", failing)
    messages = B.load(sf_small, "count_changelog")
    most = len(messages) // 4
    with pytest.raises(Exception, match="stopped by the test"):
        loading.run_serving_load(spark, sf_small, folder=scratch, most_messages=most)
    assert sorted(sizes) == [0, 1, 2]
    tables = loading.run_serving_load(spark, sf_small, folder=scratch, most_messages=most)
    assert max(sizes.values()) <= most and sum(sizes.values()) == len(messages)
    city, dept = B.load_changelog(messages)
    got = {(r.city_code, r.minute_bucket, r.candidate_id): r.votes_count for r in tables.city_minute.read().collect()}
    assert got == city

    # Look-ups by key, before and after compaction, out of the table that begins with it.
    one_city, _, one_candidate = next(iter(city))
    for _ in range(2):
        rows = tables.city_history(one_city, 10_000).collect()
        assert {(r.city_code, r.minute_bucket, r.candidate_id): r.votes_count for r in rows} == {k: n for k, n in city.items() if k[0] == one_city}
        rows = tables.candidate_breakdown(one_candidate, 10_000).collect()
        assert {(r.city_code, r.minute_bucket, r.candidate_id): r.votes_count for r in rows} == {k: n for k, n in city.items() if k[2] == one_candidate}
        department = next(iter(dept))[0]
        assert {(r.department_code, r.block): r.votes_count for r in tables.department_blocks(department).collect()} == {k: n for k, n in dept.items() if k[0] == department}
        for table in (tables.city_minute, tables.candidate_city, tables.department_block):
            table.compact()


def test_merge_changelogs_keeps_each_topic(spark):
    a = records(spark, [(CITY, b"k", b'{"CITY_CODE_V":"01004","CANDIDATE_ID_V":"C01","VOTES_IN_MINUTE":1}')])
    b = records(spark, [(DEPT, b"k", b'{"DEPARTMENT_CODE_V":"13","BLOCK_V":"droite","TOTAL_VOTES":2}')])
    merged = L.merge_changelogs(a, b)
    assert sorted(r.topic for r in merged.collect()) == sorted([CITY, DEPT])
    assert dept_state(spark, [(DEPT, b"k", b'{"DEPARTMENT_CODE_V":"13","BLOCK_V":"droite","TOTAL_VOTES":2}')]) == {("13", "droite"): 2}
