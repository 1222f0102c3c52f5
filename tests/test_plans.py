"""Physical-plan properties the jobs rely on at scale: scans read only the
columns they need and receive pushed filters, dimension lookups are
broadcast, counts aggregate map-side before shuffling, top-k avoids a full
sort, and message de-duplication is a hash aggregate."""

import re

from scrutin.operators import counts as C
from scrutin.operators import report as R
from scrutin.operators import serving as V
from scrutin.plans import common, counting, report
from scrutin.sources.serving import city_minute_counts


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_access_path_pushes_its_key_filter(spark, sf_mid):
    plan = plan_of(V.city_history(city_minute_counts(spark, sf_mid), "31696"))
    assert re.search(r"PushedFilters: \[[^\]]*EqualTo\(city_code,31696\)", plan)
    assert "TakeOrderedAndProject" in plan


def test_report_scans_read_only_needed_columns(spark, sf_mid):
    plan = plan_of(report.total_valid_votes(spark, sf_mid))
    assert "ReadSchema: struct<votes_count:bigint>" in plan


def test_dimension_lookups_are_broadcast_after_aggregation(spark, sf_mid):
    plan = plan_of(report.top_communes(spark, sf_mid))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    # The name lookup happens after the top-k cut.
    assert plan.index("BroadcastHashJoin") < plan.index("TakeOrderedAndProject")


def test_counts_aggregate_before_the_shuffle(spark, sf_mid):
    valid = common.valid_votes(spark, sf_mid, ["city_code", "candidate_id", "event_time", "timestamp"])
    plan = plan_of(C.votes_by_city_minute(valid))
    assert re.search(r"HashAggregate\(keys=\[city_code.*partial_count", plan)


def test_message_dedupe_is_a_hash_aggregate(spark, sf_mid):
    plan = plan_of(counting.votes_by_city_record_minute(spark, sf_mid))
    assert "SortAggregate" not in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


def test_refresh_snapshot_equals_the_dashboard(spark, sf_mid):
    want = sorted(map(tuple, report.election_dashboard(spark, sf_mid).collect()), key=str)
    got = sorted((tuple(r)[:-1] for r in report.report_refresh_stream(spark, sf_mid).collect()), key=str)
    assert got == want
    assert not [k for k in spark.sparkContext._jsc.getPersistentRDDs().keySet()]


def test_leader_panels_need_one_aggregation(spark, sf_mid):
    plan = plan_of(R.department_leaders(spark.read.parquet(f"{sf_mid}/department_block_counts.parquet")))
    assert "Window" not in plan
