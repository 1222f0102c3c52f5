"""Property tests: random JSON payloads classified by Spark and by the
row-at-a-time version in tests/bruteforce.py must agree; report invariants
hold on the test tables."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import bruteforce as B
from scrutin.operators import quality as Q
from scrutin.plans import report
from scrutin.schemas import RECORD_SCHEMA

# Values chosen to hit the rules' edge cases; payloads are made up for the test.
scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-2, 2),
    st.sampled_from([0.0, -0.0, 1.5]),
    st.sampled_from(["", " ", "0", "true", "C01", "c01", " C01", "C99", "été"]),
)
values = st.recursive(scalars, lambda inner: st.lists(inner, max_size=2) | st.dictionaries(st.sampled_from(["a", "b"]), inner, max_size=2), max_leaves=3)
ABSENT = object()
field = st.one_of(st.just(ABSENT), values)
payloads = st.fixed_dictionaries(
    {"signature_ok": field, "vote_id": field, "candidate_id": field, "city_code": field}
).map(lambda d: {k: v for k, v in d.items() if v is not ABSENT})
raw = st.one_of(
    payloads.map(lambda d: json.dumps(d, ensure_ascii=False).encode("utf-8")),
    st.sampled_from([b"[1]", b"null", b"{bad", b"", b"\xff{}", b'"x"', b"{}"]),
    st.none(),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(raw, min_size=1, max_size=40))
def test_classification_matches_row_at_a_time_version(spark, messages):
    ids = spark.createDataFrame([("C01",), ("C02",)], "candidate_id string")
    rows = [(b"k", v, "t", 0, i, None) for i, v in enumerate(messages)]
    got = {
        r.offset: (r.outcome, r.error_reason)
        for r in Q.classify_messages(spark.createDataFrame(rows, RECORD_SCHEMA), ids).collect()
    }
    want = {i: B.classify(B.decode(v), {"C01", "C02"}) for i, v in enumerate(messages)}
    assert got == want


def test_report_totals_agree(spark, sf_mid):
    total = report.total_valid_votes(spark, sf_mid).first().total_votes
    assert sum(r.votes for r in report.votes_by_block(spark, sf_mid).collect()) == total
    assert sum(r.votes for r in report.votes_by_party(spark, sf_mid).collect()) == total
    assert sum(r.votes for r in report.candidate_ranking(spark, sf_mid).collect()) == total
    assert sum(r.votes for r in report.commune_leader_share(spark, sf_mid).collect()) <= total
    assert sum(r.total for r in report.commune_leader_share(spark, sf_mid).collect()) == total


def test_department_shares_are_bounded(spark, sf_mid):
    blocks = {}
    for r in spark.read.parquet(f"{sf_mid}/department_block_counts.parquet").collect():
        blocks.setdefault(r.department_code, set()).add(r.block)
    for r in report.department_leader_share(spark, sf_mid).collect():
        assert 0.0 <= r.share <= 1.0
        if r.total > 0:
            assert r.share >= 1.0 / len(blocks[r.department_code]) - 1e-12
