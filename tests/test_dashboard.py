"""The one-scan dashboard agrees panel by panel with the standalone jobs."""

import pytest

from scrutin.functions.time import iso_utc
from scrutin.plans import report
from scrutin.plans.report import dashboard_panels
from scrutin.schemas import CANDIDATE_SCHEMA, CITY_MINUTE_SCHEMA, DEPARTMENT_BLOCK_SCHEMA


# Hand-built tables below are made up for the test.


def panels(df):
    out = {}
    for r in df.orderBy("panel", "position").collect():
        out.setdefault(r.panel, []).append(r)
    return out


@pytest.mark.parametrize("which", ["sf_mid", "odd_dir"])
def test_panels_equal_standalone_jobs(spark, request, which):
    d = request.getfixturevalue(which)
    got = panels(report.election_dashboard(spark, d))
    items = lambda name: [(r.item, r.label, int(r.value)) for r in got.get(name, [])]
    assert [r.position for r in got["votes_by_block"]] == list(range(1, len(got["votes_by_block"]) + 1))
    assert items("total_valid_votes") == [("total", "Total votes", report.total_valid_votes(spark, d).first()[0])]
    assert items("top_candidate") == [tuple(report.top_candidate(spark, d).first())]
    assert items("votes_by_block") == [tuple(r) for r in report.votes_by_block(spark, d).collect()]
    assert items("votes_by_party") == [(r.party, r.party, r.votes) for r in report.votes_by_party(spark, d).collect()]
    assert items("candidate_ranking") == [tuple(r) for r in report.candidate_ranking(spark, d).collect()]
    assert items("top_communes") == [tuple(r) for r in report.top_communes(spark, d).collect()]
    assert items("map_fallback_communes") == [tuple(r) for r in report.map_fallback_communes(spark, d).collect()]
    minutes = report.votes_per_minute(spark, d)
    assert [(i, v) for i, _, v in items("votes_per_minute")] == [
        (r[0], r[1]) for r in minutes.select(iso_utc(minutes.minute), "votes").collect()
    ]
    assert [(i, v) for i, _, v in items("serving_row_counts")] == [
        tuple(r) for r in report.serving_row_counts(spark, d).orderBy("table_name").collect()
    ]
    assert [(r.item, r.label, int(r.value)) for r in got["department_summary"]] == [
        tuple(r) for r in report.department_summary(spark, d).collect()
    ]


def test_empty_tables(spark):
    cm = spark.createDataFrame([], CITY_MINUTE_SCHEMA)
    db = spark.createDataFrame([], DEPARTMENT_BLOCK_SCHEMA)
    cands = spark.createDataFrame([("C01", "Liste A", "PA", "gauche")], CANDIDATE_SCHEMA)
    communes = spark.createDataFrame([("01004", "Ain", "01", "84", 1)], "code string, nom string, codeDepartement string, codeRegion string, population long")
    shapes = spark.createDataFrame([("13", "Bouches", "{}")], "code string, nom string, geometry string")
    got = panels(dashboard_panels(cm, db, cands, communes, shapes))
    assert [(r.item, r.label, r.value) for r in got["top_candidate"]] == [(None, "N/A", 0.0)]
    assert [(r.item, r.value, r.detail) for r in got["total_valid_votes"]] == [("total", 0.0, "0")]
    assert [(r.item, r.value) for r in got["serving_row_counts"]] == [("city_minute_counts", 0.0), ("department_block_counts", 0.0)]
    assert "votes_by_block" not in got


def test_fallback_panel_when_department_table_is_empty(spark):
    cm = spark.createDataFrame([("01004", "1", "C01", 3), ("01005", "1", "C01", 0)], CITY_MINUTE_SCHEMA)
    db = spark.createDataFrame([], DEPARTMENT_BLOCK_SCHEMA)
    cands = spark.createDataFrame([("C01", "Liste A", "PA", "gauche")], CANDIDATE_SCHEMA)
    communes = spark.createDataFrame([("01004", "Ain", "01", "84", 1)], "code string, nom string, codeDepartement string, codeRegion string, population long")
    shapes = spark.createDataFrame([("13", "Bouches", "{}")], "code string, nom string, geometry string")
    got = panels(dashboard_panels(cm, db, cands, communes, shapes))
    assert [(r.item, r.label, r.value) for r in got["map_fallback_communes"]] == [("01004", "Ain", 3.0), ("01005", "01005", 0.0)]
    assert [(r.item, r.detail) for r in got["votes_by_block"]] == [("gauche", "#E3001B")]
