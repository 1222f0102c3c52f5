"""Dimension loading and snapshot round trips."""

import pytest

from scrutin.plans import dimensions
from scrutin.schemas import CANDIDATE_SCHEMA
from scrutin.session import bounded_broadcast
from scrutin.sinks.files import same_multiset, write_csv, write_json_lines
from scrutin.sources.dimensions import read_candidates_csv, unique_candidates, usable_communes


def test_candidate_csv_round_trip_keeps_text(spark, scratch):
    # Names are made up; they exercise padding, quotes, accents and nulls.
    rows = [
        ("C01", " padded ", "P1", "gauche"),
        ("C02", "", "P,2", 'quote"d'),
        ("007", "Écologie d'Abord", None, "ecologiste"),
        ("C01", " padded ", "P1", "gauche"),
    ]
    df = spark.createDataFrame(rows, CANDIDATE_SCHEMA)
    write_csv(df, f"{scratch}/csv")
    back = read_candidates_csv(spark, f"{scratch}/csv")
    assert same_multiset(df, back)
    write_json_lines(df, f"{scratch}/json")
    assert same_multiset(df, spark.read.schema(CANDIDATE_SCHEMA).json(f"{scratch}/json"))


def test_one_row_per_candidate_id(spark):
    rows = [("C06", "Alliance  ", "ALR", "droite"), ("C06", "Alliance", "ALR", "droite"), (None, "x", "y", "z")]
    got = unique_candidates(spark.createDataFrame(rows, CANDIDATE_SCHEMA)).collect()
    assert [tuple(r) for r in got] == [("C06", "Alliance", "ALR", "droite")]


def test_usable_communes_and_failure_when_none(spark):
    df = spark.createDataFrame(
        [("Ain", "01004", "01", "84", 1, None), ("AIN", "01004", "01", "84", 2, None), ("", "01005", None, None, None, None),
         ("Corse", "2A004", "2A", "94", None, None)],
        "nom string, code string, codeDepartement string, codeRegion string, population long, centre string",
    )
    got = {r.code: r for r in usable_communes(df).collect()}
    assert set(got) == {"01004", "2A004"}
    assert got["01004"].nom == "AIN"
    assert got["2A004"].population is None
    with pytest.raises(ValueError):
        usable_communes(df.where("code = '01005'"), require_rows=True)


def test_export_jobs_read_back_unchanged(spark, odd_dir):
    assert same_multiset(
        dimensions.export_candidates(spark, odd_dir),
        spark.read.parquet(f"{odd_dir}/candidates.parquet"),
    )
    assert same_multiset(dimensions.export_communes(spark, odd_dir), dimensions.read_communes(spark, odd_dir))


def test_read_departments_keeps_every_shape(spark, odd_dir):
    shapes = dimensions.read_departments(spark, odd_dir)
    assert shapes.columns == ["code", "nom", "geometry"]
    assert shapes.count() == spark.read.parquet(f"{odd_dir}/departments.parquet").count()


def test_bounded_broadcast_falls_back_above_the_bound(spark):
    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(spark.range(1000).join(bounded_broadcast(spark.range(5), 10), "id"))
    assert not hinted(spark.range(1000).join(bounded_broadcast(spark.range(50), 10), "id"))


def test_commune_reader_falls_back_to_sample(spark, scratch):
    from scrutin.sources.dimensions import read_communes_file

    sample = f"{scratch}/sample.json"
    with open(sample, "w", encoding="utf-8") as f:
        f.write('[{"nom": "Ambérieu-en-Bugey", "code": "01004", "codeDepartement": "01", "codeRegion": "84", "population": 14514}]')
    rows = read_communes_file(spark, f"{scratch}/missing.json", fallback=sample).collect()
    assert [(r.code, r.nom) for r in rows] == [("01004", "Ambérieu-en-Bugey")]
    with pytest.raises(FileNotFoundError):
        read_communes_file(spark, f"{scratch}/missing.json")


def test_event_records_keyed_by_commune(spark):
    from scrutin.sinks.changelog import event_records

    df = spark.createDataFrame([("01004", "a"), ("", "b"), (None, None)], "city_code string, vote_id string")
    got = [tuple(r) for r in event_records(df).collect()]
    assert got == [
        ("01004", '{"city_code":"01004","vote_id":"a"}'),
        ("UNKNOWN", '{"city_code":"","vote_id":"b"}'),
        ("UNKNOWN", '{"city_code":null,"vote_id":null}'),
    ]


def test_bounded_broadcast_memo_respects_a_tighter_bound(spark):
    df = spark.range(50)
    assert bounded_broadcast(df, 100) is not df
    plan = spark.range(1000).join(bounded_broadcast(df, 10), "id")
    assert "broadcast" not in plan._jdf.queryExecution().logical().toString().lower()


def test_geojson_collection_reader(spark, scratch):
    from scrutin.sources.dimensions import flatten_departments, read_department_collection

    # A made-up two-shape collection; one feature has no code.
    path = f"{scratch}/departements.geojson"
    with open(path, "w", encoding="utf-8") as f:
        f.write(
            '{"type": "FeatureCollection", "features": ['
            '{"type": "Feature", "properties": {"code": "2A", "nom": "Corse-du-Sud"}, '
            '"geometry": {"type": "Polygon", "coordinates": [[[8.5, 41.5], [9.0, 41.5], [8.5, 42.0], [8.5, 41.5]]]}},'
            '{"type": "Feature", "properties": {"nom": "Sans code"}, "geometry": null}]}'
        )
    rows = flatten_departments(read_department_collection(spark, path)).collect()
    assert [(r.code, r.nom) for r in rows] == [("2A", "Corse-du-Sud"), (None, "Sans code")]
    assert rows[0].geometry == '{"type": "Polygon", "coordinates": [[[8.5, 41.5], [9.0, 41.5], [8.5, 42.0], [8.5, 41.5]]]}'
    assert rows[1].geometry is None
