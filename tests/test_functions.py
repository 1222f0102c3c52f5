"""Column expressions, evaluated on small literal frames."""

import datetime as dt

from pyspark.sql import functions as F

from scrutin.functions import counts, json as J, keys, time as TM


# Inputs are made up for the test, including deliberately invalid UTF-8 keys.


def one(spark, col, data, schema="x string"):
    return [r[0] for r in spark.createDataFrame([(d,) for d in data], schema).select(col).collect()]


def test_to_count(spark):
    got = one(spark, counts.to_count(F.col("x")), ["7", "7.9", "-7.9", "n/a", None, "", " 8 ", "1e3"])
    assert got == [7, 7, -7, 0, 0, 0, 8, 1000]


def test_share_and_intensity(spark):
    df = spark.createDataFrame([(5, 10), (0, 0)], "n long, t long")
    got = [tuple(r) for r in df.select(counts.share(F.col("n"), F.col("t")), counts.intensity(counts.share(F.col("n"), F.col("t")))).collect()]
    assert got == [(0.5, 0.35 + 0.55 * 0.5), (0.0, 0.35)]


def test_thousands(spark):
    assert one(spark, counts.thousands(F.col("x")), [228000, 7], "x long") == ["228,000", "7"]


def test_parse_bucket_spellings(spark):
    # Nanoseconds and other numbers beyond the year 9999 are no milliseconds.
    buckets = ["1773558180000", "1773558180000000000", "17735581800000000", "2026-03-15T07:03Z", "2026-03-15T08:03+01", "2026-03-15T07:03:00Z", "x"]
    got = one(spark, F.unix_millis(TM.parse_bucket(F.col("x"))), buckets)
    assert got == [1773558180000, None, None, 1773558180000, 1773558180000, 1773558180000, None]

def test_parse_instant_and_bucket(spark):
    got = one(spark, TM.parse_instant(F.col("x")), [
        "2026-03-15T07:03:20.704698Z", "2026-03-15T08:03:58+01:00", "2026-03-15T07:03:58+0100",
        "2026-03-15T07:03:58", "15/03/2026 07:03:58", None,
    ])
    assert got[:3] == [
        dt.datetime(2026, 3, 15, 7, 3, 20, 704698),
        dt.datetime(2026, 3, 15, 7, 3, 58),
        dt.datetime(2026, 3, 15, 6, 3, 58),
    ]
    assert got[3:] == [None, None, None]
    got = one(spark, TM.parse_bucket(F.col("x")), ["1773568800000", "2026-03-15T10:00:00Z", "", "None", "1773568800000.0"])
    assert got == [dt.datetime(2026, 3, 15, 10, 0)] * 2 + [None] * 3


def test_code_from_key(spark):
    data = [b'{"CITY_CODE":"75056","CANDIDATE_ID":"C03"}', b'{"CITY_CODE":"2A004"}', b'{"CITY_CODE":"75056"}\xff\x00']
    got = one(spark, keys.code_from_key(F.col("x"), keys.CITY_CODE_IN_KEY), data, "x binary")
    assert got == ["75056", None, None]
    got = one(spark, keys.code_from_key(F.col("x"), keys.CANDIDATE_ID_IN_KEY), data, "x binary")
    assert got == ["C03", None, None]


def test_first_present(spark):
    df = spark.createDataFrame([({"A": "", "a": "x"},), ({"A": None},), ({"b": "y"},)], "m map<string,string>")
    got = [r[0] for r in df.select(J.first_present(F.col("m"), ["A", "a"], F.lit("d"))).collect()]
    assert got == ["x", "d", "d"]


def test_with_field_keeps_other_fields(spark):
    got = one(spark, J.with_field(F.col("x"), "error_reason", F.lit("MISSING_VOTE_ID")), [
        '{"vote_id": 0, "ok": true, "name": "été", "error_reason": "old"}', "[1]",
    ])
    assert got == ['{"vote_id":0,"ok":true,"name":"été","error_reason":"MISSING_VOTE_ID"}', None]


def test_is_falsy_follows_json_truthiness(spark):
    values = ['{"v": 0}', '{"v": -0.0}', '{"v": 0e3}', '{"v": ""}', '{"v": false}', '{"v": []}', '{"v": {}}',
              '{"v": null}', "{}", '{"v": "0"}', '{"v": " "}', '{"v": 1}', '{"v": [0]}', '{"v": true}']
    col = J.is_falsy(F.from_json(F.col("x"), "v variant").getField("v"))
    assert one(spark, col, values) == [True] * 9 + [False] * 5
