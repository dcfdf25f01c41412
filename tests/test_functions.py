"""Column functions: tokens, NaN, times, numbers, prefixes, sizes."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seatrack.functions import (
    epoch_seconds,
    from_epoch_seconds,
    line_wkt,
    nan_to_null,
    parse_day_first,
    plain_number,
    token_to_null,
)
from seatrack.schema import LINE_TYPE, MISSING_TOKENS


def test_every_token_is_null_and_other_text_is_kept(spark):
    kept = ["Unknown", "Undefined", " N/A", "n/a ", "cargo", "Cargo ", "Ægir", "0"]
    df = spark.createDataFrame([(t,) for t in MISSING_TOKENS + kept] + [(None,)], "s string")
    out = dict(
        (r.s, r.v) for r in df.select("s", token_to_null(F.col("s")).alias("v")).collect()
    )
    assert all(out[t] is None for t in MISSING_TOKENS)
    assert all(out[t] == t for t in kept)
    assert len(MISSING_TOKENS) == 19


def test_nan_becomes_null_and_sentinels_stay(spark):
    df = spark.createDataFrame([(float("nan"),), (91.0,), (511.0,), (None,), (-0.5,)], "x double")
    got = [r.v for r in df.select(nan_to_null(F.col("x")).alias("v")).collect()]
    assert got == [None, 91.0, 511.0, None, -0.5]


def test_day_first_times_parse_strictly_without_zone_shift(spark):
    cases = {
        "25/03/2024 00:01:05": dt.datetime(2024, 3, 25, 0, 1, 5),
        "1/3/2024 0:0:7": dt.datetime(2024, 3, 1, 0, 0, 7),
        "31/03/2024 02:30:00": dt.datetime(2024, 3, 31, 2, 30, 0),
        "29/02/2024 23:59:50": dt.datetime(2024, 2, 29, 23, 59, 50),
        "25/03/2024 00:01:05\n": None,
        "31/02/2024 12:00:00": None,
        "01/03/2024 25:00:00": None,
        "01/03/2024 00:00:60": None,
        "2024-03-01 00:00:00": None,
        "": None,
        "N/A": None,
    }
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Europe/Copenhagen"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.createDataFrame([(k,) for k in cases], "s string")
            got = {r.s: r.t for r in df.select("s", parse_day_first(F.col("s")).alias("t")).collect()}
            assert got == cases, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_epoch_seconds_round_trip(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 0, 0, 0),), (dt.datetime(2024, 3, 31, 2, 30),)], "t timestamp_ntz")
    rows = df.select(epoch_seconds(F.col("t")).alias("m")).select(
        "m", from_epoch_seconds(F.col("m")).alias("back")
    ).collect()
    assert rows[0].m == 1709251200.0
    assert rows[1].back == dt.datetime(2024, 3, 31, 2, 30)


@settings(max_examples=20, deadline=None)
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False), min_size=1, max_size=20))
def test_plain_number_reads_back_without_exponent(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", plain_number(F.col("x")).alias("p")).collect():
        assert "E" not in r.p and "e" not in r.p
        assert float(r.p) == r.x
        assert not (r.p.endswith(".0") or (("." in r.p) and r.p.endswith("0")))


def test_plain_number_examples(spark):
    df = spark.createDataFrame([(12.25,), (-95.0,), (1711324807.0,), (0.00001,), (20.0,)], "x double")
    got = [r.p for r in df.select(plain_number(F.col("x")).alias("p")).collect()]
    assert got == ["12.25", "-95", "1711324807", "0.00001", "20"]


def test_line_wkt(spark):
    df = spark.createDataFrame(
        [([(12.25, 55.25, 1709251200.0), (13.0, -95.0, 1709251220.0)],), ([],)],
        f"line {LINE_TYPE.simpleString()}",
    )
    got = [r.w for r in df.select(line_wkt(F.col("line")).alias("w")).collect()]
    assert got == ["LINESTRING M (12.25 55.25 1709251200,13 -95 1709251220)", "LINESTRING M EMPTY"]
