"""Column rules: fingerprints, capitalisation, date parsing and local time."""

from __future__ import annotations

import datetime as dt
import hashlib
import json

import pandas as pd
from pyspark.sql import functions as F

from martforge.functions import (
    capitalize,
    content_hash,
    parse_instant,
    parse_iso_date,
    utc_offset_minutes,
    wall_clock_text,
)
from martforge.functions.text import normalize_name, normalized_names
from martforge.schemas import CUSTOMER_FIELDS, SALE_FIELDS, STOCK_FIELDS


def _python_hash(record: dict) -> str:
    return hashlib.md5(json.dumps(record, sort_keys=True, default=str).encode()).hexdigest()


def _records(pdf: pd.DataFrame, fields: list[str], integral: set[str]) -> list[dict]:
    out = []
    for row in pdf[fields].itertuples(index=False):
        rec = {}
        for name, value in zip(fields, row):
            if value is None or (isinstance(value, float) and pd.isna(value)):
                value = None
            elif name in integral:
                value = int(value)
            elif hasattr(value, "item"):
                value = value.item()
            rec[name] = value
        out.append(rec)
    return out


def test_hash_equals_python_json_md5_on_odd_rows(spark, odd_dir):
    for table, fields, integral in (
            ("customer_pulls", CUSTOMER_FIELDS, {"customer_id"}),
            ("stock_docs", STOCK_FIELDS, {"current_stock"}),
            ("sale_records", SALE_FIELDS, {"sale_id", "customer_id", "product_id", "quantity"})):
        raw = spark.read.parquet(f"{odd_dir}/{table}.parquet")
        got = raw.select(content_hash(raw, fields).alias("h")).toPandas()["h"].tolist()
        pdf = pd.read_parquet(f"{odd_dir}/{table}.parquet")
        expected = [_python_hash(r) for r in _records(pdf, fields, integral)]
        assert got == expected, table


def test_hash_escapes_like_python(spark):
    # Made-up strings covering quotes, backslashes, controls and astral characters.
    texts = ['plain', 'quote " and \\ slash', 'tab\tnew\nline', 'Ümlaut ß', 'emoji 😀',
             '', '\x7f\x01', 'a/b']
    df = spark.createDataFrame([(t, 1.5, 10) for t in texts], "s string, d double, n bigint")
    got = [r.h for r in df.select(content_hash(df, ["s", "d", "n"]).alias("h")).collect()]
    assert got == [_python_hash({"s": t, "d": 1.5, "n": 10}) for t in texts]


def test_hash_floats_like_python(spark):
    values = [0.0, -0.0, 1.0, 370.99, 1e7, 12345678.25, 1e16, 1.5e-5, 0.00015, 2.5e-300, 1e22]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    got = [r.h for r in df.select(content_hash(df, ["d"]).alias("h")).collect()]
    assert got == [_python_hash({"d": v}) for v in values]


def test_hash_ignores_column_order_and_sees_case(spark):
    a = spark.createDataFrame([(1, "x")], "id bigint, name string")
    b = a.select("name", "id")
    ha = a.select(content_hash(a, ["id", "name"]).alias("h")).first().h
    hb = b.select(content_hash(b, ["name", "id"]).alias("h")).first().h
    assert ha == hb
    c = spark.createDataFrame([(1, "X")], "id bigint, name string")
    assert c.select(content_hash(c, ["id", "name"]).alias("h")).first().h != ha


def test_optional_field_left_out_when_null(spark):
    df = spark.createDataFrame([(1, None), (1, "gold")], "id bigint, tier string")
    rows = df.select(content_hash(df, ["id"], ["tier"]).alias("h")).collect()
    assert rows[0].h == _python_hash({"id": 1})
    assert rows[1].h == _python_hash({"id": 1, "tier": "gold"})


def test_capitalize_first_character_only(spark):
    cases = {"bad KELLINGEN": "Bad kellingen", "sÜDERAU": "Süderau", " NORDHAVEN ": " nordhaven ",
             "NEU TORVIK": "Neu torvik", "ßtraße": "ßtraße", "": ""}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "s string")
    got = {r.s: r.c for r in df.select("s", capitalize(F.col("s")).alias("c")).collect()}
    assert got == {**cases, None: None}


def test_birth_dates_strict(spark):
    cases = {"1990-02-30": None, "2001-13-01": None, "1985": None, "31.12.1985": None, "": None,
             "n/a": None, "1899-12-31": dt.date(1899, 12, 31), "2024-02-29": dt.date(2024, 2, 29),
             "1990-2-03": None, "1990-02-03\n": None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.d for r in df.select("s", parse_iso_date(F.col("s")).alias("d")).collect()}
    assert got == cases


def test_instants_in_three_spellings(spark):
    texts = ["2024-07-18T11:37:11Z", "2024-07-18T11:37:11.000Z", "2024-07-18 11:37:11+00:00",
             "garbage"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.t for r in df.select(parse_instant(F.col("s")).alias("t")).collect()]
    assert got[:3] == [dt.datetime(2024, 7, 18, 11, 37, 11)] * 3
    assert got[3] is None


def test_berlin_wall_clock_and_repeated_hour(spark):
    utc = dt.timezone.utc
    instants = [dt.datetime(2025, 10, 26, 0, 30, tzinfo=utc),
                dt.datetime(2025, 10, 26, 1, 30, tzinfo=utc),
                dt.datetime(2025, 3, 30, 0, 59, 59, 900000, tzinfo=utc),
                dt.datetime(2025, 3, 30, 1, 0, tzinfo=utc)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    rows = df.select(wall_clock_text(F.col("t")).alias("w"),
                     utc_offset_minutes(F.col("t")).alias("o")).collect()
    assert [r.w for r in rows] == ["2025-10-26 02:30:00", "2025-10-26 02:30:00",
                                   "2025-03-30 01:59:59", "2025-03-30 03:00:00"]
    assert [r.o for r in rows] == [120, 60, 60, 120]


def test_wall_clock_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 1, 1, 12, 0, tzinfo=dt.timezone.utc),)],
                               "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        text = df.select(wall_clock_text(F.col("t")).alias("w")).first().w
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert text == "2025-01-01 13:00:00"


def test_normalized_names():
    assert normalize_name("Email") == "email"
    assert normalize_name("sk u") == "sk_u"
    assert normalize_name("product_ID") == "product_id"
    assert normalize_name("_id") == "_id"
    try:
        normalized_names(["Email", "email"])
    except ValueError:
        pass
    else:
        raise AssertionError("colliding names must fail")
