"""Column expressions on single values: prices, lists, dates, calendar."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from playbill.functions import dates as D
from playbill.functions import text as X
from playbill.operators.lists import explode_json_list

PRICE_CASES = [
    ("£4.50 - £10", "4.50", "10.00"),
    ("Free, donations welcome", "0.00", "0.00"),
    ("£6 with free drink", "6.00", "6.00"),
    ("£8, free online booking", "8.00", "8.00"),
    ("free wine, donation", "0.00", "0.00"),
    ("Freedom pass £4", "0.00", "4.00"),
    ("£3.free", "0.00", "3.00"),
    ("£5.", "5.00", "5.00"),
    ("£4.995", "5.00", "5.00"),
    ("-5", "5.00", "5.00"),
    ("free5", "5.00", "5.00"),
    ("50p", "50.00", "50.00"),
    ("£1,000", "0.00", "1.00"),
    ("£5 at 7.45pm", "5.00", "7.45"),
    ("£5.50.", None, None),
    (".50", None, None),
    ("TBC", None, None),
    ("", None, None),
    ("£4, call 01223300085", "4.00", "4.00"),
]


def test_price_bounds(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in PRICE_CASES], "p string")
    lo, hi = X.price_bounds("p")
    got = {r.p: (r.lo, r.hi) for r in df.select("p", lo.alias("lo"), hi.alias("hi")).collect()}
    for text, mn, mx in PRICE_CASES:
        want = (Decimal(mn) if mn else None, Decimal(mx) if mx else None)
        assert got[text] == want, text


def test_price_amount_order_and_text(spark):
    df = spark.createDataFrame([("£5 at 7.45pm",), ("£1,000",), ("£3.free",)], "p string")
    out = df.select("p", X.normalise_price_text("p").alias("c"), X.price_amounts(
        X.normalise_price_text("p")).alias("a")).collect()
    got = {r.p: (r.c, r.a) for r in out}
    assert got["£5 at 7.45pm"][1] == [Decimal("5.00"), Decimal("7.45")]
    assert got["£1,000"][1] == [Decimal("1.00"), Decimal("0.00")]
    assert got["£3.free"][0] == "£3.£0"


LIST_CASES = [
    ('[1,"1"]', '[1,"1"]', [(1, 1, None), (2, None, "1")]),
    ("[5,null,6]", "[5,6]", [(1, 5, None), (2, 6, None)]),
    ("[null,null]", "[]", []),
    ('["a,b","TBD","tbd"]', '["a,b","TBD","tbd"]', [(1, None, "a,b"), (2, None, "TBD"), (3, None, "tbd")]),
    ("[null,5]", "[null,5]", [(1, None, None), (2, 5, None)]),
    ("[5, null]", "[5, null]", [(1, 5, None), (2, None, None)]),
    ("[2.5]", "[2.5]", [(1, None, None)]),
    ('["\\u00e9"]', '["\\u00e9"]', [(1, None, "é")]),
]


def test_clean_and_explode_lists(spark):
    df = spark.createDataFrame([(raw,) for raw, _, _ in LIST_CASES], "raw string")
    cleaned = df.select("raw", X.clean_json_list("raw").alias("clean"))
    got_clean = {r.raw: r.clean for r in cleaned.collect()}
    elements = explode_json_list(cleaned, "clean").collect()
    for raw, clean, elems in LIST_CASES:
        assert got_clean[raw] == clean, raw
        got = sorted((r.position, r.element_id, r.element_name) for r in elements if r.raw == raw)
        assert got == elems, raw


DATE_CASES = [
    ("2019-10-27 00:30:00", dt.datetime(2019, 10, 27, 1, 30)),
    ("2019-10-27 01:30:00", dt.datetime(2019, 10, 27, 1, 30)),
    ("1970-01-15 12:00:00", dt.datetime(1970, 1, 15, 13, 0)),
    ("1944-06-01 12:00:00", dt.datetime(1944, 6, 1, 14, 0)),
    ("0000-00-00 00:00:00", None),
    ("garbage", None),
    (None, None),
]


def test_local_start(spark):
    df = spark.createDataFrame([(s,) for s, _ in DATE_CASES], "s string")
    got = [r.t for r in df.select(D.convert_zone(D.parse_datetime_text("s")).alias("t")).collect()]
    assert got == [want for _, want in DATE_CASES]


@pytest.mark.parametrize("text,want", [
    ("2020-01-00", dt.date(2019, 12, 31)),
    ("2020-03-00", dt.date(2020, 2, 29)),
    ("0000-00-00", None),
    ("2020-13-05", None),
    (None, None),
    ("2019-06-11", dt.date(2019, 6, 11)),
])
def test_repair_date(spark, text, want):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(D.repair_date_text("s").alias("d")).first().d == want


def test_date_keys(spark):
    df = spark.createDataFrame([(dt.date(1914, 1, 1),), (dt.date(1999, 10, 1),), (dt.date(2017, 12, 31),)], "d date")
    rows = df.select(D.date_key("d").alias("k"), D.academic_year_label(D.academic_year_num("d")).alias("y")).collect()
    assert [(r.k, r.y) for r in rows] == [(1, "1913/14"), (31320, "1999/00"), (37986, "2017/18")]


def test_email_classes(spark):
    cases = [("x@scam.ac.uk", "cam.ac.uk"), ("A@DEPT.CAM.AC.UK", "cam.ac.uk"), ("b@cantab.net", "cantab.net"),
             ("b@cantab.net ", "other"), ("c@notcantab.net", "other"), (None, "other")]
    df = spark.createDataFrame(cases, "e string, want string")
    for r in df.select(X.email_domain_class("e").alias("got"), "want").collect():
        assert r.got == r.want


def test_author_and_category(spark):
    df = spark.createDataFrame([(" Ann ", "0"), ("\tBob", "Drama"), ("   ", "drama"), (None, None)], "a string, c string")
    got = [(r.a, r.c) for r in df.select(X.clean_author("a").alias("a"), X.clean_category("c").alias("c")).collect()]
    assert got == [("Ann", "drama"), ("\tBob", "Drama"), ("Unknown Author", "drama"), ("Unknown Author", None)]
