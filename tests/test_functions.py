"""Column helpers checked against plain Python on small made-up values."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from hestia.functions import numbers, text, times


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_trim_and_blank(spark):
    assert one(spark, text.utrim(F.col("v")), " \t abc  ") == "abc"
    assert one(spark, text.blank_to_null(F.col("v")), " \t ") is None
    assert one(spark, text.is_blank(F.col("v")), None) is True


def test_strip_accents_matches_nfd(spark):
    words = ["Évry", "Propriété", "Planifié", "ÀÉÎÕÜçñ", "Ångström", "ǖ", "plain"]
    for w in words:
        want = "".join(c for c in unicodedata.normalize("NFD", w)
                       if not "\u0300" <= c <= "\u036f")
        assert one(spark, text.strip_accents(F.col("v")), w) == want


def test_slugs(spark):
    assert one(spark, text.type_slug(F.col("v")), " Appartement ") == "-appartement-"
    assert one(spark, text.type_slug(F.col("v")), "Local  professionnel\t") == \
        "local-professionnel-"
    assert one(spark, text.type_slug(F.col("v")), None) == ""
    assert one(spark, text.status_slug(F.col("v")), " Planifié ") == "planifie"
    assert one(spark, text.status_slug(F.col("v")), "---") is None


def test_french_numbers(spark):
    assert one(spark, text.euros(F.col("v")), 690000, "v long") == "690 000 EUR"
    assert one(spark, text.group_thousands(F.col("v")), 5, "v long") == "5"
    assert one(spark, text.short_decimal(F.col("v")), 88.0, "v double") == "88"
    assert one(spark, text.short_decimal(F.col("v")), 78.6, "v double") == "78.6"
    assert one(spark, text.decimal_text(F.col("v")), 699778.0, "v double") == "699778.0"
    assert one(spark, text.french_date(F.col("v")), dt.date(2026, 4, 8), "v date") == \
        "08 avr. 2026"
    assert one(spark, text.french_date(F.col("v")), None, "v date") is None


def test_exact_rounded_means(spark):
    # Means of exactly .5 round away from zero; tenths are exact.
    df = spark.createDataFrame([(2,), (3,)], "v long")
    assert df.agg(numbers.mean_rounded(F.col("v"), 0)).first()[0] == 3.0
    df = spark.createDataFrame([(4.3,), (4.4,)], "v double")
    assert df.agg(numbers.mean_rounded(F.col("v"), 1)).first()[0] == 4.4
    empty = spark.createDataFrame([], "v long")
    assert empty.agg(numbers.mean_rounded(F.col("v"), 0)).first()[0] is None


def test_integer_text(spark):
    cases = {" 12 ": 12, "+7": 7, "-3": -3, "1.5": None, "abc": None, "": None,
             "99999999999999999999": None}
    for raw, want in cases.items():
        df = spark.createDataFrame([(raw,)], "v string")
        ok, value = numbers.parse_integer_text(F.col("v"))
        got_ok, got = df.select(ok, value).first()
        assert got == want
        assert got_ok == (raw.strip().lstrip("+-").isdigit())


def test_parse_stamp(spark):
    cases = {
        "2026-04-27 10:15:00": dt.datetime(2026, 4, 27, 10, 15),
        "2026-04-27T10:15:00": dt.datetime(2026, 4, 27, 10, 15),
        "2026-04-27T10:15:00+02:00": dt.datetime(2026, 4, 27, 8, 15),
        "2026-04-27 10:15:00.789": dt.datetime(2026, 4, 27, 10, 15),
        "2026-04-27 10:15": dt.datetime(2026, 4, 27, 10, 15),
        "2026-04-27": dt.datetime(2026, 4, 27),
        "27/04/2026 10:15": None,
        "": None,
        "2026-13-01 00:00:00": None,
    }
    for raw, want in cases.items():
        got = one(spark, F.date_trunc("second", times.parse_stamp(F.col("v"))), raw)
        assert got == want, raw
