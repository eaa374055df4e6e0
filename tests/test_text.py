"""Transliteration, login stems and strict integer parsing on hand-worked rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from crewbrief.functions.text import (TRANSLIT_EXPANDING, TRANSLIT_REMOVED, TRANSLIT_SINGLE_FROM,
                                      TRANSLIT_SINGLE_TO, login_base, strict_long, transliterate)


def _one(spark, expr, *values, schema="a string"):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("r")).first()["r"]


def test_table_has_seventy_letters():
    assert len(TRANSLIT_SINGLE_FROM) == len(TRANSLIT_SINGLE_TO) == 50
    assert len(TRANSLIT_EXPANDING) + len(TRANSLIT_SINGLE_FROM) + len(TRANSLIT_REMOVED) == 70


def test_transliterate_hand_cases(spark):
    # Surnames and given names here are made up for the test.
    cases = {"Щукин": "Shhukin", "Чехов": "chehov", "Соловьёв": "Solovyov", "Ілля": "Іllya",
             "Жуков": "Zhukov", "Єва": "Eva", "Подъём": "Podyom", "Kim 2": "Kim 2"}
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "name string")
    got = {r["name"]: r["t"] for r in df.select("name", transliterate(F.col("name")).alias("t")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_every_letter_maps_as_listed(spark):
    pairs = list(TRANSLIT_EXPANDING) + list(zip(TRANSLIT_SINGLE_FROM, TRANSLIT_SINGLE_TO)) + \
        [(c, "") for c in TRANSLIT_REMOVED]
    df = spark.createDataFrame(pairs, "c string, want string")
    bad = df.filter(transliterate(F.col("c")) != F.col("want")).collect()
    assert bad == []


def test_login_base_examples(spark):
    schema = "n string, f string, l string"
    assert _one(spark, login_base(F.col("n"), F.col("f"), F.col("l")), "Жуков", "Юрий", "Яковлевич",
                schema=schema) == "Zhukov_YuYa"
    assert _one(spark, login_base(F.col("n"), F.col("f"), F.col("l")), "Ким", "", "", schema=schema) == "Kim_"
    assert _one(spark, login_base(F.col("n"), F.col("f"), F.col("l")), "Ким2", None, "Олегович",
                schema=schema) == "Kim_O"


def test_strict_long(spark):
    values = [("12", 12), (" -7 ", -7), ("+5", None), ("1.0", None), ("", None), ("12a", None),
              ("99999999999999999999", None), ("007", 7), ("12\n", None), (None, None)]
    df = spark.createDataFrame(values, "t string, want bigint")
    got = [(r["t"], r["v"]) for r in df.select("t", strict_long(F.col("t")).alias("v")).collect()]
    assert got == [(t, w) for t, w in values]
