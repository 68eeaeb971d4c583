"""Scalar column functions against Python's own whitespace and digit rules."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from formweave.functions import (
    base_name,
    combine_equipment,
    normalize_whitespace,
    phone_digits,
    responsible_phone,
    schedule_tokens,
    strip_whitespace,
)

PY_WS = "".join(ch for ch in map(chr, range(0x110000)) if ch.isspace())


def one(spark, expr, value, kind="string"):
    df = spark.createDataFrame([(value,)], f"v {kind}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


def test_whitespace_class_matches_python(spark):
    assert len(PY_WS) == 29
    got = one(spark, normalize_whitespace, "a" + PY_WS + "b" + "​" + "c")
    assert got == "a b​c"


@pytest.mark.parametrize(
    "fn,value,want",
    [
        (normalize_whitespace, " a\n\tb c ", "a b c"),
        (normalize_whitespace, None, ""),
        (strip_whitespace, "\t a\n b ", "a\n b"),
        (strip_whitespace, "　 ", ""),
        (strip_whitespace, None, None),
        (phone_digits, "каб. 12, +1 (202) 555-0100", "1212025550100"),
        (phone_digits, "٣٤ x²", "٣٤"),
        (responsible_phone, "Петров 555-0100 p@example.com", "5550100"),
        (responsible_phone, "Петров 555-0100", ""),
        (responsible_phone, "Петров", None),
        (responsible_phone, None, None),
        (schedule_tokens, "10:00 сбор  гостей", "10:00\nсбор\nгостей"),
        (schedule_tokens, None, ""),
        (base_name, "inputs/2025 год/а б.pdf", "а б.pdf"),
        (base_name, "plain", "plain"),
    ],
)
def test_scalar_cases(spark, fn, value, want):
    assert one(spark, fn, value) == want


def test_combine_equipment(spark):
    df = spark.createDataFrame([("", ""), ("a", None)], "a string, b string")
    got = [r["r"] for r in df.select(combine_equipment("a", "b").alias("r")).collect()]
    assert got == [", ", None]


text = st.text(alphabet=st.sampled_from(list(PY_WS) + list("ab9 .|:​Йй")), max_size=30)


@settings(max_examples=60, deadline=None)
@given(st.lists(text, min_size=1, max_size=20))
def test_against_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    rows = df.select(
        "v",
        normalize_whitespace("v").alias("n"),
        strip_whitespace("v").alias("s"),
        normalize_whitespace(normalize_whitespace("v")).alias("nn"),
        responsible_phone("v").alias("p"),
    ).collect()
    for r in rows:
        v = r["v"]
        assert r["n"] == " ".join(v.split())
        assert r["s"] == v.strip()
        assert r["nn"] == r["n"]
        tokens = v.split()
        assert r["p"] == ("".join(c for c in tokens[-2] if c.isdecimal()) if len(tokens) >= 2 else None)


def test_long_runs_of_blanks_take_linear_time(spark):
    import time

    from pyspark.sql import functions as F

    from formweave.functions import strip_whitespace
    from formweave.operators.routing import is_numbered

    df = spark.range(1).select(F.concat(F.lit("x"), F.repeat(F.lit(" "), 400_000), F.lit("y")).alias("text"))
    began = time.perf_counter()
    for text in ("text", F.substr("text", F.lit(2))):
        row = df.select(strip_whitespace(text).alias("s"), is_numbered(text), is_numbered(text, compat=True)).first()
        assert row["s"][-1] == "y" and not row[1] and not row[2]
    assert time.perf_counter() - began < 20
