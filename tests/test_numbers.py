"""Doubles printed as Python prints floats, checked against ``repr`` itself."""

import random

from pyspark.sql import functions as F

from vitrine.functions.numbers import python_float_text

FIXED = [0.0, -0.0, 1.0, 0.1, 12.5, -12.5, 1999.0, 12990000.0, 9999999.0, 10000000.0, 123456789.0, 0.001, 0.0001,
         1e-05, 2.5e-07, 1e15, 9.999999999999998e15, 1e16, 12345678901234567.0, 1e22, 1.7976931348623157e308]


def digits(text):
    mant = text.lstrip("-").split("e")[0].replace(".", "").lstrip("0").rstrip("0")
    return len(mant)


def test_matches_python_repr(spark):
    rnd = random.Random(11)
    prices = FIXED + [rnd.uniform(0, 1e9) for _ in range(500)] + [float(rnd.randint(0, 10**15)) for _ in range(500)]
    df = spark.createDataFrame([(v,) for v in prices], "v double")
    got = [(r.v, r.t) for r in df.select("v", python_float_text(F.col("v")).alias("t")).collect()]
    assert [t for _, t in got] == [repr(v) for v, _ in got]


def test_any_magnitude_keeps_python_layout(spark):
    # Digit generation is the JVM's: before Java 19 a few doubles print one digit longer than the
    # shortest form.  Such values must still round-trip and use Python's layout.
    rnd = random.Random(12)
    values = [rnd.uniform(-1, 1) * 10 ** rnd.randint(-300, 300) for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    for r in df.select("v", python_float_text(F.col("v")).alias("t")).collect():
        want = repr(r.v)
        if r.t != want:
            assert float(r.t) == r.v and digits(r.t) > digits(want), (r.v, r.t)
            assert ("e" in r.t) == ("e" in want)


def test_null_and_special(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (float("-inf"),)], "v double")
    assert [r.t for r in df.select(python_float_text(F.col("v")).alias("t")).collect()] == [None, "nan", "inf", "-inf"]
