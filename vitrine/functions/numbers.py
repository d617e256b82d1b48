"""Number formatting as Python prints floats, for hashes and exports that must match it."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def python_float_text(v: Column) -> Column:
    """A double printed like Python's ``repr(float)``: ``12990000.0``, ``12.5``, ``1e+16``, ``1e-05``.

    Spark prints the shortest round-trip digits in Java's layout
    (``1.0E16``); the digits and the decimal exponent are taken from that
    text and laid out by Python's rule: plain notation for exponents from
    -4 to 15, otherwise ``d.ddde±XX``.  NULL stays NULL.  The digits are
    the JVM's: before Java 19 a few doubles (mostly above 1e16 or
    subnormal) get one digit more than Python's shortest form.
    """
    s = v.cast("string")
    # Plain notation: the digits as a decimal, without the zeros that fill its scale.
    digits = F.rtrim(s.try_cast("decimal(38, 21)").cast("string"), F.lit("0"))
    plain = F.when(digits.endswith("."), F.concat(digits, F.lit("0"))).otherwise(digits)
    power = F.substring_index(s, "E", -1).try_cast("int")
    scientific = F.format_string("%se%+03d", F.regexp_replace(F.substring_index(s, "E", 1), r"\.0$", ""), power)
    size = F.abs(v)
    return (
        F.when(v == 0, s).when((size >= 1e-4) & (size < 1e16), plain)
        .when(v.isNaN(), "nan").when(size == float("inf"), F.when(v > 0, "inf").otherwise("-inf"))
        .when(v.isNotNull(), scientific)
    )
