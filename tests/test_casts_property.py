"""Lenient casts agree with a plain-Python reading of the same text."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from courtside.functions.casts import text_to_double, text_to_int

# Text built from the characters that appear in the source measures.
NUMBERISH = st.text(alphabet=list("0123456789.-e NA"), min_size=0, max_size=8)


def python_double(text):
    if text is None:
        return None
    try:
        value = float(text.strip())
    except ValueError:
        return None
    return value


def python_int(text):
    value = python_double(text)
    if value is None or math.isnan(value) or math.isinf(value):
        return None
    whole = math.trunc(value)
    return whole if -(2**31) <= whole < 2**31 else None


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), NUMBERISH, st.integers(-10**6, 10**6).map(str)), min_size=1, max_size=300))
def test_casts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select("v", text_to_double("v").alias("d"), text_to_int("v").alias("i")).collect()
    for row in got:
        want_d = python_double(row.v)
        if want_d is None or (row.d is None):
            assert row.d == want_d, row.v
        else:
            assert math.isclose(row.d, want_d, rel_tol=1e-15) or (math.isinf(row.d) and math.isinf(want_d)), row.v
        assert row.i == python_int(row.v), row.v


def test_only_decimal_numbers_are_numbers(spark):
    values = {"82.0": 82.0, ".456": 0.456, "1e2": 100.0, " -3 ": -3.0, "+7.": 7.0, "12d": None, "12f": None, "0x1p3": None, "NaN": None, "Infinity": None, "1 2": None, "1-2": None, "": None}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r.v: r.d for r in df.select("v", text_to_double("v").alias("d")).collect()} == values
