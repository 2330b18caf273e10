"""Newest-version selection equals sorting and keeping the last row per key."""

from __future__ import annotations

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from courtside.operators.cleanse import latest_per_key

# Made-up versions: key, load month and row id decide the winner; equal (month, id)
# pairs of one key are exact copies, as the sources promise.
VERSION = st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["2025-11", "2025-12", "2026-01"]), st.integers(0, 4))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(VERSION, min_size=1, max_size=60))
def test_latest_matches_pandas(spark, versions):
    rows = [(k, m, i, f"{k}|{m}|{i}") for k, m, i in versions]
    df = spark.createDataFrame(rows, "k string, m string, i int, payload string")
    got = sorted(map(tuple, latest_per_key(df, ["k"], ["m", "i"]).collect()), key=repr)
    pdf = pd.DataFrame(rows, columns=["k", "m", "i", "payload"])
    pdf["_k"] = pdf.k.fillna("\0null")
    want = pdf.sort_values(["_k", "m", "i"]).groupby("_k").tail(1)
    expect = [(None if r._5 == "\0null" else r.k, r.m, int(r.i), r.payload) for r in want.itertuples()]
    assert got == sorted(expect, key=repr)
