"""Differences between backends and quantiles over moving windows, on made-up runs."""

import datetime as dt
import math
import random

import pytest

from spanwood.operators.day_summaries import day_summaries, rolling_quantiles, store_day_summaries
from spanwood.operators.runs import time_differences


def test_differences_within_noise_name_no_winner(spark):
    times = {("g", "a"): [1.0, 2.0, 3.0, 10.0], ("g", "b"): [11.0, 12.0, 13.0, 14.0], ("g", "c"): [9.0, 12.0, None],
             ("even", "a"): [0.1] * 3, ("even", "b"): [0.1] * 7, ("even", "c"): [0.2] * 2, ("one", "a"): [1.0, None],
             ("one", "b"): [1.0, 2.0]}
    rows = [(graph, library, t) for (graph, library), found in times.items() for t in found]
    got = {tuple(row)[:3]: tuple(row)[3:] for row in
           time_differences(spark.createDataFrame(rows, "graph string, library string, time_ms double")).collect()}
    assert set(got) == {("g", "a", "b"), ("g", "a", "c"), ("g", "b", "c"), ("even", "a", "b"), ("even", "a", "c"), ("even", "b", "c")}
    assert got["g", "a", "b"] == (pytest.approx(-8.5), pytest.approx(6.218383, abs=1e-6), "a")
    assert got["g", "b", "c"][2] is None
    assert got["even", "a", "b"] == (0.0, 0.0, None)
    assert got["even", "b", "c"] == (pytest.approx(-0.1), 0.0, "b")


def test_windows_come_from_stored_days(spark, scratch):
    pick, kind = random.Random(8), "library string, graph string, started_at timestamp, time_ms double"
    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    runs = [("spark", "big", start + dt.timedelta(days=pick.randint(0, 40), seconds=pick.randint(0, 86_399)), pick.gauss(100, 30))
            for _ in range(30_000)]
    runs += [("spla", "small", start + dt.timedelta(days=d), float(d)) for d in (0, 27, 28, 70)]
    runs += [("spla", "small", start, None), ("spla", "small", start, math.inf), ("spla", "none", start, math.nan)]
    late = [("spla", "small", start + dt.timedelta(days=27, hours=5), 500.0)]
    store_day_summaries(spark.createDataFrame(runs, kind), f"{scratch}/days", batch=0)
    whole_day = [r for r in runs + late if r[2].date() == late[0][2].date()]
    store_day_summaries(spark.createDataFrame(whole_day, kind), f"{scratch}/days", batch=1)
    got = rolling_quantiles(day_summaries(spark, f"{scratch}/days")).collect()

    valid = [r for r in runs + late if r[3] is not None and math.isfinite(r[3])]
    assert len(got) == len({(r[0], r[1], r[2].date()) for r in valid})
    for row in got:
        window = [t for library, graph, at, t in valid if (library, graph) == (row.library, row.graph)
                  and 0 <= (row.day - at.date()).days < 28]
        assert row.n == len(window)
        for q, value in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            assert value in window
            upto, below = sum(t <= value for t in window), sum(t < value for t in window)
            assert upto >= math.floor((q - 0.01) * row.n) and below + 1 <= math.ceil((q + 0.01) * row.n)
