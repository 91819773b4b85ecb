"""Run-time forecasts: accuracy on unseen graphs, and independence from a graph's own times."""

import statistics

from spanwood.operators.forecasts import advise, fit_options, forecast, observe
from spanwood.plans.run_jobs import backend_advisor

RUN = "graph string, library string, backend string, cores int, edges double, time_ms double"


def runs(factor=1.0):
    """Times that grow with a power of the edges; ``factor`` changes those of graph g3 only."""
    rows = []
    for i in range(8):
        edges = 1000.0 * 3**i
        for noise in (1.0, 0.9, 1.2):
            own = factor if i == 3 else 1.0
            rows.append((f"g{i}", "spark", None, 4, edges, own * noise * 40 * edges**0.5))
            if i != 5:
                rows.append((f"g{i}", "spla", "cpu", 1, edges, own * noise * 0.5 * edges))
    return rows + [("g2", "spla", "pocl", 1, 9000.0, 0.0)]


def advice(spark, rows):
    found = advise(observe(spark.createDataFrame(rows, RUN))).collect()
    return {(row["graph"], row["library"], row["backend"], row["cores"]): row for row in found}


def test_forecasts_and_advice(spark):
    rows = advice(spark, runs())
    assert len(rows) == 8 * 3
    for i in range(8):
        edges = 1000.0 * 3**i
        a, b, c = rows[f"g{i}", "spark", None, 4], rows[f"g{i}", "spla", "cpu", 1], rows[f"g{i}", "spla", "pocl", 1]
        assert abs(a["forecast_ms"] / (40 * edges**0.5) - 1) < 0.05 and abs(b["forecast_ms"] / (0.5 * edges) - 1) < 0.05
        assert (b["measured_ms"] is None) == (i == 5) and (c["measured_ms"] is None) == (i != 2)
        assert (c["forecast_ms"] is None) == (i == 2)  # it has run on no other graph
        assert [row["advised"] for row in (a, b, c)].count(True) == 1
    # At 9000 edges the power 0.5 gives 3795 ms and the straight line 4500 ms.
    assert rows["g2", "spark", None, 4]["advised"] and rows["g1", "spla", "pocl", 1]["advised"]


def test_own_times_never_change_a_forecast(spark):
    before, after = advice(spark, runs()), advice(spark, runs(factor=17.3))
    for key in before:
        if key[0] == "g3" and key[2] != "pocl":
            assert before[key]["measured_ms"] != after[key]["measured_ms"]
        assert (before[key]["forecast_ms"] == after[key]["forecast_ms"]) == (key[0] == "g3" or key[2] == "pocl")


def test_saved_model_forecasts_new_graphs(spark, sf_small, scratch):
    found = backend_advisor(spark, sf_small, f"{scratch}/model").collect()
    wrong = [abs(row["forecast_ms"] - row["measured_ms"]) / row["measured_ms"] for row in found if row["forecast_ms"] and row["measured_ms"]]
    assert statistics.median(wrong) < 0.1
    new = forecast(spark.read.parquet(f"{scratch}/model"), spark.createDataFrame([("new", 5000.0)], "graph string, edges double"))
    assert new.where("forecast_ms > 0").count() == spark.read.parquet(f"{scratch}/model").count() > 0
    model = fit_options(observe(spark.createDataFrame(runs(), RUN))).where("library = 'spark'").first()
    assert abs(model["power"] - 0.5) < 0.01 and model["graphs"] == 8
