"""Run-time forecasts for graphs that a backend has never run.

An option is a library with its backend and cores. Its times follow a power of
the number of edges: a straight line through the logarithms. A line needs five
sums only, so the line *without* some graph comes from subtracting that graph's
share. The sums are whole numbers, which makes the subtraction exact: nothing
of a graph's own times is left in its forecasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spanwood.functions.numbering import exact_quantiles
from spanwood.functions.scan import join_on

OPTION = ["library", "backend", "cores"]
SUMS = ["graphs", "x", "y", "xx", "xy"]
UNIT = 10**7  # logarithms are counted in steps of 1e-7
PRIOR = 0.01  # pulls the power towards 1 where an option has run on graphs of one size only


def _log_steps(value: Column) -> Column:
    return F.round(F.ln(value) * UNIT).cast("decimal(19,0)")


def _line(n: Column, x: Column, y: Column, xx: Column, xy: Column) -> dict[str, Column]:
    """Mean size, mean time and power of the line that the sums describe; null without graphs."""
    count = F.nullif(n.cast("double"), F.lit(0.0))
    size, time = x.cast("double") / UNIT / count, y.cast("double") / UNIT / count
    spread = xx.cast("double") / UNIT**2 / count - size * size
    common = xy.cast("double") / UNIT**2 / count - size * time
    return {"log_size": size, "log_time": time, "power": (common + PRIOR) / (spread + PRIOR)}


def _expected(edges: Column) -> Column:
    return F.exp(F.col("log_time") + F.col("power") * (F.ln(edges + 1) - F.col("log_size")))


def observe(runs: DataFrame) -> DataFrame:
    """Median time (``measured_ms``) of each graph and option with what it adds to the option's sums.

    ``runs`` has graph, library, backend, cores, undirected edges and time_ms, which is never null.
    """
    medians = exact_quantiles(runs, ["graph", *OPTION], "time_ms", {"measured_ms": 0.5}).drop("n")
    sizes = runs.groupBy("graph").agg(F.max("edges").alias("edges"))
    x, y = _log_steps(F.col("edges") + 1), _log_steps(F.greatest("measured_ms", F.lit(0.001)))
    return medians.join(sizes, "graph").withColumns({
        "graphs": F.lit(1).cast("decimal(19,0)"), "x": x, "y": y, "xx": x * x, "xy": x * y})


def add_up(observed: DataFrame) -> DataFrame:
    return observed.groupBy(*OPTION).agg(*[F.sum(s).alias(s) for s in SUMS])


def fit_options(observed: DataFrame) -> DataFrame:
    """The model: one line per option, from all graphs that it has run on."""
    return add_up(observed).withColumns(_line(*[F.col(s) for s in SUMS])).select(
        *OPTION, F.col("graphs").cast("long").alias("graphs"), "log_size", "log_time", "power")


def forecast(model: DataFrame, graphs: DataFrame) -> DataFrame:
    """Expected time of every option of a fitted model on new ``graphs`` (graph, edges)."""
    return graphs.select("graph", "edges").crossJoin(model).select("graph", *OPTION, _expected(F.col("edges")).alias("forecast_ms"))


def advise(observed: DataFrame) -> DataFrame:
    """Every graph with every option: measured time, forecast learned from other graphs only, and whether to choose it.

    The result has one row per pair by its nature. Of equal forecasts, the
    first option by library, backend and cores is advised.
    """
    grid = observed.select("graph", "edges").distinct().crossJoin(add_up(observed))
    own = observed.select("graph", *OPTION, "measured_ms", *[F.col(s).alias(f"own_{s}") for s in SUMS])
    grid = join_on(grid, own, ["graph", *OPTION], "left")
    rest = [F.col(s) - F.coalesce(f"own_{s}", F.lit(0)) for s in SUMS]
    rows = grid.withColumns(_line(*rest)).select("graph", *OPTION, "measured_ms", _expected(F.col("edges")).alias("forecast_ms"))
    rank = F.struct("forecast_ms", "library", F.coalesce("backend", F.lit("")), "cores")
    best = rows.where("forecast_ms is not null").groupBy("graph").agg(F.min(rank).alias("best"))
    return rows.join(best, "graph", "left").select(
        "graph", *OPTION, "measured_ms", "forecast_ms", F.coalesce(rank == F.col("best"), F.lit(False)).alias("advised"))
