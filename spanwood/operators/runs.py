"""Statistics over logs of timed forest runs.

Inputs are run tables with at least library, graph and time_ms. Group keys
default to the reports' keys; a NULL key (such as the backend of a run that
has none) forms its own group, as in Spark's groupBy.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanwood.functions.numbering import exact_quantiles, number_rows
from spanwood.functions.scan import join_on, running_aggregate
from spanwood.functions.stats import t_critical_975
from spanwood.session import checkpoint_dir

UNKNOWN_FAMILY = "Unknown"


def tag_family(runs: DataFrame, families: DataFrame) -> DataFrame:
    """Family of each run's graph by exact name, else ``Unknown``."""
    fam = families.select("graph", F.col("family").alias("_family"))
    return (runs.join(fam, "graph", "left")
            .withColumn("family", F.coalesce("_family", F.lit(UNKNOWN_FAMILY))).drop("_family"))


def last_n(runs: DataFrame, keys: Sequence[str], order: Sequence, n: int = 15) -> DataFrame:
    """The last ``n`` rows per group by ``order``, with ``from_last`` = 1..n.

    A ``row_number() <= n`` filter lets Spark add a partial group limit
    before the shuffle, so each task sends at most ``n`` rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() if isinstance(c, str) else c.desc()
                                            for c in order])
    return (runs.withColumn("from_last", F.row_number().over(w))
            .where(F.col("from_last") <= n)
            .withColumn("from_last", F.col("from_last").cast("int")))


def sd_or_zero(col: str = "time_ms"):
    """Sample deviation, 0 below two values."""
    return F.coalesce(F.stddev_samp(col), F.lit(0.0))


def timing_stats(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """n, mean, sd, median, IQR and the Student-t 95% half-width per group."""
    keys = list(keys)
    timed = runs.where(F.col("time_ms").isNotNull())
    base = timed.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("time_ms").alias("mean_ms"),
        F.stddev_samp("time_ms").alias("_sd"))
    quant = exact_quantiles(timed, keys, "time_ms", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    out = join_on(base, quant, keys, "left")
    sd = F.when(F.col("n") < 2, F.lit(0.0)).otherwise(F.col("_sd"))
    half = F.when(F.col("n") >= 2,
                  t_critical_975(F.col("n") - 1) * F.col("_sd") / F.sqrt(F.col("n")))
    return out.select(*keys, F.col("n").cast("bigint").alias("n"), "mean_ms",
                      sd.alias("sd_ms"), F.col("q50").alias("median_ms"),
                      (F.col("q75") - F.col("q25")).alias("iqr_ms"), half.alias("ci95_half_ms"))


def mean_sd_ci(keys: Sequence[str], runs: DataFrame, value: str = "time_ms") -> DataFrame:
    """Mean, sample deviation (0 below two) and t half-width (NULL below two)."""
    keys = list(keys)
    agg = runs.groupBy(*keys).agg(F.count(value).alias("_n"), F.avg(value).alias("_mean"),
                                  F.stddev_samp(value).alias("_sd"))
    return agg.withColumns({
        "time_mean_ms": F.col("_mean"),
        "time_std_ms": F.when(F.col("_n") < 2, F.lit(0.0)).otherwise(F.col("_sd")),
        "time_ci95_half_ms": F.when(F.col("_n") >= 2, t_critical_975(F.col("_n") - 1)
                                    * F.col("_sd") / F.sqrt(F.col("_n"))),
    })


def last_result(runs: DataFrame, keys: Sequence[str], order: Sequence[str],
                cols: Sequence[str]) -> DataFrame:
    """Columns of the greatest row by ``order`` per group (an arg-max aggregate)."""
    keys = list(keys)
    best = F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")
    return runs.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_last.{c}").alias(c) for c in cols])


def run_summary(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mean, deviation (0 if undefined), min, max and count of all times."""
    return runs.groupBy(*keys).agg(
        F.avg("time_ms").alias("time_mean_ms"), sd_or_zero().alias("time_std_ms"),
        F.min("time_ms").alias("time_min_ms"), F.max("time_ms").alias("time_max_ms"),
        F.count("time_ms").alias("runs"))


def out_of_order(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Flags runs that arrive after a run of their group that started later.

    Arrival order is (logged_at, run_id). The running maximum of started_at
    over earlier arrivals is a skew-safe segmented scan.
    """
    scanned = running_aggregate(runs, keys, ["logged_at", "run_id"], "started_at", "max",
                                "_prev_start", inclusive=False)
    return scanned.withColumn("out_of_order",
                              F.coalesce(F.col("_prev_start") > F.col("started_at"), F.lit(False))
                              ).drop("_prev_start")


def linear_fit(runs: DataFrame, keys: Sequence[str], x: str, y: str) -> DataFrame:
    """Ordinary least squares y = intercept + slope * x per group, with r2.

    Coefficients are NULL with fewer than two distinct x values; r2 is NULL
    when every y is equal.
    """
    keys = list(keys)
    agg = runs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct(x).alias("_dx"),
        F.covar_samp(x, y).alias("_cxy"), F.var_samp(x).alias("_vx"), F.var_samp(y).alias("_vy"),
        F.avg(x).alias("_mx"), F.avg(y).alias("_my"))
    ok = F.col("_dx") >= 2
    slope = F.when(ok, F.col("_cxy") / F.col("_vx"))
    r2 = F.when(ok & (F.col("_vy") > 0),
                F.col("_cxy") * F.col("_cxy") / (F.col("_vx") * F.col("_vy")))
    return agg.select(*keys, F.col("n").cast("bigint").alias("n"),
                      F.when(ok, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                      slope.alias("slope"), r2.alias("r2"))


def predict(model: DataFrame, rows: DataFrame, keys: Sequence[str], x: str,
            out: str = "predicted_ms") -> DataFrame:
    """Apply fitted lines to new rows of the same groups."""
    keys = list(keys)
    return join_on(rows, model.select(*keys, "intercept", "slope"), keys, "left") \
        .withColumn(out, F.col("intercept") + F.col("slope") * F.col(x)).drop("intercept", "slope")


def regression_alerts(runs: DataFrame, keys: Sequence[str], order: Sequence[str],
                      window: int = 15, widths: float = 3.0) -> DataFrame:
    """Runs slower than the mean of their group's previous ``window`` runs
    by more than ``widths`` Student-t 95% half-widths of those runs.

    Each run is ranked within its group by ``order`` (a segmented scan, so a
    hot group spans many tasks), then cut into blocks of ``window`` ranks.
    The previous ``window`` runs of a run lie in its own block and the one
    before, so every run meets at most ``2 * window`` candidates through an
    equi-join on (group, block): bounded fan-out, no pairs of whole groups.
    A run needs at least two previous runs for a half-width. The ranks feed
    both sides of the join, so they are checkpointed once to the session's
    reliable checkpoint folder instead of being computed twice.
    """
    keys = list(keys)
    checkpoint_dir(runs.sparkSession)
    ranked = number_rows(runs, keys, list(order), "pos", start=0).checkpoint()
    cur = ranked.withColumn("_blk", F.floor(F.col("pos") / window).cast("long"))
    prev = ranked.select(*keys, F.col("pos").alias("_ppos"), F.col("time_ms").alias("_pt"),
                         F.explode(F.array(F.floor(F.col("pos") / window).cast("long"),
                                           F.floor(F.col("pos") / window).cast("long") + 1))
                         .alias("_blk"))
    pairs = join_on(cur, prev, [*keys, "_blk"]).where(
        (F.col("_ppos") < F.col("pos")) & (F.col("_ppos") >= F.col("pos") - window))
    stats = pairs.groupBy(*keys, "pos", "run_id", *[c for c in order if c != "run_id"], "time_ms").agg(
        F.count(F.lit(1)).alias("prev_runs"), F.avg("_pt").alias("prev_mean_ms"),
        F.stddev_samp("_pt").alias("_psd"))
    slower = stats.where((F.col("prev_runs") >= 2) & (F.col("time_ms") > F.col("prev_mean_ms")))
    half = t_critical_975(F.col("prev_runs") - 1) * F.col("_psd") / F.sqrt(F.col("prev_runs"))
    scored = slower.withColumn("prev_half_ms", half)
    return (scored.where(F.col("time_ms") > F.col("prev_mean_ms") + widths * F.col("prev_half_ms"))
            .withColumn("excess_ms", F.col("time_ms") - F.col("prev_mean_ms"))
            .withColumn("prev_runs", F.col("prev_runs").cast("int"))
            .drop("_psd", "pos"))


def speedup_ranges(times: DataFrame) -> DataFrame:
    """Range over graphs of each library's speedup over every other one.

    ``times`` has one row per graph and library with ``time_mean_ms``; times
    that are null or not above 0 take no part. Among equal speedups the first
    graph by name is reported.
    """
    times = times.where("time_mean_ms > 0")
    base = times.select("graph", F.col("library").alias("baseline"), F.col("time_mean_ms").alias("base_ms"))
    pairs = (base.join(times, "graph").where(F.col("baseline") != F.col("library"))
             .withColumn("speedup", F.col("base_ms") / F.col("time_mean_ms")))
    ends = pairs.groupBy("baseline", "library").agg(
        F.count(F.lit(1)).alias("graphs"),
        F.min(F.struct("speedup", "graph")).alias("low"),
        F.min(F.struct((-F.col("speedup")).alias("minus"), "graph")).alias("high"))
    return ends.select("baseline", "library", "graphs", F.col("low.speedup").alias("min_speedup"),
                       F.col("low.graph").alias("min_graph"), (-F.col("high.minus")).alias("max_speedup"),
                       F.col("high.graph").alias("max_graph"))


def correlations(rows: DataFrame, target: str, measures: Sequence[str]) -> DataFrame:
    """Pearson correlation of ``target`` with each measure over the rows, one row per measure.

    It is null with fewer than two rows or when either side never changes.
    """
    def correlation(measure: str):
        spread = F.stddev_pop(measure) * F.stddev_pop(target)
        varies = (F.min(measure) < F.max(measure)) & (F.min(target) < F.max(target))
        return F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(F.covar_pop(measure, target), spread))))

    found = [F.struct(F.lit(m).alias("measure"), F.count(F.lit(1)).alias("graphs"), correlation(m).alias("correlation"))
             for m in measures]
    return rows.agg(F.array(*found).alias("found")).select(F.inline("found"))


def time_differences(runs: DataFrame) -> DataFrame:
    """Which of two libraries is faster on a graph, beyond the noise of its runs.

    ``runs`` has graph, library and time_ms; null times are left out, and so
    is a library with fewer than two times on a graph. One row per graph and
    pair of libraries: the difference of their mean times, the half-width of
    its 95% interval (Welch, for unequal variances), and the faster library,
    null when the interval holds 0.
    """
    times = runs.groupBy("graph", "library").agg(
        F.count("time_ms").alias("n"), F.avg("time_ms").alias("mean"), F.var_samp("time_ms").alias("variance"),
        F.min("time_ms").alias("least")).where("n >= 2")
    times = times.select("graph", "library", (F.col("n") - 1).alias("free"), (F.col("variance") / F.col("n")).alias("u"),
                         F.when(F.col("variance") == 0, F.col("least")).otherwise(F.col("mean")).alias("mean"))
    one, two = (times.select("graph", *[F.col(c).alias(f"{c}{i}") for c in times.columns[1:]]) for i in (1, 2))
    pairs = one.join(two, "graph").where("library1 < library2")
    both = F.col("u1") + F.col("u2")
    # in shares of their sum, so that tiny variances do not vanish when squared; rounding must not take it below 1
    free = 1 / ((F.col("u1") / both) ** 2 / F.col("free1") + (F.col("u2") / both) ** 2 / F.col("free2"))
    pairs = pairs.withColumns({"both": both, "free": F.when(both > 0, F.greatest(F.lit(1.0), free))})
    half = F.when(F.col("both") == 0, 0.0).otherwise(t_critical_975("free") * F.sqrt("both"))
    pairs = pairs.withColumns({"difference_ms": F.col("mean1") - F.col("mean2"), "ci95_half_ms": half})
    faster = F.when(F.abs("difference_ms") > F.col("ci95_half_ms"),
                    F.when(F.col("difference_ms") < 0, F.col("library1")).otherwise(F.col("library2")))
    return pairs.select("graph", F.col("library1").alias("first"), F.col("library2").alias("second"),
                        "difference_ms", "ci95_half_ms", faster.alias("faster"))
