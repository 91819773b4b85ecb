"""Minimum spanning forests and connected components by Boruvka contraction.

Tasks first drop the edges that cannot matter from what they read, so entries
that lie near their neighbours in the input are never shuffled in full. Both
algorithms then keep one distributed table of *live* edges between current
components and repeat rounds until it is empty:

1. every component picks its least outgoing edge (a partial-then-final
   aggregate over both directions of each live edge);
2. each component points at the component it picked; in a mutual pick the
   smaller id becomes the root, and pointer jumping (self-joins on the
   small component table) resolves every component to its root;
3. the live edges are relabelled to roots, edges inside a component are
   dropped and parallel edges between two components collapse to the one
   that can still be picked.

Under a strict order on edges the picks form a forest whose only cycles are
mutual pairs, so every round at least halves the live components: at most
about log2(V) rounds. The forest's edge order is (weight, src, dst); the
component labelling picks the smallest neighbouring label, which is the
same contraction under the order of (smaller label, larger label) and makes
every root the smallest vertex id of its component.

Every step's table is written as parquet under the shared checkpoint folder
(or ``state_dir`` for resumable runs), so lineage stays flat and a lost
executor only recomputes one step. Component maps are broadcast only
when their row count, measured on the materialising job, is below
``broadcast_rows``; otherwise the joins shuffle and AQE splits skewed keys.
Nothing is collected to the driver except counts. Graphs of up to
``GRAPH_SHARE * task_edges`` rows need no rounds: each is finished inside a
task. Once at most ``task_edges`` live edges of the larger graphs are left, one
job does all remaining rounds inside its tasks.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from typing import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from spanwood.operators.contraction import chunk_roots, drop_cycles, last_picks, last_roots, whole_forest, whole_roots
from spanwood.operators.edges import canonicalize, drop_self_loops, unit_or_weight
from spanwood.session import scratch_dir

MAX_ROUNDS = 64
BROADCAST_ROWS = 1_000_000
TASK_EDGES = 1 << 20  # so many edges, of 32 bytes each, fit into any task
GRAPH_SHARE = 4  # a graph of up to so many times task_edges is finished as a whole
CHUNK_EDGES = 1 << 19  # edges that a task reduces at a time before the first round


GROUP_ID = "_gid"
ROOTS = f"{GROUP_ID} long, c long, p long"


class RoundLimitExceeded(RuntimeError):
    """Raised instead of returning a partial forest."""


class Materializer:
    """Cuts lineage once per step by writing a parquet table.

    Tables go to a fresh folder under the session's shared checkpoint folder,
    or below ``state_dir`` in a folder named for ``state_of``, the frames that
    the run computes from. A stopped run over the same rows thus resumes from
    its last completed round, and other rows never meet its tables. Every run
    writes its own copy of a table and nothing is overwritten or deleted; who
    gave ``state_dir`` removes it once the result is stored.

    Reading a written table back also resets the optimizer's size estimate to
    the real file size; a plain ``checkpoint()`` would carry over estimates
    that multiply with every self-join of the loop.
    """

    def __init__(self, spark: SparkSession, state_dir: str | None = None,
                 state_of: Sequence[DataFrame] = ()):
        self.spark = spark
        self.run = uuid.uuid4().hex
        self.resumable = state_dir is not None
        self.state_dir = (os.path.join(state_dir, fingerprint(state_of)) if self.resumable
                          else scratch_dir(spark, f"spanwood-{self.run}"))

    def _finished(self, name: str) -> str | None:
        """Path of a completely written copy of the table, by this or an earlier run."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        folder = path(os.path.join(self.state_dir, name))
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        copies = fs.listStatus(folder) if fs.exists(folder) else []
        return next((c.getPath().toString() for c in copies if fs.exists(path(c.getPath(), "_SUCCESS"))), None)

    def done(self, name: str) -> bool:
        return self.resumable and self._finished(name) is not None

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._finished(name))

    def save(self, df: DataFrame, name: str, count: bool = True, reuse: bool = True):
        """Materialise ``df``; return (saved frame, row count or None)."""
        if reuse and self.done(name):
            saved = self.load(name)
            return saved, (saved.count() if count else None)
        obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("n")) if count else df
        path = os.path.join(self.state_dir, name, self.run)
        observed.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path), (obs.get["n"] if count else None)


def fingerprint(frames: Sequence[DataFrame]) -> str:
    """A name for the rows of ``frames``, whatever their order and partitioning."""
    seen = []
    for df in frames:
        row = F.xxhash64(*df.columns)
        seen.append((df.dtypes, tuple(df.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(38,0)")),
                                             F.bit_xor(row)).first())))
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:32]


def _maybe_broadcast(df: DataFrame, rows: int, limit: int) -> DataFrame:
    return F.broadcast(df) if rows <= limit else df


def _both_directions(live: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """Each live edge once from each endpoint component: (c, o, payload)."""
    pair = F.array(F.struct(F.col("a").alias("c"), F.col("b").alias("o")),
                   F.struct(F.col("b").alias("c"), F.col("a").alias("o")))
    return live.select(*keys, F.inline(pair), *payload)


def _parents(picks: DataFrame, keys: list[str], n: int, limit: int) -> DataFrame:
    """Parent pointers (keys, c, p): the component picked, but of a mutual pair the smaller one is a root."""
    back = picks.select(*keys, F.col("c").alias("o"), F.col("o").alias("_oo"))
    mutual = F.col("_oo") == F.col("c")
    parent = F.when(mutual & (F.col("c") < F.col("o")), F.col("c")).otherwise(F.col("o"))
    return (picks.select(*keys, "c", "o").join(_maybe_broadcast(back, n, limit), [*keys, "o"], "inner")
            .select(*keys, "c", parent.alias("p")))


HOPS_BROADCAST, HOPS_SHUFFLED = 8, 3


def _resolve(picks: DataFrame, keys: list[str], n: int, mat: Materializer,
             tag: str, limit: int) -> DataFrame:
    """Roots (keys, c, p) of all components, from the written table of their picks (keys, c, o).

    Each job follows several pointers of one map in a row and writes where
    they lead; that is the map of the next job, so depth is covered in
    powers. All hops join the same map: a broadcast one is sent once and
    used by every hop, a shuffled one costs a shuffle per hop, hence fewer.
    When nothing moves in the last hop, all pointers are at roots.
    """
    hops = HOPS_BROADCAST if n <= limit else HOPS_SHUFFLED
    pointers = _parents(picks, keys, n, limit)
    for step in range(1, MAX_ROUNDS + 1):
        up = _maybe_broadcast(pointers.select(*keys, F.col("c").alias("p"), F.col("p").alias("_next")), n, limit)
        reached = pointers
        for _ in range(hops):
            reached = (reached.join(up, [*keys, "p"], "inner")
                       .select(*keys, "c", F.col("p").alias("_prev"), F.col("_next").alias("p")))
        obs = Observation(f"{tag}-{step}-{uuid.uuid4().hex[:8]}")
        moved = F.sum((F.col("_prev") != F.col("p")).cast("long")).alias("moved")
        pointers, _ = mat.save(reached.observe(obs, moved).drop("_prev"), f"{tag}-{step}", count=False, reuse=False)
        if not (obs.get["moved"] or 0):
            return pointers
    raise RoundLimitExceeded(f"pointers did not reach their roots in {tag}")


def _relabel(live: DataFrame, roots: DataFrame, keys: list[str], n: int,
             limit: int) -> DataFrame:
    """Move live edges onto root labels and drop edges inside a component."""
    ra = _maybe_broadcast(roots.select(*keys, F.col("c").alias("a"), F.col("p").alias("_ra")), n, limit)
    rb = _maybe_broadcast(roots.select(*keys, F.col("c").alias("b"), F.col("p").alias("_rb")), n, limit)
    moved = (live.join(ra, [*keys, "a"], "inner").join(rb, [*keys, "b"], "inner")
             .where(F.col("_ra") != F.col("_rb")))
    return moved.withColumns({"a": F.least("_ra", "_rb"), "b": F.greatest("_ra", "_rb")}) \
        .drop("_ra", "_rb")


def rank_edges(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Adds ``k``: a long that orders each graph's edges by (weight, src, dst).

    One global sort (range-partitioned, so no single task sees a whole
    graph), then a monotonically increasing id, which follows the sorted
    order across partitions. Every later arg-min is a hash aggregate on
    this long instead of a sort-based aggregate on a struct.
    """
    return (edges.orderBy("weight", "src", "dst", *keys)
            .withColumn("k", F.monotonically_increasing_id()))


def _forest_core(edges: DataFrame, keys: list[str], mat: Materializer,
                 broadcast_rows: int, max_rounds: int, task_edges: int) -> DataFrame:
    """Forest rounds over edges keyed by one long group id.

    Edges are reduced where they are read and then ranked once; the live table then carries only (keys, a, b, k).
    Per round, one job aggregates the picks (written, since they are also the
    round's forest edges), one or a few find the roots, and one relabels and
    collapses the live edges. The picked ranks are joined back to the edges
    at the end.
    """
    edges = edges.select(*keys, "src", "dst", "weight")
    reduced, _ = mat.save(edges.mapInArrow(drop_cycles(CHUNK_EDGES), edges.schema), "reduced", count=False)
    # A graph that fits into a task needs one shuffle; only larger ones take part in the rounds below.
    large = reduced.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GRAPH_SHARE * task_edges).select(*keys)
    large, n_large = mat.save(large, "large-graphs")
    whole = reduced.join(large, keys, "left_anti") if n_large else reduced
    small, _ = mat.save(whole.groupBy(*keys).applyInArrow(
        whole_forest, StructType([*reduced.schema, StructField("round", IntegerType())])), "small-forests", count=False)
    if not n_large:
        return small
    ranked, n_live = mat.save(rank_edges(reduced.join(large, keys, "left_semi"), keys), "ranked")
    live = ranked.select(*keys, F.col("src").alias("a"), F.col("dst").alias("b"), "k")
    rounds: list[DataFrame] = []
    r = 0
    if mat.resumable:
        # Resume after the last round whose live edges were written.
        while mat.done(f"live-{r + 1}") and mat.done(f"forest-{r + 1}"):
            r += 1
            rounds.append(mat.load(f"forest-{r}"))
        if r:
            live = mat.load(f"live-{r}")
            n_live = live.count()
    while n_live > task_edges:
        r += 1
        if r > max_rounds:
            raise RoundLimitExceeded(f"spanning forest needs more than {max_rounds} rounds")
        bound = 2 * n_live  # components with a live edge: a proven size bound
        picks = (_both_directions(live, keys, ["k"])
                 .groupBy(*keys, "c").agg(F.min("k").alias("k"), F.min_by("o", "k").alias("o")))
        picks, _ = mat.save(picks, f"picks-{r}", count=False, reuse=False)
        roots = _resolve(picks, keys, bound, mat, f"roots-{r}", broadcast_rows)
        # the two components of a mutual pick chose the same edge
        chosen = picks.select(*keys, "k").distinct().withColumn("round", F.lit(r).cast("int"))
        if mat.resumable:
            chosen, _ = mat.save(chosen, f"forest-{r}", count=False)
        rounds.append(chosen)
        nxt = (_relabel(live, roots, keys, bound, broadcast_rows)
               .groupBy(*keys, "a", "b").agg(F.min("k").alias("k")))
        live, n_live = mat.save(nxt, f"live-{r}")
    if n_live or not rounds:
        last = (live.select(*keys, "a", "b", "k").repartition(*keys)
                .mapInArrow(last_picks(r), f"{GROUP_ID} long, k long, round int"))
        rounds.append(mat.save(last, "forest-last", count=False, reuse=False)[0])
    picked = rounds[0]
    for part in rounds[1:]:
        picked = picked.unionByName(part)
    return small.unionByName(ranked.join(picked, [*keys, "k"], "inner").select(*keys, "src", "dst", "weight", "round"))


def msf_of_entries(entries: DataFrame, keys: Sequence[str] = ("graph",),
                   state_dir: str | None = None) -> DataFrame:
    """Forest of raw entries: loops dropped, missing weight 1, least weight
    per unordered pair."""
    return minimum_spanning_forest(canonicalize(drop_self_loops(unit_or_weight(entries))), keys, state_dir)


def _components_core(edges: DataFrame, vertices: DataFrame | None, keys: list[str],
                     mat: Materializer, broadcast_rows: int, max_rounds: int, task_edges: int) -> DataFrame:
    """Weakly connected components labelled by their smallest vertex id.

    ``edges`` has (keys, src, dst); direction and repeats do not matter and
    loops connect nothing. ``vertices`` (keys, vertex) adds isolated
    vertices; by default the vertex set is the edge endpoints. Returns
    (keys, vertex, component).
    """
    # Every vertex that a task reads, tied to the least vertex that it is connected with there. Without its other end an edge is a loop.
    ends = edges.select(*keys, F.coalesce("src", "dst").alias("src"), F.coalesce("dst", "src").alias("dst")).where("src is not null")
    near, _ = mat.save(ends.mapInArrow(chunk_roots(CHUNK_EDGES), ROOTS), "cc-near", count=False)
    if vertices is not None:  # those that have only loops are not asked for
        near = near.where("c != p")
    # A graph that fits into a task needs one shuffle; only larger ones take part in the rounds below.
    large = near.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > GRAPH_SHARE * task_edges).select(*keys)
    large, n_large = mat.save(large, "cc-large-graphs")
    whole = near.join(large, keys, "left_anti") if n_large else near
    labels, _ = mat.save(whole.groupBy(*keys).applyInArrow(whole_roots, ROOTS), "cc-small", count=False)
    labels = labels.select(*keys, F.col("c").alias("vertex"), F.col("p").alias("component"))
    if n_large:
        labels = labels.unionByName(_label_large(near.join(large, keys, "left_semi"), keys, mat, broadcast_rows, max_rounds, task_edges))
    if vertices is None:  # a missing end counts as one vertex without links
        missing = edges.where(F.col("src").isNull() | F.col("dst").isNull()).select(*keys).distinct()
        return labels.unionByName(missing.withColumns({name: F.lit(None).cast("long") for name in ("vertex", "component")}))
    return labels.unionByName(_alone(vertices, labels, keys))


def _alone(vertices: DataFrame, labels: DataFrame, keys: list[str]) -> DataFrame:
    """The vertices that have no label yet, each as its own component."""
    return (vertices.select(*keys, "vertex").distinct().join(labels, [*keys, "vertex"], "left_anti")
            .withColumn("component", F.col("vertex")))


def _label_large(near: DataFrame, keys: list[str], mat: Materializer, broadcast_rows: int, max_rounds: int,
                 task_edges: int) -> DataFrame:
    """Labels (keys, vertex, component) of all vertices ``c`` that are tied to vertices ``p``, in rounds."""
    live, n_live = mat.save(near.where("c != p").select(*keys, F.col("p").alias("a"), F.col("c").alias("b")).distinct(), "cc-live-0")
    maps: list[DataFrame] = []
    r = 0
    while mat.done(f"cc-live-{r + 1}"):  # written after the round's root map
        r += 1
        maps.append(mat.load(f"cc-map-{r}"))
    if r:
        live = mat.load(f"cc-live-{r}")
        n_live = live.count()
    while n_live > task_edges:
        r += 1
        if r > max_rounds:
            raise RoundLimitExceeded(f"components need more than {max_rounds} rounds")
        bound = 2 * n_live
        picks = (_both_directions(live, keys, [])
                 .groupBy(*keys, "c").agg(F.min("o").alias("o")))
        picks, _ = mat.save(picks, f"cc-picks-{r}", count=False, reuse=False)
        roots = _resolve(picks, keys, bound, mat, f"cc-roots-{r}", broadcast_rows)
        if mat.resumable:
            roots, _ = mat.save(roots, f"cc-map-{r}", count=False)
        maps.append(roots)
        nxt = _relabel(live, roots, keys, bound, broadcast_rows).distinct()
        live, n_live = mat.save(nxt, f"cc-live-{r}")
    if n_live or not maps:
        last = live.select(*keys, "a", "b").repartition(*keys).mapInArrow(last_roots, ROOTS)
        maps.append(mat.save(last, "cc-map-last", count=False, reuse=False)[0])
    # Compose the root maps from the last one backwards; the first map then
    # covers every vertex that has a loop-free edge.
    composed = maps[-1]
    for earlier in reversed(maps[:-1]):
        later = composed.select(*keys, F.col("c").alias("p"), F.col("p").alias("_final"))
        composed = (earlier.join(later, [*keys, "p"], "left")
                    .select(*keys, "c", F.coalesce("_final", "p").alias("p")))
    labels = composed.select(*keys, F.col("c").alias("vertex"), F.col("p").alias("component"))
    # one without a link is its own root wherever it is read
    return labels.unionByName(_alone(near.where("c = p").select(*keys, F.col("c").alias("vertex")), labels, keys))


def _group_ids(frames: list[DataFrame], keys: list[str], mat: Materializer) -> DataFrame:
    """A dense long id per distinct key tuple, written once per run, so the
    loop joins and aggregates on (long, long) instead of on the key columns."""
    distinct = frames[0].select(*keys)
    for f in frames[1:]:
        distinct = distinct.unionByName(f.select(*keys))
    ids = distinct.distinct().withColumn(GROUP_ID, F.monotonically_increasing_id())
    saved, _ = mat.save(ids, "group-ids", count=False)
    return saved


def minimum_spanning_forest(edges: DataFrame, keys: Sequence[str] = ("graph",),
                            state_dir: str | None = None,
                            broadcast_rows: int = BROADCAST_ROWS,
                            max_rounds: int = MAX_ROUNDS, task_edges: int = TASK_EDGES) -> DataFrame:
    """The unique minimum spanning forest under the order (weight, src, dst).

    ``edges`` holds keys, ``src`` < ``dst`` and a non-null ``weight``; of
    several rows for a pair the lightest counts.
    Returns (keys, src, dst, weight, round) where ``round`` is the 1-based
    contraction round in which the edge was picked. A graph without edges
    has no rows. Raises :class:`RoundLimitExceeded` rather than returning a
    partial forest. With ``state_dir`` a stopped run over the same edges
    resumes from its last completed round.
    """
    keys = list(keys)
    edges = edges.select(*keys, "src", "dst", "weight")
    mat = Materializer(edges.sparkSession, state_dir, [edges])
    ids = _group_ids([edges], keys, mat)
    inner = edges.join(ids, keys, "inner").drop(*keys)
    out = _forest_core(inner, [GROUP_ID], mat, broadcast_rows, max_rounds, task_edges)
    return out.join(ids, GROUP_ID, "inner").select(*keys, "src", "dst", "weight", "round")


def connected_components(edges: DataFrame, vertices: DataFrame | None = None,
                         keys: Sequence[str] = ("graph",),
                         state_dir: str | None = None,
                         broadcast_rows: int = BROADCAST_ROWS,
                         max_rounds: int = MAX_ROUNDS, task_edges: int = TASK_EDGES) -> DataFrame:
    """Weakly connected components labelled by their smallest vertex id.

    ``edges`` has (keys, src, dst); direction and repeats do not matter and
    loops connect nothing. ``vertices`` (keys, vertex) adds isolated
    vertices; by default the vertex set is the edge endpoints. Returns
    (keys, vertex, component). With ``state_dir`` a stopped run over the same
    rows resumes from its last completed round.
    """
    keys = list(keys)
    edges = edges.select(*keys, "src", "dst")
    frames = [edges] if vertices is None else [edges, vertices.select(*keys, "vertex")]
    mat = Materializer(edges.sparkSession, state_dir, frames)
    ids = _group_ids(frames, keys, mat)
    inner_edges = edges.join(ids, keys, "inner").select(GROUP_ID, "src", "dst")
    inner_vertices = (None if vertices is None
                      else vertices.join(ids, keys, "inner").select(GROUP_ID, "vertex"))
    out = _components_core(inner_edges, inner_vertices, [GROUP_ID], mat, broadcast_rows, max_rounds, task_edges)
    return out.join(ids, GROUP_ID, "inner").select(*keys, "vertex", "component")


def component_sizes(labels: DataFrame, keys: Sequence[str] = ("graph",)) -> DataFrame:
    """Per graph: number of components, the size of the largest and all vertices (``linked``)."""
    keys = list(keys)
    sizes = labels.groupBy(*keys, "component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy(*keys).agg(F.count(F.lit(1)).alias("components"),
                                    F.max("size").alias("largest"), F.sum("size").alias("linked"))
