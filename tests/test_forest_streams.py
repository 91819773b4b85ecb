"""Forests kept current batch by batch equal forests of everything seen so far."""

import random

import pytest

from spanwood.operators.edges import forest_edges
from spanwood.operators.forest import minimum_spanning_forest
from spanwood.streaming.jobs import ForestUpserter
from spanwood.streaming.link_feed import LinkFeed
from tests.brute import boruvka

ENTRY = "entry_id long, graph string, src long, dst long, weight double"


@pytest.fixture(scope="module")
def changes():
    """Links of three graphs that change price, close (0) and reopen; some have no price or join a vertex to itself."""
    pick = random.Random(11)
    return [(i, f"g{i % 3}", pick.randint(1, 9), pick.randint(1, 9), pick.choice([None, 0.0, -2.0, 1.0, 2.0, 5.0, 8.0])) for i in range(240)]


def forest_of_open_links(rows):
    now = {}
    for _, graph, a, b, w in sorted(rows):
        if a != b:
            now[graph, min(a, b), max(a, b)] = 1.0 if w is None else w
    graphs = {}
    for (graph, a, b), w in now.items():
        if w:
            graphs.setdefault(graph, {})[a, b] = w
    return {(graph, a, b, w) for graph, pairs in graphs.items() for a, b, w, _ in boruvka(pairs)}


def test_change_feed_follows_prices_and_closures(spark, scratch, changes):
    feed, logged = LinkFeed(spark, scratch), set()
    assert feed.read_forest().count() == feed.read_log().count() == 0
    for number, end in enumerate((90, 100, 101, 160, 240)):
        start = (0, 90, 100, 101, 160)[number]
        batch = spark.createDataFrame(changes[start:end], ENTRY)
        feed.apply(batch, number)
        found = [tuple(row) for row in feed.read_forest().select("graph", "src", "dst", "weight").collect()]
        assert set(found) == forest_of_open_links(changes[:end]) and len(found) == len(set(found))
    rows = feed.read_log().count()
    feed.apply(batch, number)
    assert feed.read_log().count() == rows and {tuple(row) for row in feed.read_forest().collect()} == set(found)
    for row in feed.read_log().orderBy("batch").collect():
        edge = (row["graph"], row["src"], row["dst"])
        if row["old_weight"] is not None:
            logged.discard((*edge, row["old_weight"]))
        if row["weight"] is not None:
            logged.add((*edge, row["weight"]))
    assert logged == set(found)


def test_upserted_forest_equals_a_full_run(spark, scratch, changes):
    rows = [row for row in changes if row[1] != "g2" or row[0] < 60]
    upserter = ForestUpserter(spark, scratch)
    for start, end in ((0, 60), (60, 70), (60, 70), (70, 240)):
        upserter.apply(spark.createDataFrame([row for row in rows if start <= row[0] < end], ENTRY))
    want = minimum_spanning_forest(forest_edges(spark.createDataFrame(rows, ENTRY))).collect()
    assert sorted(map(tuple, upserter.read().collect())) == sorted(map(tuple, want))
