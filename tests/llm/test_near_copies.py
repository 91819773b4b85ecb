"""Large groups of short near copies, in made-up texts."""

import numpy as np
import pandas as pd

from spanwood.llm import near_copies


def test_blocks_of_short_texts_hold_few_documents(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK_DOCUMENTS", 50, raising=False)
    large, links = spark.sparkContext.accumulator(0), near_copies._family_links

    def watched(*options):
        def link(frame):
            large.add(len(frame) > 200)
            return links(*options)(frame)
        return link

    monkeypatch.setattr(near_copies, "_family_links", watched)
    words = " ".join(f"w{i}" for i in range(19))
    docs = spark.createDataFrame([(i, f"{words} {i}") for i in range(400)], "doc_id long, text string")
    found = near_copies.link_near_copies(docs, width=3, percent=85).collect()
    assert {row["component_id"] for row in found} == {0} and large.value == 0


def test_family_links_are_those_of_all_pairs(monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 16)
    rng = np.random.default_rng(2)
    sets = [np.sort(rng.choice(60, rng.integers(20, 50), replace=False)).astype(np.uint64) for _ in range(70)]
    frame = pd.DataFrame({"id": rng.permutation(70), "codes": [codes.tobytes() for codes in sets], "marks": [bytes(126)] * 70})
    found = near_copies._family_links(60, [0])(frame)
    root = {i: i for i in range(70)}
    linked = [(a, b) for a in range(70) for b in range(a) if
              100 * len(np.intersect1d(sets[a], sets[b])) >= 60 * len(np.union1d(sets[a], sets[b]))]
    for _ in range(70):
        for a, b in linked:
            a, b = frame["id"][a], frame["id"][b]
            root[a] = root[b] = min(root[a], root[b])
    assert linked and {i: r for i, r in root.items() if i != r} == dict(zip(found["a"], found["b"]))
