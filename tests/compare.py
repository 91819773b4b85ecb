"""Order-free comparison of a Spark result with expected rows, floats within
a relative tolerance."""

import math
from datetime import datetime, timezone


def _norm(v):
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float) and v == 0.0:
        return 0.0  # -0.0 and 0.0 are the same value; Spark's grouping folds them
    return v


def _sort_key(row):
    out = []
    for v in row:
        if isinstance(v, float):
            out.append((1, "nan" if math.isnan(v) else f"{v:.5g}"))
        elif v is None:
            out.append((0, ""))
        else:
            out.append((2, str(v)))
    return out


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(got, want, label=""):
    g = sorted((tuple(_norm(v) for v in r) for r in got), key=_sort_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want), key=_sort_key)
    assert len(g) == len(w), f"{label}: {len(g)} rows vs {len(w)} expected"
    bad = [(x, y) for x, y in zip(g, w) if len(x) != len(y) or not all(map(_close, x, y))]
    assert not bad, f"{label}: {len(bad)} rows differ, e.g. got {bad[0][0]} want {bad[0][1]}"
