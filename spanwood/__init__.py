"""spanwood: weighted-graph processing on Spark DataFrames.

Reads, converts and cleans graph files held as text lines, computes
deterministic minimum spanning forests and connected components with a
distributed Boruvka contraction, profiles and verifies graphs, and
summarises logs of timed forest runs.
"""

__all__ = ["session", "operators", "sources", "functions", "plans", "streaming"]
