"""DataFrame operators over edge, vertex and run-log tables.

- ``edges``: self-loop removal, canonical orientation, id rebasing, weight
  repair, deduplication rules and the forest's strict edge order.
- ``forest``: minimum spanning forests and connected components of many
  graphs in one job, by Boruvka contraction with written rounds.
- ``graph``: lightest edges per vertex or component, forest round numbers,
  component size histograms and per-round shrink profiles.
- ``checks``: graph dimensions and profiles, forest verification and
  edge-set comparison.
- ``runs``: family tagging, last-N windows, timing statistics with Student-t
  intervals, linear scaling fits and regression alerts.
"""
