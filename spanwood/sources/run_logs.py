"""Readers for benchmark result CSV files held as a line table.

Input is (file_name, line_no, text) with one row per line. Parsing stays in
JVM string functions: a quote-aware comma split, trimmed fields, typed
casts that turn junk into NULL, and a decimal comma accepted in times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanwood.functions.text import base_name, strip_cr, to_finite_double, to_int32, to_int64

RUN_FIELDS = ["library", "graph", "vertices", "edges", "cores", "mst_weight", "mst_edges", "time_ms"]
HEADER = ",".join(RUN_FIELDS)
# Result-file prefixes of the size experiment: library, or library-backend.
RESULT_PREFIXES = ["spark", "spla-cpu", "spla-intel", "spla-nvidia", "spla-pocl"]

# A comma with an even number of double quotes after it lies outside quotes.
_SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_fields(text) -> F.Column:
    """Fields split on commas outside double quotes, quotes removed, trimmed."""
    parts = F.split(strip_cr(text), _SPLIT_OUTSIDE_QUOTES, -1)
    return F.transform(parts, lambda p: F.regexp_replace(F.regexp_replace(p, '"', ""),
                                                         "^\\s+|\\s+$", ""))


def decimal_comma_time(tok) -> F.Column:
    return to_finite_double(F.regexp_replace(tok, ",", "."))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after each file's first line, with their split fields."""
    return (lines.where(F.col("line_no") > 1)
            .withColumn("fields", split_fields(F.col("text"))))


def typed_fields() -> dict:
    f = F.col("fields")
    return {
        "library": F.get(f, 0),
        "graph": F.get(f, 1),
        "vertices": to_int64(F.get(f, 2)),
        "edges": to_int64(F.get(f, 3)),
        "cores": to_int32(F.get(f, 4)),
        "mst_weight": to_finite_double(F.get(f, 5)),
        "mst_edges": to_int64(F.get(f, 6)),
        "time_ms": decimal_comma_time(F.get(f, 7)),
    }


def run_log_records(lines: DataFrame) -> DataFrame:
    """Typed run records of every .csv file; lines without exactly 8 fields
    are skipped. Columns: file_name, line_no and the eight run fields."""
    csv = data_lines(lines.where(F.col("file_name").endswith(".csv")))
    rows = csv.where(F.size("fields") == 8)
    return rows.select("file_name", "line_no", *[v.alias(k) for k, v in typed_fields().items()])


def run_log_quarantine(lines: DataFrame) -> DataFrame:
    """Every data line with the reason it is set aside (NULL = accepted)."""
    d = data_lines(lines)
    t = typed_fields()
    f = F.col("fields")
    bad_number = (t["vertices"].isNull() | t["edges"].isNull() | t["cores"].isNull()
                  | t["mst_edges"].isNull() | t["mst_weight"].isNull())
    reason = (F.when(~F.col("file_name").endswith(".csv"), "not_csv")
              .when(F.size(f) != 8, "field_count")
              .when(bad_number, "bad_number")
              .when(t["time_ms"].isNull(), "bad_time"))
    return d.withColumn("reason", reason)


def with_lib_graph_name(records: DataFrame) -> DataFrame:
    """Files named LIB_GRAPH.csv: library upper-cased from the name, graph the rest."""
    stem = F.regexp_extract(base_name("file_name"), r"^(.*)\.csv$", 1)
    named = records.where(base_name("file_name").endswith(".csv") & stem.contains("_"))
    lib = F.regexp_extract(stem, r"^([^_]*)_", 1)
    graph = F.regexp_extract(stem, r"^[^_]*_(.*)$", 1)
    return named.withColumns({"library": F.upper(lib), "graph": graph})


def with_prefix_graph_name(records: DataFrame) -> DataFrame:
    """Files named PREFIX-GRAPH.csv with a known prefix: library = PREFIX."""
    alternatives = "|".join(sorted(RESULT_PREFIXES, key=len, reverse=True))
    pattern = rf"^({alternatives})-(.+)\.csv$"
    name = base_name("file_name")
    return (records.where(name.rlike(pattern))
            .withColumns({"library": F.regexp_extract(name, pattern, 1),
                          "graph": F.regexp_extract(name, pattern, 2)}))
