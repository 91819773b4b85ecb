"""Readers for graph text files held as a line table.

The input is a DataFrame of (file_name, line_no, text), one row per line,
which is what ``spark.read.text`` with the file path and a line number
gives for files on storage (see :func:`read_text_lines`). Every reader is a
set of column expressions plus per-file aggregates, so files of any size
spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanwood.functions.text import clean_line, leading_digits, to_finite_double, to_int64, tokens
from spanwood.functions.numbering import number_rows
from spanwood.session import stage

MTX_BANNER = "%%MatrixMarket"


def read_text_lines(spark: SparkSession, paths) -> DataFrame:
    """(file_name, line_no, text) from text files on storage.

    Line numbers come from the position of each line inside its split
    (split start, then row order within the split), ranked per file.
    """
    raw = (spark.read.text(paths)
           .select(F.col("_metadata.file_path").alias("file_name"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_pos"), F.col("value").alias("text")))
    ranked = number_rows(raw, ["file_name"], ["_block", "_pos"], "_r", start=0)
    return ranked.select("file_name", (F.col("_r") + 1).alias("line_no"), "text")


def files_with_suffix(lines: DataFrame, suffix: str) -> DataFrame:
    return lines.where(F.col("file_name").endswith(suffix))


def _cleaned(lines: DataFrame) -> DataFrame:
    return lines.withColumn("clean", clean_line("text"))


# -------------------------------------------------------------- Matrix Market

def mtx_header_meta(lines: DataFrame) -> DataFrame:
    """Banner field and symmetry and the size line of every .mtx file.

    The size line is the first non-blank line not starting with ``%``; it is
    split on spaces, tabs and commas. Columns: file_name, field, symmetry,
    n_rows, n_cols, nnz, size_line_no.
    """
    mtx = _cleaned(files_with_suffix(lines, ".mtx"))
    files = mtx.select("file_name").distinct()
    banner_tok = tokens(F.col("clean"))
    banner = (mtx.where(F.col("line_no") == 1)
              .select("file_name", banner_tok.alias("t"))
              .where(F.get(F.col("t"), 0) == MTX_BANNER)
              .select("file_name", F.get(F.col("t"), 3).alias("field"),
                      F.get(F.col("t"), 4).alias("symmetry")))
    data = mtx.where((F.col("clean") != "") & ~F.col("clean").startswith("%"))
    size = (data.groupBy("file_name")
            .agg(F.min(F.struct("line_no", "clean")).alias("s"))
            .select("file_name", F.col("s.line_no").alias("size_line_no"),
                    tokens(F.col("s.clean"), "[ \t,]+").alias("st")))
    nums = [to_int64(F.get(F.col("st"), i)) for i in range(3)]
    all_int = nums[0].isNotNull() & nums[1].isNotNull() & nums[2].isNotNull()
    size = size.select("file_name", "size_line_no",
                       *[F.when(all_int, v).alias(name) for v, name in
                         zip(nums, ["n_rows", "n_cols", "nnz"])])
    return (files.join(banner, "file_name", "left").join(size, "file_name", "left")
            .select("file_name", "field", "symmetry", "n_rows", "n_cols", "nnz", "size_line_no"))


def header_errors(meta: DataFrame) -> DataFrame:
    """Files without a size line, reported as errors."""
    return meta.where(F.col("size_line_no").isNull()).select(
        "file_name", F.lit("no size line").alias("error"))


def mtx_data_lines(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """Non-blank, non-comment lines after each file's size line, tokenised.

    Files without a size line keep all such lines with a NULL size_line_no.
    """
    mtx = _cleaned(files_with_suffix(lines, ".mtx"))
    data = mtx.where((F.col("clean") != "") & ~F.col("clean").startswith("%"))
    head = meta.select("file_name", "size_line_no", "n_rows", "n_cols", "nnz", "field", "symmetry")
    joined = data.join(head, "file_name", "inner")
    after = joined.where(F.col("size_line_no").isNull() | (F.col("line_no") > F.col("size_line_no")))
    t = tokens(F.col("clean"))
    return after.withColumns({
        "tok": t,
        "src": to_int64(F.get(t, 0)),
        "dst": to_int64(F.get(t, 1)),
        "weight_raw": F.get(t, 2),
    })


def mtx_entries(lines: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Coordinate entries after the size line: two leading 64-bit integers,
    the third token kept as written. Columns: file_name, ord, src, dst,
    weight_raw."""
    meta = mtx_header_meta(lines) if meta is None else meta
    data = mtx_data_lines(lines, meta).where(F.col("size_line_no").isNotNull())
    ok = (F.size("tok") >= 2) & F.col("src").isNotNull() & F.col("dst").isNotNull()
    return data.where(ok).select("file_name", F.col("line_no").alias("ord"), "src", "dst",
                                 "weight_raw")


def declared_entries(lines: DataFrame, meta: DataFrame) -> DataFrame:
    """The first nnz entry lines of every file in ``meta``; lines beyond the declared count are left out."""
    data = mtx_data_lines(lines, meta).where(F.col("size_line_no").isNotNull())
    ranked = number_rows(data.select("file_name", "line_no", "src", "dst", "weight_raw", "n_rows", "nnz"),
                          ["file_name"], ["line_no"], "_k", start=0)
    return ranked.where(F.col("_k") < F.col("nnz")).drop("_k")


VALIDATION_RULES = ["no_size_line", "bad_size", "not_square", "too_few_entries",
                    "surplus_entries", "bad_entry", "id_out_of_range"]


def mtx_validation(lines: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Violations per file and strict-loader rule, zero counts included.

    "First nnz entries" are found with a skew-safe rank of the entry lines
    within their file.
    """
    meta = mtx_header_meta(lines) if meta is None else meta
    data = mtx_data_lines(lines, meta).where(F.col("size_line_no").isNotNull())
    ranked = number_rows(data.select("file_name", "line_no", "tok", "src", "dst", "n_rows", "nnz"),
                          ["file_name"], ["line_no"], "_k", start=0)
    first = F.col("nnz").isNotNull() & (F.col("_k") < F.col("nnz"))
    two_ints = (F.size("tok") >= 2) & F.col("src").isNotNull() & F.col("dst").isNotNull()
    out_range = two_ints & ((F.least("src", "dst") < 1) | (F.greatest("src", "dst") > F.col("n_rows")))
    per_file = ranked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.sum((first & ~two_ints).cast("long")).alias("_bad_entry"),
        F.sum((first & out_range).cast("long")).alias("_oor"))
    m = meta.join(per_file, "file_name", "left")
    has = F.col("size_line_no").isNotNull()
    lines_n = F.coalesce("_lines", F.lit(0))
    zero = F.lit(0).cast("bigint")
    rules = {
        "no_size_line": F.when(has, zero).otherwise(1),
        "bad_size": F.when(has & (F.col("n_rows").isNull() | (F.col("n_rows") < 1)
                                  | (F.col("n_cols") < 1)), 1).otherwise(zero),
        "not_square": F.when(has & (F.col("n_rows") != F.col("n_cols")), 1).otherwise(zero),
        "too_few_entries": F.when(has & (F.col("nnz") > lines_n), F.col("nnz") - lines_n).otherwise(zero),
        "surplus_entries": F.when(has & (lines_n > F.col("nnz")), lines_n - F.col("nnz")).otherwise(zero),
        "bad_entry": F.when(has, F.coalesce("_bad_entry", zero)).otherwise(zero),
        "id_out_of_range": F.when(has, F.coalesce("_oor", zero)).otherwise(zero),
    }
    pairs = F.array(*[F.struct(F.lit(k).alias("rule"), v.cast("bigint").alias("violations"))
                      for k, v in rules.items()])
    return m.select("file_name", F.inline(pairs))


def valid_files(validation: DataFrame) -> DataFrame:
    """Files with no violation of any rule."""
    return (validation.groupBy("file_name").agg(F.sum("violations").alias("_v"))
            .select("file_name", (F.col("_v") == 0).alias("valid")))


def mtx_quarantine(lines: DataFrame, meta: DataFrame | None = None) -> DataFrame:
    """Every data line tagged with its reason to be set aside (NULL = accepted).

    Reasons, first that applies: no_size_line, too_few_tokens, bad_id,
    out_of_range (only when n_rows is declared).
    """
    meta = mtx_header_meta(lines) if meta is None else meta
    data = mtx_data_lines(lines, meta)
    bad_id = F.col("src").isNull() | F.col("dst").isNull()
    oor = F.col("n_rows").isNotNull() & ((F.least("src", "dst") < 1)
                                         | (F.greatest("src", "dst") > F.col("n_rows")))
    reason = (F.when(F.col("size_line_no").isNull(), "no_size_line")
              .when(F.size("tok") < 2, "too_few_tokens")
              .when(bad_id, "bad_id")
              .when(oor, "out_of_range"))
    return data.withColumn("reason", reason)


# ----------------------------------------------------------------- edge lists

def edge_list_entries(lines: DataFrame) -> DataFrame:
    """Integer pairs of .txt edge lists; ``#`` and ``%`` lines are comments,
    other malformed lines are skipped. Columns: file_name, ord, src, dst."""
    txt = _cleaned(files_with_suffix(lines, ".txt"))
    body = txt.where(~F.col("clean").startswith("#") & ~F.col("clean").startswith("%"))
    t = tokens(F.col("clean"))
    parsed = body.select("file_name", F.col("line_no").alias("ord"), F.size(t).alias("_n"),
                         to_int64(F.get(t, 0)).alias("src"), to_int64(F.get(t, 1)).alias("dst"))
    return parsed.where((F.col("_n") >= 2) & F.col("src").isNotNull() & F.col("dst").isNotNull()) \
        .drop("_n")


def files_without_entries(lines: DataFrame, entries: DataFrame, suffix: str) -> DataFrame:
    """Files of ``suffix`` that yield no entry, reported as errors."""
    files = files_with_suffix(lines, suffix).select("file_name").distinct()
    return files.join(entries.select("file_name").distinct(), "file_name", "left_anti") \
        .withColumn("error", F.lit("no valid edge"))


# -------------------------------------------------------------------- DIMACS

def _dimacs_lines(lines: DataFrame) -> DataFrame:
    gr = _cleaned(files_with_suffix(lines, ".gr"))
    t = tokens(F.col("clean"))
    kind = F.get(t, 0)
    aux = F.get(t, 1) == "aux"
    p_n = F.when(aux, F.get(t, 3)).otherwise(F.get(t, 2))
    p_m = F.when(aux, F.get(t, 4)).otherwise(F.get(t, 3))
    w_tok = F.get(t, 3)
    return gr.select(
        "file_name", "line_no", kind.alias("kind"),
        to_int64(p_n).alias("p_n"), to_int64(p_m).alias("p_m"),
        to_int64(F.get(t, 1)).alias("u"), to_int64(F.get(t, 2)).alias("v"),
        w_tok.alias("w_tok"), to_int64(w_tok).alias("w"))


def dimacs_read(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(arcs, files) of DIMACS shortest-path files.

    arcs: file_name, ord, src, dst, weight (1 when absent), n; only files
    without errors. files: file_name, n, error (NULL when the file is good).
    """
    d = _dimacs_lines(lines)
    is_p = F.col("kind") == "p"
    is_arc = F.col("kind").isin("a", "e")
    bad = ((is_p & (F.col("p_n").isNull() | F.col("p_m").isNull()))
           | (is_arc & (F.col("u").isNull() | F.col("v").isNull()
                        | (F.col("w_tok").isNotNull() & F.col("w").isNull()))))
    files = d.groupBy("file_name").agg(
        F.max_by(F.when(is_p, F.col("p_n")), F.when(is_p, F.col("line_no"))).alias("n"),
        F.max(bad.cast("int")).alias("_bad"))
    files = files.select("file_name", "n",
                         F.when(F.col("_bad") == 1, "malformed integer").alias("error"))
    arcs = (d.where(is_arc).join(files.where(F.col("error").isNull()).select("file_name", "n"),
                                 "file_name", "inner")
            .select("file_name", F.col("line_no").alias("ord"), F.col("u").alias("src"),
                    F.col("v").alias("dst"), F.coalesce("w", F.lit(1)).cast("bigint").alias("weight"),
                    "n"))
    return arcs, files


def dimacs_entries(lines: DataFrame) -> DataFrame:
    return dimacs_read(lines)[0]


def dimacs_errors(lines: DataFrame) -> DataFrame:
    """DIMACS files with a malformed p, a or e line."""
    return dimacs_read(lines)[1].where(F.col("error").isNotNull()).select("file_name", "error")


# ------------------------------------------------------------ weight parsing

def finite_token(col="weight_raw"):
    """Third token as a finite number, else NULL."""
    return to_finite_double(col)


def capped_digit_weight(col="weight_raw"):
    """As ``leading_digit_weight``, with integers of 19 and more digits as the largest BIGINT."""
    digits = F.regexp_extract(col, "^0*([0-9]*)", 1)
    value = F.when(F.length(digits) > 18, F.lit(2**63 - 1)).otherwise(F.coalesce(digits.try_cast("bigint"), F.lit(0)))
    return F.when(F.col(col).rlike("^[0-9]"), value).otherwise(F.lit(1))


def leading_digit_weight(col="weight_raw"):
    """Integer of the token's leading ASCII digits, 1 when absent or none."""
    return F.coalesce(leading_digits(col), F.lit(1)).cast("bigint")


# ------------------------------------------------------------ packed edges

def packed_limits(meta: DataFrame) -> DataFrame:
    """Adds what 32 bits that hold an id and a weight leave for each: ``id_bits`` and ``max_weight``.

    Ids 0 to n_rows - 1 take ``id_bits`` bits; above 31 there is no room for
    weights and ``max_weight`` is null.
    """
    bits = F.when(F.col("n_rows") == 1, 0).otherwise(F.length(F.bin(F.col("n_rows") - 1)))
    return meta.withColumn("id_bits", bits).withColumn(
        "max_weight", F.when(F.col("id_bits") <= 31, F.expr("shiftright(4294967295L, id_bits)")))


def reserved_edge():
    """True for an edge whose packed form means "no edge": the greatest weight with the id 2 ** id_bits."""
    return F.expr("weight = max_weight and shiftleft(1L, id_bits) in (src, dst)")


def strict_load(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges of Matrix Market files that a strict loader accepts, and the first fault of every other file.

    Edges are (file_name, line_no, src, dst, weight) from the declared number
    of entry lines, without loops. Faults are (file_name, fault, line_no),
    one row per file, with a null fault for accepted files. The size line is
    judged first, then one entry line after the other, last their number.
    """
    meta = mtx_header_meta(lines)
    sizes_ok = "n_rows >= 1 and n_cols >= 1 and nnz >= 0"
    meta = packed_limits(meta).withColumn("head_fault", F.when(F.col("size_line_no").isNull(), "no_size_line")
                                          .when(~F.coalesce(F.expr(sizes_ok), F.lit(False)), "bad_size")
                                          .when(F.col("n_rows") != F.col("n_cols"), "not_square")
                                          .when(F.col("id_bits") > 31, "too_many_vertices"))
    meta = stage(meta, "mtx-headers")
    good = meta.where("head_fault is null")
    entries = declared_entries(lines, good).withColumn("weight", capped_digit_weight("weight_raw"))
    entries = entries.join(good.select("file_name", "id_bits", "max_weight"), "file_name")
    fault = (F.when(F.col("src").isNull() | F.col("dst").isNull(), "bad_entry")
             .when((F.least("src", "dst") < 1) | (F.greatest("src", "dst") > F.col("n_rows")), "id_out_of_range")
             .when((F.col("src") != F.col("dst")) & (F.col("weight") > F.col("max_weight")), "weight_too_large")
             .when((F.col("src") != F.col("dst")) & reserved_edge(), "reserved_weight"))
    entries = entries.withColumn("fault", fault)
    found = entries.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("present"),
        F.min(F.when(F.col("fault").isNotNull(), F.struct("line_no", "fault"))).alias("first"))
    missing = F.when(F.col("nnz") > F.coalesce("present", F.lit(0)), "too_few_entries")
    at_head = F.when(F.col("head_fault").isNotNull(), F.col("size_line_no"))
    faults = stage(meta.join(found, "file_name", "left").select(
        "file_name", F.coalesce("head_fault", "first.fault", missing).alias("fault"),
        F.coalesce(at_head, "first.line_no").alias("line_no")), "mtx-faults")
    edges = entries.where("src != dst").join(faults.where("fault is null"), "file_name", "left_semi")
    return edges.select("file_name", "line_no", "src", "dst", "weight"), faults
