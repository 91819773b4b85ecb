"""Strict loading of small made-up Matrix Market files, one for each fault."""

from spanwood.plans.file_jobs import load_strict_mtx

BANNER = "%%MatrixMarket matrix coordinate integer symmetric"
TOP = (2**32 - 1) >> 2  # greatest weight beside ids of two bits


def test_first_fault_of_every_file(spark, scratch):
    files = {
        "good.mtx": [BANNER, "% note", "4 4 4", f"2 1 {TOP}", "2 1 3", "3 3 99999999999999999999", "4 1", "9 9 9 beyond the count"],
        "empty.mtx": [BANNER, "3 3 0"],
        "text.mtx": [BANNER, "% nothing"],
        "short_size.mtx": [BANNER, "4 4", "2 1 1"],
        "negative.mtx": [BANNER, "4 4 -1"],
        "no_rows.mtx": [BANNER, "0 0 0"],
        "oblong.mtx": [BANNER, "4 5 1", "x y"],
        "wide.mtx": [BANNER, f"{2**31 + 1} {2**31 + 1} 1", "2 1 3"],
        "word.mtx": [BANNER, "4 4 2", "2 x 1", "9 9 9"],
        "range.mtx": [BANNER, "4 4 3", "2 1 1", "5 5 1", f"2 1 {TOP + 1}"],
        "heavy.mtx": [BANNER, "4 4 9", f"3 3 {TOP + 1}", f"3 2 {TOP + 1}", "0 1 1"],
        "reserved.mtx": [BANNER, "4 4 1", f"4 1 {TOP}"],
        "few.mtx": [BANNER, "4 4 2", "", "2 1 7"],
        "other.txt": ["1 2"],
    }
    rows = [(name, i, text) for name, texts in files.items() for i, text in enumerate(texts, 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, text string")
    got = {row[0]: tuple(row)[1:] for row in load_strict_mtx(lines, f"{scratch}/edges").collect()}
    assert got == {
        "good.mtx": (None, None, 3), "empty.mtx": (None, None, 0), "text.mtx": ("no_size_line", None, 0),
        "short_size.mtx": ("bad_size", 2, 0), "negative.mtx": ("bad_size", 2, 0), "no_rows.mtx": ("bad_size", 2, 0),
        "oblong.mtx": ("not_square", 2, 0), "wide.mtx": ("too_many_vertices", 2, 0), "word.mtx": ("bad_entry", 3, 0),
        "range.mtx": ("id_out_of_range", 4, 0), "heavy.mtx": ("weight_too_large", 4, 0),
        "reserved.mtx": ("reserved_weight", 3, 0), "few.mtx": ("too_few_entries", None, 0)}
    edges = {tuple(row) for row in spark.read.parquet(f"{scratch}/edges").collect()}
    assert edges == {("good.mtx", 4, 2, 1, TOP), ("good.mtx", 5, 2, 1, 3), ("good.mtx", 7, 4, 1, 1)}
