"""Every job that has reference SQL returns the same rows as DuckDB."""

import os

import duckdb
import pytest

from spanwood.plans import file_jobs, graph_jobs, run_jobs
from spanwood.plans.reference_sql import reference_sql
from spanwood.streaming import jobs as stream_jobs
from tests.compare import assert_same_rows

TABLES = ["graph_entries", "graph_meta", "graph_families", "graph_file_lines", "run_log_lines",
          "bench_runs"]
MODULES = [graph_jobs, run_jobs, file_jobs, stream_jobs]


def job(name):
    for module in MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


def duckdb_rows(data_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t)}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_job_matches_reference_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    want, cols = duckdb_rows(data_dir, reference_sql()[name])
    df = job(name)(spark, data_dir)
    assert df.columns == cols, (df.columns, cols)
    assert_same_rows([tuple(r) for r in df.collect()], want, name)
