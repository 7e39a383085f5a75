"""Shared fixtures: one local Spark session, the test-table folders, and comparisons of
Spark results with DuckDB statements over the same Parquet files."""

from __future__ import annotations

import math
import os
import sys
import tempfile
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

LOAN_TABLES = ["applicant", "prior_application", "installment_payment", "card_balance",
               "pos_balance", "bureau_credit", "network_edge"]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="credspark-test-")
    s = (SparkSession.builder.master("local[*]")
         .config("spark.sql.shuffle.partitions", "8")
         .config("spark.ui.enabled", "false")
         .config("spark.checkpoint.dir", ck)
         .config("spark.sql.session.timeZone", "UTC")
         .getOrCreate())
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def duck(folder: str, sql: str):
    """Run ``sql`` in DuckDB with every loan table of ``folder`` as a view; returns rows
    as dictionaries."""
    con = duckdb.connect()
    for t in LOAN_TABLES:
        p = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, r)) for r in cur.fetchall()]


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places)
    return v


def assert_rows_equal(spark_rows, expected_rows, key, places=9):
    """Compare two row sets keyed by ``key`` columns, floats to ``places`` decimals."""
    got = {tuple(r[k] for k in key): r for r in (x.asDict() if hasattr(x, "asDict") else x
                                                  for x in spark_rows)}
    exp = {tuple(r[k] for k in key): r for r in expected_rows}
    assert set(got) == set(exp), (sorted(set(got) ^ set(exp), key=str)[:10])
    for k, e in exp.items():
        g = got[k]
        for col, ev in e.items():
            gv = g[col]
            if isinstance(ev, float) or isinstance(gv, float):
                if ev is None or gv is None:
                    assert ev is None and gv is None, (k, col, gv, ev)
                else:
                    assert math.isclose(float(gv), float(ev), rel_tol=1e-9, abs_tol=10 ** -places), \
                        (k, col, gv, ev)
            else:
                assert gv == ev, (k, col, gv, ev)
