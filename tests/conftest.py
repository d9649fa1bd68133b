"""Shared fixtures: one local Spark session and DuckDB comparison helpers.

The folder holding the sf0.001, sf0.01 and sf0.1 table folders comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest

from claimlens.session import local_session


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=8, shuffle_partitions=8, app_name="claimlens-tests")
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="claimlens-test-")


def duckdb_rows(sql: str, folder: str, tables=("cities", "prescriber_claims", "claim_csv_lines", "landing_files")):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.sql(sql).fetchall()


def _norm(v, digits=None):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if math.isinf(v):
            return ("inf", v > 0)
        return ("f", float(f"{v:.{digits}g}") if digits else v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return ("t", v.replace(tzinfo=None).isoformat())
    if hasattr(v, "isoformat"):
        return ("t", v.isoformat())
    return ("v", v)


def normalized(rows, digits=None):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows), key=repr)


def _close(a, b):
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x[0] == "f" and y[0] == "f":
            if not math.isclose(x[1], y[1], rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_same_rows(actual, expected):
    """Equal multisets of rows; floats compared with a relative tolerance."""
    exact_a = normalized(actual)
    exact_b = normalized(expected)
    if exact_a == exact_b:
        return
    # Sort by a coarse rounding so rows pair up, then compare floats closely.
    a = [tuple(_norm(v) for v in r) for r in actual]
    b = [tuple(_norm(v) for v in r) for r in expected]
    key = lambda r: repr(tuple(("f", float(f"{x[1]:.5g}")) if x[0] == "f" else x for x in r))
    a.sort(key=key)
    b.sort(key=key)
    if len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)):
        return
    sa, sb = set(normalized(actual, 9)), set(normalized(expected, 9))
    raise AssertionError(
        f"{len(a)} rows vs {len(b)} expected; only actual: {sorted(sa - sb, key=repr)[:5]}; "
        f"only expected: {sorted(sb - sa, key=repr)[:5]}"
    )
