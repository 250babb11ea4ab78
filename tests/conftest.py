import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_dir(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="firnline-test-ckpt-")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


TABLES = ["piste_flat", "catalog_docs", "track_batches", "visit_log", "kb_documents",
          "kb_questions"]


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("l", tuple(_norm(v[k]) for k in v))
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return ("v", v.replace(tzinfo=None))
    return ("v", v)


def _key(v):
    kind, x = v
    if kind == "f":
        return (1, "f", round(x, 5) if not math.isnan(x) else "nan")
    if kind == "l":
        return (1, "l", tuple(_key(e) for e in x))
    return (0, "n", "") if x is None else (1, type(x).__name__, x)


def _close(a, b, tol):
    ka, xa = a
    kb, xb = b
    if ka == "f" or kb == "f":
        if xa is None or xb is None:
            return xa is None and xb is None
        return abs(float(xa) - float(xb)) <= tol * max(1.0, abs(float(xb)))
    if ka == "l" and kb == "l":
        return len(xa) == len(xb) and all(_close(p, q, tol) for p, q in zip(xa, xb))
    return xa == xb


def assert_same_rows(spark_rows, sql_rows, tol=1e-6):
    left = sorted((tuple(_norm(v) for v in r) for r in spark_rows),
                  key=lambda r: tuple(_key(v) for v in r))
    right = sorted((tuple(_norm(v) for v in r) for r in sql_rows),
                   key=lambda r: tuple(_key(v) for v in r))
    assert len(left) == len(right), f"row count {len(left)} != {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        ok = len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
        assert ok, f"row {i} differs:\n spark {a}\n sql   {b}"
