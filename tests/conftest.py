from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import SparkSession
from pyspark.sql import types as T

TABLES = ("users", "sessions", "flights", "hotels")


def data_root() -> Path:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(root)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("roamlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="roamlens-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    path = data_root().parent / "odd" if not (data_root() / "odd").exists() else data_root() / "odd"
    if not path.exists():
        pytest.skip("no table copy with odd rows next to the scale folders")
    return str(path)


def duck(source: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source}/{name}.parquet')")
    return con


def _norm_text(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, (bool, np.bool_)):
        return "true" if v else "false"
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if hasattr(v, "isoformat"):
        text = v.isoformat(sep=" ") if hasattr(v, "hour") else v.isoformat()
        return text[:-9] if text.endswith(" 00:00:00") and not hasattr(v, "hour") else text
    return str(v)


def _norm_int(v):
    if v is None or (isinstance(v, float) and math.isnan(v)) or v is pd.NA:
        return None
    return int(v)


def _norm_float(v):
    if v is None or v is pd.NA:
        return None
    f = float(v)
    return None if math.isnan(f) else f


def normalized(pdf: pd.DataFrame, schema: T.StructType) -> list[tuple]:
    kinds = []
    for f in schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType, T.DecimalType)):
            kinds.append(_norm_float)
        elif isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
            kinds.append(_norm_int)
        elif isinstance(f.dataType, T.DateType):
            kinds.append(lambda v: None if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)) else str(pd.Timestamp(v).date()))
        else:
            kinds.append(_norm_text)
    rows = []
    for rec in pdf.itertuples(index=False, name=None):
        rows.append(tuple(k(v) for k, v in zip(kinds, rec)))
    return rows


def _sort_key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def assert_same_rows(actual, expected: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9):
    """Compare a Spark DataFrame with an expected pandas frame as multisets of rows."""
    schema = actual.schema
    assert list(actual.columns) == list(expected.columns), (actual.columns, list(expected.columns))
    got = sorted(normalized(actual.toPandas(), schema), key=_sort_key)
    want = sorted(normalized(expected, schema), key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for name, a, b in zip(actual.columns, g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None or a is b, (name, g, w)
                if a is not None:
                    assert math.isclose(a, b, rel_tol=rtol, abs_tol=atol), (name, a, b, g)
            else:
                assert a == b, (name, a, b, g, w)


def mllib_inertia(df, columns, k: int, restarts: int) -> float:
    """The least inertia of separate k-means fits by MLlib."""
    vectors = VectorAssembler(inputCols=list(columns), outputCol="features").transform(df).select("features").cache()
    return min(KMeans(k=k, seed=seed, maxIter=300, tol=0.0).fit(vectors).summary.trainingCost for seed in range(restarts))
