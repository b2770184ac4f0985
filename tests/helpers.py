"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

ENVELOPE = "key string, value string, partition int, offset bigint, timestamp timestamp"


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1_000_000)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (v - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1)
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating, float)):
        return round(float(v), 6)
    if isinstance(v, np.bool_):
        return bool(v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def rows(pdf: pd.DataFrame, cols: list[str]) -> Counter:
    out = Counter()
    for rec in pdf[cols].itertuples(index=False, name=None):
        out[tuple(norm(x) for x in rec)] += 1
    return out


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    cols = df.columns
    data = [tuple(norm(r[c]) for c in cols) for r in df.collect()]
    return cols, Counter(data)


def assert_same_rows(df: DataFrame, expected: pd.DataFrame, cols: list[str] | None = None):
    cols = cols or df.columns
    _, got = spark_rows(df.select(*cols))
    want = rows(expected, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}; extra e.g. {list(extra)[:3]}"
    )


def envelope(spark: SparkSession, records: list[tuple]) -> DataFrame:
    """An envelope DataFrame from (key, value, partition, offset, ts_ms) tuples."""
    rows_ = [
        (k, v, p, o, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc).replace(tzinfo=None))
        for k, v, p, o, ms in records
    ]
    return spark.createDataFrame(rows_, ENVELOPE)


def write_topics(spark: SparkSession, folder: str, topics: dict[str, list[tuple]]) -> str:
    """Land made-up topics as parquet tables in ``folder`` and return it."""
    for name, recs in topics.items():
        envelope(spark, recs).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
