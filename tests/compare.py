"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime
import math
from collections import Counter

import duckdb
import numpy as np
import pandas as pd

RAW_TABLES = ["job_postings", "companies", "job_industries", "job_skills", "skill_map",
              "industry_map", "job_salaries", "offer_submissions", "estimate_requests"]


def run_duckdb(data_dir, sql):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def canon(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return "~"
    if isinstance(v, (float, np.floating)):
        if math.isnan(v):
            return "~"
        if float(v).is_integer() and abs(v) < 1e15:
            return str(int(v))
        return f"{float(v):.9g}"
    if isinstance(v, (bool, np.bool_)):
        return str(bool(v))
    if isinstance(v, (int, np.integer)):
        return str(int(v))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.strftime("%Y-%m-%d") if v == v.normalize() else v.isoformat()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat() if (v.hour or v.minute or v.second or v.microsecond) else v.strftime("%Y-%m-%d")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple, np.ndarray)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    return str(v)


def rows_of(df):
    return Counter(tuple(canon(v) for v in r) for r in df.astype(object).itertuples(index=False))


def differences(spark_df, duck_df):
    """Rows only in the Spark result and rows only in the DuckDB result (a few of each)."""
    a, b = rows_of(spark_df.toPandas()), rows_of(duck_df)
    assert list(spark_df.columns) == list(duck_df.columns), (spark_df.columns, list(duck_df.columns))
    return list((a - b).elements())[:3], list((b - a).elements())[:3]
