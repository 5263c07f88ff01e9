"""Small frame helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY = "_one_row_key"


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of a frame that has at most one row to every row of ``df``.

    ``one_row`` must be a global aggregate or a ``limit(1)`` result, so its size
    is bounded by construction and it is broadcast. Left join: when it has no
    row, its columns are null. Spark plans this as a broadcast nested-loop join
    whose build side is that single row, so the cost is linear in ``df``.
    """
    keyed = F.broadcast(one_row.withColumn(_KEY, F.lit(1)))
    return df.withColumn(_KEY, F.lit(1)).join(keyed, _KEY, "left").drop(_KEY)


# Null join keys are spread over this many partitions.
NULL_KEY_SALTS = 1024


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str, spread_by: str,
                              salts: int = NULL_KEY_SALTS) -> DataFrame:
    """Left equi-join on ``key`` that does not pile null-key rows into one partition.

    A hash-partitioned join sends every null key to the same partition, yet such
    rows can never match. Here they carry a salt taken from a hash of
    ``spread_by`` (a deterministic column, so recomputed tasks place rows the
    same way), every other row and the right side carry salt 0, and the join is
    on (key, salt): matches are unchanged and the null-key rows are spread.
    """
    salt = "_null_key_salt"
    salted_left = left.withColumn(salt, F.when(
        F.col(key).isNull(), F.pmod(F.xxhash64(F.col(spread_by)), F.lit(salts))).otherwise(F.lit(0)))
    salted_right = right.withColumn(salt, F.lit(0).cast("bigint"))
    return salted_left.join(salted_right, [key, salt], "left").drop(salt)
