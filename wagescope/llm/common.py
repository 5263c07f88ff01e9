"""Small helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; every other character as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def labelled_sample(labels: DataFrame, column: str, most_rows: int, seed: int) -> DataFrame:
    """About ``most_rows`` labelled ids: doc_id, label (double) and half (0 or 1), by a hash of doc_id.

    The bound allows the result to be sent to every task. Labels with a null field
    are ignored; an id labelled twice counts with the larger label.
    """
    usable = (labels.where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
              .groupBy("doc_id").agg(F.max(column).cast("double").alias("label")))
    place = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000))
    share = min(1.0, most_rows / max(1, usable.count()))
    return checkpointed(usable.where(place < F.lit(1_000_000 * share)).select("doc_id", "label", (place % 2).alias("half")))
