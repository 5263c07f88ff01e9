"""Spellings of job titles that mean the same title."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def plain_title(spelling: Column) -> Column:
    """The spelling in lower case, with one blank for each run of white space and none at the ends."""
    return F.trim(F.regexp_replace(F.lower(spelling), r"(?U)\s+", " "))


def title_dictionary(**sources: DataFrame) -> DataFrame:
    """Every spelling with its standard spelling and its number of rows in each source.

    Each source is a frame with one column of spellings; null is none. The standard spelling of a title is the
    one with the most rows in the first source, the first by code point if several have as many.
    """
    found = [frame.select(F.col(frame.columns[0]).alias("spelling"),
                          *[F.lit(int(name == other)).cast("long").alias(other) for other in sources])
             for name, frame in sources.items()]
    counts = (reduce(DataFrame.unionByName, found).where("spelling is not null")
              .groupBy("spelling").agg(*[F.sum(name).alias(name) for name in sources]))
    best_first = Window.partitionBy(plain_title(F.col("spelling"))).orderBy(F.desc(next(iter(sources))), "spelling")
    return counts.select("spelling", F.first("spelling").over(best_first).alias("standard_title"), *sources)
