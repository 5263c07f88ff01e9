"""Allow / block decisions for page addresses.

A list entry has a host, a path and a verdict. It covers its host and all
subdomains. A path that ends with ``/`` covers every page below it; any other
path names one page. The longest matching entry decides.

Each address is canonicalised and expanded into the few keys under which an
entry could list it. A blocked Bloom filter of the listed keys (one 64-bit word
per block) rejects most keys inside the scan; only possible hits are shuffled to
an exact hash join, which removes the filter's false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import ascii_lower

#: 64-bit words of the Bloom filter (512 KiB): a fixed size, whatever the list holds. A list of
#: many millions of entries fills it, which lets more addresses through to the exact join.
FILTER_WORDS = 1 << 16
#: Bits set per key, each taken from six bits of the key's hash.
_BIT_SHIFTS = (40, 46, 52, 58)

#: Language editions of the example domains: host, path, verdict.
LANGUAGE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an address; both empty without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2))
    return ascii_lower(host), path


def _slashes(path: Column) -> Column:
    return F.length(path) - F.length(F.replace(path, F.lit("/"), F.lit("")))


def _labels(host: Column) -> Column:
    return F.length(host) - F.length(F.replace(host, F.lit("."), F.lit(""))) + 1


def _first(text: Column, mark: str, count: Column) -> Column:
    return F.call_function("substring_index", text, F.lit(mark), count)


def _block(key_hash: Column) -> Column:
    return key_hash.bitwiseAND(F.lit(FILTER_WORDS - 1))


def _bits(key_hash: Column) -> Column:
    bits = F.lit(0).cast("bigint")
    for shift in _BIT_SHIFTS:
        place = F.shiftrightunsigned(key_hash, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return bits


def bloom_filter(keys: DataFrame) -> DataFrame:
    """One row with the filter's words for the column ``key``."""
    hashes = keys.select(F.xxhash64("key").alias("h"))
    words = hashes.groupBy(_block(F.col("h")).alias("block")).agg(F.bit_or(_bits(F.col("h"))).alias("bits"))
    every = keys.sparkSession.range(0, FILTER_WORDS, 1, 1).withColumnRenamed("id", "block")
    ordered = F.array_sort(F.collect_list(F.struct("block", F.coalesce("bits", F.lit(0).cast("bigint")).alias("bits"))))
    return every.join(words, "block", "left").agg(ordered["bits"].alias("words"))


def judge_urls(pages: DataFrame, entries: DataFrame, default: str = "allow") -> DataFrame:
    """Verdict for every row of ``pages`` (page_id, url) by ``entries`` (host, path, verdict).

    Returns page_id, host, path, rule (host and path of the deciding entry, else
    null) and verdict (``default`` where no entry fits). One output row per input
    row, repeated rows included. Null addresses and those without ``://`` have an
    empty host and path and get the default. Entries with a null field are
    ignored; of two that list the same key with different verdicts, ``block``
    wins. Between entries of equal length, the one with the longer host wins.
    Other columns of either frame are not read.
    """
    listed = (entries.where("host <> '' and path is not null and verdict is not null")
              .select(ascii_lower(F.col("host")).alias("host"), "path", "verdict")
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .select(F.concat("host", "path").alias("key"), F.length("host").alias("host_length"),
                      _labels(F.col("host")).alias("labels"), _slashes(F.col("path")).alias("slashes"), "verdict"))
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))

    # No entry is deeper than these, so no deeper key needs a look.
    most_labels = listed.agg(F.coalesce(F.max("labels"), F.lit(0))).scalar()
    most_slashes = listed.agg(F.coalesce(F.max("slashes"), F.lit(0))).scalar()
    up_to = lambda least, n: F.when(n >= least, F.sequence(F.lit(least), n.cast("int")))
    keys = (parts.where("host <> ''")
            .select("host", "path", F.explode(up_to(1, F.least(_labels(F.col("host")), most_labels))).alias("labels"))
            .select("host", "path", _first(F.col("host"), ".", -F.col("labels")).alias("parent"),
                    F.explode(up_to(0, F.least(_slashes(F.col("path")), most_slashes))).alias("slashes"))
            .select("host", "path", F.concat("parent", F.when(F.col("slashes") == 0, F.col("path")).otherwise(
                F.concat(_first(F.col("path"), "/", F.col("slashes")), F.lit("/")))).alias("key")))

    key_hash = F.xxhash64("key")
    word = F.get(bloom_filter(listed).scalar(), _block(key_hash).cast("int"))
    possible = keys.where(word.bitwiseAND(_bits(key_hash)) == _bits(key_hash))

    # The verdict depends on the address alone, so a much repeated address is looked up once.
    best = (possible.distinct().join(listed, "key")
            .groupBy("host", "path")
            .agg(F.max_by(F.struct(F.col("key").alias("rule"), "verdict"),
                          F.struct(F.length("key"), F.col("host_length"))).alias("best")))
    return (parts.join(best, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages the language rules of the example domains allow."""
    entries = spark.createDataFrame(LANGUAGE_RULES, "host string, path string, verdict string")
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), entries)
