"""Groups of documents with nearly the same text.

1. Every text becomes a set of hashed word sequences, a MinHash signature in bands
   and an odd sketch: the signature folded into a bitmap of parities, so that the
   bits in which two sketches differ estimate how much their sets differ.
   Documents with equal sets continue as one.
2. Documents that agree in a band are compared by sketch. Those that may be similar
   are chained into candidate groups; a chain is kept, never all pairs.
3. Only candidates' texts are gathered, group by group, and linked by their full sets.

Buckets and groups of any size are split into blocks, and each pair of blocks is
one bounded piece of work, so none has to fit into a task as a whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import word_hashes
from .common import checkpointed
from .components import components

#: 20 bands of 4: a pair with similarity 0.8 agrees in none with probability 0.00003.
BANDS, ROWS = 20, 4
SKETCH_BITS = 512
#: Similarity an odd sketch must suggest; over four standard errors under 0.8.
SKETCH_LEAST = 0.58
#: Members of a bucket, and word sequences of a group, that one block may hold.
BUCKET_BLOCK, GROUP_BLOCK = 8192, 1_500_000

_RANDOM = np.random.Generator(np.random.PCG64(7))
_FACTORS = _RANDOM.integers(1, 2**63, BANDS * ROWS, np.uint64) | np.uint64(1)
_SHIFTS = _RANDOM.integers(1, 2**63, BANDS * ROWS, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """MinHash values of a set of hashes."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 2048):
        least = np.minimum(least, (shingles[start:start + 2048, None] * _FACTORS + _SHIFTS).min(axis=0))
    return least


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """Parity of the number of samples that fall on each bit."""
    places = word_hashes.mix(samples ^ _SHIFTS) % np.uint64(SKETCH_BITS)
    return (np.bincount(places.astype(np.int64), minlength=SKETCH_BITS) & 1).astype(np.uint8)


def most_differing_bits(similarity: float) -> float:
    """Bits in which the sketches of two sets of this similarity differ on average."""
    differing = 2 * BANDS * ROWS * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** differing)


def _profiles(length: int):
    def profile(batches):
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                shingles = np.unique(word_hashes.sequences(word_hashes.words(text), length))
                if not len(shingles):
                    rows.append((doc, 0, 0, 0, [], b""))
                    continue
                samples = signature(shingles)
                keys = word_hashes.sequences(samples, ROWS)[::ROWS] + np.arange(BANDS, dtype=np.uint64)
                marks = np.array([shingles.sum(), word_hashes.mix(shingles ^ _SHIFTS[0]).sum()]).view(np.int64)
                rows.append((doc, len(shingles), *marks, word_hashes.mix(keys).view(np.int64), np.packbits(odd_sketch(samples)).tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "mark", "check", "bands", "sketch"])
    return profile


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows with equal keys from batches sorted by them."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[keys].to_numpy()
        ends = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if rest and (rest[-1][keys].to_numpy()[-1] != values[0]).any():
            yield pd.concat(rest)
            rest = []
        for start, end in zip([0, *ends], ends):
            yield pd.concat([*rest, batch.iloc[start:end]]) if rest else batch.iloc[start:end]
            rest = []
        rest.append(batch.iloc[ends[-1] if len(ends) else 0:])
    if rest:
        yield pd.concat(rest)


def _chains(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """For each of ``count`` members the first one it is chained to. near(i, others) tells which others are linked to i.

    A member that has been reached is not looked for again, so a group whose
    members are mostly linked takes few comparisons.
    """
    first, left = np.arange(count), np.arange(count)
    while len(left):
        root, left = left[0], left[1:]
        waiting = [root]
        while waiting and len(left):
            linked = near(waiting.pop(), left)
            reached, left = left[linked], left[~linked]
            first[reached] = root
            waiting.extend(reached)
    return first


def _sketch_chains(batches):
    """Links between members of a bucket whose sketches are close enough."""
    limit = most_differing_bits(SKETCH_LEAST)
    for group in _whole_groups(batches, ["key", "pair"]):
        if len(group) < 2:
            continue
        bits = np.frombuffer(b"".join(group["sketch"]), np.uint64).reshape(len(group), -1)
        docs = group["doc_id"].to_numpy()
        first = _chains(len(group), lambda i, others: np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= limit)
        moved = first != np.arange(len(first))
        yield pd.DataFrame({"a": docs[moved], "b": docs[first[moved]]})


def _exact_chains(length: int, percent: int):
    """Links between members of a group whose full sets are similar enough."""
    def link(batches):
        for group in _whole_groups(batches, ["group", "pair"]):
            docs = group["doc_id"].to_numpy()
            sets = [np.unique(word_hashes.sequences(word_hashes.words(t), length)) for t in group["text"]]
            sizes = np.array([len(s) for s in sets])
            ids = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
            starts = np.concatenate(([0], np.cumsum(sizes)))
            mark = np.zeros(ids.max(initial=0) + 1, np.uint8)
            flat, held = ids, np.arange(len(docs))

            def near(i: int, others: np.ndarray) -> np.ndarray:
                nonlocal flat, held
                if len(held) != len(others):  # the ids of those still sought
                    stay = np.isin(held, others, assume_unique=True)
                    flat, held = flat[np.repeat(stay, sizes[held])], others
                own = ids[starts[i]:starts[i + 1]]
                mark[own] = 1
                common = np.add.reduceat(mark[flat], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
                mark[own] = 0
                return 100 * common >= percent * (sizes[i] + sizes[others] - common)

            first = _chains(len(docs), near)
            moved = first != np.arange(len(first))
            yield pd.DataFrame({"a": docs[moved], "b": docs[first[moved]]})
    return link


def _in_blocks(members: DataFrame, key: str, blocks) -> DataFrame:
    """``members`` dealt into blocks and repeated for each pair of blocks theirs is in, sorted by group."""
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    paired = (members.withColumn("blocks", blocks.cast("int")).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .withColumn("pair", F.least("own", "other") * F.col("blocks") + F.greatest("own", "other"))
              .drop("blocks", "own", "other"))
    return paired.repartition(key, "pair").sortWithinPartitions(key, "pair", "doc_id")


def near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Component of every row of ``documents`` (doc_id, text) under near-duplicate links.

    Two documents are linked if their sets of ``words``-word sequences overlap by at
    least ``percent`` of their union. Shorter texts have one sequence, null texts and
    those without words none and no link. Returns doc_id, n_shingles, component_id
    (the smallest doc_id reachable) and kept (whether it is the row's own).
    Texts that repeat a doc_id belong to one document. Rows without a doc_id are
    linked with nothing, have no component and are kept.
    """
    documents = documents.select("doc_id", "text")
    known = documents.where("doc_id is not null")
    profiles = checkpointed(known.mapInPandas(
        _profiles(words), "doc_id long, n_shingles long, mark long, check long, bands array<long>, sketch binary"))
    same = ["mark", "check", "n_shingles"]
    first = profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    distinct = checkpointed(profiles.join(first.withColumnRenamed("first_id", "doc_id"), [*same, "doc_id"]).dropDuplicates([*same, "doc_id"]))

    banded = distinct.select("doc_id", F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    bucketed = banded.join(shared, "key").join(distinct.select("doc_id", "sketch"), "doc_id")
    blocks = F.ceil(F.col("members") / BUCKET_BLOCK)
    candidates = components(_in_blocks(bucketed, "key", blocks).select("key", "pair", "doc_id", "sketch")
                            .mapInPandas(_sketch_chains, "a long, b long")).withColumnRenamed("component", "group")

    members = candidates.join(distinct.groupBy("doc_id").agg(F.sum("n_shingles").alias("n")), candidates["node"] == F.col("doc_id")).drop("node")
    sizes = members.groupBy("group").agg(F.sum("n").alias("total"))
    members = checkpointed(members.join(sizes, "group").select("doc_id", "group", "total"))
    texts = known.where("text is not null").join(members.hint("shuffle_hash"), "doc_id")
    blocks = F.ceil(F.col("total") / GROUP_BLOCK)
    links = components(_in_blocks(texts, "group", blocks).select("group", "pair", "doc_id", "text")
                       .mapInPandas(_exact_chains(words, percent), "a long, b long"))

    found = (profiles.select("doc_id", *same).join(first, same, "left")
             .join(links.withColumnRenamed("node", "first_id"), "first_id", "left")
             .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id"))
             .withColumn("kept", F.col("doc_id") == F.col("component_id")))
    unknown = documents.where("doc_id is null").mapInPandas(_profiles(words), profiles.schema).select(
        "doc_id", "n_shingles", F.lit(None).cast("long").alias("component_id"), F.lit(True).alias("kept"))
    return found.unionByName(unknown)


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus, compared by four-word sequences."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), words=4)
