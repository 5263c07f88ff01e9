"""Test items found in training documents, edited and paraphrased copies included.

Short word sequences of the items are the seeds. A fixed-size bitmap of their
hashes lets the scan keep only the stretches of a document around possible
seeds. Seeds that are rare for their item lead to a stretch by themselves. A
phrase that many documents hold does so only together with a word pair close by
that is rare for the item: a copy keeps so many word pairs that one of them is
always left, so no copy is lost and the phrase does not pair everything with
everything. Stretches and items that meet are aligned once, word by word
(Smith-Waterman); the score decides.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import word_hashes
from .common import checkpointed

SEED_WORDS = 4
#: A seed is rare for an item if it is in at most so many stretches, or in at most
#: twice as many as the item's rarest one (an item copied everywhere has no others).
RARE_STRETCHES = 100
#: Bits of each filter (2 MiB), whatever the number of items.
FILTER_BITS = 1 << 24
#: Cells of the alignment tables held at once.
CELLS = 1 << 20


def _words(text: str | None) -> np.ndarray:
    """Short hashes of the words in lower case, whatever the alphabet: whole documents may stand in capitals."""
    return word_hashes.words((text or "").lower()) & np.uint64(0xFFFFFFFF)


def _unpacked(words: bytes) -> np.ndarray:
    return np.frombuffer(words, np.uint32).astype(np.uint64)


def _bitmap(keys: DataFrame) -> np.ndarray:
    """Filter with the bits of all values in the ``key`` column set."""
    place = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1))
    bits = (keys.groupBy(F.shiftright(place, 3).alias("byte"))
            .agg(F.bit_or(F.call_function("shiftleft", F.lit(1), place.bitwiseAND(F.lit(7)).cast("int"))).alias("bits"))
            .groupBy(F.expr("byte div 65536").alias("part"))
            .agg(F.collect_list("byte").alias("bytes"), F.collect_list("bits").alias("bits")))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in bits.toLocalIterator():
        bitmap[row["bytes"]] = row["bits"]
    return bitmap


def _possible(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the filter."""
    places = (keys % np.uint64(FILTER_BITS)).astype(np.int64)
    return (bitmap[places >> 3] >> (places & 7).astype(np.uint8) & 1).astype(bool)


def _seed_table(batches):
    """The distinct seeds of every item."""
    for batch in batches:
        for item, text in zip(batch["item_id"], batch["text"]):
            words = _words(text)
            seeds = np.unique(word_hashes.sequences(words, SEED_WORDS))
            yield pd.DataFrame({"item_id": item, "seed": seeds.view(np.int64), "words": len(words)})


def _stretches(bitmap: np.ndarray, reach: int):
    """Function that cuts the stretches within ``reach`` words of a possible seed out of documents."""
    def cut(batches):
        for batch in batches:
            found = []
            for doc, text in zip(batch["doc_id"], batch["text"]):
                words = _words(text)
                seeds = word_hashes.sequences(words, SEED_WORDS)
                hits = np.flatnonzero(_possible(bitmap, seeds))
                if not len(hits):
                    continue
                for group in np.split(hits, np.flatnonzero(np.diff(hits) > 2 * reach) + 1):
                    start = max(0, group[0] - reach)
                    part = words[start:group[-1] + reach + SEED_WORDS]
                    found.append((doc, start, part.astype(np.uint32).tobytes(), np.unique(seeds[group]).view(np.int64).tolist()))
            yield pd.DataFrame(found, columns=["doc_id", "start", "words", "seeds"])
    return cut


def _pair_table(batches):
    """Every pair of neighbouring words of every item text."""
    for batch in batches:
        for item, text, packed in zip(batch["item_id"], batch["text"], batch["item_words"]):
            words = _unpacked(packed)
            if len(words) > 1:
                yield pd.DataFrame({"item_id": item, "text": text, "pair": word_hashes.sequences(words, 2).view(np.int64),
                                    "words": len(words)})


def _count_pairs(bitmap: np.ndarray):
    """Function that counts the word pairs in the filter, once per batch of stretches."""
    def count(batches):
        for batch in batches:
            pairs = [word_hashes.sequences(_unpacked(words), 2) for words in batch["words"]]
            pairs = [found[_possible(bitmap, found)] for found in pairs]
            values, counts = np.unique(np.concatenate(pairs or [np.empty(0, np.uint64)]), return_counts=True)
            yield pd.DataFrame({"pair": values.view(np.int64), "n": counts})
    return count


def _joint(seeds: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """One key for a seed and a word pair."""
    return word_hashes.mix(seeds ^ word_hashes.mix(pairs))


def _joint_table(batches):
    for batch in batches:
        keys = _joint(batch["seed"].to_numpy(np.int64).view(np.uint64), batch["pair"].to_numpy(np.int64).view(np.uint64))
        yield pd.DataFrame({"item_id": batch["item_id"], "key": keys.view(np.int64)})


def _joint_keys(common: np.ndarray, joint: np.ndarray, reach: int):
    """Function that finds the keys of common seeds and the word pairs within ``reach`` words of them."""
    def find(batches):
        for batch in batches:
            stretches, found = [], []
            for stretch, packed in zip(batch["stretch"], batch["words"]):
                words = _unpacked(packed)
                seeds, pairs = word_hashes.sequences(words, SEED_WORDS), word_hashes.sequences(words, 2)
                places = np.flatnonzero(_possible(common, seeds))
                keys = [np.empty(0, np.uint64)]
                for start in range(0, len(places), 1024):
                    at = places[start:start + 1024, None]
                    near = np.clip(at + np.arange(-reach, reach + SEED_WORDS), 0, len(pairs) - 1)
                    block = np.unique(_joint(seeds[at], pairs[near]))
                    keys.append(block[_possible(joint, block)])
                keys = np.unique(np.concatenate(keys))
                stretches.append(np.full(len(keys), stretch, np.int64))
                found.append(keys.view(np.int64))
            if found:
                yield pd.DataFrame({"stretch": np.concatenate(stretches), "key": np.concatenate(found)})
    return find


def candidate_pairs(stretches: DataFrame, seeds: DataFrame, items: DataFrame, reach: int, least_score: float) -> DataFrame:
    """Distinct (stretch, item_id) that may reach ``least_score``.

    Takes stretches (stretch, words, seeds), the items' seeds (item_id, seed, words)
    and words (item_id, item_words).
    """
    hits = stretches.select("stretch", F.explode("seeds").alias("seed"))
    n, least = F.coalesce("n", F.lit(0)), F.min(F.coalesce("n", F.lit(0))).over(Window.partitionBy("item_id"))
    # An item so short that a single word reaches the score may keep no word pair at all.
    rare = (n <= RARE_STRETCHES) | (n <= 2 * least) | (F.col("words") * least_score <= 1)
    seeds = checkpointed(seeds.join(hits.groupBy("seed").agg(F.count("*").alias("n")), "seed", "left")
                         .select("item_id", "seed", rare.alias("rare")))
    pairs = hits.join(seeds.where("rare"), "seed").select("stretch", "item_id")
    common = seeds.where("not rare").select("item_id", "seed").distinct()
    if common.isEmpty():
        return pairs.distinct()

    # Of an item's w words a copy matches m and changes e with m - e >= s w, so at least s w - 1
    # of the w - 1 word pairs are left. Any w - s w + 1 of them hold one that is left: the rarest do.
    of_items = checkpointed(items.join(common.select("item_id").distinct(), "item_id", "left_semi")
                            .withColumn("text", F.xxhash64("item_words")).mapInPandas(_pair_table, "item_id long, text long, pair long, words int"))
    counts = (stretches.select("words").mapInPandas(_count_pairs(_bitmap(of_items.select(F.col("pair").alias("key")))), "pair long, n long")
              .groupBy("pair").agg(F.sum("n").alias("n")))
    place = F.row_number().over(Window.partitionBy("item_id", "text").orderBy(F.coalesce("n", F.lit(0)), "pair"))
    kept = F.ceil(F.col("words") * least_score - 1e-9)
    rarest = (of_items.join(counts, "pair", "left").withColumn("place", place)
              .where(F.col("place") <= F.col("words") - kept + 1).select("item_id", "pair").distinct())
    joint = checkpointed(common.join(rarest, "item_id").mapInPandas(_joint_table, "item_id long, key long"))
    keys = stretches.select("stretch", "words").mapInPandas(
        _joint_keys(_bitmap(common.select(F.col("seed").alias("key"))), _bitmap(joint), reach), "stretch long, key long")
    return pairs.union(keys.join(joint, "key").select("stretch", "item_id")).distinct()


def align(items: list[np.ndarray], stretches: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman score of each pair over the item's length: 1 for a verbatim copy.

    A word in common counts 1, a replaced, missing or added word -1.
    """
    longest, width = max(map(len, items)), max(map(len, stretches))
    rows = np.full((longest, len(items)), -1, np.int64)
    columns = np.full((len(items), width), -2, np.int64)
    for k, (item, stretch) in enumerate(zip(items, stretches)):
        rows[:len(item), k], columns[k, :len(stretch)] = item, stretch
    steps = np.arange(1, width + 1, dtype=np.int32)
    table, best = np.zeros((len(items), width + 1), np.int32), np.zeros(len(items), np.int32)
    for row in rows:
        table[:, 1:] = np.maximum(np.maximum(table[:, :-1] + np.where(columns == row[:, None], 1, -1), table[:, 1:] - 1), 0)
        # Added words: the best cell to the left, less one per word in between.
        table[:, 1:] = np.maximum.accumulate(table[:, 1:] + steps, axis=1) - steps
        np.maximum(best, table.max(axis=1), out=best)
    return best / np.array([max(1, len(item)) for item in items])


def _score(batches):
    """Alignment score of every (item_words, words) pair, in groups that keep the tables small."""
    for batch in batches:
        items = [np.frombuffer(x, np.uint32) for x in batch["item_words"]]
        stretches = [np.frombuffer(x, np.uint32) for x in batch["words"]]
        order = np.argsort([len(x) for x in stretches])
        scores, start = np.zeros(len(batch)), 0
        while start < len(order):
            end = start + 1
            while end < len(order) and (end + 1 - start) * len(stretches[order[end]]) <= CELLS:
                end += 1
            part = order[start:end]
            scores[part] = align([items[k] for k in part], [stretches[k] for k in part])
            start = end
        yield pd.DataFrame({"doc_id": batch["doc_id"], "item_id": batch["item_id"], "score": scores})


def _item_words(batches):
    for batch in batches:
        yield pd.DataFrame({"item_id": batch["item_id"],
                            "item_words": [_words(t).astype(np.uint32).tobytes() for t in batch["text"]]})


def find_leaks(documents: DataFrame, items: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Pairs of a document (doc_id, text) and a test item (item_id, text) that it holds a copy of.

    Returns doc_id, item_id and score, at least ``least_score``: matching words less
    changed ones, over the item's words. One row per pair, whatever the number of
    copies or repeated rows. Items and documents without words or without an id
    match nothing; case and white space do not count. A copy is recognised by any
    ``SEED_WORDS`` words in a row that it left as they were, however common they are.
    Very long texts are read whole.
    """
    items = items.where("item_id is not null and text is not null").select("item_id", "text").distinct()
    documents = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    seeds = checkpointed(items.mapInPandas(_seed_table, "item_id long, seed long, words int"))
    longest = seeds.agg(F.coalesce(F.max("words"), F.lit(0))).first()[0]
    # A copy that still reaches the score is at most so long, added words included.
    reach = math.ceil((2 - least_score) * longest)
    stretches = checkpointed(documents.mapInPandas(
        _stretches(_bitmap(seeds.select(F.col("seed").alias("key"))), reach), "doc_id long, start long, words binary, seeds array<long>"))
    stretches = stretches.withColumn("stretch", F.xxhash64("doc_id", "start", "words"))
    words = items.mapInPandas(_item_words, "item_id long, item_words binary")
    pairs = candidate_pairs(stretches, seeds, words, reach, least_score)
    scored = (pairs.join(stretches.select("stretch", "doc_id", "words"), "stretch").join(words, "item_id")
              .select("doc_id", "item_id", "item_words", "words")
              .mapInPandas(_score, "doc_id long, item_id long, score double"))
    return scored.where(F.col("score") >= least_score).groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold a passage of the benchmark, and which one."""
    return find_leaks(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
