"""Frequent phrases and how firmly their words belong together, per language.

Counting takes three passes over the texts. The first counts single words, and in a
sample of the documents also longer phrases; it proposes what occurs often enough
(Toivonen's method). The second counts every phrase whose two parts, the phrase less its
last or its first word, were proposed. Both count hashes, so rare phrases, which
are by far the most, are never spelled out. The third spells and counts, exactly, the phrases that
the second found frequent, and those it passed over because the sample missed a part of
them. No phrase can be frequent unless both parts are, so nothing frequent is left out.

Hashes are held as bitmaps. A false hit in one only means that a phrase is counted in vain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from . import word_hashes
from .common import UPPER, checkpointed

LONGEST = 4
#: One in so many documents is in the sample, and how often the sample must hold a phrase to propose it.
SAMPLE_OF, SAMPLE_LEAST = 4, 2
#: Bits of the bitmap per proposal, and at most (32 MiB). A fuller bitmap means more phrases counted in vain.
BITS_EACH, MOST_BITS = 8, 1 << 28
PART_BITS = 1 << 20
#: Bytes of text handled at once.
TEXT_AT_ONCE = 4 << 20

#: A-Z count as a-z; a newline stands for everything that ends a piece, a blank for what parts words.
_TABLE = bytes.maketrans(UPPER.encode() + b".,;:!?\x0b\x0c\r\t", UPPER.lower().encode() + b"\n" * 9 + b" ")
_NEXT_WORD = np.uint64(0xD6E8FEB86659FD93)


class Proposals:
    """A bitmap of phrase hashes."""

    def __init__(self, size: int):
        self.size, self.bits = size, np.zeros(size // 8, np.uint8)

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes & np.uint64(self.size - 1)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key's number among the distinct keys, and these."""
    coded = pa.array(keys).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_numpy()


def _hashes(words: pa.Array) -> np.ndarray:
    """A hash per string; none may be empty or hold white space."""
    together = pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words)
    return word_hashes.words(bytes(pc.binary_join(together, "\n")[0].as_buffer()))


def _language_hashes(languages: list[str]) -> np.ndarray:
    """A hash per name, whatever characters it has."""
    return np.array([word_hashes.sequences(word_hashes.words(name.encode().hex()), 1).sum(dtype=np.uint64) for name in languages], np.uint64)


class Words:
    """The words of some texts, in order: ``number`` of each among the distinct ones, and whether it is ``joined`` to the word before.

    Equal words of different languages are different words. By number there are ``spelling``, ``language`` and ``hashes``.
    """

    def __init__(self, texts: list[str], languages: list[str]):
        encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b"\n".join(encoded).translate(_TABLE), np.uint8)
        breaks = data == 10
        inside = ~(breaks | (data == 32))
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate(([0], np.cumsum(ends - starts))).astype(np.int32)
        words = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]).dictionary_encode()
        names = pa.array(languages, pa.string()).dictionary_encode()
        first_words = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in encoded]))
        language = np.repeat(names.indices.to_numpy(), np.diff(first_words))
        self.joined = np.ones(len(starts) + 1, bool)
        self.joined[np.searchsorted(starts, np.flatnonzero(breaks))] = False
        self.joined[-1] = False
        self.number, keys = _numbered(words.indices.to_numpy().astype(np.int64) * len(names.dictionary) + language)
        word, language = keys // len(names.dictionary), keys % len(names.dictionary)
        self.spelling, self.language = words.dictionary.take(pa.array(word)), names.dictionary.take(pa.array(language))
        self.hashes = word_hashes.mix(_hashes(words.dictionary)[word] + _language_hashes(names.dictionary.to_pylist())[language])

    def phrases(self, longest: int, proposed: Proposals | None = None, frequent: Proposals | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Where phrases of 1 to ``longest`` words start, and their hashes, shortest first.

        With ``proposed``, only phrases whose two parts it holds. With ``frequent`` as well, which holds
        the frequent ones of these, it is all phrases that may be frequent: those, and phrases
        with a part that was not proposed if both parts may be frequent.
        """
        starts, hashes = np.arange(len(self.number)), self.hashes[self.number]
        counted = np.ones(len(starts), bool)  # whether ``frequent`` tells about the phrase
        for length in range(1, longest + 1):
            if frequent is not None:
                kept = frequent.holds(hashes) | ~counted
                starts, hashes, counted = starts[kept], hashes[kept], counted[kept]
            yield starts, hashes
            held = np.ones(len(starts), bool) if proposed is None else proposed.holds(hashes)
            useful, known = np.zeros((2, len(self.number) + 1), bool)
            useful[starts] = held if frequent is None else True
            known[starts] = held & counted
            longer = useful[starts] & useful[starts + 1]
            if length == 1:
                longer &= self.joined[starts + 1]
            starts = starts[longer]
            hashes = word_hashes.mix(hashes[longer] * _NEXT_WORD + self.hashes[self.number[starts + length]])
            counted = known[starts] & known[starts + 1]


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of about TEXT_AT_ONCE characters or one text at a time."""
    texts, languages, size = [], [], 0
    for batch in batches:
        for text, language in zip(batch.column("text"), batch.column("lang")):
            texts.append(text.as_py())
            languages.append(language.as_py())
            size += len(texts[-1])
            if size >= TEXT_AT_ONCE:
                yield Words(texts, languages)
                texts, languages, size = [], [], 0
    if texts:
        yield Words(texts, languages)


def _hash_counts(texts: DataFrame, shortest: int, longest: int, least: int, proposed=None) -> DataFrame:
    """The hashes of phrases of ``shortest`` to ``longest`` words that occur ``least`` times, see :meth:`Words.phrases`."""
    def count(batches):
        for words in _portions(batches):
            for length, (_, hashes) in enumerate(words.phrases(longest, proposed and proposed.value), 1):
                if length >= shortest:
                    found = pa.array(hashes.view(np.int64)).value_counts()
                    yield pa.record_batch({"hash": found.field("values"), "count": found.field("counts")})

    return texts.mapInArrow(count, "hash long, count long").groupBy("hash").agg(F.sum("count").alias("count")).where(F.col("count") >= least).select("hash")


def _spelled_counts(texts: DataFrame, longest: int, proposed, frequent) -> DataFrame:
    """Exact counts of all phrases that may be frequent; and of all words of a language, as a null phrase."""
    def count(batches):
        for words in _portions(batches):
            totals = pa.Table.from_arrays([words.language, pa.array(np.bincount(words.number, minlength=len(words.language)))], ["lang", "count"]).group_by("lang").aggregate([("count", "sum")])
            yield pa.record_batch({"lang": totals["lang"].combine_chunks(), "phrase": pa.nulls(len(totals), pa.string()), "count": totals["count_sum"].combine_chunks()})
            before = np.zeros(len(words.number), np.int64)  # number of the phrase less its last word, by start
            for length, (starts, _) in enumerate(words.phrases(longest, proposed.value, frequent.value), 1):
                number, keys = _numbered(before[starts] * len(words.spelling) + words.number[starts + length - 1])
                before[starts] = number
                place = np.empty(len(keys), np.int64)
                place[number] = starts
                spelled = [words.spelling.take(pa.array(words.number[place + k])) for k in range(length)]
                yield pa.record_batch({"lang": words.language.take(pa.array(words.number[place])), "phrase": pc.binary_join_element_wise(*spelled, " "),
                                       "count": pa.array(np.bincount(number, minlength=len(keys)))})

    return texts.mapInArrow(count, "lang string, phrase string, count long").groupBy("lang", "phrase").agg(F.sum("count").alias("count"))


def _held(hashes: DataFrame) -> Proposals:
    """A bitmap of the column ``hash``. Tasks send finished parts of it, so the driver never sees the hashes."""
    hashes, size = checkpointed(hashes), PART_BITS
    while size < min(MOST_BITS, BITS_EACH * hashes.count()):
        size *= 2
    proposals = Proposals(size)
    part = F.expr(f"cast((hash & {size - 1}) div {PART_BITS} as int)")

    def parts(batches):
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, group in batch.groupby("part")["hash"]:
                places = group.to_numpy(np.int64) & (PART_BITS - 1)
                bits = found.setdefault(number, np.zeros(PART_BITS, bool))
                bits[places] = True
        for number, bits in found.items():
            yield pd.DataFrame({"part": [number], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    dealt = hashes.select("hash", part.alias("part")).repartition(max(1, min(64, size // PART_BITS)), "part")
    for row in dealt.mapInPandas(parts, "part int, bits binary").toLocalIterator():
        start = row["part"] * PART_BITS // 8
        proposals.bits[start:start + PART_BITS // 8] |= np.frombuffer(row["bits"], np.uint8)
    return proposals


def frequent_phrases(documents: DataFrame, least: int = 30, longest: int = LONGEST) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs at least ``least`` times in its language.

    ``documents`` has lang and text. Returns lang, phrase (words joined by a blank)
    and count, exact and with overlaps; a row with a null phrase has the number of
    all words of its language. Null languages become ``und``.
    """
    sent = documents.sparkSession.sparkContext.broadcast
    texts = documents.where("text is not null").select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    # The sample only proposes, so whichever rows it takes, the counts are the same.
    sample = texts.where(F.rand(5) * SAMPLE_OF < 1)
    words = checkpointed(_hash_counts(texts, 1, 1, least))
    proposed = sent(_held(words.union(_hash_counts(sample, 2, longest - 1, SAMPLE_LEAST))))
    frequent = sent(_held(words.union(_hash_counts(texts, 2, longest, least, proposed))))
    return _spelled_counts(texts, longest, proposed, frequent).where(F.col("phrase").isNull() | (F.col("count") >= least))


def _cuts(phrases: DataFrame, known: DataFrame) -> DataFrame:
    """Each phrase with the cut in two that scores lowest: a, l, r and score."""
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")
    cuts = (phrases.select("lang", "phrase", "count", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("cut"))
            .select("*", part(F.lit(1), F.col("cut")).alias("left"), part(F.col("cut") + 1, F.size(words) - F.col("cut")).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr("cast(count as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    return cuts.groupBy("lang", "phrase", F.col("count").alias("a")).agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")


def collocations(documents: DataFrame, most: int = 2000, least: int = 30, covered: int = 80) -> DataFrame:
    """The ``most`` phrases of each language whose words hold together best.

    ``documents`` has lang (null: ``und``) and text (null: empty); other columns are
    not read, and repeated rows count as often as they stand there. A phrase of
    two to four words that occurs ``a >= least`` times is cut in two, and
    2,000,000 a / (l + r), rounded down, compares it with its parts' counts l and r;
    the cut that scores lowest counts. Phrases that stand inside a longer frequent one in
    ``covered`` percent of all cases or more are left out. Returns lang, rank (from 1,
    by score, then a, then phrase), phrase, a, l, r, n (all words of the language) and score.
    """
    found = checkpointed(frequent_phrases(documents, least))
    totals = found.where("phrase is null").select("lang", F.col("count").alias("n"))
    known = found.where("phrase is not null")
    words = F.split("phrase", " ")
    longer = known.where(F.size(words) > 2).select("lang", "count", words.alias("words"), F.explode(F.sequence(F.lit(2), F.size(words) - 1)).alias("size"))
    inside = (longer.select("lang", "count", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
              .groupBy("lang", F.array_join(F.slice("words", F.col("start"), F.col("size")), " ").alias("phrase")).agg(F.max("count").alias("longer")))
    scored = (_cuts(known.where(F.size(words) > 1), known).join(inside, ["lang", "phrase"], "left")
              .where(F.expr(f"longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * {covered}")))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # First within parts of a language, so that the last step sorts few rows whatever the language's size.
    parts = Window.partitionBy("lang", "part").orderBy(*order)
    best = (scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(32))).withColumn("rank", F.row_number().over(parts)).where(F.col("rank") <= most)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= most))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def corpus_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 firmest phrases of every language in the corpus."""
    return collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
