"""Byte-level byte-pair encoding and decoding with a given vocabulary.

Spark deals the documents out; each task encodes its words with recursive DuckDB
queries. Every token of a word is a row with its position. A step joins
neighbouring rows with the merge table and contracts each word's leftmost pair
of lowest rank, until no pair is left to merge. Each distinct word is encoded
once. Decoding joins the ids with the vocabulary and joins their bytes in order.

Token ids are kept as little-endian unsigned 32-bit integers in a binary column.
"""

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY = "byte_bpe_50k.tiktoken"
#: Each match is encoded by itself. Texts of ASCII characters alone are split by an equal pattern that runs twice as fast.
SPLIT = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
SPLIT_ASCII = re.compile(r"""'(?:[stmd]|re|ve|ll)| ?[A-Za-z]+| ?[0-9]+| ?[^A-Za-z0-9\t-\r ]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+""")

#: Words per query, pieces and tokens handled at once, and words remembered between batches.
WORDS_AT_ONCE, PIECES_AT_ONCE, TOKENS_AT_ONCE, REMEMBERED = 10_000, 200_000, 200_000, 1_000_000
#: From this many bytes on, a step contracts every occurrence of a word's lowest pair. The result is the
#: same, because merging a pair never makes one of lower rank, but long runs need far fewer steps.
LONG = 100

#: Neighbours that the merge table can join, found anew in every step. ``next`` is the place after a
#: token; an unused place between two words keeps them apart.
PAIRS = """
    from tokens t join tokens n on n.place = t.next join merges m on m.pair = (t.id::bigint << 32) + n.id"""
#: A pair's rank, place and the lengths of its first token and of both stand in one number, lowest rank first.
LEFTMOST = f"""
  (with pairs as (
    select t.word, (m.merged::bigint << 42) + (t.place::bigint << 16) + ((t.next - t.place) << 8) + (n.next - t.place) as pair {PAIRS}
  ), best as (
    select word, min(pair) as pair, (min(pair) >> 16) & 67108863 as place from pairs group by word
  )
  select t.step + 1, t.word, t.place, case when t.place = b.place then t.place + (b.pair & 255)::int else t.next end,
         case when t.place = b.place then (b.pair >> 42)::int else t.id end
  from tokens t join best b on b.word = t.word
  where t.place <> b.place + ((b.pair >> 8) & 255))"""
EVERY = f"""
  (with pairs as (
    select t.word, t.place, t.next as second, n.next as after, m.merged {PAIRS}
  ), best as (
    select word, min(merged) as merged from pairs group by word
  ), chosen as (
    select * from (
      select *, row_number() over (partition by word, run order by place) as turn from (
        select *, sum(apart) over (partition by word order by place) as run from (
          select pairs.*, (lag(second) over (partition by word order by place) is distinct from place)::int as apart
          from pairs join best using (word, merged))))
    where turn % 2 = 1
  )
  select t.step + 1, t.word, t.place, coalesce(c.after, t.next), coalesce(c.merged, t.id)
  from tokens t
  semi join best b on b.word = t.word
  left join chosen c on c.place = t.place
  anti join chosen d on d.second = t.place)"""
ENCODE = """
with recursive tokens(step, word, place, next, id) as (
  select 0::int, word, place, place + 1::int, id from letters
  union all
  {contract}
)
select word, id from tokens join (select word, max(step) as step from tokens group by word) using (word, step) order by place
"""
DECODE = """
select text, string_agg(bytes, '' order by place) as bytes
from ids join vocabulary using (id) group by text order by text
"""


def read_vocabulary(path: str) -> bytes:
    """The rank file: a token in base64 and its rank on each line."""
    with open(path, "rb") as file:
        return file.read()


class Coder:
    """Encodes and decodes texts with one vocabulary; remembers words it has met."""

    def __init__(self, vocabulary: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
        self.letters = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        ranks = self.ranks
        table = [((ranks[t[:k]] << 32) + ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks]
        self.database = duckdb.connect(config={"threads": 1, "memory_limit": "250MB"})
        merges = pd.DataFrame(table, columns=["pair", "merged"], dtype=np.int64).astype({"merged": np.int32})
        # Bytes stand as characters 0-255, so that a token may hold part of a character.
        tokens = pd.DataFrame({"id": list(ranks.values()), "bytes": [t.decode("latin-1") for t in ranks]})
        for name, frame in (("merges", merges), ("vocabulary", tokens)):
            self.database.register("given", frame)
            self.database.execute(f"create table {name} as select * from given")
            self.database.unregister("given")
        self.forget()

    def forget(self) -> None:
        self.known: defaultdict[str, int] = defaultdict()
        self.known.default_factory = self.known.__len__  # a new word gets the next number
        self.flat, self.counts = np.empty(0, np.int32), np.empty(0, np.int64)

    def _merge(self, words: list[bytes], numbers: np.ndarray, contract: str) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of ``words`` in order, each with its word's number."""
        if not words:
            return np.empty(0, np.int32), np.empty(0, np.int32)
        sizes = np.array([len(w) for w in words])
        data = np.frombuffer(b"".join(words), np.uint8)
        places = np.arange(len(data)) + np.repeat(np.arange(len(words)), sizes)
        self.database.register("letters", pd.DataFrame({
            "word": np.repeat(numbers, sizes), "place": places.astype(np.int32), "id": self.letters[data]}))
        found = self.database.execute(ENCODE.format(contract=contract)).fetchnumpy()
        self.database.unregister("letters")
        return np.asarray(found["word"]), np.asarray(found["id"])

    def _learn(self, words: list[str]) -> None:
        """Encode words that are new, in the order of their numbers."""
        flat, counts = [self.flat], [self.counts]
        for start in range(0, len(words), WORDS_AT_ONCE):
            part = [w.encode() for w in words[start:start + WORDS_AT_ONCE]]
            whole = np.array([self.ranks.get(w, -1) for w in part], np.int32)
            long = np.array([len(w) >= LONG for w in part])
            found = [(np.flatnonzero(whole >= 0).astype(np.int32), whole[whole >= 0])]
            for contract, chosen in ((LEFTMOST, (whole < 0) & ~long), (EVERY, (whole < 0) & long)):
                numbers = np.flatnonzero(chosen).astype(np.int32)
                found.append(self._merge([part[k] for k in numbers], numbers, contract))
            numbers, ids = map(np.concatenate, zip(*found))
            flat.append(ids[np.argsort(numbers, kind="stable")])
            counts.append(np.bincount(numbers, minlength=len(part)))
        self.flat, self.counts = np.concatenate(flat), np.concatenate(counts)

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text; none for null and empty texts."""
        out, waiting, pieces = [], [], 0
        for k, text in enumerate(texts):
            text = text or ""
            found = (SPLIT_ASCII if text.isascii() else SPLIT).findall(text)
            waiting.append(np.fromiter(map(self.known.__getitem__, found), np.int64, len(found)))
            pieces += len(found)
            if pieces >= PIECES_AT_ONCE or k == len(texts) - 1:
                self._learn(list(self.known)[len(self.counts):])
                starts = np.cumsum(self.counts) - self.counts
                for words in waiting:
                    sizes = self.counts[words]
                    places = np.arange(sizes.sum()) + np.repeat(starts[words] - np.cumsum(sizes) + sizes, sizes)
                    out.append(self.flat[places].astype("<u4").tobytes())
                waiting, pieces = [], 0
                if len(self.known) > REMEMBERED:
                    self.forget()
        return out

    def decode(self, encoded: list[bytes | None]) -> list[bytes]:
        """The bytes that each sequence of ids stands for."""
        out, start = [b""] * len(encoded), 0
        sizes = np.array([len(e or b"") // 4 for e in encoded], np.int64)
        while start < len(encoded):
            end = max(start + 1, int(np.searchsorted(np.cumsum(sizes[start:]), TOKENS_AT_ONCE)) + start)
            ids = np.frombuffer(b"".join(e or b"" for e in encoded[start:end]), "<u4")
            self.database.register("ids", pd.DataFrame({
                "text": np.repeat(np.arange(start, end), sizes[start:end]), "place": np.arange(len(ids)), "id": ids}))
            for text, characters in self.database.execute(DECODE).fetchall():
                out[text] = characters.encode("latin-1")
            self.database.unregister("ids")
            start = end
        return out


@lru_cache(maxsize=2)
def _coder(vocabulary: bytes) -> Coder:
    return Coder(vocabulary)


def encode(text: Column, vocabulary: bytes) -> Column:
    """Token ids of a text column as a binary column; null and empty texts have none."""
    @F.pandas_udf("binary")
    def to_ids(texts: pd.Series) -> pd.Series:
        return pd.Series(_coder(vocabulary).encode(texts.tolist()), dtype=object)
    return to_ids(text)


def decode(ids: Column, vocabulary: bytes) -> Column:
    """The bytes that a column made by :func:`encode` stands for; null ids give no bytes."""
    @F.pandas_udf("binary")
    def to_bytes(ids: pd.Series) -> pd.Series:
        return pd.Series(_coder(vocabulary).decode(ids.tolist()), dtype=object)
    return to_bytes(ids)


def encode_and_decode(text: Column, vocabulary: bytes) -> Column:
    """A struct of the ``ids`` of :func:`encode` and the bytes ``decoded`` from them, made by one worker.

    The coder and the words it remembers go when the task ends, so that idle workers hold no memory.
    """
    @F.pandas_udf("ids binary, decoded binary")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = Coder(vocabulary)
        try:
            for texts in batches:
                ids = coder.encode(texts.tolist())
                yield pd.DataFrame({"ids": pd.Series(ids, dtype=object), "decoded": pd.Series(coder.decode(ids), dtype=object)})
        finally:
            coder.database.close()
            del coder
            pa.default_memory_pool().release_unused()
    return both(text)


def default_vocabulary() -> bytes:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


def encode_documents(documents: DataFrame, vocabulary: bytes) -> DataFrame:
    """``doc_id``, ``ids``, ``n_tokens`` and ``decoded`` (the bytes read back from the ids) of every row."""
    coded = documents.select("doc_id", encode_and_decode(F.col("text"), vocabulary).alias("coded"))
    return coded.select("doc_id", "coded.ids", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"), "coded.decoded")


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document with digests of its ids and of the bytes they decode to."""
    coded = encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), default_vocabulary())
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
