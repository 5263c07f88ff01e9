"""Single texts of extreme length and content; all of them, and the keys in them, are made up for the tests."""

import random
import time

from pyspark.sql import functions as F

from wagescope.llm import line_dedup, secrets, toxicity


def test_toxicity_features_take_time_in_proportion():
    began = time.process_time()
    for text in ("7" * 1_000_000, "*$@" * 300_000, "a1" * 500_000, "ab" * 500_000, "$a" * 500_000 + "!", "a" + "0" * 1_000_000):
        found = toxicity.text_features(text + " hey you idiot", {}, toxicity.beginnings({}))
        assert len(found) == toxicity.FEATURES and found[0] > 0
    assert time.process_time() - began < 30


def test_every_candidate_of_a_crowded_text_is_found(spark):
    keys = [f"{k:020d}" for k in range(100_000)]
    text = " ".join(keys) + " é" + "x" * 100_000
    documents = spark.createDataFrame([(1, "f", text), (1, "f", text), (2, None, None)], "doc_id long, path string, text string")
    found = secrets.find_candidates(documents)
    assert found.count() == 2 * (len(keys) + 1)
    right = found.where((F.col("place") == F.col("candidate").try_cast("long") * 21 + 1) & (F.length("candidate") == 20))
    assert right.count() == 2 * len(keys)
    assert secrets.find_candidates(documents.limit(0)).collect() == []


def test_random_lines_around_the_limits(spark):
    """Lines of 39 and 40 characters in 4 to 6 documents, against a plain count."""
    rng = random.Random(12)
    lines = [rng.choice("aé") * (rng.choice([39, 40]) - 3) + f"{k:03d}" for k in range(60)]
    texts = {doc: "\n".join(rng.choice([" ", ""]) + rng.choice(lines) for _ in range(5)) for doc in range(60)}
    holders = {line: {d for d, t in texts.items() if line in map(str.strip, t.split("\n"))} for line in lines}
    assert {len(h) for h in holders.values()} >= {4, 5, 6}
    stays = lambda doc, line: len(line) < 40 or len(holders[line]) < 5 or doc == max(holders[line])
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(7)
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_lines(documents).collect()}
    assert got == {d: "\n".join(x for x in t.split("\n") if stays(d, x.strip())) for d, t in texts.items()}
