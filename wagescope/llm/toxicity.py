"""Toxicity scores between 0 and 1 from a few dense features of each text.

Boosted trees read densities of insulting words, how close these stand to a
second-person pronoun, and the rates of capitals, punctuation and obfuscated
words; isotonic regression turns their output into probabilities. The insult
lexicon is a short list of common words plus word stems learned from labelled
texts, so that languages and slang outside the list are covered. Whole texts are read,
in time that grows with their length, whatever they hold.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import checkpointed, labelled_sample

#: Common insults in English, German, French and Spanish.
INSULTS = frozenset("""
    clown disgusting dumb fool garbage idiot jerk loser moron pathetic scum stupid trash ugly worthless
    abschaum arschloch dumm idiotin trottel versager
    abruti connard débile imbécile ordure raclure
    basura escoria estúpido gilipollas idiota imbécil
""".split())
SECOND_PERSON = frozenset("you your yours u ur du dich dir dein deine ihr tu te toi ton vous votre tú ti usted tus".split())

WORD = re.compile(r"[^\W\d_]+")
#: A digit or symbol between letters, and the word around it.
SYMBOL_INSIDE = re.compile(r"(?<=[a-z])[0-9@$*][a-z]")
OBFUSCATED = re.compile(r"\b[a-z]+[0-9@$*]+[a-z][a-z0-9@$*]*")
LOOKALIKES = str.maketrans("013457@$*", "oieastasu")
#: A learned stem is a whole word's first letters; lengths tried.
STEM_LENGTHS = (4, 5, 6, 8)
#: Words this close to a second-person pronoun count as addressed to the reader.
NEAR = 3
FEATURES = 8


def stems(word: str) -> list[str]:
    return [word[:n] for n in STEM_LENGTHS if len(word) >= n]


def beginnings(learned: dict[str, float]) -> frozenset[str]:
    """The first letters of all insults, listed or learned: few words pass this quick test."""
    return frozenset(w[:STEM_LENGTHS[0]] for w in [*INSULTS, *learned])


def text_features(text: str | None, learned: dict[str, float], starts: frozenset[str]) -> list[float]:
    """The features of one text; all zero for null texts and those without words."""
    lowered = (text or "").lower()
    words = WORD.findall(lowered)
    if not words:
        return [0.0] * FEATURES
    hidden = [w.translate(LOOKALIKES) for w in OBFUSCATED.findall(lowered)] if SYMBOL_INSIDE.search(lowered) else []
    listed, hits, weight = sum(w in INSULTS for w in hidden), [], 0.0
    cut = STEM_LENGTHS[0]
    for place in [p for p, w in enumerate(words) if w[:cut] in starts]:
        word = words[place]
        best = max((learned.get(s, 0.0) for s in stems(word)), default=0.0)
        weight += best
        listed += word in INSULTS
        if best or word in INSULTS:
            hits.append(place)
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(0, p - NEAR):p + NEAR + 1]) for p in hits)
    letters = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    size, count = letters.sum(), len(words)
    return [100.0 * listed / count, 100.0 * weight / count, math.log1p(len(hits)), addressed / max(1, len(hits)),
            letters[65:91].sum() / size, letters[[33, 63]].sum() / size, len(hidden) / count, math.log1p(count)]


def features(text: Column, learned: dict[str, float]) -> Column:
    """Column of :func:`text_features` as an array."""
    starts = beginnings(learned)

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: text_features(t, learned, starts))
    return score(text)


def _count_stems(batches):
    """Texts per stem, all and toxic ones, summed within the task; the empty stem counts all texts."""
    every, toxic = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch["text"], batch["toxic"]):
            found = {s for w in set(WORD.findall((text or "").lower())) for s in stems(w)} | {""}
            every.update(found)
            if label:
                toxic.update(found)
    found = list(every)
    for start in range(0, len(found), 20_000):
        part = found[start:start + 20_000]
        yield pd.DataFrame({"stem": part, "texts": [every[s] for s in part], "toxic": [toxic[s] for s in part]})


def learn_stems(labelled: DataFrame, most: int = 5000) -> dict[str, float]:
    """Word stems that mark toxic texts among ``labelled`` (text, toxic), with their log-odds.

    A stem is kept if so many toxic texts holding it could hardly (1 in 20 over
    all stems tried) come about by chance. At most ``most`` stems are kept, those
    with the clearest evidence first.
    """
    counts = (labelled.mapInPandas(_count_stems, "stem string, texts long, toxic long")
              .groupBy("stem").agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")))
    counts = checkpointed(counts)
    total = counts.where("stem = ''").first()
    if total is None or not 0 < total["toxic"] < total["texts"]:
        return {}
    base = total["toxic"] / total["texts"]
    needed = math.log(20 * counts.count())
    share = F.col("toxic") / F.col("texts")
    term = lambda p, q: F.when(p > 0, p * F.log(p / q)).otherwise(0.0)
    evidence = F.col("texts") * (term(share, F.lit(base)) + term(1 - share, F.lit(1 - base)))
    chosen = (counts.where((F.col("stem") != "") & (share > base)).withColumn("evidence", evidence)
              .where(F.col("evidence") > needed).orderBy(F.desc("evidence"), "stem").limit(most))
    rest = total["texts"] - total["toxic"]
    return {r["stem"]: math.log((r["toxic"] + 0.5) / total["toxic"] / ((r["texts"] - r["toxic"] + 0.5) / rest))
            for r in chosen.collect()}


class ToxicityModel:
    """Fitted stems, trees and calibration; :meth:`score` adds the column ``score``."""

    def __init__(self, learned: dict[str, float], steps: PipelineModel | None, constant: float = 0.0):
        self.learned, self.steps, self.constant = learned, steps, constant

    def score(self, documents: DataFrame) -> DataFrame:
        """``documents`` with ``score``, replaced if present; all rows and other columns stay."""
        if self.steps is None:
            return documents.withColumn("score", F.lit(self.constant))
        trees, calibration = self.steps.stages
        scored = trees.transform(documents.withColumn("_features", array_to_vector(features(F.col("text"), self.learned))))
        scored = scored.withColumn("_raw", vector_to_array("_probability")[1]).drop("_probability", "_features", "_margin", "_class")
        return calibration.transform(scored).drop("_raw", "score").withColumnRenamed("_score", "score")


def fit_toxicity(documents: DataFrame, labels: DataFrame, most_rows: int = 40_000, seed: int = 7) -> ToxicityModel:
    """Learn from the texts of ``documents`` (doc_id, text) that ``labels`` (doc_id, toxic 0/1) marks.

    Fitting uses a sample of about ``most_rows`` labels, chosen by a hash of doc_id;
    that bound is what allows the labels to be sent to every task, so that no text
    is shuffled. All of the sample teaches the lexicon, one half the trees, the
    other the calibration. Labels with a null field are ignored; an id labelled
    twice counts as toxic if either label says so. If a half lacks one of the
    classes, every text gets the share of toxic labels as its score.
    """
    chosen = labelled_sample(labels, "toxic", most_rows, seed).withColumnRenamed("label", "toxic")
    counts = {(r["half"], r["toxic"]): r["count"] for r in chosen.groupBy("half", "toxic").count().collect()}
    if any(not counts.get((half, label)) for half in (0, 1) for label in (0.0, 1.0)):
        toxic = sum(n for (_, label), n in counts.items() if label)
        return ToxicityModel({}, None, toxic / max(1, sum(counts.values())))
    sample = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    learned = learn_stems(sample)
    rows = checkpointed(sample.select("toxic", "half", features(F.col("text"), learned).alias("_features")))
    rows = rows.withColumn("_features", array_to_vector("_features"))
    boosting = GBTClassifier(featuresCol="_features", labelCol="toxic", predictionCol="_class", maxDepth=3, maxIter=12, seed=seed)
    boosting.set(boosting.rawPredictionCol, "_margin")
    boosting.set(boosting.probabilityCol, "_probability")
    trees = boosting.fit(rows.where("half = 1"))
    raw = trees.transform(rows.where("half = 0")).withColumn("_raw", vector_to_array("_probability")[1])
    calibration = IsotonicRegression(featuresCol="_raw", labelCol="toxic", predictionCol="_score").fit(raw)
    return ToxicityModel(learned, PipelineModel([trees, calibration]))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out of training to measure accuracy."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(fold != 0)
    scored = fit_toxicity(documents, labels).score(documents)
    return scored.select("doc_id", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
