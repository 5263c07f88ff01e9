"""Credentials in documents, with false positives removed by a random forest.

Candidates are long strings of key characters, and whatever is assigned to a name
like password, secret, token or key. A forest trained on labelled findings judges them by length, character transitions, how much of
them ordinary words cover, the document's path and the neighbouring words.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .common import ascii_lower, checkpointed

#: A name that speaks of a credential, and the sign that assigns a value to it; a type may stand between them.
ASSIGNMENT = (r"(?<![\w./+-])(?=[\w./+-]*?(?i:pass|pwd|secret|token|key|credential))[\w./+-]++[\"'`\])]{0,3}[ \t]*+"
              r"(?::[ \t]*+[\w.\[\]]++[ \t]++=(?=[ \t])|[:=]{1,3}>?)[ \t]*+")
#: Where a value without quotation marks ends before white space: at the next assignment or at closing marks.
VALUE_END = r"[&,;][\w.-]++=|[\"'`.,;)\]}>]++(?:\s|\z)"
#: The assigned value, in quotation marks or not, or else at least 16 characters of keys and encoded data.
CANDIDATE = (rf"({ASSIGNMENT})(?:(\")((?:[^\"\\\r\n]|\\.)++)(?=\")|(')((?:[^'\\\r\n]|\\.)++)(?=')|([\"']?)((?:(?!{VALUE_END})\S)++))"
             r"|((?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,})")
#: Set around candidates to cut them out; Unicode reserves this character for such internal use.
MARK = "\ufdd0"
MARKED = f"$1$2$4$6{MARK}$3$5$7$8{MARK}"
#: A word of the running text: letters alone, between white space or punctuation, so that no part of a key counts.
WORD = r"(?<![^\s\"'(])\p{L}{3,}(?=[\s.,;:!?)\"']|\z)"
#: A word is in the dictionary if at least so many documents hold it; a key made of letters is in fewer.
LEAST_DOCUMENTS = 5
#: Characters looked at on either side.
AROUND = 40
NUMBERS = ["length", "transitions", "digits", "variety", "coverage"]


def dictionary(documents: DataFrame) -> DataFrame:
    """The words, in lower case, that at least ``LEAST_DOCUMENTS`` of the ``documents`` (text) hold in one spelling or another."""
    found = F.array_distinct(F.regexp_extract_all("text", F.lit(WORD), 0))
    return (documents.select(F.explode(found).alias("spelling")).groupBy("spelling").agg(F.count("*").alias("n"))
            .groupBy(ascii_lower(F.col("spelling")).alias("word")).agg(F.sum("n").alias("n"))
            .where(F.col("n") >= LEAST_DOCUMENTS).select("word"))


def find_candidates(documents: DataFrame) -> DataFrame:
    """Every occurrence of a candidate string in the documents (doc_id, path, text), with its features.

    Returns doc_id, path, place (from 1), candidate, the numeric features and
    ``context``: words beside this occurrence and parts of the path. Coverage is the
    share of a candidate that words of the corpus' :func:`dictionary` make up. Null
    texts have no candidates, repeated rows have theirs repeated, and a text may
    have any length and hold any number of them.
    """
    # Odd parts are candidates, even ones the text between them.
    parts = F.split(F.regexp_replace(F.translate("text", MARK, "\ufffd"), F.lit(CANDIDATE), F.lit(MARKED)), MARK)
    cut = (documents.select("doc_id", "path", parts.alias("parts")).where(F.size("parts") > 1)
           .withColumn("text_row", F.monotonically_increasing_id()))
    part = lambda k: F.get("parts", k)

    def occurrence(k):
        # No candidate is empty, so 2 * AROUND parts hold AROUND characters; mostly the nearest one does.
        before = F.when(F.length(part(k - 1)) >= AROUND, part(k - 1)).otherwise(
            F.array_join(F.slice("parts", F.greatest(k - 2 * AROUND + 1, F.lit(1)), F.least(k, F.lit(2 * AROUND))), ""))
        after = F.when(F.length(part(k + 1)) >= AROUND, part(k + 1)).otherwise(F.array_join(F.slice("parts", k + 2, F.lit(2 * AROUND)), ""))
        return F.struct(k.alias("number"), F.length(part(k - 1)).alias("gap"), part(k).alias("candidate"),
                        F.right(before, F.lit(AROUND)).alias("before"), F.left(after, F.lit(AROUND)).alias("after"))

    found = cut.select("doc_id", "path", "text_row", F.inline(F.transform(F.sequence(F.lit(1), F.size("parts") - 2, F.lit(2)), occurrence)))
    so_far = Window.partitionBy("text_row").orderBy("number").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = (found.withColumn("place", (F.sum(F.col("gap") + F.length("candidate")).over(so_far) - F.length("candidate") + 1).cast("int"))
             .select("doc_id", "path", "place", "candidate", "before", "after"))
    found = checkpointed(found)
    words = lambda text: F.regexp_extract_all(ascii_lower(text), F.lit(r"\p{L}{2,}"), 0)
    near = F.concat(F.transform(F.slice(F.reverse(words(F.col("before"))), 1, 3), lambda w: F.concat(F.lit("before:"), w)),
                    F.transform(F.slice(words(F.col("after")), 1, 2), lambda w: F.concat(F.lit("after:"), w)),
                    F.transform(F.split(F.coalesce("path", F.lit("")), r"[/\\.]"), lambda p: F.concat(F.lit("path:"), p)))
    parts = found.select("candidate").distinct().select("candidate", F.explode(words(F.col("candidate"))).alias("word"))
    covered = parts.join(dictionary(documents), "word").groupBy("candidate").agg(F.sum(F.length("word")).alias("covered"))
    size = F.length("candidate")
    kind = r"(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"
    return (found.join(covered, "candidate", "left")
            .select("doc_id", "path", "place", "candidate", size.cast("double").alias("length"),
                    (F.regexp_count("candidate", F.lit(kind)) / size).alias("transitions"),
                    (F.regexp_count("candidate", F.lit("[0-9]")) / size).alias("digits"),
                    (F.size(F.array_distinct(F.split("candidate", ""))) / size).alias("variety"),
                    (F.coalesce("covered", F.lit(0)) / size).alias("coverage"), near.alias("context")))


def train(candidates: DataFrame, labels: DataFrame, most_rows: int = 50_000, seed: int = 3) -> PipelineModel:
    """A forest fitted to ``labels`` (doc_id, candidate, secret 0/1), at most about ``most_rows`` of them."""
    known = labels.where("secret is not null").select("doc_id", "candidate", F.col("secret").cast("double").alias("secret"))
    share = min(1.0, most_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", "candidate"), F.lit(1_000_000)) < F.lit(1_000_000 * share))
    forest = RandomForestClassifier(featuresCol="features", labelCol="secret", numTrees=30, maxDepth=6, seed=seed)
    steps = [HashingTF(inputCol="context", outputCol="words", numFeatures=256, binary=True),
             VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features"), forest]
    return Pipeline(stages=steps).fit(checkpointed(candidates.join(chosen, ["doc_id", "candidate"])))


def scan_secrets(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Every candidate in ``documents`` (doc_id, path, text) with the forest's judgement of that place.

    Returns doc_id, place, candidate, score (0 to 1) and secret (score of at least
    0.5). If no labelled finding occurs in the documents, nothing can be ruled out
    and every candidate has score 1.
    """
    candidates = checkpointed(find_candidates(documents))
    columns = ["doc_id", "place", "candidate", "score", (F.col("score") >= 0.5).alias("secret")]
    if candidates.join(labels.where("secret is not null"), ["doc_id", "candidate"]).isEmpty():
        return candidates.withColumn("score", F.lit(1.0)).select(*columns)
    judged = train(candidates, labels).transform(candidates).withColumn("chances", vector_to_array("probability"))
    return judged.withColumn("score", F.coalesce(F.get("chances", F.lit(1)), F.lit(0.0))).select(*columns)
