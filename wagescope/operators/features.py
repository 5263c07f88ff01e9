"""Model features built from curated postings and skills.

Everything here is per curated posting row (repeats kept) and stays in one
Spark plan: the skill vocabulary is a one-row aggregate (an array bounded by
the number of distinct skill names) attached by broadcast, so skill flags are
computed with higher-order functions instead of a driver-side loop.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.attributes import role_level
from ..functions.salary import annualized, clipped
from ..schemas import ROW
from ..session import checkpointed
from .frames import attach_row
from .skills import skill_lists

# Categorical model inputs, encoded as 0-based codes in sorted value order.
CATEGORY_COLUMNS = ["JobTitle", "RoleLevel", "Location", "Industry", "RemoteType"]
# Categories whose values come from a small fixed set (curation rules or the
# fixed-size industry lookup); their distinct values are ranked in one sort.
SMALL_DOMAIN_COLUMNS = ["RoleLevel", "Industry", "RemoteType"]
# Role levels that curation gives to postings.
LEVELS = ["Junior", "Mid", "Senior"]
# Stand-in string for a missing category before encoding.
MISSING_CATEGORY = "nan"
# Training target bounds.
CAP_LOW, CAP_HIGH = 20000, 400000
# Code given to a category value never seen when the codes were fitted.
UNSEEN_CODE = -1
# Number of hash buckets used to rank rows within a class without one task per class.
SPLIT_BUCKETS = 1024


def encoded_name(column: str) -> str:
    return f"{column}_Encoded"


def skill_flag_name(skill: str) -> str:
    return f"Has_{skill}"


def annualize_salary(postings: DataFrame) -> DataFrame:
    """Adds SalaryMid_Normalized: SalaryMid x 2080 (hourly) or x 12 (monthly), else as is."""
    return postings.withColumn(
        "SalaryMid_Normalized",
        annualized(F.col("SalaryMid"), F.col("CompensationType")).cast("bigint"))


def cap_salary(annualized_postings: DataFrame) -> DataFrame:
    """Keeps the yearly salary as SalaryMid_Normalized_Original and clips SalaryMid_Normalized."""
    original = F.col("SalaryMid_Normalized")
    return (annualized_postings.withColumn("SalaryMid_Normalized_Original", original)
            .withColumn("SalaryMid_Normalized", clipped(original, CAP_LOW, CAP_HIGH)))


def vocabulary_row(skills: DataFrame) -> DataFrame:
    """One row with ``vocabulary``: sorted distinct non-empty trimmed skill pieces."""
    pieces = (skills.select(F.explode(F.split(F.col("Skills"), ",")).alias("_piece"))
              .select(F.trim(F.col("_piece")).alias("_s")))
    return pieces.where(F.col("_s") != "").agg(
        F.array_sort(F.collect_set("_s")).alias("vocabulary"))


def present_skills(all_skills: Column, vocabulary: Column) -> Column:
    """Vocabulary skills that occur as a substring of the comma-joined list (sorted)."""
    return F.filter(vocabulary, lambda s: F.coalesce(F.instr(all_skills, s) > 0, F.lit(False)))


def skill_presence(skills: DataFrame, vocabulary: DataFrame | Column) -> DataFrame:
    """(PostingID, present_skills) for postings with at least one skill.

    Vocabulary entries contain no comma, so an entry occurs in a posting's
    comma-joined skill list exactly when it occurs inside one of its skill
    names. The test therefore runs once per distinct skill name, and each
    posting collects a set bounded by the vocabulary, however many links it has.
    ``vocabulary`` is a one-row frame with a ``vocabulary`` column
    (:func:`vocabulary_row`) or an array column such as a literal.
    """
    names = skills.select("Skills").distinct()
    if isinstance(vocabulary, DataFrame):
        names, vocabulary = attach_row(names, vocabulary), F.col("vocabulary")
    hits = names.select("Skills", present_skills(F.col("Skills"), vocabulary).alias("_hits"))
    pairs = skills.select("PostingID", "Skills").distinct()
    return (pairs.join(hits, "Skills")
            .select("PostingID", F.explode("_hits").alias("_skill"))
            .groupBy("PostingID").agg(F.array_sort(F.collect_set("_skill")).alias("present_skills")))


def skill_indicators(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """Per posting row: the vocabulary and the vocabulary skills it has (sorted)."""
    vocab = vocabulary_row(skills)
    presence = skill_presence(skills, vocab)
    out = attach_row(postings.join(presence, "PostingID", "left"), vocab)
    return out.withColumn("present_skills",
                          F.coalesce(F.col("present_skills"), F.array().cast("array<string>")))


def prepare_features(postings: DataFrame, skills_ordered: DataFrame) -> DataFrame:
    """Unencoded training table: categories, skill list, skill flags and yearly salary.

    Keeps every input column (for example ``_row``) plus AllSkills,
    vocabulary, present_skills and SalaryMid_Normalized (not capped).
    """
    with_lists = postings.join(skill_lists(skills_ordered), "PostingID", "left")
    return annualize_salary(skill_indicators(with_lists, skills_ordered))


def model_inputs(postings: DataFrame, skills: DataFrame) -> DataFrame:
    """What the forests need per posting row: skill flags and the yearly and capped salary."""
    return cap_salary(annualize_salary(skill_indicators(postings, skills)))


def dense_ranks(values: DataFrame, column: str, rank: str, partitions: int) -> DataFrame:
    """0-based rank of each (distinct) value of ``column`` in ascending order.

    The values are range-partitioned and sorted in parallel; each range
    partition counts its rows, the counts (one row per partition) give every
    partition its offset, and a row's rank is its offset plus its position
inside the partition. No task sorts all values. The partitioned values are stored
    once, because range boundaries are sampled and a second evaluation may differ.
    """
    ranged = checkpointed(values.repartitionByRange(partitions, column)
                          .withColumn("_part", F.spark_partition_id()))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy(column)
    return (ranged.join(F.broadcast(offsets), "_part")
            .select(column, (F.col("_offset") + F.row_number().over(inside) - 1).cast("int").alias(rank)))


def fit_category_codes(postings: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """(value, code) for one category column: 0-based rank among its distinct values.

    Values compare as binary strings, which is Unicode code-point order.
    Open-ended columns (titles, locations) are ranked with :func:`dense_ranks`;
    small fixed domains with one window over their few distinct values.
    """
    values = (postings.select(F.coalesce(F.col(column), F.lit(MISSING_CATEGORY)).alias("value"))
              .distinct())
    if column in SMALL_DOMAIN_COLUMNS and partitions is None:
        return values.select("value", (F.row_number().over(Window.orderBy("value")) - 1)
                             .cast("int").alias("code"))
    parts = partitions or postings.sparkSession.sparkContext.defaultParallelism
    return dense_ranks(values, "value", "code", parts)


def fit_all_category_codes(postings: DataFrame) -> dict[str, DataFrame]:
    return {c: fit_category_codes(postings, c) for c in CATEGORY_COLUMNS}


def apply_category_codes(df: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """Adds ``<column>_Encoded`` for each category; unseen values get :data:`UNSEEN_CODE`."""
    out = df
    for column in CATEGORY_COLUMNS:
        key = f"_key_{column}"
        table = codes[column].select(F.col("value").alias(key), F.col("code").alias(encoded_name(column)))
        out = (out.withColumn(key, F.coalesce(F.col(column), F.lit(MISSING_CATEGORY)))
               .join(table, key, "left").drop(key)
               .withColumn(encoded_name(column),
                           F.coalesce(F.col(encoded_name(column)), F.lit(UNSEEN_CODE))))
    return out


def encode_categories(postings: DataFrame) -> DataFrame:
    """Per posting row the five category codes, fitted on all the given rows."""
    return apply_category_codes(postings, fit_all_category_codes(postings))


def request_inputs(requests: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Salary requests (job_title, location, role_level) with the columns that a posting gives the models.

    A level that postings do not have is read off the title. Requests say nothing of industry, remote work and
    skills: they count as unknown, on site and none.
    """
    level = F.initcap("role_level")
    return (requests.withColumns({
        "JobTitle": F.col("job_title"), "Location": F.col("location"),
        "RoleLevel": F.when(level.isin(LEVELS), level).otherwise(role_level(F.concat_ws(" ", "role_level", "job_title"))),
        "Industry": F.lit(None).cast("string"), "RemoteType": F.lit("On-site"), "present_skills": F.array().cast("array<string>"),
        "vocabulary": F.array(*[F.lit(s) for s in vocabulary]).cast("array<string>")}))


def feature_array(vocabulary: Column) -> Column:
    """Five category codes followed by one 0/1 flag per vocabulary skill, as doubles."""
    codes = F.array(*[F.coalesce(F.col(encoded_name(c)), F.lit(0)).cast("double")
                      for c in CATEGORY_COLUMNS])
    present = F.coalesce(F.col("present_skills"), F.array().cast("array<string>"))
    flags = F.transform(F.coalesce(vocabulary, F.array().cast("array<string>")),
                        lambda s: F.when(F.array_contains(present, s), 1.0).otherwise(0.0))
    return F.concat(codes, flags)


def assemble_features(encoded: DataFrame, vocabulary_column: str = "vocabulary") -> DataFrame:
    """Adds ``features`` (array of doubles) and ``feature_vector`` (ML vector)."""
    out = encoded.withColumn("features", feature_array(F.col(vocabulary_column)))
    return out.withColumn("feature_vector", array_to_vector(F.col("features")))


def feature_names(vocabulary: list[str]) -> list[str]:
    return [encoded_name(c) for c in CATEGORY_COLUMNS] + [skill_flag_name(s) for s in vocabulary]


def _unit_hash(seed: int, *cols: str) -> Column:
    """A uniform value in [0, 1) from a hash of the given columns and the seed."""
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))


def train_test_split(df: DataFrame, target: str = "SalaryMid_Normalized",
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Rows with a non-null target, each marked 'train' or 'test'.

    The split hashes PostingID with the seed, so it depends only on the row's
    values and never on partitioning; all versions of a posting fall on the
    same side.
    """
    rows = df.where(F.col(target).isNotNull())
    return rows.withColumn("split", F.when(_unit_hash(seed, "PostingID") < test_share, "test")
                           .otherwise("train"))


def stratified_split(df: DataFrame, label_col: str = "CompensationType",
                     test_share: float = 0.2, seed: int = 42,
                     order_col: str = ROW) -> DataFrame:
    """Rows with a non-null label, with ``label`` (0-based sorted rank) and ``split``.

    Each class gets round(test_share x rows) test rows: the rows with the
    smallest hash of (PostingID, seed), ties broken by ``order_col``. Ranking
    within a class is spread over hash buckets: bucket row counts (a small
    table) give each bucket's offset, and rows are numbered inside their
    (class, bucket), so no single task sorts a whole class.
    """
    rows = df.where(F.col(label_col).isNotNull())
    h = F.xxhash64(F.col("PostingID"), F.lit(seed))
    rows = rows.withColumn("_h", h).withColumn("_b", F.pmod(F.col("_h"), F.lit(SPLIT_BUCKETS)))
    buckets = rows.groupBy(label_col, "_b").agg(F.count(F.lit(1)).alias("_n"))
    in_class = Window.partitionBy(label_col)
    before = in_class.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        label_col, "_b",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.round(F.sum("_n").over(in_class) * F.lit(test_share), 0).cast("bigint").alias("_k"))
    classes = buckets.select(label_col).distinct().select(
        label_col, (F.dense_rank().over(Window.orderBy(label_col)) - 1).cast("int").alias("label"))
    inside = Window.partitionBy(label_col, "_b").orderBy("_h", order_col)
    ranked = (rows.join(F.broadcast(buckets), [label_col, "_b"])
              .join(F.broadcast(classes), label_col)
              .withColumn("_rank", F.col("_offset") + F.row_number().over(inside)))
    return (ranked.withColumn("split", F.when(F.col("_rank") <= F.col("_k"), "test").otherwise("train"))
            .drop("_h", "_b", "_offset", "_k", "_rank"))
