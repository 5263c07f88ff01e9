"""Analytics over a predictions table (one row per curated posting row).

A predictions table has PostingID, PredictedSalary, PredictedSalaryLower,
PredictedSalaryUpper, ActualSalaryYearly, Industry, RoleLevel,
PredictedCompType, PredictedCompTypeConfidence, ConfidenceScore and
ModelVersion, optionally with ``_row`` (the posting's raw order). Filters
apply to the curated postings; predictions are restricted to postings that
pass them with a semi join on PostingID.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import PREDICTION_COLUMNS, ROW
from .filters import Filters, apply_filters, restrict_to_postings
from .frames import attach_row

# A yearly salary below this is not plausible for accuracy and gap analysis.
MIN_PLAUSIBLE = 10000
# The prediction listing keeps predicted and actual salaries within these bounds.
LIST_LOW, LIST_HIGH = 10000, 500000
# Relative gap (percent) beyond which an industry over- or under-pays.
GAP_THRESHOLD = 5.0
# Residuals more than this far below the prediction form their own band.
FAR_BELOW = -10000
# Gap categories in display order.
GAP_CATEGORIES = ["Overpaying", "Competitive", "Underpaying"]



def _pred():
    return F.col("PredictedSalary")


def _actual():
    return F.col("ActualSalaryYearly")


def enrich_predictions(predictions: DataFrame, postings: DataFrame) -> DataFrame:
    """Add the posting attributes a predictions table lacks (Industry, RoleLevel, CompensationType).

    A posting listed several times contributes its first row in raw order (or
    any row when the postings carry no order), so predictions are never multiplied.
    """
    wanted = [c for c in ("Industry", "RoleLevel", "CompensationType") if c not in predictions.columns]
    if not wanted:
        return predictions
    order = ROW if ROW in postings.columns else "PostingID"
    first = (postings.groupBy("PostingID")
             .agg(F.min_by(F.struct(*wanted), F.col(order)).alias("_attrs"))
             .select("PostingID", *[F.col(f"_attrs.{c}").alias(c) for c in wanted]))
    return predictions.join(first, "PostingID", "left")


def list_predictions(predictions: DataFrame, postings: DataFrame,
                     f: Filters | None = None, keep_order: bool = False) -> DataFrame:
    """Predictions whose own posting row passes ``f`` and whose salaries lie in [10000, 500000].

    Where both tables carry ``_row``, each version of an advert is judged by itself.
    """
    if ROW in predictions.columns and ROW in postings.columns:
        chosen = predictions.join(apply_filters(postings, f).select(ROW), ROW, "left_semi")
    else:
        chosen = restrict_to_postings(predictions, postings, f)
    kept = chosen.where(
        _pred().between(LIST_LOW, LIST_HIGH) & _actual().between(LIST_LOW, LIST_HIGH))
    extra = [ROW] if keep_order and ROW in predictions.columns else []
    return kept.select(*PREDICTION_COLUMNS, *extra)


def prediction_accuracy(predictions: DataFrame, postings: DataFrame,
                        f: Filters | None = None) -> DataFrame:
    """MAE, MAPE (percent), R squared and count of plausible predictions; zeros when empty.

    One aggregation pass: the total sum of squares is the population variance
    of the actuals times their count.
    """
    return _accuracy(restrict_to_postings(predictions, postings, f).where(
        (_actual() >= MIN_PLAUSIBLE) & (_pred() >= MIN_PLAUSIBLE)))


def _accuracy(rows: DataFrame, *keys: str) -> DataFrame:
    actual, pred = _actual().cast("double"), _pred().cast("double")
    err = F.abs(pred - actual)
    agg = rows.groupBy(*keys).agg(F.avg(err).alias("mae"),
                                  F.avg(F.lit(100.0) * err / actual).alias("mape"),
                                  F.sum((actual - pred) * (actual - pred)).alias("_ss_res"),
                                  (F.var_pop(actual) * F.count(F.lit(1))).alias("_ss_tot"),
                                  F.count(F.lit(1)).alias("count"))
    r2 = F.when(F.col("_ss_tot") > 0, F.lit(1.0) - F.col("_ss_res") / F.col("_ss_tot")).otherwise(0.0)
    return agg.select(*keys, F.coalesce("mae", F.lit(0.0)).alias("mae"),
                      F.coalesce("mape", F.lit(0.0)).alias("mape"),
                      F.coalesce(r2, F.lit(0.0)).alias("r2"), "count")


def gap_rows(predictions: DataFrame, postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """Restricted predictions with a real industry and plausible salaries."""
    industry = F.col("Industry")
    return restrict_to_postings(predictions, postings, f).where(
        industry.isNotNull() & ~industry.isin("", "Unknown")
        & (_actual() >= MIN_PLAUSIBLE) & (_pred() >= MIN_PLAUSIBLE))


def industry_accuracy(predictions: DataFrame, postings: DataFrame, f: Filters | None = None) -> DataFrame:
    """:func:`prediction_accuracy` of the gap rows of every industry."""
    return _accuracy(gap_rows(predictions, postings, f), "Industry")


def gap_category() -> Column:
    """Whether ``GapPct``, pay above the expected in percent, is over, under or within the threshold."""
    return (F.when(F.col("GapPct") > GAP_THRESHOLD, F.lit("Overpaying"))
            .when(F.col("GapPct") < -GAP_THRESHOLD, F.lit("Underpaying"))
            .otherwise(F.lit("Competitive")))


def modal_role_level(predictions: DataFrame, postings: DataFrame,
                     f: Filters | None = None) -> DataFrame:
    """Per industry of the gap rows: the most common non-null RoleLevel (ties: first by name)."""
    return (gap_rows(predictions, postings, f).groupBy("Industry")
            .agg(F.mode("RoleLevel", deterministic=True).alias("RoleLevel")))


def prediction_gaps(predictions: DataFrame, postings: DataFrame,
                    f: Filters | None = None) -> DataFrame:
    """Per industry: mean predicted and actual salary, modal level, gap and category."""
    per_industry = (gap_rows(predictions, postings, f).groupBy("Industry")
                    .agg(F.avg(_pred()).alias("PredictedSalary"),
                         F.avg(_actual()).alias("SalaryMid"),
                         F.mode("RoleLevel", deterministic=True).alias("RoleLevel")))
    gap = F.col("SalaryMid") - F.col("PredictedSalary")
    pct = F.try_divide(F.lit(100.0) * gap, F.col("SalaryMid"))
    return (per_industry.withColumn("Gap", gap).withColumn("GapPct", pct)
            .withColumn("Category", gap_category())
            .select("Industry", "PredictedSalary", "SalaryMid", "RoleLevel", "Gap", "GapPct", "Category")
            .orderBy(F.desc(F.abs("GapPct")), "Industry"))


def gap_category_counts(gaps: DataFrame) -> DataFrame:
    """Number of industries per gap category, in display order, zeros included."""
    counts = gaps.agg(*[F.count_if(F.col("Category") == c).alias(f"c{i}")
                        for i, c in enumerate(GAP_CATEGORIES)])
    stack = ", ".join(f"{i}, '{c}', c{i}" for i, c in enumerate(GAP_CATEGORIES))
    return (counts.selectExpr(f"stack({len(GAP_CATEGORIES)}, {stack}) AS (_pos, name, value)")
            .orderBy("_pos").select("name", "value"))


def top_gaps(gaps: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` industries with the largest relative gap."""
    return gaps.orderBy(F.desc(F.abs("GapPct")), "Industry").limit(n)


def prediction_residuals(predictions: DataFrame, postings: DataFrame,
                         f: Filters | None = None, n: int | None = 1000) -> DataFrame:
    """Residuals of the first ``n`` listed predictions in posting order (None: of all), sorted by prediction."""
    listed = list_predictions(predictions, postings, f, keep_order=True)
    order = ROW if ROW in listed.columns else "PostingID"
    first = listed if n is None else listed.orderBy(order).limit(n)
    predicted, actual = _pred().cast("double"), _actual().cast("double")
    gap = actual - predicted
    band = (F.when(gap > 0, F.lit("actual_above"))
            .when(gap < FAR_BELOW, F.lit("actual_far_below"))
            .otherwise(F.lit("near")))
    return (first.select(F.col("PostingID").alias("postingId"), predicted.alias("predicted"),
                         actual.alias("actual"), gap.alias("gap"),
                         F.try_divide(F.lit(100.0) * gap, actual).alias("gap_pct"),
                         band.alias("band"), F.col(order).alias("_order"))
            .orderBy("predicted", "_order").drop("_order"))


def validate_predictions(predictions: DataFrame, postings: DataFrame) -> DataFrame:
    """One row: prediction rows, posting rows, predictions naming no posting, passed."""
    counts = predictions.agg(F.count(F.lit(1)).alias("prediction_rows"))
    posting_rows = postings.agg(F.count(F.lit(1)).alias("posting_rows"))
    unknown = (predictions.join(postings.select("PostingID"), "PostingID", "left_anti")
               .agg(F.count(F.lit(1)).alias("unknown_ids")))
    out = attach_row(attach_row(counts, posting_rows), unknown)
    return out.select("prediction_rows", "posting_rows", "unknown_ids",
                      ((F.col("prediction_rows") == F.col("posting_rows"))
                       & (F.col("unknown_ids") == 0)).alias("passed"))


def salary_model_metrics(scored: DataFrame, prediction: str = "prediction",
                         target: str = "SalaryMid_Normalized", split: str = "split") -> DataFrame:
    """Train and test MAE, test MAPE (percent) and test R squared of salary predictions.

    ``scored`` has the target, the prediction and a 'train' / 'test' split
    column; rows with a null target are left out. Metrics of an empty set are null.
    """
    rows = scored.where(F.col(target).isNotNull())
    y, p = F.col(target).cast("double"), F.col(prediction).cast("double")
    is_test = F.col(split) == "test"
    err = F.abs(p - y)

    def test_only(c):
        return F.when(is_test, c)

    agg = rows.agg(
        F.count_if(~is_test).alias("train_rows"), F.count_if(is_test).alias("test_rows"),
        F.avg(F.when(~is_test, err)).alias("train_mae"), F.avg(test_only(err)).alias("test_mae"),
        F.avg(test_only(F.lit(100.0) * err / F.abs(y))).alias("test_mape"),
        F.sum(test_only((y - p) * (y - p))).alias("_ss_res"),
        (F.var_pop(test_only(y)) * F.count(test_only(y))).alias("_ss_tot"))
    return agg.select("train_rows", "test_rows", "train_mae", "test_mae", "test_mape",
                      (F.lit(1.0) - F.try_divide(F.col("_ss_res"), F.col("_ss_tot"))).alias("test_r2"))


def compensation_model_metrics(scored: DataFrame, predicted: str = "PredictedCompType",
                               actual: str = "CompensationType", split: str = "split") -> DataFrame:
    """Training and test accuracy (percent) of pay-type predictions; null for an empty set."""
    rows = scored.where(F.col(actual).isNotNull())
    is_test = F.col(split) == "test"
    hit = (F.col(predicted) == F.col(actual)).cast("double") * F.lit(100.0)
    return rows.agg(
        F.count_if(~is_test).alias("train_rows"), F.count_if(is_test).alias("test_rows"),
        F.avg(F.when(~is_test, hit)).alias("train_accuracy"),
        F.avg(F.when(is_test, hit)).alias("test_accuracy"))
