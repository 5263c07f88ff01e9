"""Modelling jobs: features, both forests, scoring, persistence and reports.

The fitted bundle is saved under ``spark.checkpoint.dir`` (or a given folder)
keyed by the data folder, so scoring jobs reuse the models that
:func:`train_and_score` saved instead of retraining.
"""

from __future__ import annotations

import json
import math
import logging
import os
import uuid
from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feat
from ..operators import models as mdl
from ..operators import quality
from ..operators.predictions import (compensation_model_metrics, salary_model_metrics,
                                     validate_predictions)
from ..schemas import PREDICTION_COLUMNS, ROW
from ..session import at_once, checkpointed, data_job_dir, path_exists, shared_dir
from ..sources import curated as store
from ..sources import raw as rawsrc
from . import inputs


LOG = logging.getLogger("wagescope.modelling")
# Rows in one partition of the training rows. Every partition sends statistics of every tree node, so few
# large ones are best; a row takes a few hundred bytes.
TRAINING_ROWS = 200_000


class InputCheckFailed(RuntimeError):
    """Raised when the modelling inputs fail :func:`validate_inputs`."""


def default_model_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the modelling job keeps models and predictions for ``data_dir`` by default."""
    return data_job_dir(spark, data_dir, "models")


# ---- features ---------------------------------------------------------------

def _curated(spark: SparkSession, data_dir: str):
    postings = inputs.postings_ordered(spark, data_dir)
    return postings, inputs.skills_ordered(spark, data_dir)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per curated posting row: categories, skill flags, yearly and capped salary."""
    return feat.model_inputs(inputs.postings_ordered(spark, data_dir), inputs.skills(spark, data_dir))


def annualize_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated posting's SalaryMid converted to a yearly amount."""
    return feat.annualize_salary(inputs.postings(spark, data_dir, employers=False, industries=False)).select(
        "PostingID", "CompensationType", "SalaryMid", "SalaryMid_Normalized")


def cap_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly training target clipped to 20,000-400,000, with the uncapped value."""
    return feat.cap_salary(feat.annualize_salary(inputs.postings(spark, data_dir, employers=False, industries=False))).select(
        "PostingID", "SalaryMid_Normalized_Original", "SalaryMid_Normalized")


def normalization_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per pay period as annualisation sees it."""
    return quality.normalization_counts(inputs.postings(spark, data_dir, employers=False, industries=False))


def capping_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the yearly target before and after clipping."""
    return quality.capping_profile(feat.cap_salary(feat.annualize_salary(inputs.postings(spark, data_dir, employers=False, industries=False))))


def normalization_sample(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 42) -> DataFrame:
    """A reproducible sample of postings with raw, yearly and capped salary."""
    capped = feat.cap_salary(feat.annualize_salary(inputs.postings_ordered(spark, data_dir, employers=False, industries=False)))
    return quality.normalization_sample(capped, n, seed)


def skill_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each curated posting's vocabulary skills (the binary skill features)."""
    postings, skill_rows = _curated(spark, data_dir)
    return feat.skill_indicators(postings, skill_rows).select("PostingID", "present_skills")


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five category codes of each curated posting."""
    return feat.encode_categories(inputs.postings(spark, data_dir)).select(
        "PostingID", *[feat.encoded_name(c) for c in feat.CATEGORY_COLUMNS])


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unencoded training table: categories, skill list and flags, yearly salary."""
    postings, skill_rows = _curated(spark, data_dir)
    return feat.prepare_features(postings, skill_rows).select(
        "PostingID", "JobTitle", "RoleLevel", "Location", "Industry", "RemoteType",
        "CompensationType", "AllSkills", "present_skills", "SalaryMid_Normalized")


def assembled_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every curated posting row encoded and assembled (codes fitted on these rows)."""
    table = training_table(spark, data_dir)
    return feat.assemble_features(feat.encode_categories(table))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting's feature vector: five codes then one flag per vocabulary skill."""
    return assembled_table(spark, data_dir).select("PostingID", "features")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 80/20 split of the rows with a yearly target."""
    postings = inputs.postings(spark, data_dir, employers=False, industries=False)
    return feat.train_test_split(feat.cap_salary(feat.annualize_salary(postings))).select("PostingID", "split")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """An 80/20 split that keeps each pay type's share, with the label code."""
    return feat.stratified_split(inputs.postings_ordered(spark, data_dir, employers=False, industries=False)).select(
        "PostingID", "CompensationType", "label", "split")


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four checks that must pass before training."""
    postings = inputs.postings(spark, data_dir, employers=False, industries=False)
    return quality.validate_inputs(feat.annualize_salary(postings), inputs.skills(spark, data_dir))


def _assembled(table: DataFrame, codes: dict[str, DataFrame]) -> DataFrame:
    """``table`` encoded and assembled, spread over the cluster first.

    Its rows are small and the joins before leave them in few partitions, but features and forests take long for each.
    Rows with like features lie side by side: they take the same way through a forest and find its nodes in the cache.
    """
    coded = feat.apply_category_codes(table, codes)
    spread = coded.repartition(table.sparkSession.sparkContext.defaultParallelism)
    return feat.assemble_features(spread).sortWithinPartitions("features")


# ---- training ---------------------------------------------------------------

class Training:
    """One modelling run: the assembled feature table, fitted codes and both forests."""

    def __init__(self, spark: SparkSession, data_dir: str, num_trees: int = mdl.NUM_TREES,
                 max_depth: int = mdl.MAX_DEPTH):
        self.spark, self.data_dir = spark, data_dir
        shared_dir(spark)
        self.num_trees, self.max_depth = num_trees, max_depth
        # Adverts and skills are curated once and kept in the shared folder; checks and code tables use these
        # copies. The feature table is kept too: forests make many passes over it.
        self.work = os.path.join(data_job_dir(spark, data_dir, "training"), uuid.uuid4().hex)
        self.postings = self._written(inputs.postings_ordered(spark, data_dir), "postings")
        _, *codes = at_once(spark, self._checked_skills, *[partial(self._fitted_codes, c) for c in feat.CATEGORY_COLUMNS])
        self.codes = dict(zip(feat.CATEGORY_COLUMNS, codes))
        self.assembled = self._written(_assembled(feat.model_inputs(self.postings, self.skills), self.codes), "assembled")
        self.vocabulary = self.assembled.select("vocabulary").first()[0] or []
        self.salary_model = None
        self.compensation_model = None
        self.labels: list[str] = []
        self.metrics: dict = {}

    def _written(self, df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(self.work, name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _checked_skills(self) -> None:
        self.skills = self._written(inputs.skills(self.spark, self.data_dir, self.postings), "skills")
        self.check_inputs()

    def _fitted_codes(self, column: str) -> DataFrame:
        return self._written(feat.fit_category_codes(self.postings, column), f"codes/{column}")

    def check_inputs(self) -> DataFrame:
        """Stop before any training work if a check fails."""
        report = quality.validate_inputs(feat.annualize_salary(self.postings), self.skills)
        failed = [r["check_name"] for r in report.where(~F.col("passed")).collect()]
        if failed:
            raise InputCheckFailed(f"modelling inputs failed: {', '.join(failed)}")
        return report

    @staticmethod
    def _training_rows(split: DataFrame) -> DataFrame:
        """The training rows, placed by the data alone.

        Forests draw their samples per partition, so the number of partitions
        comes from the number of rows, never from the cluster.
        """
        rows = split.where(F.col("split") == "train")
        parts = max(1, math.ceil(rows.count() / TRAINING_ROWS))
        return rows.repartition(parts, ROW)

    def _grown(self, train, split: DataFrame):
        # Rows with like features pass the same tree nodes. Side by side they find the nodes' statistics in the cache.
        rows = self._training_rows(split).sortWithinPartitions("features", ROW)
        return train(rows, self.num_trees, self.max_depth)

    def grow_salary(self) -> None:
        self.salary_model = self._grown(mdl.train_salary_model, feat.train_test_split(self.assembled))

    def grow_compensation(self) -> None:
        split = feat.stratified_split(self.assembled)
        self.labels = [r[0] for r in split.select("CompensationType", "label").distinct()
                       .orderBy("label").collect()]
        self.compensation_model = self._grown(mdl.train_compensation_model, split)

    def _kept_metrics(self, name: str, metrics: DataFrame) -> DataFrame:
        row = metrics.first()
        self.metrics[name] = row.asDict()
        return self.spark.createDataFrame([row], metrics.schema)

    def salary_metrics(self, scored: DataFrame) -> DataFrame:
        return self._kept_metrics(mdl.SALARY_MODEL, salary_model_metrics(feat.train_test_split(scored)))

    def compensation_metrics(self, scored: DataFrame) -> DataFrame:
        return self._kept_metrics(mdl.COMPENSATION_MODEL, compensation_model_metrics(feat.stratified_split(scored)))

    def fit_salary(self, folder: str | None = None) -> DataFrame:
        """Train the salary forest, save it if a ``folder`` is given and return its hold-out metrics."""
        self.grow_salary()
        return self._saved_and_measured(self.salary_model, folder, lambda: self.salary_metrics(
            self.salary_model.transform(self.assembled)))

    def fit_compensation(self, folder: str | None = None) -> DataFrame:
        """Train the pay-type forest, save it if a ``folder`` is given and return its accuracy."""
        self.grow_compensation()
        return self._saved_and_measured(self.compensation_model, folder, lambda: self.compensation_metrics(
            mdl.predict_compensation_type(self.compensation_model, self.assembled, self.labels)))

    def _saved_and_measured(self, model, folder: str | None, metrics: Callable[[], DataFrame]) -> DataFrame:
        save = [lambda: model.write().overwrite().save(os.path.join(folder, "model"))] if folder else []
        return at_once(self.spark, metrics, *save)[0]

    def _scored_and_saved(self, score: Callable[[DataFrame], DataFrame], save: Callable[[], object]) -> DataFrame:
        """Every posting as ``score`` rates it, stored while ``save`` runs."""
        rows = self.assembled.drop("vocabulary", "present_skills", "features")
        return at_once(self.spark, lambda: self._written(score(rows).drop("feature_vector"), "scored"), save)[0]

    def fit_and_score_salary(self, folder: str) -> DataFrame:
        """The salary forest alone, saved in ``folder``; returns every posting with its salary interval."""
        self.grow_salary()
        scored = self._scored_and_saved(partial(mdl.salary_intervals, self.salary_model),
                                        lambda: self.salary_model.write().overwrite().save(os.path.join(folder, "model")))
        self.salary_metrics(scored)
        return scored

    def fit_and_score_compensation(self, folder: str) -> DataFrame:
        """The pay-type forest alone, saved in ``folder``; returns every posting with its predicted pay type."""
        self.grow_compensation()
        scored = self._scored_and_saved(lambda rows: mdl.predict_compensation_type(self.compensation_model, rows, self.labels),
                                        lambda: self.compensation_model.write().overwrite().save(os.path.join(folder, "model")))
        self.compensation_metrics(scored)
        return scored

    def bundle(self) -> mdl.ModelBundle:
        """Both forests, once they are grown."""
        return mdl.ModelBundle(self.salary_model, self.compensation_model, self.codes,
                               list(self.vocabulary), self.labels, self.metrics, mdl.now_iso())

    def fit_and_score(self, folder: str) -> tuple[mdl.ModelBundle, DataFrame]:
        """Both forests, saved in ``folder``, and every posting scored by them.

        The forests grow at the same time. Postings are scored once, while the forests are saved; the metrics are
        taken from these scores.
        """
        at_once(self.spark, self.grow_salary, self.grow_compensation)
        bundle = self.bundle()
        scored = self._scored_and_saved(partial(mdl.score, bundle), lambda: mdl.save_forests(bundle, folder))
        self.salary_metrics(scored)
        self.compensation_metrics(scored)
        mdl.save_details(bundle, folder)
        return bundle, scored


def kept_model_dir(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where a training job keeps its fitted model by default."""
    return os.path.join(default_model_dir(spark, data_dir), "fitted", name)


def _keep_details(training: Training, name: str, folder: str) -> None:
    """Save code tables, vocabulary, labels and metrics beside a saved forest; the metadata last."""
    for column, table in training.codes.items():
        table.write.mode("overwrite").parquet(os.path.join(folder, "codes", column))
    meta = {"model": name, "vocabulary": list(training.vocabulary), "labels": training.labels,
            "feature_names": feat.feature_names(list(training.vocabulary)),
            "metrics": training.metrics.get(name, {}), "trained_at": mdl.now_iso()}
    (training.spark.createDataFrame([(json.dumps(meta, sort_keys=True, default=str),)], "metadata string")
     .coalesce(1).write.mode("overwrite").text(os.path.join(folder, "metadata")))


def train_salary_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train the salary forest, keep it (model, codes, metadata) and return its hold-out metrics."""
    training = Training(spark, data_dir)
    folder = output_dir or kept_model_dir(spark, data_dir, mdl.SALARY_MODEL)
    metrics = training.fit_salary(folder)
    _keep_details(training, mdl.SALARY_MODEL, folder)
    return metrics.select("train_rows", "test_rows", "train_mae", "test_mae", "test_mape", "test_r2")


def train_compensation_model(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train the pay-type forest, keep it with its label order and return its accuracy."""
    training = Training(spark, data_dir)
    folder = output_dir or kept_model_dir(spark, data_dir, mdl.COMPENSATION_MODEL)
    metrics = training.fit_compensation(folder)
    _keep_details(training, mdl.COMPENSATION_MODEL, folder)
    return metrics


# ---- scoring ----------------------------------------------------------------

def encoded_for_scoring(spark: SparkSession, data_dir: str, bundle: mdl.ModelBundle,
                        postings: DataFrame | None = None) -> DataFrame:
    """Every curated posting row assembled with the bundle's codes and vocabulary.

    ``postings`` are the curated postings, if they are at hand.
    """
    vocab = F.array(*[F.lit(s) for s in bundle.vocabulary]).cast("array<string>")
    presence = feat.skill_presence(inputs.skills(spark, data_dir, postings), vocab)
    table = ((inputs.postings_ordered(spark, data_dir) if postings is None else postings).join(presence, "PostingID", "left")
             .withColumn("present_skills",
                         F.coalesce(F.col("present_skills"), F.array().cast("array<string>")))
             .withColumn("vocabulary", vocab))
    return _assembled(feat.cap_salary(feat.annualize_salary(table)), bundle.codes)


def score_postings(spark: SparkSession, data_dir: str, model_dir: str) -> tuple[DataFrame, DataFrame]:
    """Every curated posting row scored by both models saved in ``model_dir``, and the curated postings.

    The models are loaded while the postings are curated, once.
    """
    bundle, postings = at_once(spark, lambda: trained_bundle(spark, data_dir, model_dir),
                               lambda: checkpointed(inputs.postings_ordered(spark, data_dir)))
    return mdl.score(bundle, encoded_for_scoring(spark, data_dir, bundle, postings)), postings


def train_and_score(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                    num_trees: int = mdl.NUM_TREES, max_depth: int = mdl.MAX_DEPTH) -> DataFrame:
    """The whole modelling job; returns the predictions it writes.

    Validates inputs (stops on failure), trains both forests, saves them with
    codes, vocabulary, metrics and training time, writes the top-20
    importances as JSON beside them, scores every posting, checks the
    predictions and writes them (replacing the previous table).
    """
    out = output_dir or default_model_dir(spark, data_dir)
    _modelled(spark, data_dir, out, num_trees, max_depth)
    return spark.read.parquet(os.path.join(out, "predictions")).select(PREDICTION_COLUMNS)


def _log_profiles(table: DataFrame) -> None:
    for report in (quality.normalization_counts(table), quality.capping_profile(table)):
        for row in report.collect():
            LOG.info("training target profile: %s", row.asDict())


def _write_importances(importances: DataFrame, out: str) -> None:
    (importances.sparkSession.createDataFrame([(json.dumps([r.asDict() for r in importances.collect()]),)], "doc string")
     .coalesce(1).write.mode("overwrite").text(os.path.join(out, "feature_importance")))


def _modelled(spark: SparkSession, data_dir: str, out: str, num_trees: int = mdl.NUM_TREES,
              max_depth: int = mdl.MAX_DEPTH) -> tuple[mdl.ModelBundle, DataFrame]:
    """:func:`train_and_score`; returns its models and every posting as they scored it, not rounded."""
    training = Training(spark, data_dir, num_trees, max_depth)
    _, (bundle, scored) = at_once(spark, lambda: _log_profiles(training.assembled),
                                  lambda: training.fit_and_score(os.path.join(out, "bundle")))
    _write_importances(mdl.top_features(spark, bundle), out)
    path = os.path.join(out, "predictions")
    store.write_table(mdl.predictions_table(scored), path)
    _require_valid(spark.read.parquet(path), training.postings)
    return bundle, scored


def _require_valid(predictions: DataFrame, postings: DataFrame) -> None:
    check = validate_predictions(predictions, postings).first()
    if not check["passed"]:
        raise RuntimeError(f"predictions failed validation: {check.asDict()}")


def trained_bundle(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> mdl.ModelBundle:
    """The saved bundle for ``data_dir``, training and saving it first if there is none.

    A ``model_dir`` that is named must hold a bundle: nothing is trained in its place.
    """
    out = model_dir or default_model_dir(spark, data_dir)
    if _has_bundle(spark, out):
        return mdl.load_bundle(spark, os.path.join(out, "bundle"))
    if model_dir:
        raise FileNotFoundError(f"no saved models in {os.path.join(out, 'bundle')}")
    return _modelled(spark, data_dir, out)[0]


def _has_bundle(spark: SparkSession, out: str) -> bool:
    return path_exists(spark, os.path.join(out, "bundle", "metadata"))


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every curated posting row scored by the saved models.

    If there are none, the modelling job trains them. It scores every posting itself, so these scores are returned
    instead of curating and scoring all postings a second time.
    """
    out = default_model_dir(spark, data_dir)
    if not _has_bundle(spark, out):
        return _modelled(spark, data_dir, out)[1]
    return score_postings(spark, data_dir, out)[0]


def _scored_by_one(spark: SparkSession, data_dir: str, name: str, train: Callable[[Training, str], DataFrame],
                   score: Callable[[mdl.ModelBundle, DataFrame], DataFrame]) -> DataFrame:
    """Every curated posting row scored by the model ``name``, which is all that the caller needs.

    It is taken from the modelling job or else from its own training job. If neither has run, this model is trained and
    kept as its training job does, and the scores of that run are returned.
    """
    folder = kept_model_dir(spark, data_dir, name)
    if _has_bundle(spark, default_model_dir(spark, data_dir)):
        bundle = trained_bundle(spark, data_dir)
    elif path_exists(spark, os.path.join(folder, "metadata")):
        bundle = _own_models(spark, data_dir, name)
    else:
        training = Training(spark, data_dir)
        scored = train(training, folder)
        _keep_details(training, name, folder)
        return scored
    return score(bundle, encoded_for_scoring(spark, data_dir, bundle))


def salary_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting's predicted yearly salary with an interval from the trees' spread."""
    return _scored_by_one(spark, data_dir, mdl.SALARY_MODEL, Training.fit_and_score_salary,
                          lambda bundle, rows: mdl.salary_intervals(bundle.salary_model, rows)).select(
        "PostingID", "prediction", "std", "lower", "upper")


def predict_compensation_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting's predicted pay type and its probability."""
    return _scored_by_one(spark, data_dir, mdl.COMPENSATION_MODEL, Training.fit_and_score_compensation,
                          lambda bundle, rows: mdl.predict_compensation_type(bundle.compensation_model, rows, bundle.labels)).select(
        "PostingID", "PredictedCompType", "PredictedCompTypeConfidence")


def confidence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting's combined confidence from interval tightness and pay-type probability."""
    return _scored(spark, data_dir).select(
        "PostingID", "prediction", "std",
        F.col("PredictedCompTypeConfidence").alias("class_confidence"), "ConfidenceScore")


def generate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 11-column predictions table from the saved models."""
    return mdl.predictions_table(_scored(spark, data_dir), keep_order=False)


def _kept(spark: SparkSession, folder: str, kind) -> tuple:
    """A model that a training job kept, with its code tables and metadata; fails if there is none."""
    if not path_exists(spark, os.path.join(folder, "metadata")):
        raise FileNotFoundError(f"no kept model in {folder}; run its training job first")
    codes = {c: spark.read.parquet(os.path.join(folder, "codes", c)) for c in feat.CATEGORY_COLUMNS}
    return kind.load(os.path.join(folder, "model")), codes, json.loads(spark.read.text(os.path.join(folder, "metadata")).first()[0])


def _own_models(spark: SparkSession, data_dir: str, *names: str) -> mdl.ModelBundle:
    """The named models as their own training jobs kept them; a model that is not named is missing."""
    kinds = {mdl.SALARY_MODEL: RandomForestRegressionModel, mdl.COMPENSATION_MODEL: RandomForestClassificationModel}
    kept = dict(zip(names, at_once(spark, *[partial(_kept, spark, kept_model_dir(spark, data_dir, n), kinds[n]) for n in names])))
    models = [kept[n][0] if n in kept else None for n in kinds]
    _, codes, meta = kept[names[-1]]
    return mdl.ModelBundle(*models, codes, meta["vocabulary"], meta["labels"], {n: kept[n][2]["metrics"] for n in names}, meta["trained_at"])


def predict_salary_requests(spark: SparkSession, data_dir: str, salary_dir: str | None = None,
                            compensation_dir: str | None = None) -> DataFrame:
    """Answer salary-estimate requests with the models kept by the two training jobs.

    Equal questions are answered once and so get equal answers. Titles and places that no posting had are
    answered too. Fails if a model is missing: nothing is trained here.
    """
    (salary, salary_codes, salary_meta), (pay_type, type_codes, type_meta) = at_once(
        spark, lambda: _kept(spark, salary_dir or kept_model_dir(spark, data_dir, mdl.SALARY_MODEL), RandomForestRegressionModel),
        lambda: _kept(spark, compensation_dir or kept_model_dir(spark, data_dir, mdl.COMPENSATION_MODEL), RandomForestClassificationModel))
    question = ["job_title", "location", "role_level"]
    requests = rawsrc.read_table(spark, data_dir, "estimate_requests").select("request_id", *question)
    asked = requests.select(*question).distinct()
    encoded = lambda codes, meta: feat.assemble_features(feat.apply_category_codes(feat.request_inputs(asked, meta["vocabulary"]), codes))
    answers = mdl.salary_intervals(salary, encoded(salary_codes, salary_meta)).select(*question, "prediction", "std", "lower", "upper")
    types = mdl.predict_compensation_type(pay_type, encoded(type_codes, type_meta), type_meta["labels"]).select(
        *[F.col(c).alias(f"_{c}") for c in question], "PredictedCompType", "PredictedCompTypeConfidence")
    same = lambda prefix: reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in question])
    answers = answers.join(types, same("_")).drop(*[f"_{c}" for c in question])
    answers = answers.withColumnsRenamed({c: f"_{c}" for c in question})
    return requests.join(answers, same("_")).select(
        "request_id", F.col("prediction").alias("predicted_salary"), F.col("lower").alias("predicted_lower"), F.col("upper").alias("predicted_upper"),
        F.col("PredictedCompType").alias("predicted_comp_type"),
        mdl.confidence_score(F.col("prediction"), F.col("std"), F.col("PredictedCompTypeConfidence")).alias("confidence"))


def score_new_postings(spark: SparkSession, data_dir: str, model_dir: str | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Score curated postings with saved models and write the predictions. Fails if none are saved."""
    scored, postings = score_postings(spark, data_dir, model_dir or default_model_dir(spark, data_dir))
    path = output_dir or data_job_dir(spark, data_dir, "scored")
    store.write_table(mdl.predictions_table(scored), path)
    written = spark.read.parquet(path)
    _require_valid(written, postings)
    return written.select(PREDICTION_COLUMNS)


def _both_models(spark: SparkSession, data_dir: str) -> mdl.ModelBundle:
    """Both models, from the modelling job or else from the two training jobs.

    Models that none of them has kept are trained, measured and kept as the training jobs do, on one preparation of the
    postings. Nothing else is scored.
    """
    if _has_bundle(spark, default_model_dir(spark, data_dir)):
        return trained_bundle(spark, data_dir)
    jobs = {mdl.SALARY_MODEL: Training.fit_salary, mdl.COMPENSATION_MODEL: Training.fit_compensation}
    folders = {name: kept_model_dir(spark, data_dir, name) for name in jobs}
    missing = [name for name in jobs if not path_exists(spark, os.path.join(folders[name], "metadata"))]
    if missing:
        training = Training(spark, data_dir)

        def train(name: str) -> None:
            jobs[name](training, folders[name])
            _keep_details(training, name, folders[name])

        at_once(spark, *[partial(train, name) for name in missing])
        if len(missing) == len(jobs):
            return training.bundle()
    return _own_models(spark, data_dir, *jobs)


def top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most important features of each model, also written as JSON beside the models."""
    importances = mdl.top_features(spark, _both_models(spark, data_dir))
    _write_importances(importances, default_model_dir(spark, data_dir))
    return importances


def model_roundtrip(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Save the bundle, load it back and count rows whose scores differ between the copies."""
    bundle = trained_bundle(spark, data_dir)
    target = folder or data_job_dir(spark, data_dir, "roundtrip")
    mdl.save_bundle(bundle, target)
    loaded = mdl.load_bundle(spark, target)
    if mdl.bundle_metadata(loaded) != mdl.bundle_metadata(bundle):
        raise RuntimeError("reloaded metadata differs from the saved metadata")
    encoded = checkpointed(encoded_for_scoring(spark, data_dir, bundle).select(ROW, "feature_vector"))

    def salaries(copy: mdl.ModelBundle, name: str) -> DataFrame:
        return copy.salary_model.transform(encoded).select(ROW, F.col("prediction").alias(name))

    def types(copy: mdl.ModelBundle, name: str) -> DataFrame:
        return mdl.predict_compensation_type(copy.compensation_model, encoded, copy.labels).select(
            ROW, F.struct("PredictedCompType", "PredictedCompTypeConfidence").alias(name))

    # Each transform sends its forest to the executors, which takes a while for a large one.
    salary_a, salary_b, comp_a, comp_b = at_once(spark, *[
        partial(scores, copy, name) for scores in (salaries, types) for copy, name in ((bundle, "a"), (loaded, "b"))])
    n = len(bundle.feature_names)

    def compare(a: DataFrame, b: DataFrame, name: str) -> DataFrame:
        return a.join(b, ROW, "full").agg(
            F.count(F.lit(1)).alias("rows_scored"),
            F.count_if(~F.col("a").eqNullSafe(F.col("b"))).alias("mismatches")).select(
            F.lit(name).alias("model"), F.lit(n).alias("feature_count"), "rows_scored", "mismatches")

    return compare(salary_a, salary_b, mdl.SALARY_MODEL).unionByName(
        compare(comp_a, comp_b, mdl.COMPENSATION_MODEL))


def export_json(spark: SparkSession, data_dir: str, result: DataFrame | None = None,
                path: str | None = None) -> DataFrame:
    """Write a result (by default the per-industry salary statistics) as JSON records.

    Returns the written records as text lines.
    """
    from . import analytics
    frame = result if result is not None else analytics.salary_by_industry(spark, data_dir)
    target = path or data_job_dir(spark, data_dir, "exports")
    store.export_json(frame, target)
    return spark.read.text(target)
