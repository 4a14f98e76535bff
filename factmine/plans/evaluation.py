"""Evaluation of model scores: confusion counts, per-class report, ROC, AUC, ranks.

``scored_cases`` holds one score per (case, model), higher meaning more likely class 1.
Rows with a null label or score are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmine.operators.metrics import (auc_all, classification_report, confusion_counts, confusion_matrix, roc_curve,
                                        threshold_sweep)
from factmine.operators.ordering import average_rank
from factmine.sources.tables import load_table

THRESHOLD = 0.5


def _scored(spark: SparkSession, sf_dir: str) -> DataFrame:
    cases = load_table(spark, sf_dir, "scored_cases").select("score_id", "model", "label", "score")
    return cases.where(F.col("label").isNotNull() & F.col("score").isNotNull())


def _counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    pred = (F.col("score") >= THRESHOLD).cast("int")
    return confusion_counts(_scored(spark, sf_dir), ["model"], "label", pred)


def model_confusion_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cases per model, true label and predicted label (score >= 0.5), all four cells."""
    return confusion_matrix(_counts(spark, sf_dir), ["model"])


def model_classification_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per model and class, with averages and accuracy."""
    return classification_report(_counts(spark, sf_dir), ["model"])


def model_roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ROC points per model at each distinct score, from the origin."""
    return roc_curve(_scored(spark, sf_dir), ["model"], "label", "score", positive=1)


def model_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Precision, recall and F1 per model at each distinct score, to choose where to cut."""
    return threshold_sweep(_scored(spark, sf_dir), ["model"], "label", "score", positive=1)


def model_auc(spark: SparkSession, sf_dir: str) -> DataFrame:
    """AUC per model by trapezoids, concordant pairs and rank sums."""
    return auc_all(_scored(spark, sf_dir), ["model"], "label", "score", positive=1)


def score_average_rank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ascending rank of each score within its model, ties sharing their mean rank."""
    cases = load_table(spark, sf_dir, "scored_cases").select("score_id", "model", "score")
    return average_rank(cases, "score", by=["model"]).select("score_id", "model", "score", "rank")
