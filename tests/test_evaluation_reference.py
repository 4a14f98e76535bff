"""Evaluation jobs against their reference SQL, plus the known AUC example."""

import pytest

from factmine.operators.metrics import auc_all, roc_curve
from factmine.plans import evaluation as e
from factmine.plans import evaluation_sql as q
from tests.compare import assert_same

CASES = [
    ("model_confusion_matrix", e.model_confusion_matrix, q.MODEL_CONFUSION_MATRIX),
    ("model_classification_report", e.model_classification_report, q.MODEL_CLASSIFICATION_REPORT),
    ("model_roc_curve", e.model_roc_curve, q.MODEL_ROC_CURVE),
    ("model_auc", e.model_auc, q.MODEL_AUC),
    ("score_average_rank", e.score_average_rank, q.SCORE_AVERAGE_RANK),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf, name, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)


def test_known_auc_with_class_zero_positive(spark):
    # class 0 scores high in this example; with it as the positive class the three areas agree
    zeros = [150, 180, 200, 205, 230, 260, 280, 300]
    ones = [150, 190, 200, 250, 260]
    df = spark.createDataFrame([(0, float(s)) for s in zeros] + [(1, float(s)) for s in ones], "label int, score double")
    row = auc_all(df.withColumn("g", df.label * 0), ["g"], "label", "score", positive=0).first()
    assert row.positives == 8 and row.negatives == 5
    for v in (row.auc_trapezoid, row.auc_concordance, row.auc_rank_sum):
        assert v == pytest.approx(24.5 / 40)


def test_auc_is_the_same_across_partitionings(spark):
    import random
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 1), float(rnd.randint(0, 30))) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, score double").withColumn("g", __import__("pyspark.sql.functions",
                                                                                           fromlist=["lit"]).lit(1))
    base = auc_all(df, ["g"], "label", "score").first()
    again = auc_all(df.repartition(7), ["g"], "label", "score").first()
    assert base.auc_concordance == pytest.approx(again.auc_concordance)
    pairs = sum((1.0 if a > b else 0.5 if a == b else 0.0) for la, a in rows if la == 1 for lb, b in rows if lb == 0)
    p = sum(1 for la, _ in rows if la == 1)
    assert base.auc_concordance == pytest.approx(pairs / (p * (len(rows) - p)))
    assert base.auc_trapezoid == pytest.approx(base.auc_rank_sum)
    curve = roc_curve(df, ["g"], "label", "score").orderBy("step").collect()
    assert curve[0].fpr == 0.0 and curve[-1].tpr == pytest.approx(1.0)
