"""Classifier evaluation: confusion counts, per-class report, ROC points and three AUCs.

Everything is computed from per-(group, score) class counts and running totals over
the distinct scores, never from pairs of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factmine.operators.ordering import join_null_safe, running_sums


def confusion_counts(df: DataFrame, by: list[str], label: str, pred: Column) -> DataFrame:
    """Per group the four cells tn, fp, fn, tp of a 0/1 label against a 0/1 prediction."""
    y = F.col(label)
    return df.groupBy(*by).agg(
        F.count_if((y == 0) & (pred == 0)).alias("tn"), F.count_if((y == 0) & (pred == 1)).alias("fp"),
        F.count_if((y == 1) & (pred == 0)).alias("fn"), F.count_if((y == 1) & (pred == 1)).alias("tp"))


def confusion_matrix(counts: DataFrame, by: list[str]) -> DataFrame:
    """Long form (true_label, predicted, n) with all four cells present."""
    cells = F.array(*[F.struct(F.lit(t).alias("true_label"), F.lit(p).alias("predicted"), F.col(c).alias("n"))
                      for t, p, c in [(0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp")]])
    return counts.select(*by, F.explode(cells).alias("_c")).select(*by, "_c.*")


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


def classification_report(counts: DataFrame, by: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per class, with macro, weighted and accuracy rows."""
    total = F.col("tn") + F.col("fp") + F.col("fn") + F.col("tp")

    def per_class(tp, pred, actual):
        p, r = _ratio(tp, pred), _ratio(tp, actual)
        return p, r, _ratio(2 * p * r, p + r)

    p0, r0, f0 = per_class(F.col("tn"), F.col("tn") + F.col("fn"), F.col("tn") + F.col("fp"))
    p1, r1, f1 = per_class(F.col("tp"), F.col("tp") + F.col("fp"), F.col("tp") + F.col("fn"))
    s0, s1 = F.col("tn") + F.col("fp"), F.col("tp") + F.col("fn")
    acc = _ratio(F.col("tn") + F.col("tp"), total)

    def wmean(a, b):
        return _ratio(a * s0 + b * s1, total)

    rows = [
        ("0", p0, r0, f0, s0), ("1", p1, r1, f1, s1),
        ("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, total),
        ("weighted avg", wmean(p0, p1), wmean(r0, r1), wmean(f0, f1), total),
        ("accuracy", acc, acc, acc, total),
    ]
    arr = F.array(*[F.struct(F.lit(c).alias("class"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                             s.cast("long").alias("support")) for c, p, r, f, s in rows])
    return counts.select(*by, F.explode(arr).alias("_r")).select(*by, "_r.*")


def score_counts(df: DataFrame, by: list[str], label: str, score: str, positive=1) -> DataFrame:
    """Per (group, distinct score) the positives ``_p`` and negatives ``_n``."""
    pos = F.col(label) == F.lit(positive)
    return df.groupBy(*by, score).agg(F.count_if(pos).alias("_p"), F.count_if(~pos).alias("_n"))


def roc_curve(df: DataFrame, by: list[str], label: str, score: str, positive=1) -> DataFrame:
    """(step, threshold, fpr, tpr) per group; step 0 is the origin, then distinct scores descending."""
    counts = score_counts(df, by, label, score, positive).withColumn("_one", F.lit(1))
    counts = running_sums(counts, by, score, ["_p", "_n", "_one"], descending=True)
    totals = counts.groupBy(*by).agg(F.sum("_p").alias("_pos_total"), F.sum("_n").alias("_neg_total"))
    pts = join_null_safe(counts, totals, by)
    steps = pts.select(*by, F.col("cum__one").cast("int").alias("step"), F.col(score).alias("threshold"),
                       F.try_divide(F.col("cum__n").cast("double"), F.col("_neg_total").cast("double")).alias("fpr"),
                       F.try_divide(F.col("cum__p").cast("double"), F.col("_pos_total").cast("double")).alias("tpr"))
    origin = totals.select(*by, F.lit(0).alias("step"), F.lit(None).cast("double").alias("threshold"),
                           F.when(F.col("_neg_total") > 0, F.lit(0.0)).alias("fpr"),
                           F.when(F.col("_pos_total") > 0, F.lit(0.0)).alias("tpr"))
    return origin.unionByName(steps)


def threshold_sweep(df: DataFrame, by: list[str], label: str, score: str, positive=1) -> DataFrame:
    """(threshold, tp, fp, precision, recall, f1) per group at each distinct score.

    A row is predicted positive when its score is at least the threshold. A share without a denominator is 0.
    """
    counts = running_sums(score_counts(df, by, label, score, positive), by, score, ["_p", "_n"], descending=True)
    totals = counts.groupBy(*by).agg(F.sum("_p").alias("_pos_total"))
    tp, fp, positives = (F.col(c).cast("double") for c in ("cum__p", "cum__n", "_pos_total"))

    def share(part, whole):
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    return join_null_safe(counts, totals, by).select(
        *by, F.col(score).alias("threshold"), F.col("cum__p").cast("long").alias("tp"),
        F.col("cum__n").cast("long").alias("fp"), share(tp, tp + fp).alias("precision"),
        share(tp, positives).alias("recall"), share(2 * tp, tp + fp + positives).alias("f1"))


def auc_all(df: DataFrame, by: list[str], label: str, score: str, positive=1) -> DataFrame:
    """Positives, negatives and the AUC by trapezoids, concordant pairs and rank sums.

    Per distinct score s with p positives and n negatives:
    trapezoid slice = (n / N) x (tpr before s + tpr at s) / 2; concordance adds
    p x (negatives below s + n / 2); the rank sum adds p x (rows below s + (p + n + 1) / 2).
    Null when a class is absent.
    """
    counts = score_counts(df, by, label, score, positive).withColumn("_c", F.col("_p") + F.col("_n"))
    p, n = F.col("_p").cast("double"), F.col("_n").cast("double")  # products of counts leave 64 bits
    down = running_sums(counts, by, score, ["_p"], prefix="_above_", descending=True, inclusive=False)
    up = running_sums(down, by, score, ["_n", "_c"], prefix="_below_", inclusive=False)
    terms = up.select(
        *by, "_p", "_n",
        (n * (2 * F.col("_above__p") + F.col("_p"))).cast("double").alias("_trap"),
        (p * (F.col("_below__n") + F.col("_n") / 2.0)).cast("double").alias("_conc"),
        (p * (F.col("_below__c") + (F.col("_c") + 1) / 2.0)).cast("double").alias("_rank"))
    agg = terms.groupBy(*by).agg(F.sum("_p").alias("positives"), F.sum("_n").alias("negatives"),
                                 F.sum("_trap").alias("_trap"), F.sum("_conc").alias("_conc"),
                                 F.sum("_rank").alias("_rank"))
    pn = F.col("positives").cast("double") * F.col("negatives").cast("double")
    ok = (F.col("positives") > 0) & (F.col("negatives") > 0)
    p = F.col("positives").cast("double")
    return agg.select(*by, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                      F.when(ok, F.col("_trap") / (2 * pn)).alias("auc_trapezoid"),
                      F.when(ok, F.col("_conc") / pn).alias("auc_concordance"),
                      F.when(ok, (F.col("_rank") - p * (p + 1) / 2) / pn).alias("auc_rank_sum"))
