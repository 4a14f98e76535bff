"""Pattern mining on the recordings transactions: itemsets, rules and a rule classifier.

Every job starts from one item list per cleaned recording (intensity, strong-emotion
flag, vocal channel, sex and quartile bins), so the itemset lattice is small and fixed
by the columns while the counting grows with the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmine.operators.patterns import (closed_maximal, frequent_itemsets, rule_predict, rule_sweep,
                                         single_consequent_rules, support_sweep)
from factmine.plans.mining import TARGET, cleaned, recordings, transactions

MIN_SUPPORT = 0.20
MIN_CONFIDENCE = 0.60
STRONG_ITEM = f"{TARGET}=strong"
NORMAL_ITEM = f"{TARGET}=normal"


def recording_transactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    return transactions(cleaned(recordings(spark, sf_dir)))


def itemsets(spark: SparkSession, sf_dir: str, min_support: float = MIN_SUPPORT, min_size: int = 2) -> DataFrame:
    """Itemsets of at least ``min_size`` items in at least ``min_support`` of the transactions."""
    sets = frequent_itemsets(recording_transactions(spark, sf_dir), min_support)
    return sets.where(F.col("size") >= min_size).select(
        "items", "size", "count", (F.col("count") / F.col("n")).alias("support"))


def closed_maximal_itemsets(spark: SparkSession, sf_dir: str, min_support: float = MIN_SUPPORT,
                            min_size: int = 2) -> DataFrame:
    """Frequent itemsets flagged closed (no superset of equal count) and maximal (no frequent superset).

    Supersets are looked for among the frequent sets of every size.
    """
    sets = closed_maximal(frequent_itemsets(recording_transactions(spark, sf_dir), min_support))
    return sets.where(F.col("size") >= min_size).select("items", "count", "closed", "maximal")


def itemset_support_sweep(spark: SparkSession, sf_dir: str, step: float = 0.02, steps: int = 40) -> DataFrame:
    """Frequent, closed and maximal itemset counts (2 items or more) at supports 2%, 4%, …, 80%."""
    out = support_sweep(recording_transactions(spark, sf_dir), step, steps, min_size=2, containing=STRONG_ITEM)
    return out.withColumnRenamed("with_item", "with_strong")


def rules(spark: SparkSession, sf_dir: str, min_support: float = MIN_SUPPORT,
          min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    return single_consequent_rules(recording_transactions(spark, sf_dir), min_support, min_confidence)


def association_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Single-consequent rules whose antecedent covers at least 20% of rows, with confidence at least 60%."""
    return rules(spark, sf_dir).select("antecedent", "consequent", "support", "antecedent_support", "confidence",
                                       "lift")


def rule_confidence_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule counts for antecedent supports 0.10–0.30 by confidences 0.02–0.79, and those predicting strong."""
    found = rules(spark, sf_dir, 0.10, 0.02)
    return rule_sweep(found, 0.1, 3, 0.01, 2, 79, STRONG_ITEM).withColumnRenamed("n_item", "n_strong")


def rule_classify_intensity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicts strong intensity by the matching rule of highest lift; 0 when no rule matches.

    Candidate rules conclude an intensity value from antecedents that say nothing about
    intensity.
    """
    tx = recording_transactions(spark, sf_dir)
    clean = cleaned(recordings(spark, sf_dir)).select("rec_id", "target")
    found = rules(spark, sf_dir).where(
        F.col("consequent").isin(STRONG_ITEM, NORMAL_ITEM)
        & ~F.exists("antecedent", lambda x: x.startswith(f"{TARGET}=")))
    free = tx.select("rec_id", F.filter("items", lambda x: ~x.startswith(f"{TARGET}=")).alias("items"))
    best = rule_predict(free, found, "rec_id")
    return clean.join(best, "rec_id", "left").select(
        "rec_id", F.col("target").cast("int"),
        F.coalesce((F.col("consequent") == STRONG_ITEM).cast("int"), F.lit(0)).alias("predicted"),
        F.col("consequent").isNotNull().alias("matched"))
