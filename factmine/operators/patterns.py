"""Frequent itemsets, closed and maximal flags, association rules and rule-based prediction.

Transactions are rows with an ``array<string>`` of items. Mining runs on MLlib's
parallel FP-growth; everything after it is joins and aggregates over the itemset
table, so no step gathers transactions or itemsets in one place.

Support thresholds are compared exactly as fractions: a threshold written as ``0.2``
means ``count * 5 >= 1 * n`` in integers, so no threshold is missed by a rounding error.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from factmine.session import ensure_checkpoint_dir


def at_least(count: Column, total: Column, threshold: float) -> Column:
    """``count / total >= threshold`` in exact integer arithmetic."""
    t = Fraction(str(threshold))
    return count * F.lit(t.denominator) >= total * F.lit(t.numerator)


def steps_reached(count: Column, total: Column, step: float) -> Column:
    """The largest i with ``count / total >= i * step`` (0 if none), exactly."""
    t = Fraction(str(step))
    return F.floor((count * F.lit(t.denominator)) / (total * F.lit(t.numerator))).cast("int")


def frequent_itemsets(tx: DataFrame, min_support: float, items: str = "items") -> DataFrame:
    """(items sorted, size, count, n) for every itemset in at least ``min_support`` of the rows.

    FP-growth is run a hair below the threshold so that its own floating-point cut can
    never drop a set; the exact cut is applied afterwards.
    """
    n = tx.count()
    if n == 0:
        return tx.sparkSession.createDataFrame([], "items array<string>, size int, count bigint, n bigint")
    model = FPGrowth(itemsCol=items, minSupport=max(min_support - 1e-9, 0.0)).fit(tx.select(items))
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("count"))
    sets = sets.where(at_least(F.col("count"), F.lit(n), min_support))
    return sets.select("items", F.size("items").alias("size"), "count", F.lit(n).cast("long").alias("n"))


def drop_one(sets: DataFrame) -> DataFrame:
    """(subset, superset count) for every itemset of size >= 2 and each item left out."""
    idx = F.posexplode(F.col("items")).alias("_i", "_x")
    return (sets.where(F.col("size") >= 2).select("items", "count", idx)
            .select(F.array_remove("items", F.col("_x")).alias("items"), F.col("count").alias("_sup")))


def superset_counts(sets: DataFrame) -> DataFrame:
    """Adds ``best_superset``: the largest count of an immediate superset in ``sets`` (null if none).

    Counts never grow with the set, so the immediate supersets decide both closedness
    (some superset has an equal count) and maximality (some superset is frequent).
    """
    best = drop_one(sets).groupBy("items").agg(F.max("_sup").alias("best_superset"))
    return sets.join(best, "items", "left")


def closed_maximal(sets: DataFrame) -> DataFrame:
    """Flags ``closed`` and ``maximal`` on a table of all frequent itemsets at one threshold."""
    s = superset_counts(sets)
    return s.withColumn("closed", F.col("best_superset").isNull() | (F.col("best_superset") < F.col("count"))) \
            .withColumn("maximal", F.col("best_superset").isNull())


def threshold_grid(spark, steps: int, step: float, name: str) -> DataFrame:
    """(i, threshold) for i = 1..steps with threshold = i * step, rounded to the step's digits."""
    digits = max(len(str(step).split(".")[-1]), 1) if "." in str(step) else 0
    return spark.range(1, steps + 1).select(F.col("id").cast("int").alias("i"),
                                            F.round(F.col("id") * F.lit(step), digits).alias(name))


def suffix_counts(grid: DataFrame, marks: DataFrame, index: str, out: str) -> DataFrame:
    """For each grid index i, the number of marks with ``marks[index] >= i``."""
    hist = marks.groupBy(F.col(index).alias("i")).agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return grid.join(hist, "i", "left").withColumn(out, F.coalesce(F.sum("_c").over(w), F.lit(0)).cast("long")) \
               .drop("_c")


def support_sweep(tx: DataFrame, step: float, steps: int, min_size: int = 2,
                  containing: str | None = None) -> DataFrame:
    """Counts of frequent, closed and maximal itemsets at thresholds step, 2·step, …, steps·step.

    Mined once at the lowest threshold. An itemset is frequent at threshold i while i is
    at most its own step count; it is maximal there while its best superset's step
    count is below i; closedness does not depend on the threshold.
    """
    sets = superset_counts(frequent_itemsets(tx, step))
    total = F.col("n")
    marked = sets.where(F.col("size") >= min_size).select(
        F.least(steps_reached(F.col("count"), total, step), F.lit(steps)).alias("hi"),
        F.least(F.coalesce(steps_reached(F.col("best_superset"), total, step), F.lit(0)), F.lit(steps)).alias("lo"),
        (F.col("best_superset").isNull() | (F.col("best_superset") < F.col("count"))).alias("closed"),
        (F.array_contains("items", containing) if containing else F.lit(False)).alias("holds"))
    marked = marked.cache()
    grid = threshold_grid(tx.sparkSession, steps, step, "min_support")
    out = suffix_counts(grid, marked, "hi", "frequent")
    out = suffix_counts(out, marked.where("closed"), "hi", "closed")
    out = suffix_counts(out, marked, "lo", "_below")
    out = suffix_counts(out, marked.where("holds"), "hi", "with_item")
    out = out.withColumn("maximal", F.col("frequent") - F.col("_below"))
    return out.select("min_support", "frequent", "closed", "maximal", "with_item")


def single_consequent_rules(tx: DataFrame, min_antecedent_support: float, min_confidence: float) -> DataFrame:
    """Rules A -> c with support of A at least the first threshold and confidence at least the second.

    The union A + {c} then has support at least their product, so one mining pass at
    that product finds every rule. Columns: antecedent, consequent, counts and the
    support, antecedent_support, confidence and lift ratios.
    """
    floor = float(Fraction(str(min_antecedent_support)) * Fraction(str(min_confidence)))
    sets = frequent_itemsets(tx, floor).cache()
    counts = sets.select(F.col("items").alias("antecedent"), F.col("count").alias("antecedent_count"))
    singles = sets.where(F.col("size") == 1).select(F.col("items")[0].alias("consequent"),
                                                    F.col("count").alias("consequent_count"))
    rules = (sets.where(F.col("size") >= 2)
             .select("count", "n", F.explode("items").alias("consequent"), "items")
             .select("count", "n", "consequent", F.array_remove("items", F.col("consequent")).alias("antecedent"))
             .join(counts, "antecedent").join(singles, "consequent"))
    rules = rules.where(at_least(F.col("antecedent_count"), F.col("n"), min_antecedent_support)
                        & at_least(F.col("count"), F.col("antecedent_count"), min_confidence))
    n = F.col("n").cast("double")
    return rules.select(
        "antecedent", "consequent", "count", "antecedent_count", "consequent_count", "n",
        (F.col("count") / n).alias("support"), (F.col("antecedent_count") / n).alias("antecedent_support"),
        (F.col("count") / F.col("antecedent_count")).alias("confidence"),
        ((F.col("count") / F.col("antecedent_count")) / (F.col("consequent_count") / n)).alias("lift"))


def rule_sweep(rules: DataFrame, support_step: float, support_steps: int, confidence_step: float,
               confidence_first: int, confidence_last: int, consequent: str | None = None) -> DataFrame:
    """Number of rules meeting each (antecedent support, confidence) threshold pair.

    Each rule gets the highest support and confidence step it reaches; the count for a
    pair of thresholds is then a two-way suffix sum over that small grid, so the rules
    are never paired with the thresholds.
    """
    marked = rules.select(
        F.least(steps_reached(F.col("antecedent_count"), F.col("n"), support_step), F.lit(support_steps)).alias("si"),
        F.least(steps_reached(F.col("count"), F.col("antecedent_count"), confidence_step),
                F.lit(confidence_last)).alias("ci"),
        (F.col("consequent") == F.lit(consequent) if consequent else F.lit(False)).alias("hit"))
    hist = marked.groupBy("si", "ci").agg(F.count(F.lit(1)).alias("_n"), F.count_if("hit").alias("_h"))
    spark = rules.sparkSession
    width = confidence_last + 1
    grid = spark.range(0, (support_steps + 1) * width).select(
        (F.col("id") / width).cast("int").alias("si"), (F.col("id") % width).cast("int").alias("ci"))
    cells = grid.join(hist, ["si", "ci"], "left").fillna(0, ["_n", "_h"])
    by_s = Window.partitionBy("ci").orderBy(F.col("si").desc()).rowsBetween(Window.unboundedPreceding, 0)
    by_c = Window.partitionBy("si").orderBy(F.col("ci").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cells = cells.withColumn("_n", F.sum("_n").over(by_s)).withColumn("_h", F.sum("_h").over(by_s))
    cells = cells.withColumn("n_rules", F.sum("_n").over(by_c)).withColumn("n_item", F.sum("_h").over(by_c))
    s_digits = len(str(support_step).split(".")[-1])
    c_digits = len(str(confidence_step).split(".")[-1])
    return cells.where((F.col("si") >= 1) & (F.col("ci") >= confidence_first)).select(
        F.round(F.col("si") * F.lit(support_step), s_digits).alias("min_support"),
        F.round(F.col("ci") * F.lit(confidence_step), c_digits).alias("min_confidence"),
        F.col("n_rules").cast("long"), F.col("n_item").cast("long"))


def rule_predict(tx: DataFrame, rules: DataFrame, id_col: str, items: str = "items") -> DataFrame:
    """(id, consequent, lift, confidence) of the best rule whose antecedent each row contains.

    The antecedents, as sorted item lists, form a prefix tree. Each row walks it item by item: a join with the
    tree's nodes drops every list that no antecedent begins with, so the work follows the matching prefixes and
    not the subsets of the row. The best rule has the highest lift, then confidence, then the smallest
    consequent text. Rows with no matching rule are left out.
    """
    ensure_checkpoint_dir(tx.sparkSession)
    rules = rules.where(F.size("antecedent") > 0).select(
        F.array_sort("antecedent").alias("antecedent"), "consequent", "lift", "confidence").checkpoint()
    begins = F.transform(F.sequence(F.lit(1), F.size("antecedent")), lambda n: F.slice("antecedent", 1, n))
    nodes = rules.select(F.explode(begins).alias("prefix")).distinct()
    deepest = rules.agg(F.max(F.size("antecedent"))).first()[0] or 0
    here, rest = F.col("prefix"), F.col("rest")
    longer = F.transform(rest, lambda x, i: F.struct(
        F.concat(here, F.array(x)).alias("prefix"), F.slice(rest, i + 2, F.size(rest)).alias("rest")))
    stay = F.array(F.struct(here.alias("prefix"), F.slice(rest, 1, 0).alias("rest")))
    walk = tx.select(id_col, F.slice(items, 1, 0).alias("prefix"), F.array_sort(F.array_distinct(items)).alias("rest"))
    for depth in range(deepest):
        walk = walk.select(id_col, F.inline(F.concat(stay, longer) if depth else longer)).join(nodes, "prefix", "left_semi")
    hits = walk.join(rules, F.col("prefix") == F.col("antecedent"))
    best = hits.groupBy(id_col).agg(F.min(F.struct(
        (-F.col("lift")).alias("_l"), (-F.col("confidence")).alias("_c"), F.col("consequent").alias("consequent"),
    )).alias("_b"))
    return best.select(id_col, "_b.consequent", (-F.col("_b._l")).alias("lift"), (-F.col("_b._c")).alias("confidence"))
