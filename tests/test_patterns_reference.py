"""Pattern-mining jobs against brute-force subset counting, plus small literal cases."""

import random

import pytest

from factmine.operators.patterns import (closed_maximal, frequent_itemsets, rule_predict,
                                         single_consequent_rules, support_sweep)
from factmine.plans import patterns as p
from factmine.plans import patterns_sql as q
from tests.compare import assert_same

CASES = [
    ("frequent_itemsets", p.itemsets, q.FREQUENT_ITEMSETS),
    ("closed_maximal_itemsets", p.closed_maximal_itemsets, q.CLOSED_MAXIMAL_ITEMSETS),
    ("itemset_support_sweep", p.itemset_support_sweep, q.ITEMSET_SUPPORT_SWEEP),
    ("association_rules", p.association_rules, q.ASSOCIATION_RULES),
    ("rule_confidence_sweep", p.rule_confidence_sweep, q.RULE_CONFIDENCE_SWEEP),
    ("rule_classify_intensity", p.rule_classify_intensity, q.RULE_CLASSIFY_INTENSITY),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf, name, job, sql):
    assert_same(job(spark, sf), sql, sf)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_on_odd_rows(spark, odd, name, job, sql):
    assert_same(job(spark, odd), sql, odd)


TX = [["a", "b", "c"], ["a", "b"], ["a", "b"], ["a", "c"], ["b"], ["d"]]


def _tx(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(TX)], "id long, items array<string>")


def test_itemsets_closed_and_maximal_by_hand(spark):
    sets = {tuple(r.items): (r["count"], r.closed, r.maximal)
            for r in closed_maximal(frequent_itemsets(_tx(spark), 2 / 6)).collect()}
    assert sets == {("a",): (4, True, False), ("b",): (4, True, False), ("c",): (2, False, False),
                    ("a", "b"): (3, True, True), ("a", "c"): (2, True, True)}


def test_threshold_is_exact_at_the_boundary(spark):
    # 2 of 6 rows is exactly one third: kept at 1/3, dropped just above it.
    tx = _tx(spark)
    assert {tuple(r.items) for r in frequent_itemsets(tx, 0.5).collect()} == {("a",), ("b",), ("a", "b")}
    assert ("c",) not in {tuple(r.items) for r in frequent_itemsets(tx, 0.34).collect()}


def test_support_sweep_matches_separate_mining(spark):
    tx = _tx(spark)
    sweep = {round(r.min_support, 2): (r.frequent, r.closed, r.maximal)
             for r in support_sweep(tx, 0.1, 10, min_size=1).collect()}
    for i in range(1, 11):
        t = round(i * 0.1, 2)
        flags = closed_maximal(frequent_itemsets(tx, t)).collect()
        want = (len(flags), sum(r.closed for r in flags), sum(r.maximal for r in flags))
        assert sweep[t] == want, t


def test_rules_use_antecedent_support(spark):
    rules = {(tuple(r.antecedent), r.consequent): r.confidence
             for r in single_consequent_rules(_tx(spark), 0.5, 0.5).collect()}
    # {a} and {b} each cover 4 of 6 rows; {a, c} covers 2, which is below 0.5 but still a rule body's union.
    assert rules == {(("a",), "b"): 0.75, (("b",), "a"): 0.75, (("a",), "c"): 0.5}


def test_best_rule(spark):
    rules = spark.createDataFrame(
        [(["x"], "p", 2.0, 0.9), (["x", "y"], "q", 2.0, 0.95), (["w"], "r", 9.0, 1.0)],
        "antecedent array<string>, consequent string, lift double, confidence double")
    tx = spark.createDataFrame([(1, ["x", "y"]), (2, ["w"]), (3, ["v"])], "id int, items array<string>")
    got = {r.id: r.consequent for r in rule_predict(tx, rules, "id").collect()}
    assert got == {1: "q", 2: "r"}


def test_best_rule_of_long_rows(spark):
    """Rows of 40 items, which have far too many subsets to list, against trying every rule on every row."""
    draw = random.Random(3)
    items = [f"i{n:02d}" for n in range(60)]
    rules = [(sorted(draw.sample(items, draw.randint(1, 6))), draw.choice("pqr"), draw.randint(1, 9) / 2, draw.randint(1, 4) / 4)
             for _ in range(400)] + [([], "never", 99.0, 1.0)]
    rows = [(n, draw.sample(items, 40)) for n in range(30)] + [(30, []), (31, ["i00", "i00"]), (32, None)]
    want = {}
    for n, has in rows:
        hits = [(-lift, -confidence, then) for given, then, lift, confidence in rules if given and set(given) <= set(has or [])]
        if hits:
            want[n] = (min(hits)[2], -min(hits)[0], -min(hits)[1])
    found = rule_predict(spark.createDataFrame(rows, "id int, items array<string>"), spark.createDataFrame(
        rules, "antecedent array<string>, consequent string, lift double, confidence double"), "id")
    assert {r.id: (r.consequent, r.lift, r.confidence) for r in found.collect()} == want
