"""Ranking, frontier, budget, ordering, interval, as-of, set and text jobs.

They run over the part, events, orders, customer, lineitem and documents tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmine.operators.intervals import select_intervals
from factmine.operators.joins import asof_neighbours
from factmine.operators.ordering import allocate_budget, position_column, skyline, top_k
from factmine.operators.sets import missing_keys, multiset_intersection
from factmine.operators.text import inverted_index, search_all_terms as search_terms
from factmine.sources.tables import load_table

# The term sets searched by search_all_terms.
SEARCH_QUERIES = {"q1": ["the", "of"], "q2": ["data", "and"], "q3": ["The"]}


def part_top_k(spark: SparkSession, sf_dir: str, k: int = 5) -> DataFrame:
    """Per brand, the k most expensive parts, ties at the cut kept."""
    part = load_table(spark, sf_dir, "part").select("p_brand", "p_partkey", "p_retailprice")
    return top_k(part, "p_retailprice", k, by=["p_brand"], ties=True, tiebreak=["p_partkey"])


def part_skyline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per brand, parts not dominated in (size, price), both maximised."""
    part = load_table(spark, sf_dir, "part").select("p_brand", "p_partkey", "p_size", "p_retailprice")
    return skyline(part, "p_size", "p_retailprice", by=["p_brand"]).select(
        "p_brand", "p_partkey", "p_size", "p_retailprice")


def part_budget_allocation(spark: SparkSession, sf_dir: str, capacity: float = 100.0) -> DataFrame:
    """Per brand, fill a size budget with parts by price per unit of size, the last one partially."""
    part = load_table(spark, sf_dir, "part").select("p_brand", "p_partkey", "p_size", "p_retailprice")
    taken = allocate_budget(part, "p_retailprice", "p_size", capacity, by=["p_brand"], tiebreak=["p_partkey"])
    return taken.select("p_brand", "p_partkey", "fraction", F.col("taken_value").alias("value"))


def part_sort_custom(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Positions under two custom orders of the parts.

    size: even sizes ascending, then odd sizes descending, nulls last; name: longer
    first, then by code point descending, nulls last. Ties go to the smaller key.
    """
    part = load_table(spark, sf_dir, "part").select("p_partkey", "p_size", "p_name")
    size = F.col("p_size").cast("long")
    size_key = (F.when(size.isNull(), F.lit(2 << 33))
                .when(F.pmod(size, F.lit(2)) == 0, size)
                .otherwise(F.lit(1 << 33) - size))
    name_key = F.when(F.col("p_name").isNull(), F.lit(1 << 40)).otherwise(-F.length("p_name").cast("long"))
    keyed = part.withColumn("_sk", size_key).withColumn("_nk", name_key)
    by_size = position_column(keyed, ["_sk", "p_partkey"], "size_position")
    by_name = position_column(keyed.select("p_partkey", "_nk", "p_name"),
                              ["_nk", F.col("p_name").desc(), "p_partkey"], "name_position", lead="_nk")
    return by_size.select("p_partkey", "size_position").join(by_name.select("p_partkey", "name_position"),
                                                             "p_partkey")


def _events(spark: SparkSession, sf_dir: str, needed: tuple[str, ...] = ()) -> DataFrame:
    """One version per event id: the earliest timestamp, then user, then value (nulls last).

    Rows with a null in a ``needed`` column are left out before a version is picked.
    """
    ev = load_table(spark, sf_dir, "events").dropna(subset=list(needed)) if needed else load_table(spark, sf_dir, "events")
    key = F.struct(F.col("ts").isNull(), F.col("ts"), F.col("user_id").isNull(), F.col("user_id"),
                   F.col("value").isNull(), F.col("value"), F.col("event_type").isNull(), F.col("event_type"),
                   F.col("props").isNull(), F.col("props"))
    return ev.groupBy("event_id").agg(F.min_by(F.struct(*ev.columns), key).alias("_e")).select("_e.*")


def event_interval_selection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per user, the greedy earliest-end-first non-overlapping event intervals.

    An event spans [ts, ts + |value| seconds]. Rows without a user, time or value have no
    interval; of the others each event id counts once, in the version the event loader keeps.
    """
    ev = _events(spark, sf_dir, ("user_id", "ts", "value"))
    ev = ev.select("event_id", "user_id", F.col("ts").alias("start"),
                   (F.col("ts") + F.make_dt_interval(secs=F.abs("value").cast("decimal(18,6)"))).alias("end"))
    return select_intervals(ev, "user_id", "start", "end", "event_id").select("event_id", "user_id", "start", "end")


def event_asof_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each event's previous and next event of the same user, with an equal-time flag.

    An event without a user or a time has no neighbours and is no one's neighbour.
    """
    ev = _events(spark, sf_dir).select("event_id", "user_id", "ts")
    timed = ev.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    out = asof_neighbours(timed, ["user_id"], "ts", "event_id").select(
        "event_id", F.col("prev_id").alias("prev_event_id"), F.col("next_id").alias("next_event_id"), "same_time")
    untimed = ev.where(F.col("user_id").isNull() | F.col("ts").isNull()).select(
        "event_id", F.lit(None).cast("long").alias("prev_event_id"), F.lit(None).cast("long").alias("next_event_id"),
        F.lit(False).alias("same_time"))
    return out.unionByName(untimed)


def order_customer_set_operations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Customers ordering in both 1995 and 1996, with the multiset intersection count."""
    orders = load_table(spark, sf_dir, "orders").select("o_custkey", "o_orderdate")
    year = F.year("o_orderdate")
    both = orders.where(year.isin(1995, 1996))
    return multiset_intersection(both, "o_custkey", year == 1995, year == 1996)


def order_key_checks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders without their customer and line-item order keys without an order."""
    orders = load_table(spark, sf_dir, "orders")
    customer = load_table(spark, sf_dir, "customer")
    lineitem = load_table(spark, sf_dir, "lineitem")
    lost_orders = missing_keys(orders.select("o_orderkey", "o_custkey"), "o_custkey", customer, "c_custkey").select(
        F.lit("order").alias("kind"), F.col("o_orderkey").alias("id"), F.lit(1).cast("long").alias("rows"))
    per_order = lineitem.groupBy("l_orderkey").agg(F.count(F.lit(1)).alias("rows"))
    lost_lines = missing_keys(per_order, "l_orderkey", orders, "o_orderkey").select(
        F.lit("lineitem").alias("kind"), F.col("l_orderkey").alias("id"), "rows")
    return lost_orders.unionByName(lost_lines)


def document_inverted_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """(term, doc_id, tf) postings of every document."""
    return inverted_index(load_table(spark, sf_dir, "documents"), "doc_id", "text")


def search_all_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents holding every term of each stored query."""
    index = document_inverted_index(spark, sf_dir)
    return search_terms(spark, index, SEARCH_QUERIES)
