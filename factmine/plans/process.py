"""Process models (Petri nets and BPMN) stored as node and edge tables, one graph per model.

Checks: key and duplicate validation, the structure of a workflow (one source, one sink,
every node on a path between them), reachability from start and to end nodes,
strongly connected components, and the soundness of Petri nets. BPMN models can be turned into such nets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factmine.operators.graph import GROUP_EDGES, graph_edges, reach_flags, strong_components
from factmine.operators.soundness import soundness
from factmine.session import scratch_path
from factmine.sources.tables import load_table

MESSAGE_FLOW = "message_flow"


def _tables(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_table(spark, sf_dir, "process_nodes"), load_table(spark, sf_dir, "process_edges")


def process_graph_validation(spark: SparkSession, sf_dir: str, aside_dir: str | None = None) -> DataFrame:
    """Per graph: node and edge counts, nodes per kind, dangling and repeated edges.

    Edges whose source or target is not a node of their graph are written aside.
    """
    nodes, edges = _tables(spark, sf_dir)
    ends = nodes.select("graph_id", "node_id")
    flagged = (edges.join(ends.select("graph_id", F.col("node_id").alias("src"), F.lit(True).alias("_s")),
                          ["graph_id", "src"], "left")
               .join(ends.select("graph_id", F.col("node_id").alias("dst"), F.lit(True).alias("_d")),
                     ["graph_id", "dst"], "left")
               .withColumn("_dangling", F.col("_s").isNull() | F.col("_d").isNull()))
    flagged.where("_dangling").drop("_s", "_d", "_dangling").write.mode("overwrite").parquet(
        aside_dir or scratch_path(spark, "dangling_edges"))
    per_edge = flagged.groupBy("graph_id").agg(F.count(F.lit(1)).alias("edges"),
                                               F.count_if("_dangling").alias("dangling"))
    repeats = edges.groupBy("graph_id", "src", "dst", "kind").agg(F.count(F.lit(1)).alias("_c")).groupBy(
        "graph_id").agg(F.sum(F.col("_c") - 1).alias("repeated"))
    kinds = nodes.groupBy("graph_id", "kind").agg(F.count(F.lit(1)).alias("_c")).groupBy("graph_id").agg(
        F.count(F.lit(1)).alias("_k"), F.map_from_entries(F.collect_list(F.struct("kind", "_c"))).alias("kind_counts"),
        F.sum("_c").alias("nodes"))
    out = kinds.join(per_edge, "graph_id", "left").join(repeats, "graph_id", "left")
    return out.select("graph_id", F.col("nodes").cast("long"), F.coalesce("edges", F.lit(0)).cast("long").alias("edges"),
                      "kind_counts", F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"),
                      F.coalesce("repeated", F.lit(0)).cast("long").alias("repeated"))


def workflow_structure(spark: SparkSession, sf_dir: str, limit: int = GROUP_EDGES) -> DataFrame:
    """Per graph: sources, sinks, nodes on a source-to-sink path, and whether it is well formed."""
    nodes, edges = _tables(spark, sf_dir)
    e = graph_edges(nodes, edges, [MESSAGE_FLOW])
    has_in = e.select(F.col("dst").alias("node_id")).distinct().withColumn("_in", F.lit(True))
    has_out = e.select(F.col("src").alias("node_id")).distinct().withColumn("_out", F.lit(True))
    n = (nodes.select("graph_id", "node_id").join(has_in, "node_id", "left").join(has_out, "node_id", "left")
         .withColumn("fwd_seed", F.col("_in").isNull()).withColumn("bwd_seed", F.col("_out").isNull()))
    flags = reach_flags(n, e, limit)
    per = n.join(flags.select("node_id", "forward", "backward"), "node_id").groupBy("graph_id").agg(
        F.count_if("fwd_seed").alias("sources"), F.count_if("bwd_seed").alias("sinks"),
        F.count(F.lit(1)).alias("nodes"), F.count_if(F.col("forward") & F.col("backward")).alias("on_path"))
    return per.select("graph_id", "sources", "sinks", "nodes", "on_path",
                      ((F.col("sources") == 1) & (F.col("sinks") == 1) & (F.col("on_path") == F.col("nodes")))
                      .alias("well_formed"))


def reachable_from_start(spark: SparkSession, sf_dir: str, limit: int = GROUP_EDGES) -> DataFrame:
    """Per node: reachable from a start node of its graph, and reaching an end node."""
    nodes, edges = _tables(spark, sf_dir)
    e = graph_edges(nodes, edges)
    start = ((F.col("kind") == "place") & (F.col("name") == "start")) | (F.col("kind") == "start_event")
    end = ((F.col("kind") == "place") & (F.col("name") == "end")) | (F.col("kind") == "end_event")
    n = nodes.select("graph_id", "node_id", start.alias("fwd_seed"), end.alias("bwd_seed"))
    return reach_flags(n, e, limit).select("node_id", "graph_id", "forward", "backward")


def process_strong_components(spark: SparkSession, sf_dir: str, limit: int = GROUP_EDGES) -> DataFrame:
    """Strongly connected components of every graph, labelled by their smallest node id."""
    nodes, edges = _tables(spark, sf_dir)
    return strong_components(nodes, graph_edges(nodes, edges), limit)


def workflow_soundness(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per Petri net: whether it always finishes properly (sound) and never holds two tokens on a place (safe)."""
    nodes, edges = _tables(spark, sf_dir)
    return soundness(nodes.where(F.col("notation") == "pnml"), edges.where(F.col("kind") == "arc"))


def bpmn_to_workflow_net(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The arcs of a Petri net for every BPMN model, so that its behaviour can be checked like that of other nets."""
    nodes, edges = _tables(spark, sf_dir)
    return workflow_net(nodes.where(F.col("notation") == "bpmn"), edges)


def workflow_net(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(graph_id, node_id, input, output, place, direction): one row per arc between a place and a transition.

    Every flow is a place. A node without incoming or outgoing sequence flows gets a start or end place. An
    exclusive gateway is one transition per pair of input and output, any other node one per input that leads
    to all outputs. A message flow also leads out of every transition of its source and into every one of its
    target. Repeated flows count once; flows with an end outside the graph are left out.
    """
    nodes = nodes.groupBy("graph_id", "node_id").agg(F.min("kind").alias("kind"))
    ends = nodes.select("graph_id", "node_id")
    flows = edges.groupBy("graph_id", "src", "dst", "kind").agg(F.min("edge_id").alias("edge_id"))
    for end in ("src", "dst"):
        flows = flows.join(ends.withColumnRenamed("node_id", end), ["graph_id", end], "left_semi")
    flows = flows.withColumn("place", F.concat(F.lit("flow:"), F.col("edge_id")))
    sequence, messages = flows.where(F.col("kind") == "sequence_flow"), flows.where(F.col("kind") == MESSAGE_FLOW)

    def sides(end: str, name: str, missing: str) -> DataFrame:
        own = sequence.select("graph_id", F.col(end).alias("node_id"), F.col("place").alias(name))
        return nodes.join(own, ["graph_id", "node_id"], "left").withColumn(
            name, F.coalesce(name, F.concat(F.lit(missing), F.col("node_id"))))

    key, choice = ["graph_id", "node_id"], F.col("kind") == "exclusive_gateway"
    inputs, outputs = sides("dst", "input", "start:"), sides("src", "output", "end:").drop("kind")
    paths = inputs.join(outputs, key).withColumn("place", F.col("output")).withColumn("output", F.when(choice, F.col("output")))
    transitions = paths.select(*key, "input", "output").distinct()
    return (paths.select(*key, "input", "output", "place", F.lit("out").alias("direction"))
            .unionByName(transitions.withColumn("place", F.col("input")).withColumn("direction", F.lit("in")))
            .unionByName(transitions.join(messages.select("graph_id", F.col("dst").alias("node_id"), "place"), key)
                         .withColumn("direction", F.lit("in")))
            .unionByName(transitions.join(messages.select("graph_id", F.col("src").alias("node_id"), "place"), key)
                         .withColumn("direction", F.lit("out"))))
