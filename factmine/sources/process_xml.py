"""Process-model files (PNML Petri nets and BPMN diagrams) read into node and edge tables.

A folder of model files becomes one graph per file: ``graph_id`` is a hash of the file
path, and node ids are hashes of (file, element id), so the tables join with the graph
jobs in ``factmine.operators.graph``. Each element kind is read with Spark's XML source
using the element as the row tag; the files are never parsed on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# PNML node elements and the kind they become.
PNML_NODES = {"place": "place", "transition": "transition"}
# BPMN node elements (with the usual "bpmn:" prefix) and the kind they become.
BPMN_NODES = {
    "bpmn:startEvent": "start_event", "bpmn:endEvent": "end_event", "bpmn:task": "task",
    "bpmn:exclusiveGateway": "exclusive_gateway", "bpmn:parallelGateway": "parallel_gateway",
    "bpmn:eventBasedGateway": "event_based_gateway", "bpmn:boundaryEvent": "boundary_event",
    "bpmn:intermediateCatchEvent": "intermediate_event", "bpmn:intermediateThrowEvent": "intermediate_event",
}
BPMN_EDGES = {"bpmn:sequenceFlow": "sequence_flow", "bpmn:messageFlow": "message_flow"}

NODE_SCHEMA = "graph_id long, node_id long, notation string, kind string, name string, tokens int, xml_id string"
EDGE_SCHEMA = "edge_id long, graph_id long, src long, dst long, kind string, weight int"


def _rows(spark: SparkSession, path: str, tag: str, glob: str) -> DataFrame | None:
    df = (spark.read.option("rowTag", tag).option("pathGlobFilter", glob).option("recursiveFileLookup", True)
          .xml(path))
    if not df.columns or "_id" not in df.columns:
        return None
    return df.withColumn("_file", F.col("_metadata.file_path"))


def _field(df: DataFrame, *path: str):
    """A nested field if the inferred schema has it, else null."""
    cur = df.schema
    for p in path:
        names = {f.name: f for f in getattr(cur, "fields", [])}
        if p not in names:
            return F.lit(None)
        cur = names[p].dataType
    return F.col(".".join(path))


def _ids(file_col, xml_id):
    return F.xxhash64(file_col), F.xxhash64(file_col, xml_id)


def read_process_graphs(spark: SparkSession, path: str, notation: str) -> tuple[DataFrame, DataFrame]:
    """(nodes, edges) of every ``.pnml`` or ``.bpmn`` file under ``path``.

    PNML: places (name, initial marking as tokens) and transitions; arcs with their
    inscription as weight. BPMN: events, tasks and gateways; sequence and message flows.
    Edge ends refer to node ids by the same hash, so a flow to a missing element becomes
    a dangling edge that the validation job reports.
    """
    if notation not in ("pnml", "bpmn"):
        raise ValueError("notation must be 'pnml' or 'bpmn'")
    glob = f"*.{notation}"
    nodes, edges = [], []
    node_tags = PNML_NODES if notation == "pnml" else BPMN_NODES
    for tag, kind in node_tags.items():
        df = _rows(spark, path, tag, glob)
        if df is None:
            continue
        gid, nid = _ids(F.col("_file"), F.col("_id"))
        if notation == "pnml":
            name = _field(df, "name", "text")
            tokens = _field(df, "initialMarking", "text").cast("int") if kind == "place" else F.lit(None)
        else:
            name = _field(df, "_name")
            tokens = F.lit(None)
        nodes.append(df.select(gid.alias("graph_id"), nid.alias("node_id"), F.lit(notation).alias("notation"),
                               F.lit(kind).alias("kind"), F.coalesce(name.cast("string"), F.lit("")).alias("name"),
                               tokens.cast("int").alias("tokens"), F.col("_id").cast("string").alias("xml_id")))
    edge_tags = {"arc": "arc"} if notation == "pnml" else BPMN_EDGES
    for tag, kind in edge_tags.items():
        df = _rows(spark, path, tag, glob)
        if df is None:
            continue
        src_attr, dst_attr = ("_source", "_target") if notation == "pnml" else ("_sourceRef", "_targetRef")
        gid, eid = _ids(F.col("_file"), F.col("_id"))
        weight = F.coalesce(_field(df, "inscription", "text").cast("int"), F.lit(1)) if notation == "pnml" \
            else F.lit(None)
        edges.append(df.select(eid.alias("edge_id"), gid.alias("graph_id"),
                               F.xxhash64(F.col("_file"), F.col(src_attr)).alias("src"),
                               F.xxhash64(F.col("_file"), F.col(dst_attr)).alias("dst"), F.lit(kind).alias("kind"),
                               weight.cast("int").alias("weight")))
    node_df = _union(spark, nodes, NODE_SCHEMA)
    edge_df = _union(spark, edges, EDGE_SCHEMA)
    return node_df, edge_df


def _union(spark: SparkSession, parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
