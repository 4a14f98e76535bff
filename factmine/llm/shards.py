"""Counting keys of whole texts without one row per key.

Texts are dealt to chunks of bounded size. Each chunk sends its sorted distinct 64-bit keys, with what it
knows about them, to shards that each own a range of keys; a shard judges its keys over all chunks and
answers every chunk with one byte per key; the chunk then finishes its texts. A key that a third of all
texts hold reaches its shard once per chunk, so no key makes a task large, and keys travel as packed
arrays instead of rows. Each step is a grouped Spark stage, so a lost executor costs a recomputation only.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of text in a chunk, and bytes of text whose keys one shard judges.
CHUNK_BYTES = 8 << 20
SHARD_BYTES = 24 << 20

#: chunk texts -> sorted distinct keys, and one array per fact about them
KeysOf = Callable[[pa.Table], tuple[np.ndarray, list[np.ndarray]]]
#: keys of all chunks in a shard, their facts, the number of the chunk each came from -> a byte for each
Judge = Callable[[np.ndarray, list[np.ndarray]], np.ndarray]
#: chunk texts, answers in the order of its keys -> finished rows
Finish = Callable[[pa.Table, np.ndarray], pa.Table]


def pack(keys: np.ndarray) -> bytes:
    """Sorted keys by byte plane: the leading planes hardly change, so shuffle compression removes them."""
    return keys.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.uint64).ravel()


def judge_keys(docs: DataFrame, id_column: str, text_column: str, keys_of: KeysOf, judge: Judge, finish: Finish,
               schema: str, fact_types: list[str]) -> DataFrame:
    """Finish every text knowing what all texts together say about its keys (see the module docstring).

    The functions see a table with columns `doc_id` (64-bit, may be null) and `text` (may be null).
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks, shards = max(least, size // CHUNK_BYTES + 1), max(least, size // SHARD_BYTES + 1)
    edges = (np.arange(1, shards, dtype=object) * (2**64 // shards)).astype(np.uint64)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    texts = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int"))

    def ask(table: pa.Table) -> pa.Table:
        keys, facts = keys_of(table)
        bounds = np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])
        used = np.flatnonzero(np.diff(bounds))
        spans = [(bounds[s], bounds[s + 1]) for s in used]
        return pa.table({
            "shard": pa.array(used, pa.int32()),
            "chunk": pa.array(np.full(len(used), table["chunk"][0].as_py()), pa.int32()),
            "keys": pa.array([pack(keys[a:b]) for a, b in spans], pa.binary()),
            "facts": pa.array([[f[a:b].tobytes() for f in facts] for a, b in spans], pa.list_(pa.binary()))})

    def answer(table: pa.Table) -> pa.Table:
        keys = [unpack(x) for x in table["keys"].to_pylist()]
        facts = [np.concatenate([np.frombuffer(x, kind) for x in column])
                 for kind, column in zip(fact_types, zip(*table["facts"].to_pylist()))]
        verdicts = judge(np.concatenate(keys), facts).astype(np.uint8)
        replies = np.split(verdicts, np.cumsum([len(x) for x in keys])[:-1])
        return pa.table({"chunk": table["chunk"], "shard": table["shard"],
                         "reply": pa.array([x.tobytes() for x in replies], pa.binary())})

    def end(table: pa.Table, replies: pa.Table) -> pa.Table:
        ordered = replies.sort_by("shard")["reply"].to_pylist()
        return finish(table, np.frombuffer(b"".join(ordered), np.uint8))

    asks = texts.groupBy("chunk").applyInArrow(ask, "shard int, chunk int, keys binary, facts array<binary>")
    replies = asks.groupBy("shard").applyInArrow(answer, "chunk int, shard int, reply binary")
    return texts.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInArrow(end, schema)
