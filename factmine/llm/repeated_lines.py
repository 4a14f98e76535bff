"""Removal of lines that many documents share, by a sharded index of line counts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from factmine.llm.shards import judge_keys
from factmine.llm.words import mix

_BLANK = b" \t\n\v\f\r"
_NO_ID = np.iinfo(np.int64).min
KEEP, DROP, DROP_BUT_LAST = 0, 1, 2


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys: every key has its own slot in 0..n-1.

    Level by level, keys alone in their cell of a bit array settle there and the others move on; a key's
    slot is the rank of its bit. About three bits a key, built and probed on whole arrays.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        taken = 0
        while len(keys):
            cell = self._cells(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(cell, minlength=2 * len(keys)) == 1
            self.levels.append((alone, taken + np.cumsum(alone) - 1))
            taken += int(alone.sum())
            keys = keys[~alone[cell]]

    @staticmethod
    def _cells(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mix(keys + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % 2**64)) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; an unknown key gets any slot, or -1."""
        found, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (alone, rank) in enumerate(self.levels):
            cell = self._cells(keys[left], level, len(alone))
            here = alone[cell]
            found[left[here]] = rank[cell[here]]
            left = left[~here]
        return found


def line_key(line: bytes, min_chars: int) -> int:
    """64-bit hash of the line without outer white space, A-Z lower-cased; 0 if it has too few code points."""
    line = line.strip(_BLANK).lower()
    if len(line) < min_chars or len(line.decode("utf-8", "replace")) < min_chars:
        return 0
    return int.from_bytes(hashlib.blake2b(line, digest_size=8).digest(), "little") or 1


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 20,
                        min_docs: int = 3) -> DataFrame:
    """Drop lines found in at least `min_docs` documents from all of them but the one with the largest id.

    Lines are compared without outer white space and with A-Z lower-cased; lines of fewer than `min_chars`
    code points stay. Distinct line hashes are dealt to shards; each shard indexes them by a minimal perfect
    hash over a fingerprint and a count array, and documents probe those arrays.

    Returns doc_id, n_lines, n_dropped and text (the other lines, joined by a line feed), one row per input
    row. A null or empty text is one empty line. Each input row counts as a document; rows that share the
    largest id all keep the line; a null id is smaller than any other. Lines are told apart by 64-bit hashes.
    """

    def lines_of(table: pa.Table) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
        """Lines by document, and the key and the document number of each line."""
        lines = [(x or "").encode("utf-8", "replace").split(b"\n") for x in table["text"].to_pylist()]
        keys = np.array([line_key(x, min_chars) for one in lines for x in one], np.uint64)
        return lines, keys, np.repeat(np.arange(len(lines)), [len(x) for x in lines])

    def ids_of(table: pa.Table) -> np.ndarray:
        return pc.fill_null(table["doc_id"], _NO_ID).to_numpy()

    def keys_of(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        _, keys, doc = lines_of(table)
        distinct, at = np.unique(keys, return_inverse=True)
        pairs = np.unique(at * np.int64(len(table)) + doc)  # one for each key and document
        at, doc = pairs // len(table), pairs % len(table)
        last = np.full(len(distinct), _NO_ID)
        np.maximum.at(last, at, ids_of(table)[doc])
        return distinct, [np.bincount(at, minlength=len(distinct)).astype(np.uint32), last]

    def judge(keys: np.ndarray, facts: list[np.ndarray]) -> np.ndarray:
        docs_here, last_here = facts
        distinct = np.unique(keys)
        index = PerfectHash(distinct)
        prints = np.zeros(len(distinct), np.uint32)
        prints[index.slots(distinct)] = distinct >> np.uint64(32)
        slot = index.slots(keys)
        if (prints[slot] != (keys >> np.uint64(32)).astype(np.uint32)).any():
            raise RuntimeError("a line was not found in its own index")
        counts = np.bincount(slot, weights=docs_here, minlength=len(distinct))
        last = np.full(len(distinct), _NO_ID)
        np.maximum.at(last, slot, last_here)
        shared = (counts[slot] >= min_docs) & (keys != 0)
        return np.where(shared, np.where(last[slot] == last_here, DROP_BUT_LAST, DROP), KEEP)

    def finish(table: pa.Table, verdicts: np.ndarray) -> pa.Table:
        lines, keys, doc = lines_of(table)
        distinct, (_, last) = keys_of(table)
        at = np.searchsorted(distinct, keys)
        drop = (verdicts[at] == DROP) | ((verdicts[at] == DROP_BUT_LAST) & (ids_of(table)[doc] != last[at]))
        marks = iter(drop.tolist())
        kept = [b"\n".join([x for x in one if not next(marks)]).decode("utf-8") for one in lines]
        return pa.table({
            "doc_id": table["doc_id"], "n_lines": pa.array([len(x) for x in lines], pa.int64()),
            "n_dropped": pa.array(np.bincount(doc, weights=drop, minlength=len(lines)).astype(np.int64)),
            "text": pa.array(kept, pa.string())})

    return judge_keys(docs, id_column, text_column, keys_of, judge, finish,
                      "doc_id long, n_lines long, n_dropped long, text string", ["<u4", "<i8"])
