"""Removal of passages that occur more than once in the corpus, word by word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factmine.llm.shards import judge_keys
from factmine.llm.words import find_words, slices, text_buffer, window_hashes


def drop_repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                        window: int = 35) -> DataFrame:
    """Remove every word that lies in a run of `window` words which also starts somewhere else.

    Every window of every text is hashed (Rabin-Karp) and all hashes are counted; overlapping repeated
    windows merge into maximal intervals, which are removed. Windows are judged on the input, so all copies
    of a passage go, in the same document too.

    Returns doc_id, n_words, n_removed, removed (array of [first, end) word intervals) and text (the other
    words, joined by one space), one row per input row. A null, empty or short text loses nothing. Windows
    are told apart by 64-bit hashes.
    """

    def hashed(table: pa.Table):
        """For each slice of texts: its words, and the hash and the first word of each window."""
        data, offsets = text_buffer(table["text"])
        for a, b in slices(offsets):
            words = find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1])
            yield words, *window_hashes(words.hashes(), words.bounds, window)

    def keys_of(table: pa.Table) -> tuple[np.ndarray, list[np.ndarray]]:
        keys, counts = np.unique(np.concatenate([x[1] for x in hashed(table)]), return_counts=True)
        return keys, [counts > 1]

    def judge(keys: np.ndarray, facts: list[np.ndarray]) -> np.ndarray:
        _, at, counts = np.unique(keys, return_inverse=True, return_counts=True)
        repeated = counts > 1
        repeated[at[facts[0]]] = True
        return repeated[at]

    def finish(table: pa.Table, verdicts: np.ndarray) -> pa.Table:
        parts = list(hashed(table))
        keys = np.unique(np.concatenate([x[1] for x in parts]))
        repeated = keys[verdicts.astype(bool)]
        n_words, n_removed, removed, kept = [], [], [], []
        for words, hashes, first in parts:
            n = len(words.starts)
            at = np.minimum(np.searchsorted(repeated, hashes), max(len(repeated) - 1, 0))
            hit = first[repeated[at] == hashes] if len(repeated) else first[:0]
            depth = np.zeros(n + 1, np.int64)
            np.add.at(depth, hit, 1)
            np.add.at(depth, hit + window, -1)
            gone = np.cumsum(depth)[:-1] > 0
            raw = words.data.tobytes()
            starts, ends = words.starts.tolist(), words.ends.tolist()
            for a, b in zip(words.bounds[:-1], words.bounds[1:]):
                one = gone[a:b]
                step = np.flatnonzero(np.diff(np.concatenate([[False], one, [False]])))
                n_words.append(b - a)
                n_removed.append(int(one.sum()))
                removed.append(step.reshape(-1, 2).tolist())
                kept.append(b" ".join([raw[starts[i]:ends[i]] for i in (np.flatnonzero(~one) + a).tolist()]))
        return pa.table({
            "doc_id": table["doc_id"], "n_words": pa.array(n_words, pa.int64()),
            "n_removed": pa.array(n_removed, pa.int64()), "removed": pa.array(removed, pa.list_(pa.list_(pa.int64()))),
            "text": pa.array(kept, pa.binary()).cast(pa.string())})

    return judge_keys(docs, id_column, text_column, keys_of, judge, finish, "doc_id long, n_words long, "
                      "n_removed long, removed array<array<long>>, text string", ["?"])
