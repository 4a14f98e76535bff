"""Byte-pair encoding of whole text columns, and the way back.

A byte pair that stands inside no token of the vocabulary can never be merged, so a text may be cut there
and the fragments encoded on their own. Most fragments are single words that recur, so each worker encodes
a fragment once and looks it up afterwards.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from factmine.llm.words import slices, text_buffer

#: Fragments that a worker keeps before it starts afresh.
KEPT_FRAGMENTS = 250_000

#: The split of text into words that byte-level vocabularies are trained with.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def gather(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """values[start:start + length] of all pairs, end to end."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class Vocabulary:
    """A byte-level BPE vocabulary from the JSON text of a tokenizer file."""

    def __init__(self, description: str):
        parts = json.loads(description)
        model, split = parts["model"], parts.get("pre_tokenizer") or {}
        if (model.get("type", "BPE"), parts.get("normalizer"), split.get("type"), split.get("use_regex", True),
                split.get("add_prefix_space")) != ("BPE", None, "ByteLevel", True, False):
            raise ValueError("only byte-level BPE without normalizer and prefix space is supported")
        letters = _byte_letters()
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in model["vocab"].items()
                 if all(c in letters for c in token)}
        merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must follow the order of the merges")
        self.special = {x["content"].encode(): x["id"] for x in parts.get("added_tokens") or []}
        for text in self.special:
            ranks.pop(text, None)
        self._encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.size = 1 + max([*ranks.values(), *self.special.values()])
        tokens = [b""] * self.size
        for text, i in [*ranks.items(), *self.special.items()]:
            tokens[i] = text
        self._token_bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._token_sizes = np.array([len(x) for x in tokens])
        self._token_starts = np.cumsum(self._token_sizes) - self._token_sizes
        inside = np.zeros((256, 256), bool)
        for text in ranks:
            inside[list(text[:-1]), list(text[1:])] = True
        self._free = next(b for b in range(127) if not inside[b].any() and not inside[:, b].any()
                          and not chr(b).isspace() and not chr(b).isalnum())
        # The split looks ahead over white space and at apostrophes, so those never get a cut; nor do characters.
        cut = ~inside
        cut[[b for b in range(128) if chr(b).isspace()]] = False
        cut[:, [ord("'"), *range(0x80, 0xC0)]] = False
        self._cut = cut.ravel()
        self._forget()

    def _forget(self) -> None:
        self._known = {text: n for n, text in enumerate(self.special)}
        self._ids = np.array(list(self.special.values()), np.uint32)
        self._starts, self._sizes = np.arange(len(self.special)), np.ones(len(self.special), np.int64)

    def cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bounds of the fragments: certain cuts, the ends of texts, and both ends of special tokens."""
        at = np.flatnonzero(self._cut[data[:-1].astype(np.uint16) * 256 + data[1:]]) + 1
        wide = np.flatnonzero(data[at - 1] >= 0x80)  # these leading bytes begin all white space beyond ASCII
        lead2, lead3 = data[np.maximum(at[wide] - 2, 0)], data[np.maximum(at[wide] - 3, 0)]
        at = np.delete(at, wide[(lead2 == 0xC2) | ((lead3 >= 0xE1) & (lead3 <= 0xE3))])
        raw = data.tobytes()
        if any(x in raw for x in self.special):
            found = [m.span() for a, b in zip(offsets[:-1], offsets[1:])
                     for m in re.compile(b"|".join(map(re.escape, self.special))).finditer(raw, a, b)]
            for a, b in found:
                at = at[(at <= a) | (at >= b)]
            at = np.concatenate([at, np.array(found, np.int64).ravel()])
        marked = np.zeros(len(data) + 1, bool)  # sorts and removes repeats at once
        marked[at] = marked[offsets] = True
        return np.flatnonzero(marked)

    def _learn(self, fresh: list[bytes]) -> None:
        """Encode new fragments in one call, a byte that no token joins between them."""
        # Read on its own, an outer apostrophe or blank is split differently than next to another fragment.
        alone = [x[:1] == b"'" or x[-4:].decode("utf-8", "ignore")[-1:].isspace() for x in fresh]
        joined = [x for x, own in zip(fresh, alone) if not own]
        ids = np.array(self._encoding.encode_ordinary(bytes([self._free]).join(joined).decode()), np.int64)
        ends = np.cumsum(self._token_sizes[ids])
        sizes = np.array([len(x) for x in joined], np.int64)
        begin = np.cumsum(sizes + 1) - sizes - 1
        first, last = np.searchsorted(ends, begin, side="right"), np.searchsorted(ends, begin + sizes, side="left") + 1
        own = [self._encoding.encode_ordinary(x.decode()) for x, one in zip(fresh, alone) if one]
        lengths = np.array([len(x) for x in own], np.int64)
        base = len(self._ids)
        self._ids = np.concatenate([self._ids, ids.astype(np.uint32), np.array([i for x in own for i in x], np.uint32)])
        self._starts = np.concatenate([self._starts, base + first, base + len(ids) + np.cumsum(lengths) - lengths])
        self._sizes = np.concatenate([self._sizes, last - first, lengths])
        ordered = joined + [x for x, one in zip(fresh, alone) if one]
        self._known.update(zip(ordered, range(len(self._known), len(self._known) + len(ordered))))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """For each slice of texts: first and end text, all their ids, and the bounds of each text's ids."""
        data, offsets = text_buffer(texts)
        for a, b in slices(offsets):
            part, bounds = data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]
            if len(self._known) > KEPT_FRAGMENTS:
                self._forget()
            cuts = self.cuts(part, bounds)
            raw = part.tobytes()
            ends = cuts.tolist()
            pieces = [raw[i:j] for i, j in zip(ends, ends[1:])]
            fresh = set(pieces).difference(self._known)
            if fresh:
                self._learn(list(fresh))
            slot = np.fromiter(map(self._known.__getitem__, pieces), np.int64, len(pieces))
            lengths = self._sizes[slot]
            total = np.concatenate([[0], np.cumsum(lengths)])
            yield a, b, gather(self._ids, self._starts[slot], lengths), total[np.searchsorted(cuts, bounds)]

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        """The text of ids[bounds[i]:bounds[i + 1]] for each i, special tokens included."""
        sizes = self._token_sizes[ids]
        raw = gather(self._token_bytes, self._token_starts[ids], sizes).tobytes()
        at = np.concatenate([[0], np.cumsum(sizes)])[bounds].tolist()
        return [raw[i:j].decode("utf-8", "replace") for i, j in zip(at, at[1:])]


@lru_cache(2)
def vocabulary(description: str) -> Vocabulary:
    """The vocabulary of a description, built once per worker."""
    return Vocabulary(description)


def read_description(path: str) -> str:
    """The text of a tokenizer file; tasks get it from here, so the file need not exist on executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def with_column(rows: DataFrame, name: str, kind: str) -> StructType:
    """The schema of the rows with one more column."""
    return StructType([*rows.schema.fields, *StructType().add(name, kind).fields])


def add_token_ids(docs: DataFrame, tokenizer: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """Add the token ids of each text as little-endian unsigned 32-bit integers in one binary column.

    `tokenizer` is the path of a byte-level BPE tokenizer file. The ids equal those of the tokenizers library
    without added special tokens; a special token's own text gets its id. A null or empty text has no ids. An
    earlier column named `ids_column` is replaced; all others stay.
    """
    docs = docs.drop(ids_column)
    shared = docs.sparkSession.sparkContext.broadcast(read_description(tokenizer))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in batches:
            for a, b, ids, bounds in words.encode(batch.column(text_column)):
                raw, at = ids.astype("<u4").tobytes(), (bounds * 4).tolist()
                column = pa.array([raw[i:j] for i, j in zip(at, at[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, column],
                                                 [*batch.schema.names, ids_column])

    return docs.mapInArrow(encode, with_column(docs, ids_column, "binary"))


def add_decoded_text(rows: DataFrame, tokenizer: str, ids_column: str = "ids", text_column: str = "decoded") -> DataFrame:
    """Add the text of the token ids that `add_token_ids` made; null ids give an empty text."""
    rows = rows.drop(text_column)
    shared = rows.sparkSession.sparkContext.broadcast(read_description(tokenizer))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in batches:
            sizes = [len(x or b"") for x in batch.column(ids_column).to_pylist()]
            offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
            for a, b in slices(offsets):
                raw = b"".join(x or b"" for x in batch.column(ids_column).slice(a, b - a).to_pylist())
                column = pa.array(words.decode(np.frombuffer(raw, "<u4"), (offsets[a:b + 1] - offsets[a]) // 4), pa.string())
                yield pa.RecordBatch.from_arrays([*batch.slice(a, b - a).columns, column],
                                                 [*batch.schema.names, text_column])

    return rows.mapInArrow(decode, with_column(rows, text_column, "string"))
