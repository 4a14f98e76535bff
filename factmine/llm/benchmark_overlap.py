"""Documents that hold benchmark passages, whole or cut up and reordered."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factmine.llm.words import find_words, slices, text_buffer, window_hashes

#: Bytes of benchmark text whose word sequences are sent to every task; a larger benchmark takes several passes.
BENCHMARK_BLOCK_BYTES = 32 << 20


def tiled_words(item: np.ndarray, text: np.ndarray, seeds: list[tuple[int, int]], shortest: int) -> int:
    """Words of `item` covered by greedy string tiling against `text`.

    `seeds` are the places (in item, in text) where runs of `shortest` words are equal. The longest match of
    unmarked words is marked in both, again and again, until none of `shortest` words is left.
    """
    free_item, free_text = np.ones(len(item) + 1, bool), np.ones(len(text) + 1, bool)
    free_item[-1] = free_text[-1] = False
    covered = 0
    while seeds:
        length: dict[tuple[int, int], int] = {}
        for i, j in sorted(seeds, reverse=True):  # from the end, so a match extends the one a word later
            if free_item[i:i + shortest].all() and free_text[j:j + shortest].all():
                later = length.get((i + 1, j + 1))
                length[i, j] = shortest if later is None else later + 1
        seeds, longest = [], max(length.values(), default=0)
        for (i, j), n in sorted(length.items()):
            if n == longest and free_item[i:i + n].all() and free_text[j:j + n].all():
                free_item[i:i + n] = free_text[j:j + n] = False
                covered += n
            else:
                seeds.append((i, j))  # a part of it may still be free
    return covered


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      item_column: str = "item_id", item_text_column: str = "text", shortest: int = 5,
                      min_coverage: float = 0.75) -> DataFrame:
    """Pairs of a document and a benchmark item of which at least `min_coverage` of the words stand in it.

    Words are compared with A-Z lower-cased. Runs of `shortest` words that both hold are the seeds; greedy
    string tiling then covers the item with the longest common runs, in any order, and so finds passages that
    were cut up and reordered.

    Returns doc_id, item_id, item_words, covered_words and coverage. Null and empty texts match nothing, nor do
    items of fewer than `shortest` words, which occur by chance. Repeated rows are reported as often as they occur.
    """
    items = benchmark.select(F.col(item_column).alias("item_id"), F.col(item_text_column).cast("string").alias("text"))
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = size // BENCHMARK_BLOCK_BYTES + 1
    found = [_overlap(texts, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == n), shortest, min_coverage)
             for n in range(passes)]
    out = found[0]
    for more in found[1:]:
        out = out.unionByName(more)
    return out


def _overlap(texts: DataFrame, items: DataFrame, shortest: int, min_coverage: float) -> DataFrame:
    table = items.toArrow()
    data, offsets = text_buffer(table["text"])
    words = find_words(data, offsets)
    hashes = words.hashes(lower=True)
    seeds, first = window_hashes(hashes, words.bounds, shortest)
    order = np.argsort(seeds, kind="stable")
    shared = texts.sparkSession.sparkContext.broadcast((hashes, words.bounds, seeds[order], first[order]))
    names = pa.concat_arrays(table["item_id"].chunks) if len(table) else pa.array([], table["item_id"].type)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_words, item_bounds, keys, places = shared.value
        marked = np.zeros(1 << 20, bool)  # most runs of a text fail this test of their leading bits
        marked[keys >> np.uint64(44)] = True
        for batch in batches:
            data, offsets = text_buffer(batch.column("text"))
            rows = []
            for a, b in slices(offsets):
                words = find_words(data[offsets[a]:offsets[b]], offsets[a:b + 1])
                hashes = words.hashes(lower=True)
                runs, first = window_hashes(hashes, words.bounds, shortest)
                likely = np.flatnonzero(marked[runs >> np.uint64(44)])
                low, high = (np.searchsorted(keys, runs[likely], side=x) for x in ("left", "right"))
                pairs = defaultdict(list)
                for at in np.flatnonzero(high > low):
                    place = int(first[likely[at]])
                    doc = int(np.searchsorted(words.bounds, place, side="right")) - 1
                    for other in places[low[at]:high[at]]:
                        item = int(np.searchsorted(item_bounds, other, side="right")) - 1
                        pairs[doc, item].append((int(other - item_bounds[item]), place - int(words.bounds[doc])))
                for (doc, item), seeds in pairs.items():
                    own = item_words[item_bounds[item]:item_bounds[item + 1]]
                    if len({i + k for i, _ in seeds for k in range(shortest)}) >= min_coverage * len(own):
                        covered = tiled_words(own, hashes[words.bounds[doc]:words.bounds[doc + 1]], seeds, shortest)
                        if covered >= min_coverage * len(own):
                            rows.append((a + doc, item, len(own), covered, covered / len(own)))
            if rows:
                doc, item, *numbers = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(doc)), names.take(pa.array(item)),
                     *(pa.array(x) for x in numbers)], ["doc_id", "item_id", "item_words", "covered_words", "coverage"])

    kinds = [(texts.schema["doc_id"], "doc_id"), (items.schema["item_id"], "item_id")]
    schema = ", ".join(f"{name} {field.dataType.simpleString()}" for field, name in kinds)
    return texts.mapInArrow(scan, f"{schema}, item_words long, covered_words long, coverage double")
