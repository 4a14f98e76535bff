"""Token sequences in binary files of framed records, with an offset index.

A record is: payload length (64 bits), masked checksum of those 8 bytes, payload, masked checksum of the
payload, and a line feed. The payload is the document id (64 bits) and its token ids. All integers are
little-endian; ids take 16 bits if the vocabulary has at most 65,536 tokens and 32 otherwise, as the folder's
`format` table says. Checksums are CRC-32, rotated and shifted by a constant so that a checksum over data that
holds checksums stays meaningful.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factmine.llm.bpe import read_description, vocabulary

#: Bytes of text whose records share a file. A reader holds one file at a time.
FILE_TEXT_BYTES = 16 << 20
#: Files whose starts are summed up in one task.
FILE_GROUP = 10_000
NO_ID = -(1 << 63)


def masked(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join([size, struct.pack("<I", masked(size)), payload, struct.pack("<I", masked(payload)), b"\n"])


def frames(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Offset and payload of each record; a damaged record raises an error."""
    at = 0
    while at < len(data):
        size, check = data[at:at + 8], data[at + 8:at + 12]
        if len(check) < 4 or struct.unpack("<I", check)[0] != masked(size):
            raise ValueError(f"damaged record length at byte {at}")
        end = at + 12 + struct.unpack("<Q", size)[0]
        payload = data[at + 12:end]
        if data[end:end + 4] != struct.pack("<I", masked(payload)) or data[end + 4:end + 5] != b"\n":
            raise ValueError(f"damaged record at byte {at}")
        yield at, payload
        at = end + 5


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int | None = 0, id_column: str = "doc_id",
                      text_column: str = "text") -> None:
    """Encode every text and write its ids to `folder`/records, in ascending order of document id over all files.

    `end_id` is appended to each sequence unless it is None. `folder`/index gets one row per record: doc_id,
    file, offset, length and n_tokens, so that a reader can fetch records in any order. A null text is an
    empty sequence; rows that share an id stand side by side, by text; null ids come first.
    """
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    files = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // FILE_TEXT_BYTES + 1)
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    ordered = texts.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text")
    description = read_description(tokenizer)
    kind = "<u2" if vocabulary(description).size <= 1 << 16 else "<u4"
    shared = docs.sparkSession.sparkContext.broadcast(description)
    tail = b"" if end_id is None else np.array([end_id], kind).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = vocabulary(shared.value)
        for batch in batches:
            keys = batch.column("doc_id").fill_null(NO_ID).to_pylist()
            for a, b, ids, bounds in words.encode(batch.column("text")):
                raw, at = ids.astype(kind).tobytes(), (bounds * np.dtype(kind).itemsize).tolist()
                records = [frame(struct.pack("<q", key) + raw[i:j] + tail)[:-1] for key, i, j in zip(keys[a:b], at, at[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], ["record"])

    # The text writer puts the bytes of each row into the file, and a line feed behind them.
    ordered.mapInArrow(encode, "record binary").select(F.col("record").cast("string")).write.text(f"{folder}/records")
    docs.sparkSession.createDataFrame([(kind,)], "token_type string").write.json(f"{folder}/format")
    read_token_files(docs.sparkSession, folder).select(
        "doc_id", "file", "offset", "length", "n_tokens").write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files: doc_id, file, offset, length, n_tokens, tokens_before (in the file) and ids.

    `ids` holds unsigned 32-bit integers whatever the files use. Checksums are verified.
    """
    kind = spark.read.schema("token_type string").json(f"{folder}/format").first()[0]
    files = spark.read.format("binaryFile").load(f"{folder}/records/part-*").select("path", "content")

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, before = [], 0
                for offset, payload in frames(content.as_py()):
                    ids = np.frombuffer(payload, kind, offset=8)
                    key = struct.unpack_from("<q", payload)[0]
                    rows.append((None if key == NO_ID else key, offset, len(payload) + 17, len(ids), before, ids.astype("<u4").tobytes()))
                    before += len(ids)
                name = path.as_py().rpartition("/")[2]
                for i in range(0, len(rows), 2000):
                    key, *numbers, ids = zip(*rows[i:i + 2000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(key, pa.int64()), pa.array([name] * len(key)), *(pa.array(x, pa.int64()) for x in numbers),
                         pa.array(ids, pa.binary())],
                        ["doc_id", "file", "offset", "length", "n_tokens", "tokens_before", "ids"])

    return files.mapInArrow(parse, "doc_id long, file string, offset long, length long, n_tokens long, "
                                   "tokens_before long, ids binary")


def file_starts(spark: SparkSession, folder: str) -> DataFrame:
    """For each file, the number of tokens in all files before it; one row a file, from the index.

    Files are ordered by the number in their name. Sums run within groups of FILE_GROUP files, then over groups.
    """
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    totals = spark.read.parquet(f"{folder}/index").groupBy("file").agg(F.sum("n_tokens").alias("tokens")).select(
        "file", "tokens", number.alias("number"), F.floor(number / FILE_GROUP).alias("group"))
    before = lambda window: F.coalesce(F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = totals.groupBy("group").agg(F.sum("tokens").alias("tokens")).select("group", before(Window.orderBy("group")).alias("group_start"))
    files = totals.select("file", "group", before(Window.partitionBy("group").orderBy("number")).alias("start"))
    return files.join(groups, "group").select("file", (F.col("group_start") + F.col("start")).alias("file_start"))
