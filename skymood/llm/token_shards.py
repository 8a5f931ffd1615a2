"""Writing token sequences in training order, as shards of fixed-stride binary records.

A document's token ids are cut into sequences. Each sequence has a number,
from its document's id and its place there, and a keyed Feistel permutation
turns the numbers into a random order: values that fall outside the range
are permuted again until they are inside (cycle-walking). The permuted
numbers are cut into ranges, one shard each. As only some numbers are in
use, a sequence's slot is its rank among the permuted numbers: the records
of the shards before, plus its place in its own shard.

A record is ``doc_id`` (int64), ``part`` and ``tokens`` (uint32), ``LENGTH``
token ids (uint16, 0 past the end) and two zero bytes, all little-endian.
So record i of a shard begins at byte i times the stride, and a reader can
go on from any slot.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skymood.llm.arrow import slices_by_bytes

LENGTH = 256
RECORD = np.dtype([("doc_id", "<i8"), ("part", "<u4"), ("tokens", "<u4"), ("ids", "<u2", LENGTH), ("end", "<u2")])
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
MOST_NUMBERS = 2**62


def permute(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 to ``count - 1``: four Feistel rounds, with cycle-walking."""
    half = np.uint64(max(1, -(-(count - 1).bit_length() // 2)))
    mask = (np.uint64(1) << half) - np.uint64(1)
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for turn in range(4):
            mixed = (right + np.uint64((key * 4 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)) * np.uint64(0xD1342543DE82EF95)
            mixed = (mixed ^ mixed >> np.uint64(32)) * np.uint64(0xAF251AF3B0F025B5)
            left, right = right, left ^ (mixed >> np.uint64(40) ^ mixed) & mask
        out[walking] = left << half | right
        walking = walking[out[walking] >= count]
    return out


def default_ranks() -> str:
    """The rank file of a byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def _sequences(ranks: bytes, least_id: int, per_document: int, count: int, shards: int, key: int):
    """Records of a partition's documents with their permuted numbers and shards."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from base64 import b64decode

        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        encoding = tiktoken.Encoding("file", pat_str=PATTERN, special_tokens={},
                                     mergeable_ranks={b64decode(a): int(b) for a, b in pairs})
        width = -(-count // shards)
        for batch in batches:
            start = 0
            for texts in slices_by_bytes(batch.column("text"), 1 << 20):
                doc_ids = batch.column("doc_id").slice(start, len(texts)).fill_null(0).to_numpy()
                start += len(texts)
                ids = [encoding.encode_ordinary(t) if t else [] for t in texts.to_pylist()]
                sizes = np.array([len(x) for x in ids])
                parts = -(-sizes // LENGTH)
                row = np.repeat(np.arange(len(ids)), parts)
                records = np.zeros(len(row), RECORD)
                records["doc_id"] = doc_ids[row]
                records["part"] = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
                records["tokens"] = np.minimum(LENGTH, sizes[row] - records["part"].astype(np.int64) * LENGTH)
                # Ids of all sequences, end to end, go to the places that each has filled.
                used = np.arange(LENGTH) < records["tokens"][:, None]
                flat = np.fromiter((i for x in ids for i in x), np.uint16, int(sizes.sum()))
                filled = np.zeros((len(row), LENGTH), np.uint16)
                filled[used] = flat
                records["ids"] = filled
                documents = (records["doc_id"].astype(np.uint64) - np.uint64(least_id % 2**64)) % np.uint64(
                    max(1, count // per_document))
                order = permute(documents * np.uint64(per_document) + records["part"], count, key).astype(np.int64)
                whole = pa.Array.from_buffers(
                    pa.binary(RECORD.itemsize - 2), len(row),
                    [None, pa.py_buffer(np.ascontiguousarray(
                        records.view(np.uint8).reshape(len(row), RECORD.itemsize)[:, :-2]).tobytes())])
                yield pa.RecordBatch.from_arrays(
                    [pa.array((order // width).astype(np.int32)), pa.array(order), whole.cast(pa.binary())],
                    ["shard", "number", "record"])
    return cut


def write_shards(documents: DataFrame, path: str, ranks_file: str, key: int = 7,
                 shard_bytes: int = 64 << 20) -> None:
    """Write every document's token sequences in permuted order below ``path``.

    Shards lie in folders ``shard=0`` and so on. None is larger than about
    ``shard_bytes``, and there is at least one for each of the session's shuffle
    partitions. The order depends on ids, lengths and ``key``, not on how the
    table is stored. Null and empty texts have no sequence; null ids count as
    0. Without any sequence the folder holds no shard, and reads as empty.
    """
    spark = documents.sparkSession
    size = F.octet_length("text")
    # A token has at least a byte, which bounds a document's sequences.
    least, most, longest, records = documents.agg(
        F.min("doc_id"), F.max("doc_id"), F.max(size), F.sum(F.ceil(size / LENGTH))).first()
    per_document = (longest or 0) // LENGTH + 1
    least = min(least or 0, 0) if least is None or least <= 0 else least
    count = min(MOST_NUMBERS, max(1, (most or 0) - least + 1) * per_document)
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(records or 0) * RECORD.itemsize // shard_bytes))
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    rows = documents.select("doc_id", "text").mapInArrow(
        _sequences(ranks, least, per_document, count, shards, key), "shard int, number long, record binary")
    # The text writer puts its line separator, here the two zero bytes, after each record.
    (rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", "number", "record")
     .select("shard", F.col("record").cast("string").alias("value"))
     .write.partitionBy("shard").option("lineSep", "\0\0").text(path))


def _shard_files(spark: SparkSession, path: str) -> DataFrame:
    files = spark.read.format("binaryFile").load(path)
    # A folder without shards has no folder names to take the column from.
    return files if "shard" in files.columns else files.withColumn("shard", F.lit(0)).limit(0)


def shard_table(spark: SparkSession, path: str) -> DataFrame:
    """Per shard file: ``shard``, ``file``, ``records`` and the slot of its first record."""
    files = (_shard_files(spark, path)
             .select("shard", F.col("path").alias("file"), (F.col("length") / RECORD.itemsize).cast("long").alias("records")))
    return files.withColumn("first_slot", F.expr("sum(records) over (order by shard, file) - records"))


def read_shards(spark: SparkSession, path: str, from_slot: int = 0) -> DataFrame:
    """The records from ``from_slot`` on: slot, doc_id, part, shard, byte offset in its file and ids."""
    table = shard_table(spark, path).filter(F.col("first_slot") + F.col("records") > from_slot)
    files = _shard_files(spark, path).select(F.col("path").alias("file"), "content")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, first, content in zip(*(batch.column(i) for i in range(3))):
                records = np.frombuffer(content.as_buffer(), RECORD)
                for start in range(max(0, from_slot - first.as_py()), len(records), 10_000):
                    part = records[start:start + 10_000]
                    at = np.arange(start, start + len(part), dtype=np.int64)
                    used = np.arange(LENGTH) < part["tokens"][:, None]
                    offsets = np.append(0, np.cumsum(part["tokens"], dtype=np.int64))
                    ids = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(part["ids"][used].astype(np.int32)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(first.as_py() + at), pa.array(np.ascontiguousarray(part["doc_id"])),
                         pa.array(part["part"].astype(np.int32)), pa.array(np.full(len(part), shard.as_py(), np.int32)),
                         pa.array(at * RECORD.itemsize), ids],
                        ["slot", "doc_id", "part", "shard", "offset", "ids"])

    return (files.join(F.broadcast(table), "file").select("shard", "first_slot", "content").mapInArrow(
        cut, "slot long, doc_id long, part int, shard int, offset long, ids array<int>"))
