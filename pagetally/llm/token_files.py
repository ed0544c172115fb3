"""Token files: documents as token ids in a compact binary format.

Ids are replaced by their frequency rank, so common tokens get small numbers. A
number takes one to four bytes without its leading zero bytes. The lengths stand
apart from the data, four to a control byte, so numpy can decode a whole document
with one table lookup.

A token table is a folder with two Parquet tables, which any store and any reader
of Spark can hold: ``documents`` has for each document its id, its number of
tokens, control bytes and data bytes, in ascending order of ``doc_id`` over the
files as they are numbered; ``ranks`` has the token id of each rank.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pagetally.llm.byte_level import TEXT_AT_ONCE, CachedEncoder, binaries, in_parts, values
from pagetally.sources.sinks import stored

#: Lengths in bytes of the four numbers that a control byte describes.
LENGTHS = np.array([[(c >> 2 * k & 3) + 1 for k in range(4)] for c in range(256)], np.uint8)


_encoders: dict[str, CachedEncoder] = {}


def _encoder(tokenizer_file: str) -> CachedEncoder:
    """One encoder for all tasks that a worker process runs."""
    if tokenizer_file not in _encoders:
        _encoders[tokenizer_file] = CachedEncoder(tokenizer_file)
    return _encoders[tokenizer_file]


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    control, data = pack_rows(numbers, np.array([len(numbers)]))
    return control[0].as_py(), data[0].as_py()


def unpack(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack`` turned into these bytes."""
    return unpack_rows(np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), np.array([n]))


def pack_rows(numbers: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """``pack`` for many rows, whose numbers stand one after another."""
    numbers = numbers.astype("<u4", copy=False)
    extra = (numbers >= 1 << 8).astype(np.uint8) + (numbers >= 1 << 16) + (numbers >= 1 << 24)
    quads = -(-sizes // 4)
    codes = np.zeros(4 * quads.sum(), np.uint8)
    codes[_places(sizes, quads)] = extra
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    tops = np.append(0, np.cumsum(extra + np.int64(1)))[np.cumsum(sizes)]
    return binaries(control, np.cumsum(quads)), binaries(data, tops)


def unpack_rows(control: np.ndarray, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of many rows, one after another."""
    lengths = LENGTHS[control].ravel()[_places(sizes, -(-sizes // 4))]
    out = np.zeros((len(lengths), 4), np.uint8)
    out[np.arange(4) < lengths[:, None]] = data
    return out.view("<u4").ravel()


def _places(sizes: np.ndarray, quads: np.ndarray) -> np.ndarray:
    """Where each number's length stands, as every row starts with a control byte of its own."""
    shift = 4 * (np.cumsum(quads) - quads) - (np.cumsum(sizes) - sizes)
    return np.repeat(shift, sizes) + np.arange(sizes.sum())


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None) -> None:
    """Tokenize every row of ``docs(doc_id, text)`` and write a new token table at ``path``.

    ``end_id`` is appended to each document. A null text counts as empty. Repeated
    rows are all written; rows without a ``doc_id`` come first. Other columns are
    ignored, and no rows give a table without documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()
    # Most vocabularies need two bytes for an id.
    width = "<u2" if max(CachedEncoder(tokenizer_file).most, end_id or 0) < 1 << 16 else "<u4"

    def tokenized(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in it:
            for some in in_parts(batch, "text", TEXT_AT_ONCE):
                ids, ends = values(encoder.encode_column(some["text"], end))
                ids = ids.view("<u4").astype(width).view(np.uint8)
                yield _batch(doc_id=some["doc_id"], ids=binaries(ids, ends // 4 * np.dtype(width).itemsize))

    ids = stored(texts.mapInArrow(tokenized, "doc_id long, ids binary"), "token-ids")

    def counted(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in it:
            for some in in_parts(batch, "ids"):
                own = np.bincount(values(some["ids"])[0].view(width))
                total = np.pad(total, (0, max(0, len(own) - len(total))))
                total[: len(own)] += own
        used = np.flatnonzero(total)
        yield _batch(token=pa.array(used), n=pa.array(total[used]))

    counts = ids.select("ids").mapInArrow(counted, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    # One row for each token of the vocabulary at most.
    order = [r["token"] for r in counts.orderBy(F.desc("n"), "token").collect()]
    spark = docs.sparkSession
    spark.createDataFrame(list(enumerate(order)), "rank long, token long").coalesce(1).write.parquet(f"{path}/ranks")
    rank = np.zeros(max(order, default=0) + 1, "<u4")
    rank[order] = np.arange(len(order))

    def coded(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for some in in_parts(batch, "ids"):
                own, ends = values(some["ids"])
                sizes = np.diff(ends, prepend=0) // np.dtype(width).itemsize
                control, data = pack_rows(rank[own.view(width)], sizes)
                yield _batch(block=some["block"], doc_id=some["doc_id"], n_tokens=pa.array(sizes), control=control, data=data)

    ranged = ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").withColumn("block", F.spark_partition_id())
    ranged.mapInArrow(coded, "block int, doc_id long, n_tokens long, control binary, data binary").write.option("compression", "zstd").parquet(f"{path}/documents")


def _batch(**columns: pa.Array) -> pa.RecordBatch:
    """A batch of these columns; binaries as Spark takes them."""
    return pa.record_batch({k: c.cast(pa.binary()) if pa.types.is_large_binary(c.type) else c for k, c in columns.items()})


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``(block, doc_id, ids)`` of a token table: the token ids of every document, decoded from its files."""
    token = _tokens_by_rank(spark, path)

    def decoded(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for some in in_parts(batch, "data"):
                numbers, ends = _numbers(some)
                ids = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(token[numbers]))
                yield _batch(block=some["block"], doc_id=some["doc_id"], ids=ids)

    return spark.read.parquet(f"{path}/documents").mapInArrow(decoded, "block int, doc_id long, ids array<long>")


def token_file_summary(spark: SparkSession, path: str) -> DataFrame:
    """Where each document of a token table lies, and a checksum of what was read.

    ``start`` counts the ids of all documents before it, ``n_tokens`` its own, and
    ``ids_crc32`` is the CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    token = _tokens_by_rank(spark, path)

    def summed(it: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in it:
            for some in in_parts(batch, "data"):
                numbers, ends = _numbers(some)
                ids, tops = memoryview(token[numbers].astype("<u4").tobytes()), (4 * ends).tolist()
                sums = [zlib.crc32(ids[s:e]) for s, e in zip([0, *tops], tops)]
                yield _batch(block=some["block"], doc_id=some["doc_id"], n_tokens=some["n_tokens"], ids_crc32=pa.array(sums, pa.int64()))

    rows = stored(spark.read.parquet(f"{path}/documents").mapInArrow(summed, "block int, doc_id long, n_tokens long, ids_crc32 long"), "token-summary")
    # Blocks are numbered in order; there is one for each file.
    blocks = rows.groupBy("block").agg(F.sum("n_tokens").alias("n")).select(
        "block", (F.sum("n").over(Window.orderBy("block")) - F.col("n")).alias("before")
    )
    within = F.sum("n_tokens").over(Window.partitionBy("block").orderBy("doc_id", "n_tokens", "ids_crc32").rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(blocks, "block").select("doc_id", (F.col("before") + within - F.col("n_tokens")).alias("start"), "n_tokens", "ids_crc32")


def _tokens_by_rank(spark: SparkSession, path: str) -> np.ndarray:
    """The token id of each rank; a vocabulary at most."""
    return np.array([r["token"] for r in spark.read.parquet(f"{path}/ranks").orderBy("rank").collect()], np.int64)


def _numbers(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ranks of all documents of a batch, one after another, and each document's end among them."""
    sizes = batch["n_tokens"].to_numpy()
    return unpack_rows(values(batch["control"])[0], values(batch["data"])[0], sizes), np.cumsum(sizes)
