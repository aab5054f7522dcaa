"""Token ids on disk in training order.

Texts become one stream of piece ids per input partition, cut into sequences of
equal length. A keyed permutation gives every sequence its slot in the training
order. Slots are dealt out by range, and each range is written as shards of raw
16-bit ids in which slot ``s`` starts at a fixed place. A reader therefore goes
through files from front to back, and can go on from any slot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicpanel.llm.feistel import permute
from civicpanel.llm.pieces import vocabulary
from civicpanel.operators.joins import checked_broadcast

SEQUENCES = "part int, number long, n_tokens int, doc_ids array<long>, ids binary"
PLACED = "slot long, shard long, position long, n_tokens int, doc_ids array<long>"
END_OF_TEXT = np.array([2], dtype=np.uint16)
#: packs the ids of each sequence once, for the stored table and the shuffle alike
CODEC = pa.Codec("zstd", compression_level=4)


def _files(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """File system and path inside it, for local paths and URIs."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def token_sequences(documents: DataFrame, model_proto: bytes, length: int) -> DataFrame:
    """Sequences of ``length`` ids from the texts of each partition, one after another, each ended by a mark.

    The last sequence of a partition is filled up with zeros; ``n_tokens``
    counts the others. Null texts are left out; an empty text is its end mark.
    ``ids`` holds the sequence's 16-bit ids, compressed.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, number = TaskContext.get().partitionId(), 0
        encode = vocabulary(model_proto).encode_all
        # ids not yet given out, the documents they are from, and where each document ends among them
        left, owners, ends = np.zeros(0, dtype=np.uint16), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        for pdf in batches:
            texts = list(encode(pdf["text"]))
            owners = np.append(owners, pdf["doc_id"])
            ends = np.append(ends, len(left) + np.cumsum([len(ids) + 1 for ids in texts], dtype=np.int64))
            left = np.concatenate([left, *(piece for ids in texts for piece in (ids, END_OF_TEXT))],
                                  dtype=np.uint16, casting="unsafe")
            full = len(left) // length
            yield _sequences(left, owners, ends, full, length, part, number)
            left, number, still_open = left[full * length:], number + full, ends > full * length
            owners, ends = owners[still_open], ends[still_open] - full * length
        if len(left):
            yield _sequences(left, owners, ends, 1, length, part, number)

    return (documents.filter("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
            .mapInPandas(pack, SEQUENCES))


def _sequences(ids: np.ndarray, owners: np.ndarray, ends: np.ndarray, n: int, length: int, part: int,
               number: int) -> pd.DataFrame:
    cuts = [ids[i * length:(i + 1) * length] for i in range(n)]
    starts = np.arange(n) * length
    first, last = np.searchsorted(ends, starts, "right"), np.searchsorted(ends, starts + length, "left") + 1
    return pd.DataFrame({
        "part": part, "number": np.arange(number, number + n), "n_tokens": [len(c) for c in cuts],
        "doc_ids": [pd.unique(owners[a:b]) for a, b in zip(first, last)],
        "ids": [CODEC.compress(c.tobytes().ljust(2 * length, b"\0"), asbytes=True) for c in cuts]})


def write_in_training_order(documents: DataFrame, path: str, model_proto: bytes, key: str, length: int = 2048,
                            shard_sequences: int = 4096) -> DataFrame:
    """Write ``documents (doc_id, text)`` as shards under ``path`` and return where each sequence is.

    Returns ``(slot, shard, position, n_tokens, doc_ids)``. Slot ``s`` lies in
    shard ``s // shard_sequences`` at byte ``position``. The sequences are first
    stored under ``path``; shards are written when the returned table is
    computed. A shard appears under its name only when it is whole, so a task
    that is repeated after a lost executor replaces it by the same bytes.
    An empty table gives no shards.
    """
    spark = documents.sparkSession
    stored = f"{path}/sequences"
    token_sequences(documents, model_proto, length).write.parquet(stored)
    sequences = spark.read.schema(SEQUENCES).parquet(stored)
    parts = sequences.groupBy("part").agg(F.count("*").alias("n"))
    total = parts.agg(F.sum("n")).first()[0] or 0
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    offsets = checked_broadcast(parts.select("part", before.alias("first")), 1_000_000)
    shards = max(1, -(-total // shard_sequences))

    @F.pandas_udf("long")
    def slot(index: pd.Series) -> pd.Series:
        return pd.Series(permute(index.to_numpy(), total, key))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _write_shards(batches, path, 2 * length, shard_sequences)

    return (sequences.join(offsets, "part").withColumn("slot", slot(F.col("first") + F.col("number")))
            .withColumn("shard", F.floor(F.col("slot") / shard_sequences))
            .select("slot", "shard", "n_tokens", "doc_ids", "ids")
            .repartitionByRange(shards, "shard").sortWithinPartitions("slot").mapInPandas(write, PLACED))


def _write_shards(batches: Iterator[pd.DataFrame], path: str, stride: int,
                  shard_sequences: int) -> Iterator[pd.DataFrame]:
    files, folder = _files(path)
    attempt = TaskContext.get().taskAttemptId()
    current, out = None, None

    def finish() -> None:
        if out is not None:
            out.close()
            files.move(f"{folder}/.{attempt}-{shard_name(current)}", f"{folder}/{shard_name(current)}")

    for pdf in batches:
        for shard, rows in pdf.groupby("shard", sort=True):
            if shard != current:
                finish()
                current, out = shard, files.open_output_stream(f"{folder}/.{attempt}-{shard_name(shard)}")
            out.write(b"".join(CODEC.decompress(ids, stride, asbytes=True) for ids in rows["ids"]))
        yield pdf.assign(position=pdf["slot"] % shard_sequences * stride)[
            ["slot", "shard", "position", "n_tokens", "doc_ids"]]
    finish()


def read_slots(path: str, first: int, count: int, length: int = 2048, shard_sequences: int = 4096) -> np.ndarray:
    """``count`` x ``length`` ids from slot ``first`` on, fewer at the end of the last shard."""
    files, folder = _files(path)
    found = []
    while count > 0:
        shard, at = divmod(first, shard_sequences)
        name = f"{folder}/{shard_name(shard)}"
        if files.get_file_info(name).type == pyarrow.fs.FileType.NotFound:
            break
        with files.open_input_file(name) as f:
            f.seek(at * 2 * length)
            ids = np.frombuffer(f.read(2 * length * min(count, shard_sequences - at)), dtype=np.uint16)
        if not len(ids):
            break
        found.append(ids.reshape(-1, length))
        first, count = first + len(found[-1]), count - len(found[-1])
    return np.concatenate(found) if found else np.zeros((0, length), dtype=np.uint16)
