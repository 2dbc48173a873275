"""Token ids in files of independent zstandard frames, one frame a document.

A file holds, in this order: a frame for each document with its ids as
little-endian unsigned 32-bit integers; a skippable frame with the documents'
keys as signed 64-bit integers; and the seek table of the zstandard seekable
format, with the sizes and the XXH64 checksum of every frame. Any zstandard
reader can unpack a whole file, and ``TokenFile`` only the documents asked for.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txscreen.llm.batches import in_small_batches
from txscreen.llm.bytepairs import json_vocabulary

_SKIPPABLE, _SEEK_TABLE, _SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
_CHECKSUMS = 0x80
# A null key is stored as the smallest 64-bit integer.
NULL_KEY = -(1 << 63)
LEVEL = 1
# Ids handed to Spark at once when a file is read.
READ_BYTES = 8 << 20


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFile:
    """Reads documents of one file; ``source`` can be any seekable binary stream."""

    def __init__(self, source: io.IOBase):
        self._source = source
        source.seek(0, io.SEEK_END)
        size = source.tell()
        source.seek(size - 9)
        frames, _, magic = struct.unpack("<IBI", source.read(9))
        if magic != _SEEKABLE:
            raise ValueError("the file has no seek table")
        source.seek(size - 9 - 12 * frames)
        table = np.frombuffer(source.read(12 * frames), "<u4").reshape(-1, 3)
        self._packed, self._sizes, self._sums = (table[:, k].astype(np.int64) for k in range(3))
        self._starts = np.cumsum(self._packed) - self._packed
        source.seek(int(self._starts[-1]) + 8)
        self.keys = np.frombuffer(source.read(int(self._packed[-1]) - 8), "<i8")
        self._unpack = zstandard.ZstdDecompressor().decompress

    def counts(self) -> np.ndarray:
        """The number of ids of each document."""
        return self._sizes[:-1] // 4

    def ids(self, k: int) -> bytes:
        """The ids of the document at position ``k``, after a check of their checksum."""
        self._source.seek(int(self._starts[k]))
        data = self._unpack(self._source.read(int(self._packed[k])), int(self._sizes[k]) or 1)
        if len(data) != self._sizes[k] or _checksum(data) != self._sums[k]:
            raise ValueError(f"frame {k} is damaged")
        return data


def _write_file(target: io.IOBase, documents: Iterator[tuple[int, bytes]]) -> tuple[int, int]:
    """Write (key, ids) pairs; returns how many documents and ids."""
    pack = zstandard.ZstdCompressor(level=LEVEL).compress
    keys, table, total = [], [], 0
    for key, ids in documents:
        frame = pack(ids)
        target.write(frame)
        keys.append(key)
        table.append(struct.pack("<III", len(frame), len(ids), _checksum(ids)))
        total += len(ids) // 4
    listed = np.array(keys, "<i8").tobytes()
    target.write(struct.pack("<II", _SKIPPABLE, len(listed)) + listed)
    table.append(struct.pack("<III", len(listed) + 8, 0, _checksum(b"")))
    target.write(struct.pack("<II", _SEEK_TABLE, 12 * len(table) + 9) + b"".join(table))
    target.write(struct.pack("<IBI", len(table), _CHECKSUMS, _SEEKABLE))
    return len(keys), total


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Encode whole texts and write them in ascending order of the integer ``key``.

    ``folder`` is a new folder that all executors reach; its table ``index``
    lists the finished files in order with their numbers of documents and ids.
    Files of attempts that were lost are not listed. Every row is written:
    null and empty texts as the end id alone, rows with equal keys one after
    the other in order of their texts, null keys first.
    """
    storage, root = fs.FileSystem.from_uri(folder)
    storage.create_dir(root, recursive=True)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end = json_vocabulary(vocabulary), struct.pack("<I", end_id)
        rows = ((k, t) for b in batches for k, t in zip(b["key"].tolist(), b["text"]))
        first = next(rows, None)
        if first is None:
            return
        task = TaskContext.get()
        name = f"tokens-{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        store, base = fs.FileSystem.from_uri(folder)
        with store.open_output_stream(f"{base}/{name}", compression=None) as target:
            found = _write_file(target, ((k, words.of_text(t) + end) for part in ([first], rows) for k, t in part))
        yield pd.DataFrame({"part": [task.partitionId()], "file": [name], "documents": [found[0]], "tokens": [found[1]]})

    ordered = (
        in_small_batches(docs).select(F.coalesce(F.col(key).cast("long"), F.lit(NULL_KEY)).alias("key"), F.col(text).alias("text"))
        .repartitionByRange("key")
        .sortWithinPartitions("key", "text")
    )
    written = ordered.mapInPandas(write, "part int, file string, documents long, tokens long")
    written.write.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of the folder: key, start (ids of all documents before it) and ids (binary)."""
    index = spark.read.parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = fs.FileSystem.from_uri(folder)
        for name, start in ((n, s) for b in batches for n, s in zip(b["file"], b["start"])):
            with store.open_input_file(f"{base}/{name}") as source:
                file = TokenFile(source)
                counts = file.counts()
                starts = int(start) + np.cumsum(counts) - counts
                cuts = np.flatnonzero(np.diff(np.cumsum(counts * 4) // READ_BYTES)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(counts)]):
                    ids = [file.ids(k) for k in range(a, b)]
                    yield pd.DataFrame({"key": file.keys[a:b], "start": starts[a:b], "ids": ids})

    # One task a file: the index is tiny, so its size says nothing about the work.
    spread = files.repartition(max(1, index.count()), "file")
    found = spread.mapInPandas(read, "key long, start long, ids binary")
    return found.withColumn("key", F.when(F.col("key") != NULL_KEY, F.col("key")))


def read_documents(folder: str, name: str, keys: set[int]) -> dict[int, np.ndarray]:
    """The ids of some documents of one file, of which only their frames are unpacked."""
    store, base = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{base}/{name}") as source:
        file = TokenFile(source)
        places = np.flatnonzero(np.isin(file.keys, list(keys)))
        return {int(file.keys[k]): np.frombuffer(file.ids(k), "<u4") for k in places}
