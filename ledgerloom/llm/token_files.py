"""Token ids of a corpus in binary files of compressed byte planes.

Documents are dealt over files in the order of their ids, and the token ids of
a file follow each other without gaps. They are stored in blocks of equal size.
A block is transposed: first the lowest byte of every id, then the second, and
so on. Bytes of one place resemble each other, so each of these planes is
compressed alone, and the upper ones nearly vanish.

A file, all numbers little-endian:

* the planes of block 0, block 1, ...: zstandard frames;
* the index, itself a zstandard frame of 64-bit integers: the start of every
  plane and the end of the last, then each document's id, whether it has one,
  and its number of token ids;
* the numbers of blocks, documents, token ids and bytes in the index, and MAGIC.

Any range of token ids can be read by itself: `TokenFile.ids` fetches the
blocks that hold it. A task that is repeated writes a new file; only files in
the list that the job returns count.
"""

from __future__ import annotations

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.frames import stored
from ledgerloom.llm.part_ids import PartEncoder
from ledgerloom.llm.words import in_blocks
from ledgerloom.workspace import input_bytes

BLOCK_IDS = 1 << 16
PLANES = 4
MAGIC = b"IDPLANES"
_TAIL = struct.Struct("<QQQQ8s")

#: Size of the stored table, in bytes, that one file is made from.
BYTES_PER_FILE = 32 << 20


def _opened(path: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", path))


class TokenWriter:
    """Writes token ids to a file as they come."""

    def __init__(self, sink: BinaryIO):
        self._sink, self._packer = sink, zstandard.ZstdCompressor(level=3)
        self._held: list[np.ndarray] = []
        self._waiting = self.n_ids = 0
        self._starts = [0]
        self._docs: list[np.ndarray] = []

    def add(self, doc_ids: pa.Array, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Appends documents; ids holds their token ids in a row."""
        self._docs.append(np.stack([doc_ids.fill_null(0).to_numpy(), doc_ids.is_valid().to_numpy(zero_copy_only=False), sizes]).astype("<i8"))
        self._held.append(ids.astype("<u4"))
        self._waiting += len(ids)
        self.n_ids += len(ids)
        if self._waiting >= BLOCK_IDS:
            whole = np.concatenate(self._held)
            full = len(whole) // BLOCK_IDS * BLOCK_IDS
            for at in range(0, full, BLOCK_IDS):
                self._write_block(whole[at:at + BLOCK_IDS])
            self._held, self._waiting = [whole[full:]], len(whole) - full

    def _write_block(self, ids: np.ndarray) -> None:
        for plane in ids.view(np.uint8).reshape(-1, PLANES).T:
            packed = self._packer.compress(plane.tobytes())
            self._sink.write(packed)
            self._starts.append(self._starts[-1] + len(packed))

    def close(self) -> None:
        """Writes what is left, and the index."""
        if self._waiting:
            self._write_block(np.concatenate(self._held))
        docs = np.concatenate([*self._docs, np.empty((3, 0), "<i8")], axis=1)
        index = self._packer.compress(np.concatenate([np.array(self._starts, "<i8"), docs.reshape(-1)]).tobytes())
        self._sink.write(index + _TAIL.pack((len(self._starts) - 1) // PLANES, docs.shape[1], self.n_ids, len(index), MAGIC))


class TokenFile:
    """Reads a file of token ids, from any place in it."""

    def __init__(self, source: BinaryIO):
        self._source = source
        end = source.seek(0, 2)
        source.seek(end - _TAIL.size)
        self.n_blocks, n_docs, self.n_ids, size, magic = _TAIL.unpack(source.read(_TAIL.size))
        if magic != MAGIC:
            raise ValueError("not a file of token ids")
        source.seek(end - _TAIL.size - size)
        index = np.frombuffer(zstandard.ZstdDecompressor().decompress(source.read(size)), "<i8")
        cut = self.n_blocks * PLANES + 1
        self._starts = index[:cut]
        self.doc_ids, self.has_id, self.sizes = index[cut:].reshape(3, n_docs)

    def block(self, i: int) -> np.ndarray:
        """The token ids of one block."""
        cuts = self._starts[i * PLANES:(i + 1) * PLANES + 1]
        self._source.seek(int(cuts[0]))
        packed, unpacker = self._source.read(int(cuts[-1] - cuts[0])), zstandard.ZstdDecompressor()
        planes = [np.frombuffer(unpacker.decompress(packed[a:b]), np.uint8) for a, b in zip(cuts[:-1] - cuts[0], cuts[1:] - cuts[0], strict=True)]
        return np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").reshape(-1)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The token ids from place `start` up to `stop`, counted over the whole file."""
        first, last = start // BLOCK_IDS, -(-min(stop, self.n_ids) // BLOCK_IDS)
        found = [self.block(i) for i in range(first, last)]
        return np.concatenate([*found, np.empty(0, "<u4")])[start - first * BLOCK_IDS:stop - first * BLOCK_IDS]

    def checksums(self) -> np.ndarray:
        """Each document's crc32 over its token ids as 32-bit integers, read block by block."""
        sums, doc, left = np.zeros(len(self.sizes), np.int64), 0, self.sizes.tolist()
        for i in range(self.n_blocks):
            data, at = memoryview(self.block(i).tobytes()), 0
            while at < len(data):
                while not left[doc]:
                    doc += 1
                taken = min(left[doc], (len(data) - at) // 4)
                sums[doc] = zlib.crc32(data[at:at + 4 * taken], int(sums[doc]))
                left[doc] -= taken
                at += 4 * taken
        return sums


@lru_cache(maxsize=2)
def _encoder_for(definition: str) -> PartEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return PartEncoder(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], mark="\x01")


def written(docs: DataFrame, tokenizer_path: str, folder: str, end_id: int, files: int | None = None, doc_id: str = "doc_id",
            text: str = "text") -> DataFrame:
    """Encodes all texts and writes their token ids to files in `folder`, which all tasks must reach.

    Returns the list of files in order: file (its number), path, n_docs, n_ids
    and start, the number of token ids in the files before it. Documents stand in ascending order
    of their ids, first those without one; rows with the same id are in order
    of their texts' hashes. Each document ends with end_id, also one whose text
    is NULL or empty. No documents give no files. The tokenizer must drop white
    space or keep it with the word after it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    if files is None:
        stored_bytes = input_bytes(docs) or 0
        # Rows that don't come from files have no known size.
        files = max(2 * docs.sparkSession.sparkContext.defaultParallelism, stored_bytes // BYTES_PER_FILE if stored_bytes < 1 << 60 else 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next((b for b in batches if len(b)), None)
        if first is None:
            return
        encoder = _encoder_for(definition)
        system, inner = _opened(folder)
        system.create_dir(inner, recursive=True)
        number = TaskContext.get().partitionId()
        name, n_docs = f"{number:06d}-{uuid.uuid4().hex}.ids", 0
        with system.open_output_stream(f"{inner}/{name}") as sink:
            writer = TokenWriter(sink)
            for batch in in_blocks((b for part in ([first], batches) for b in part), "text"):
                ids, cuts = encoder.encode(batch.column(1))
                writer.add(batch.column(0), np.insert(ids, cuts[1:], end_id), np.diff(cuts) + 1)
                n_docs += len(batch)
            writer.close()
        yield pa.RecordBatch.from_pydict({"file": pa.array([number], pa.int32()), "path": [f"{folder.rstrip('/')}/{name}"], "n_docs": [n_docs], "n_ids": [writer.n_ids]})

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("tie"))
    ordered = rows.repartitionByRange(files, "doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")
    made = stored(ordered.mapInArrow(run, "file int, path string, n_docs long, n_ids long"), "token-files")
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    return made.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_back(files: DataFrame) -> DataFrame:
    """Per document in the listed files: doc_id, start (the token ids of all
    documents before it), n_tokens and ids_crc32, all taken from the files."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                system, inner = _opened(path)
                with system.open_input_file(inner) as source:
                    held = TokenFile(source)
                    columns = [pa.array(held.doc_ids, pa.int64(), mask=held.has_id == 0), pa.array(start + np.cumsum(held.sizes) - held.sizes),
                               pa.array(held.sizes), pa.array(held.checksums())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.select("path", "start").repartitionByRange(max(1, files.count()), "start")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
