"""Token ids in binary files that can be read document by document.

A file is a row of independent zstandard frames: one for each document's ids
(little-endian unsigned 32-bit), then one for the documents' own ids. It ends
in a seek table in a skippable frame, as the public seekable zstandard format
lays it down: compressed size, plain size and checksum (low half of XXH64) of
every frame. A reader loads the table and decompresses only the frames it
needs; any zstandard tool can still unpack the whole file.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import accumulate
from struct import Struct, pack

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.encoding import library_encoder
from reelstats.llm.scratch import stored

_SKIPPABLE, _SEEKABLE, _CHECKSUMS = 0x184D2A5E, 0x8F92EAB1, 0x80
_FOOTER = Struct("<IBI")
_NO_ID = -(1 << 63)


def write_file(uri: str, documents: Iterable[tuple[int | None, bytes]]) -> tuple[int, int]:
    """Write (doc_id, ids) pairs in their order; return how many documents and ids."""
    store, path = fs.FileSystem.from_uri(uri)
    pack_frame, keys, table, n_ids = zstandard.ZstdCompressor(level=3).compress, [], [], 0
    with store.open_output_stream(path, compression=None) as out:
        def put(plain: bytes) -> None:
            frame = pack_frame(plain)
            out.write(frame)
            table.append(pack("<III", len(frame), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))

        for key, ids in documents:
            put(ids)
            keys.append(_NO_ID if key is None else key)
            n_ids += len(ids) // 4
        put(np.array(keys, "<i8").tobytes())
        out.write(pack("<II", _SKIPPABLE, 12 * len(table) + _FOOTER.size))
        out.write(b"".join(table) + _FOOTER.pack(len(table), _CHECKSUMS, _SEEKABLE))
    return len(keys), n_ids


def read_file(uri: str, wanted: set[int | None] | None = None) -> Iterator[tuple[int | None, int, bytes | None]]:
    """(doc_id, number of ids before it in the file, ids) in file order.

    With ``wanted``, frames of other documents are not read or decompressed.
    A frame that fails its checksum raises an error.
    """
    store, path = fs.FileSystem.from_uri(uri)
    with store.open_input_file(path) as file:
        size = file.size()
        file.seek(size - _FOOTER.size)
        count, _, magic = _FOOTER.unpack(file.read(_FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError(f"{uri} has no seek table")
        file.seek(size - _FOOTER.size - 12 * count)
        table = np.frombuffer(file.read(12 * count), "<u4").reshape(count, 3).astype(np.int64)
        starts = np.concatenate([[0], np.cumsum(table[:, 0])])
        before = np.concatenate([[0], np.cumsum(table[:, 1] // 4)])

        def frame(i: int) -> bytes:
            file.seek(int(starts[i]))
            plain = zstandard.ZstdDecompressor().decompress(file.read(int(table[i, 0])), max_output_size=int(table[i, 1]))
            if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != table[i, 2]:
                raise ValueError(f"frame {i} of {uri} fails its checksum")
            return plain

        for i, key in enumerate(np.frombuffer(frame(count - 1), "<i8").tolist()):
            key = None if key == _NO_ID else key
            if wanted is None or key in wanted:
                yield key, int(before[i]), frame(i)


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> DataFrame:
    """Encode and write all documents in ascending doc_id order; return the list of files.

    One row (part, path, n_docs, n_ids) per file; parts follow the order of
    ids. A task that runs again writes a new file, and only the file of the
    attempt that Spark accepted is listed. Rows that share an id are spread
    by their text, so that one id cannot fill a task.
    """
    end = pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = library_encoder(tokenizer).encode
        part = TaskContext.get().partitionId()
        path = f"{folder}/part-{part:06d}-{uuid.uuid4().hex}.zst"
        documents = ((key.as_py(), encode(text.as_py() or "") + end)
                     for batch in batches for key, text in zip(batch.column("doc_id"), batch.column("text")))
        n_docs, n_ids = write_file(path, documents)
        if n_docs:
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": n_docs, "n_ids": n_ids}])

    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    spread = docs.select("doc_id", "text", F.xxhash64("text").alias("spread"))
    ordered = spread.repartitionByRange("doc_id", "spread").sortWithinPartitions("doc_id", "spread")
    return stored(ordered.select("doc_id", "text").mapInArrow(write, "part long, path string, n_docs long, n_ids long"), "token-files")


def read_tokens(files: DataFrame) -> DataFrame:
    """Per document of the listed files: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    The starts of whole files are added up on the driver, from one small row a file.
    """
    rows = files.orderBy("part").select("path", "n_ids").collect()
    bases = [0, *accumulate(r["n_ids"] for r in rows)]
    listed = files.sparkSession.createDataFrame(
        [(r["path"], base) for r, base in zip(rows, bases)], "path string, base long").repartition(max(1, len(rows)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(key, row["base"] + before, len(ids) // 4, zlib.crc32(ids)) for key, before, ids in read_file(row["path"])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in zip(*found)], names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
