"""Token-id files: fixed-size blocks of ids, split into byte planes and compressed.

A file holds the ids of its documents in key order, one after another:

    magic       b"IDPLANES"
    planes      for each block of 65,536 ids (the last may be shorter), four
                zstandard frames: the lowest bytes of all its ids, then the
                second bytes, and so on. Neighbouring bytes of one plane are
                alike, so they compress far better than whole ids.
    footer      zstandard frame of little-endian int64 numbers: count of blocks,
                count of documents, for each block its offset and the sizes of
                its four planes, then the documents' keys, then their id counts
    length      size of the footer, 8 bytes

A reader can jump to any block by the chunk index in the footer. The table
``index`` beside the files names them with their first key and id count; it is
written by Spark once every file is complete, so files of lost or repeated
tasks are never read.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mixcraft.llm.arrow import PieceCodes, slices

MAGIC, BLOCK, PLANES = b"IDPLANES", 1 << 16, 4
#: Ids read from a file before they are handed to Spark.
READ_IDS = 1 << 20
SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Leading white space with a run of Latin letters, or with all up to the next white space. Byte-level split
#: rules always cut before white space that follows a word, and between a letter and an ASCII non-letter.
PIECE = re.compile(f"[{SPACE}]*(?:[A-Za-zÀ-ÖØ-öø-ɏ]++(?![^\\x00-\\x7f])|[^{SPACE}]+)|[{SPACE}]+")


def write_blocks(out, documents: Iterator[tuple[int, np.ndarray]]) -> tuple[int, int]:
    """Write (key, ids) pairs to a binary stream; returns the counts of documents and ids."""
    press = zstandard.ZstdCompressor(level=3)
    keys, counts, blocks, waiting, held, at = [], [], [], [], 0, len(MAGIC)
    out.write(MAGIC)

    def flush(ids: np.ndarray) -> None:
        nonlocal at
        planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, PLANES).T)
        frames = [press.compress(p.tobytes()) for p in planes]
        blocks.append([at, *map(len, frames)])
        for frame in frames:
            out.write(frame)
            at += len(frame)

    for key, ids in documents:
        keys.append(key)
        counts.append(len(ids))
        waiting.append(ids)
        held += len(ids)
        if held >= BLOCK:
            row = np.concatenate(waiting)
            whole = held - held % BLOCK
            for i in range(0, whole, BLOCK):
                flush(row[i:i + BLOCK])
            waiting, held = [row[whole:]], held - whole
    if held:
        flush(np.concatenate(waiting))
    numbers = np.concatenate([[len(blocks), len(keys)], np.array(blocks, np.int64).ravel(), keys, counts])
    footer = press.compress(numbers.astype("<i8").tobytes())
    out.write(footer + len(footer).to_bytes(8, "little"))
    return len(keys), sum(counts)


def read_blocks(file, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The (key, ids) pairs of a file, read block by block; ``size`` is the file's length in bytes."""
    def part(at: int, length: int) -> bytes:
        file.seek(at)
        return file.read(length)

    length = int.from_bytes(part(size - 8, 8), "little")
    numbers = np.frombuffer(zstandard.decompress(part(size - 8 - length, length)), "<i8")
    n_blocks, n_docs = map(int, numbers[:2])
    blocks = numbers[2:2 + n_blocks * (1 + PLANES)].reshape(n_blocks, 1 + PLANES)
    keys, counts = numbers[len(numbers) - 2 * n_docs:].reshape(2, n_docs) if n_docs else ((), ())
    ready, next_block = np.zeros(0, np.uint32), 0
    for key, count in zip(keys, counts):
        have = [ready]
        held = len(ready)
        while held < count:
            at, *sizes = map(int, blocks[next_block])
            raw, planes = part(at, sum(sizes)), []
            for n in sizes:
                planes.append(np.frombuffer(zstandard.decompress(raw[:n]), np.uint8))
                raw = raw[n:]
            have.append(np.ascontiguousarray(np.stack(planes, axis=1)).view("<u4").ravel())
            held += len(have[-1])
            next_block += 1
        row = np.concatenate(have) if len(have) > 1 else ready
        yield int(key), row[:count]
        ready = row[count:]


@lru_cache(maxsize=2)
def _codes(definition: str) -> PieceCodes:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on each core

    def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids))
        return lengths, np.fromiter((i for x in ids for i in x), np.int32, int(lengths.sum()))

    return PieceCodes(encode, limit=900_000)  # about 180 MB; each piece known saves a call of the library


def write_token_files(docs: DataFrame, folder: str, vocabulary: str | None = None, end_id: int | None = None,
                      key: str = "doc_id", text: str = "text") -> None:
    """Tokenise every whole text and write the ids in ascending key order below ``folder``.

    ``folder`` must be reachable from all executors and is new. ``vocabulary``
    is a byte-level tokenizer file, by default the one in the folder that
    TOKENIZER_DIR names. ``end_id`` is appended to each document. Null and empty
    texts have no other ids; rows with a null key raise an error; rows that
    repeat a key stand next to each other.
    """
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    data = f"{folder.rstrip('/')}/data"
    end = np.array([] if end_id is None else [end_id], np.int32)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, first = _codes(definition), []

        def documents() -> Iterator[tuple[int, np.ndarray]]:
            for batch in slices(batches, "text", 2 << 20):
                keys, pieces, counts = batch["key"].to_pylist(), [], []
                first[:] = first or keys[:1]
                for t in batch["text"].to_pylist():
                    own = PIECE.findall(t or "")
                    pieces += own
                    counts.append(len(own))
                lengths, ids = codes.ids(pieces)
                ends = np.concatenate([[0], np.cumsum(lengths)])[np.concatenate([[0], np.cumsum(counts)])]
                for k, a, b in zip(keys, ends, ends[1:]):
                    yield k, np.concatenate([ids[a:b], end])

        store, root = fs.FileSystem.from_uri(data)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.ids"
        with store.open_output_stream(f"{root}/{name}") as out:
            n_docs, n_ids = write_blocks(out, documents())
        if n_docs:
            yield pa.RecordBatch.from_pydict({"file": [name], "first_key": first, "n_docs": [n_docs], "n_ids": [n_ids]})

    rows = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
    (rows.repartitionByRange("key").sortWithinPartitions("key")
     .mapInArrow(write, "file string, first_key long, n_docs long, n_ids long")
     .write.parquet(f"{folder.rstrip('/')}/index"))


def read_token_files(spark: SparkSession, folder: str, key: str = "doc_id") -> DataFrame:
    """The documents of a folder of token files: key, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one; ``ids`` are
    little-endian unsigned 32-bit integers in one binary value.
    """
    data = f"{folder.rstrip('/')}/data"
    index = spark.read.parquet(f"{folder.rstrip('/')}/index")
    before = F.sum("n_ids").over(Window.orderBy("first_key", "file").rowsBetween(Window.unboundedPreceding, -1))
    files = index.select("file", F.coalesce(before, F.lit(0)).alias("start"))  # one row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(data)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                path, rows, held = f"{root}/{name}", [], 0
                with store.open_input_file(path) as file:
                    for k, ids in read_blocks(file, file.size()):
                        rows.append((k, start, len(ids), ids.tobytes()))
                        start, held = start + len(ids), held + len(ids)
                        if held >= READ_IDS:
                            yield _rows(rows)
                            rows, held = [], 0
                if rows:
                    yield _rows(rows)

    return (files.repartition(max(1, index.count())).mapInArrow(read, "key long, start long, n_tokens long, ids binary")
            .withColumnRenamed("key", key))


def _rows(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()])],
                                      ["key", "start", "n_tokens", "ids"])
