"""Token ids in binary files from which a reader can take single documents.

A file is a row of independent zstandard frames, one per document, each the
ids as little-endian unsigned integers. Then come one frame with the documents'
ids and a seek table in the public seekable format: a skippable frame with the
compressed size, the size and a checksum (low 32 bits of XXH64) of each frame.
Any zstandard tool can decompress such a file as a whole.

Files are written in rising order of doc_id across the whole table. A task
writes under a name of its own and renames the file when it is complete, so a
repeated task never leaves half a file under a listed name.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.llm.storage import open_folder
from feedkeep.llm.text import release_memory, slices
from feedkeep.llm.tokens import SLICE_BYTES, encoder, share_tokenizer, tokenizer_path
from feedkeep.sources.tables import read_table
from feedkeep.workspace import new_run_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 0
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1
WITH_CHECKSUMS = 0x80
NO_ID = np.iinfo(np.int64).min

FILES = T.StructType([
    T.StructField("part", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("documents", T.LongType()),
    T.StructField("tokens", T.LongType()),
])
TOKENS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("start", T.LongType()),
    T.StructField("n_tokens", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


class FrameWriter:
    """Append frames to a binary stream and close it with the seek table."""

    def __init__(self, out):
        self.out, self.entries = out, []
        self.compressor = zstandard.ZstdCompressor(level=3)

    def add(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.entries.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def finish(self) -> None:
        table = np.array(self.entries, "<u4").tobytes()
        footer = struct.pack("<IBI", len(self.entries), WITH_CHECKSUMS, SEEKABLE)
        self.out.write(struct.pack("<II", SKIPPABLE, len(table) + len(footer)) + table + footer)


class FrameReader:
    """Random access to the frames of one file; each is checked against its checksum."""

    def __init__(self, source):
        self.source, size = source, source.size()
        count, flags, magic = struct.unpack("<IBI", source.read_at(9, size - 9))
        if magic != SEEKABLE or flags != WITH_CHECKSUMS:
            raise ValueError("not a file of zstandard frames with a seek table")
        table = np.frombuffer(source.read_at(12 * count, size - 9 - 12 * count), "<u4").reshape(-1, 3)
        self.sizes, self.checks = table[:, :2].astype(np.int64), table[:, 2]
        self.begins = np.cumsum(self.sizes[:, 0]) - self.sizes[:, 0]
        self.decompressor = zstandard.ZstdDecompressor()

    def __len__(self) -> int:
        return len(self.sizes)

    def frame(self, i: int) -> bytes:
        packed = self.source.read_at(int(self.sizes[i, 0]), int(self.begins[i]))
        data = self.decompressor.decompress(packed, max_output_size=int(self.sizes[i, 1]))
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != self.checks[i]:
            raise ValueError(f"frame {i} does not match its checksum")
        return data


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Write every document's ids under ``folder``; returns the list of files, one row per file.

    Needs the columns doc_id and text. A null text counts as empty and a null
    doc_id comes first. The list is stored in the folder as ``files.parquet``.
    """
    spark = docs.sparkSession
    shared = share_tokenizer(spark, tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encode = encoder(shared.value).encode
        part, ids_seen, tokens, writer = TaskContext.get().partitionId(), [], 0, None
        files, root = open_folder(folder)
        name = f"{root}/tokens-{part:06d}-{uuid.uuid4().hex[:12]}.zst"
        for batch in batches:
            for rows in slices(batch, limit=SLICE_BYTES):
                if writer is None:
                    files.create_dir(root, recursive=True)
                    writer = FrameWriter(files.open_output_stream(f"{name}.writing"))
                ids, at = encode(rows.column("text"), end_id)
                raw, bounds = ids.astype("<u4").tobytes(), (at * 4).tolist()
                for lo, hi in zip(bounds[:-1], bounds[1:], strict=True):
                    writer.add(raw[lo:hi])
                ids_seen.append(np.asarray(rows.column("doc_id").fill_null(NO_ID)).astype("<i8"))
                tokens += int(at[-1])
        if writer is not None:
            names = np.concatenate(ids_seen)
            writer.add(names.tobytes())
            writer.finish()
            writer.out.close()
            files.move(f"{name}.writing", name)
            row = [[part], [f"{folder}/{os.path.basename(name)}"], [len(names)], [tokens]]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in row], FILES.names)

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id")
    listed = ordered.sortWithinPartitions("doc_id").mapInArrow(run, FILES)
    listed.write.parquet(f"{folder}/files.parquet")
    return spark.read.schema(FILES).parquet(f"{folder}/files.parquet")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of the files: its id, the ids of all documents before it, and its own ids."""
    listed = spark.read.schema(FILES).parquet(f"{folder}/files.parquet").orderBy("part").collect()
    before = np.cumsum([0, *[f.tokens for f in listed]]).tolist()
    places = [(f.path, b) for f, b in zip(listed, before, strict=False)]
    if not places:
        return spark.createDataFrame([], TOKENS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                files, name = open_folder(path)
                with files.open_input_file(name) as source:
                    frames = FrameReader(source)
                    names = np.frombuffer(frames.frame(len(frames) - 1), "<i8")
                    for lo in range(0, len(names), 1000):
                        ids = [frames.frame(i) for i in range(lo, min(lo + 1000, len(names)))]
                        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
                        some = names[lo : lo + 1000]
                        columns = [pa.array(some, mask=some == NO_ID), pa.array(start + np.cumsum(sizes) - sizes), pa.array(sizes), pa.array(ids, pa.binary())]
                        start += int(sizes.sum())
                        yield pa.RecordBatch.from_arrays(columns, TOKENS.names)

    table = spark.createDataFrame(places, "path string, start long").repartition(len(places), "path")
    return table.mapInArrow(run, TOKENS)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents in doc_id order, and describe them as read back from the files."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path(TOKENIZER))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
