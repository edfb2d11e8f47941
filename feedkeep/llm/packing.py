"""Pack documents into training sequences of a fixed length with little padding.

Documents longer than a sequence fill whole sequences first. What is left of
each is placed by Karmarkar-Karp multiway differencing: every remainder starts
as a partial partition of its own, and the two most unbalanced partitions are
merged again and again, the heavy windows of one onto the light windows of the
other, until one near-equal partition is left. If its heaviest window exceeds
the capacity, the number of windows rises by one and the blocks are placed anew.

Packing needs no shuffle: each task packs the rows of its own partition in
blocks of ``BLOCK`` remainders, so memory does not grow with the table.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedkeep.llm.frames import without
from feedkeep.llm.text import release_memory, slices
from feedkeep.llm.tokens import encoder, share_tokenizer, tokenizer_path
from feedkeep.sources.tables import read_table

CAPACITY = 4096
BLOCK = 2048
SLICE_BYTES = 2 << 20
END_ID = 2
TOKENIZER = "word_bpe_49k.json"
PIECE = T.StructType([
    T.StructField("start", T.LongType()),
    T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()),
    T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ids", T.BinaryType()),
])


def differencing(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Split the items into ``windows`` groups of near-equal total size; empty groups are left out."""
    children: list[tuple[int, int]] = []
    n = len(sizes)
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    serial = n
    while len(heap) > 1:
        _, _, heavy, a = heapq.heappop(heap)
        _, _, light, b = heapq.heappop(heap)
        shared = max(0, len(heavy) + len(light) - windows)
        # Totals are in falling order: the lightest windows of both sides meet, heaviest with lightest.
        keep = len(heavy) - shared
        met = heavy[keep:] + light[::-1][:shared]
        joined = np.arange(n + len(children), n + len(children) + shared)
        children += zip(a[keep:].tolist(), b[::-1][:shared].tolist(), strict=True)
        totals = np.concatenate((heavy[:keep], met, light[: len(light) - shared]))
        nodes = np.concatenate((a[:keep], joined, b[: len(b) - shared]))
        order = np.argsort(-totals, kind="stable")
        totals, nodes = totals[order], nodes[order]
        spread = int(totals[0]) - (int(totals[-1]) if len(totals) == windows else 0)
        heapq.heappush(heap, (-spread, serial, totals, nodes))
        serial += 1
    groups = []
    for node in heap[0][3].tolist() if heap else ():
        group, stack = [], [node]
        while stack:
            x = stack.pop()
            if x < n:
                group.append(x)
            else:
                stack += children[x - n]
        groups.append(group)
    return groups


def fit_windows(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Groups of items within ``capacity`` each; every size must be within it too.

    Where a window exceeds the capacity, the count rises to what leaves room for
    the excess of the heaviest window over the mean, by one at least.
    """
    total = int(sizes.sum())
    windows = -(-total // capacity)
    while True:
        groups = differencing(sizes, windows)
        heaviest = max(int(sizes[g].sum()) for g in groups)
        if heaviest <= capacity:
            return groups
        room = max(capacity - (heaviest - total / windows), 1)
        windows = min(max(windows + 1, int(total / room)), len(sizes))


def pack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, block: int = BLOCK) -> DataFrame:
    """One row per piece of a document, with the document's other columns and the piece's token ids.

    ``ids`` holds little-endian unsigned 32-bit ids; ``start`` counts the
    document's ids before the piece, ``offset`` those of its sequence before it.
    A document's ids end with ``end_id``, so an empty or null text still gives
    one id. Pieces of a sequence lie gapless from offset 0.
    """
    kept = without(docs, PIECE.names)
    carried = [c for c in kept.columns if c != "text"]
    shared = share_tokenizer(docs.sparkSession, tokenizer)
    schema = T.StructType([*[kept.schema[c] for c in carried], *PIECE.fields])
    types = [T.LongType()] * 5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        encode = encoder(shared.value).encode
        sequence = TaskContext.get().partitionId() << 33
        waiting: list[tuple[pa.RecordBatch, np.ndarray]] = []
        count = 0

        def rows(columns: pa.RecordBatch, numbers: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
            arrays = [pa.array(numbers[:, i]) for i in range(len(types))]
            return pa.RecordBatch.from_arrays([*columns.columns, *arrays, ids], [*carried, *PIECE.names])

        def place() -> pa.RecordBatch:
            nonlocal sequence
            table = pa.Table.from_batches([b for b, _ in waiting]).combine_chunks().to_batches()[0]
            numbers = np.concatenate([n for _, n in waiting])
            for group in fit_windows(numbers[:, 1], capacity):
                sizes = numbers[group, 1]
                numbers[group, 3], numbers[group, 4] = sequence, np.cumsum(sizes) - sizes
                sequence += 1
            ids = table.column(len(carried))
            return rows(table.select(range(len(carried))), numbers, ids)

        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                ids, at = encode(part.column("text"), end_id)
                total = np.diff(at)
                pieces = -(-total // capacity)
                row = np.repeat(np.arange(len(total)), pieces)
                start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
                length = np.minimum(total[row] - start, capacity)
                raw, begin = ids.astype("<u4").tobytes(), (at[row] + start) * 4
                values = pa.array([raw[a:b] for a, b in zip(begin.tolist(), (begin + length * 4).tolist(), strict=True)], pa.binary())
                numbers = np.column_stack((start, length, total[row], np.zeros((len(row), 2), np.int64)))
                others = part.select(carried).take(pa.array(row)) if carried else part.select([]).slice(0, 0)
                full = length == capacity
                numbers[full, 3] = sequence + np.arange(full.sum())
                sequence += int(full.sum())
                if full.any():
                    mask = pa.array(full)
                    yield rows(others.filter(mask), numbers[full], values.filter(mask))
                rest = pa.array(~full)
                left = pa.RecordBatch.from_arrays([*others.columns, values], [*carried, "ids"]).filter(rest)
                numbers = numbers[~full]
                for lo in range(0, left.num_rows, block):
                    waiting.append((left.slice(lo, block), numbers[lo : lo + block]))
                    count += waiting[-1][0].num_rows
                    if count >= block:
                        yield place()
                        waiting, count = [], 0
        if count:
            yield place()
        waiting.clear()
        release_memory()

    return kept.select(*[F.col(f"`{c}`") for c in carried], "text").mapInArrow(run, schema)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of ``CAPACITY`` tokens."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = pack(docs, tokenizer_path(TOKENIZER))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
