"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Encoding the same word again and again is what costs time, so a batch of texts
is first cut into chunks at places where the tokenizer's split pattern always
cuts as well: before a space that a visible character follows, and between a
letter and an ASCII sign or digit. Each distinct chunk is encoded once, and the
ids of the texts are put together from those. The result equals encoding every
text in one piece. Strings of special tokens within a text are ordinary text.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

from feedkeep.llm.text import text_bytes

SLICE_BYTES = 8 << 20
REMEMBERED = 150_000

_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True
_VISIBLE[0xC3:0xE0] = True  # first bytes of two-byte characters, U+00C0 to U+07FF; none of them is white space
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_SIGN = np.zeros(256, bool)
_SIGN[0x21:0x7F] = True
_SIGN &= ~_LETTER


def tokenizer_path(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def share_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Send a tokenizer file, a few megabytes of vocabulary, to all executors."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@lru_cache(maxsize=2)
def encoder(definition: str) -> Encoder:
    """One encoder per Python worker and tokenizer; it remembers words across tasks."""
    return Encoder(definition)


class Encoder:
    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def _chunk_ids(self, chunks: list[str], times: list[int]) -> list[bytes]:
        """Ids of each chunk. Those that occur more than once at hand are remembered for later batches."""
        found = list(map(self.known.get, chunks))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for lo in range(0, len(missing), 10_000):
            part = missing[lo : lo + 10_000]
            encoded = self.tokenizer.encode_batch([chunks[i] for i in part], add_special_tokens=False)
            for i, e in zip(part, encoded, strict=True):
                found[i] = np.array(e.ids, "<u4").tobytes()
        again = [i for i in missing if times[i] > 1][: REMEMBERED - len(self.known)]
        self.known.update((chunks[i], found[i]) for i in again)
        return found

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text followed by ``end_id``, and where each text's ids begin."""
        data, offsets = text_bytes(texts)
        cut = np.zeros(len(data) + 1, bool)
        cut[: len(data) - 1] = (data[:-1] == 32) & _VISIBLE[data[1:]]
        cut[1 : len(data)] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
        cut[offsets] = True
        bounds = np.flatnonzero(cut).astype(np.int32)
        if not len(data):
            return np.full(len(texts), end_id, np.uint32), np.arange(len(texts) + 1)
        chunks = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(data)).dictionary_encode()
        which = np.asarray(chunks.indices)
        ids = self._chunk_ids(chunks.dictionary.to_pylist(), np.bincount(which).tolist())
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        flat = np.frombuffer(b"".join(ids), "<u4")
        each = sizes[which]
        ahead = np.concatenate(([0], np.cumsum(each)))
        source = np.repeat((np.cumsum(sizes) - sizes)[which] - ahead[:-1], each)
        source += np.arange(ahead[-1])
        text_at = ahead[np.searchsorted(bounds, offsets)]
        out = np.full(len(source) + len(texts), end_id, np.uint32)
        out[np.arange(len(source)) + np.repeat(np.arange(len(texts)), np.diff(text_at))] = flat[source]
        return out, text_at + np.arange(len(texts) + 1)
