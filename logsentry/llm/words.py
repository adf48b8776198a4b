"""Vectorised word splitting over Arrow string columns, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Byte maps: what each UTF-8 byte becomes before splitting on spaces.
# Bytes over 0x7F belong to non-ASCII characters and always stay.
_IDENTITY = np.arange(256, dtype=np.uint8)


def byte_map(separators: bytes) -> np.ndarray:
    """A-Z to a-z, every byte of ``separators`` to a space, the rest unchanged."""
    mapped = _IDENTITY.copy()
    mapped[ord("A"):ord("Z") + 1] += 32
    mapped[list(separators)] = 32
    return mapped


# Words are what lies between white space.
SPACED = byte_map(b" \t\n\x0b\x0c\r")
# Words are runs of ASCII letters, digits and non-ASCII characters.
ALPHANUMERIC = byte_map(bytes([*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61),
                               *range(0x7B, 0x80)]))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a slice hold ``max_bytes`` at most, or are one text."""
    offsets, _ = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than texts, from 0) and the UTF-8 bytes of all texts; null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if texts.null_count:
        texts = texts.fill_null("")
    _, offsets, data = texts.buffers()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    if offsets is None or not len(texts):
        return np.zeros(1, np.int64), np.zeros(0, np.uint8)
    ends = np.frombuffer(offsets, width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return ends - ends[0], raw[ends[0]:ends[-1]]


class Words:
    """The words of several texts, one after the other.

    ``data`` holds the mapped bytes, word ``i`` is ``data[begin[i]:end[i]]``, and
    text ``t`` has the words ``first[t]`` up to ``first[t + 1]``.
    """

    def __init__(self, texts: pa.Array, mapping: np.ndarray = SPACED):
        offsets, raw = text_bytes(texts)
        self.data = mapping[raw]
        inside = self.data != 32
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = offsets[:-1][offsets[:-1] < offsets[1:]]  # texts touch without a space between
        begins[edges] = inside[edges]
        ends[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
        self.begin = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.begin, offsets)
        self._inside = inside

    def __len__(self) -> int:
        return len(self.begin)

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """A code for each word, and the distinct words (binary) by code."""
        lengths = self.end - self.begin
        offsets = np.zeros(len(self) + 1, np.int32)
        np.cumsum(lengths, out=offsets[1:])
        packed = self.data[self._inside]
        words = pa.Array.from_buffers(pa.binary(), len(self),
                                      [None, pa.py_buffer(offsets), pa.py_buffer(packed)])
        coded = words.dictionary_encode()
        return coded.indices.to_numpy(zero_copy_only=False), coded.dictionary
