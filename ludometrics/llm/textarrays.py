"""Words of whole texts as numpy arrays, for functions that run on Arrow batches.

A batch of texts is handled as one array of UTF-8 bytes.  Word separators are
ASCII, so words are found on bytes; word and window hashes are 64-bit and do
not depend on where a text lies in a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Texts are taken together up to this many bytes; a longer text comes alone.
PIECE_BYTES = 1 << 19

_U64 = np.uint64
_BYTE_CODES = np.random.default_rng(20_011).integers(1, 2**63, 256, dtype=np.uint64) * _U64(2) + _U64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASE = 0xD1342543DE82EF95


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes of the given closed ranges."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


SPACES = byte_set((0x20, 0x20), (0x09, 0x0D))
# Everything in ASCII but digits and letters; upper case is lowered before use.
PUNCTUATION_AND_SPACES = byte_set((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = h ^ (h >> _U64(33))
    h = h * _U64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> _U64(33))
    h = h * _U64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U64(33))


@lru_cache(maxsize=2)
def _powers(log_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    n = 1 << log_size

    def table(base: int) -> np.ndarray:
        out = np.full(n, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)

    return table(_BASE), table(pow(_BASE, -1, 2**64))


@dataclass
class Texts:
    """Consecutive texts of a batch: ``data[offsets[i]:offsets[i + 1]]`` is text ``first + i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


@dataclass
class Words:
    """Words of ``Texts``: byte spans, and the index range of each text's words."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def pieces(column: pa.Array | pa.ChunkedArray, piece_bytes: int = PIECE_BYTES) -> Iterator[Texts]:
    """The texts of a string column in pieces of bounded size; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    array = column.cast(pa.large_string()).fill_null("")
    if not len(array):
        return
    _, offset_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offset_buffer, dtype=np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, np.uint8)
    first = 0
    while first < len(array):
        last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(array))
        yield Texts(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def find_words(texts: Texts, separators: np.ndarray = SPACES) -> Words:
    """Maximal runs of bytes that are no separators; a word never crosses texts."""
    inside = ~separators[texts.data]
    filled = texts.offsets[:-1][np.diff(texts.offsets) > 0]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[filled] = inside[filled]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lasts = texts.offsets[1:][np.diff(texts.offsets) > 0] - 1
    closes[lasts] = inside[lasts]
    starts = np.flatnonzero(opens)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, texts.offsets))


def run_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``codes[start:end]`` of unsigned numbers."""
    up, down = _powers(max(int(len(codes)).bit_length(), 20))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    lengths = (ends - starts).astype(np.uint64)
    return mix((sums[ends] - sums[starts]) * down[np.minimum(starts, len(down) - 1)] + lengths)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span of ``data``."""
    return run_hashes(_BYTE_CODES[data], starts, ends)


def windows(hashes: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``length`` words inside one text, with the index of their first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        total = total * _U64(_WINDOW_BASE) + hashes[i : i + n]
    room = np.repeat(bounds[1:], np.diff(bounds))[:n]  # where the text of each word ends
    at = np.flatnonzero(np.arange(n) + length <= room)
    return mix(total[at]), at


def sets_of(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each text, ascending, with the new bounds of the texts."""
    values = values.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[start:end].sort()
    new = np.ones(len(values), dtype=bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][np.diff(bounds) > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return values[new], kept[bounds]


def lists_of(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column from flat values and the bounds of each row."""
    if values.dtype == np.uint64:
        values = values.view(np.int64)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values))


def text_function(kernel, fields: str):
    """A column function over whole texts that returns a struct of ``fields``.

    ``kernel`` takes ``Texts`` and returns one array per field with an entry
    for each text.  Results leave piece by piece, so neither side holds those
    of a whole batch.  The function is marked non-deterministic only to keep
    Spark from moving it into filters, where it would run twice.
    """
    schema = T.StructType.fromDDL(fields)
    types = [to_arrow_type(f.dataType) for f in schema]

    @F.arrow_udf(schema)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for piece in pieces(texts):
                columns = [v if isinstance(v, pa.Array) else pa.array(v) for v in kernel(piece)]
                yield pa.StructArray.from_arrays([c.cast(t) for c, t in zip(columns, types, strict=True)], names=schema.names)
            del texts
            pa.default_memory_pool().release_unused()  # a worker stays for later tasks and would keep it

    return run.asNondeterministic()


def when_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Mark a narrow table for broadcast if it has no more than ``rows`` rows; larger ones are shuffled."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` bears it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
