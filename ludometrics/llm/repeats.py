"""Finds hashes that occur more than once in a corpus, without shuffling a row for each."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FILTER_BITS = 27  # at most, which is 16 MB; a fuller filter lets more hashes through than it should
_U64 = np.uint64


def passes(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among those that a filter was made from; all of these pass."""
    cells = bitmap[(hashes >> _U64(65 - len(bitmap).bit_length())).astype(np.int64)]
    return (cells >> (hashes & _U64(63))) & _U64(1) > 0


def repeated_filter(rows: DataFrame, hashes_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], expected: int) -> np.ndarray:
    """A filter that every hash with two occurrences or more passes, and few others.

    ``hashes_of`` yields the hashes of a batch of ``rows``, all occurrences
    included, in pieces of bounded size.  ``expected`` is their number in all
    rows, roughly.  Hashes are spread over ranges of about a million, and
    each is shuffled as four bytes, packed with the others of its piece and
    range.
    """
    ranges_log = min(max((expected >> 20).bit_length(), 4), 20)
    cells_log = min(max((4 * expected).bit_length() - 6, ranges_log), FILTER_BITS - 6)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for hashes in hashes_of(batch):
                kinds, uses = np.unique(hashes, return_counts=True)
                kinds = np.repeat(kinds, np.minimum(uses, 2))
                # 26 bits after those of the range, and the last six: all that the filter looks at.
                prints = ((kinds << _U64(ranges_log)) >> _U64(38) << _U64(6) | kinds & _U64(63)).astype(np.uint32)
                bounds = np.searchsorted(kinds >> _U64(64 - ranges_log), np.arange((1 << ranges_log) + 1, dtype=np.uint64))
                filled = np.flatnonzero(np.diff(bounds))
                ends = np.append(bounds[filled], len(kinds)).astype(np.int32) * 4
                packed = pa.Array.from_buffers(pa.binary(), len(filled), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(prints)])
                yield pa.RecordBatch.from_arrays([pa.array(filled, pa.int64()), packed], ["range", "prints"])

    def repeated(key: tuple, table: pa.Table) -> pa.Table:
        prints = np.sort(np.frombuffer(b"".join(table["prints"].to_pylist()), np.uint32))
        prints = np.unique(prints[1:][prints[1:] == prints[:-1]]).astype(np.uint64)
        top = _U64(key[0].as_py() << (64 - ranges_log)) | prints >> _U64(6) << _U64(38 - ranges_log)
        cells, first = np.unique(top >> _U64(64 - cells_log), return_index=True)
        bits = _U64(1) << (prints & _U64(63))
        bits = np.bitwise_or.reduceat(bits, first) if len(first) else bits
        return pa.table({"cell": cells.view(np.int64), "bits": bits.view(np.int64)})

    found = rows.mapInArrow(pack, "range bigint, prints binary").groupBy("range").applyInArrow(repeated, "cell bigint, bits bigint").toArrow()
    out = np.zeros(1 << cells_log, dtype=np.uint64)
    out[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out
