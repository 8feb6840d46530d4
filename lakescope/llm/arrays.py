"""NumPy and Arrow helpers shared by the tasks of several operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

MERGE_KEYS = 1_000_000


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    bounds = offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return np.flatnonzero(is_start)


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = run_starts(values)
    return starts, np.diff(starts, append=len(values))


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    starts, counts = runs(sorted_values)
    return sorted_values[starts], counts


def sum_counts(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Sum partial (keys, counts) by key and return the sorted keys and totals. Clears `parts` to free memory."""
    keys, counts = map(np.concatenate, zip(*parts))
    parts.clear()
    counts = counts[np.argsort(keys)]
    keys.sort()
    starts = run_starts(keys)
    keys = keys[starts]
    return keys, np.add.reduceat(counts, starts)


def merge_counts(
    parts: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `sum_counts` incrementally to parts with sorted, unique keys. Memory scales with key cardinality."""
    buffer, num_pending_keys = [], 0
    for part in parts:
        buffer.append(part)
        num_pending_keys += len(part[0])
        if num_pending_keys > MERGE_KEYS:
            buffer, num_pending_keys = [sum_counts(buffer)], 0
    return sum_counts(buffer) if len(buffer) > 1 else buffer[0]


def groups(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct label with its indices in ascending order."""
    order = np.argsort(labels, kind="stable")
    for start, length in zip(*runs(labels[order])):
        yield int(labels[order[start]]), order[start : start + length]


def find(
    sorted_values: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the `queries` present in `sorted_values`, and the indices where they were found."""
    indices = np.searchsorted(sorted_values, queries)
    found = indices < len(sorted_values)
    found[found] = sorted_values[indices[found]] == queries[found]
    return found, indices[found]


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(offsets(lengths), pa.int32()), values)


def pack(values: np.ndarray) -> bytes:
    """Compress numbers one byte plane at a time, so unused high bytes take almost no space."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    stream = zstandard.ZstdCompressor(level=1).compressobj(values.nbytes)
    blocks = [
        stream.compress(plane.copy()) + stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK)
        for plane in planes
    ]
    return b"".join(blocks) + stream.flush()


def unpack(packed: bytes, kind: type[np.generic]) -> np.ndarray:
    """Decompress the output of `pack` into an array of dtype `kind`."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(kind).itemsize, -1
    )
    values = np.zeros(planes.shape[::-1], np.uint8)
    for byte_index in np.flatnonzero(planes.max(axis=1, initial=0)):
        values[:, byte_index] = planes[byte_index]
    return values.view(kind).ravel()
