"""NumPy helpers for hashes, ragged lists and spans. *Bounds* are the n + 1 offsets that delimit n lists."""

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to well-distributed 64-bit values using the bijective SplitMix64 step."""
    values = values.astype(np.uint64, copy=False) + 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    totals = np.zeros(
        len(bounds) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    is_nonempty = np.diff(bounds) > 0
    totals[is_nonempty] = np.add.reduceat(
        values, bounds[:-1][is_nonempty], dtype=totals.dtype
    )
    return totals


def is_run_start(*keys: np.ndarray) -> np.ndarray:
    """Flag the first element and each element that differs from the previous one in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the bounds of the runs of equal keys."""
    return np.append(np.flatnonzero(is_run_start(*keys)), len(keys[0]))


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent non-empty spans within each list. Return starts, ends and per-list bounds."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    is_boundary[np.searchsorted(starts, bounds)] = True
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    return starts, ends, np.searchsorted(starts, bounds)


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true inside the spans, which must be sorted and disjoint."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and bounds of a list column. Null lists are treated as empty."""
    return column.flatten(), lengths_to_bounds(
        column.value_lengths().fill_null(0).to_numpy()
    )
