"""NumPy helpers for ragged arrays, stored as flat values plus the offsets that delimit each segment."""

import numpy as np
import pyarrow as pa

_SUM_CHUNK_SIZE = 32
# Small enough for a batch's sums to fit in the CPU cache.
_LISTS_PER_BATCH = 384


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + size) for the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment with `ufunc`, returning 0 for empty segments."""
    is_nonempty = offsets[:-1] < offsets[1:]
    result = np.zeros(len(is_nonempty), values.dtype)
    result[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    return result


def sum_rows(
    matrix: np.ndarray, row_indices: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Sum the matrix rows selected by each segment of `row_indices`. Long segments are summed in chunks."""
    if sizes.max(initial=0) > _SUM_CHUNK_SIZE:
        n_chunks = -(-sizes // _SUM_CHUNK_SIZE)
        sums = sum_rows(
            matrix,
            row_indices,
            np.minimum(
                np.repeat(sizes, n_chunks)
                - _SUM_CHUNK_SIZE * concat_ranges(0, n_chunks),
                _SUM_CHUNK_SIZE,
            ),
        )
        return sum_rows(sums, np.arange(len(sums)), n_chunks)
    longest_first = np.argsort(
        (_SUM_CHUNK_SIZE - sizes).astype(np.uint8), kind="stable"
    )
    starts = sizes_to_offsets(sizes)[longest_first]
    sums = np.zeros((len(sizes), matrix.shape[1]), matrix.dtype)
    for batch_start in range(0, np.count_nonzero(sizes), _LISTS_PER_BATCH):
        batch = longest_first[batch_start : batch_start + _LISTS_PER_BATCH]
        batch_sums = np.zeros((len(batch), matrix.shape[1]), matrix.dtype)
        for pos, n_finished in enumerate(
            np.bincount(sizes[batch]).cumsum()[:-1].tolist()
        ):
            batch_sums[: len(batch) - n_finished] += matrix.take(
                row_indices[pos:][
                    starts[batch_start : batch_start + len(batch) - n_finished]
                ],
                axis=0,
            )
        sums[batch] = batch_sums
    return sums


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values of an unsigned integer array and the inverse indices.

    A direct sort is much faster than an argsort, so each index is packed into the low bits of its sort key.
    """
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = np.left_shift(values, 64 - 8 * values.itemsize, dtype=np.uint64)
    packed &= ~index_mask
    packed |= np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = np.bitwise_and(packed, index_mask, out=packed).view(np.int64)
    sorted_values = values[order]
    if (sorted_values[1:] < sorted_values[:-1]).any():
        order = order[np.argsort(sorted_values, kind="stable")]
        sorted_values = values[order]
    offsets = find_run_offsets(sorted_values)
    inverse = np.empty(len(values), np.int64)
    inverse[order] = parent_indices(np.diff(offsets))
    return sorted_values[offsets[:-1]], inverse


def sort_unique_segments(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each segment of uint32 values, returning the new values and offsets.

    The unused high bits hold a segment index, and each sort covers as many segments as those bits can address.
    This is faster than sorting wider keys.
    """
    value_bits = max(int(values.max(initial=0)).bit_length(), 16)
    segments_per_batch = 1 << (32 - value_bits)
    sort_keys = (
        np.repeat(
            (np.arange(len(offsets) - 1) % segments_per_batch << value_bits).astype(
                np.uint32
            ),
            np.diff(offsets),
        )
        | values
    )
    for batch in np.split(sort_keys, offsets[segments_per_batch::segments_per_batch]):
        batch.sort()
    is_run_start = np.append(np.diff(sort_keys, prepend=sort_keys[:1]) != 0, False)
    is_run_start[offsets] = True
    run_starts = np.flatnonzero(is_run_start[:-1])
    return sort_keys[run_starts] & ((1 << value_bits) - 1), np.searchsorted(
        run_starts, offsets
    )


def scramble(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to uint64 values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def generate_hash_multipliers(count: int) -> np.ndarray:
    """Generate pseudorandom odd multipliers that are deterministic across machines."""
    return scramble(np.arange(1, count + 1, dtype=np.uint64)) | 1


def get_binary_buffers(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary column, which must not contain nulls."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array in which each element holds the raw bytes of one segment."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
