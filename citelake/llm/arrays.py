"""NumPy and Arrow helpers for the work inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive pieces starts, followed by where the last one ends."""
    result = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=result[1:])
    return result


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    placed = lengths_to_offsets(lengths)
    return np.repeat(starts - placed[:-1], lengths) + np.arange(placed[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and the ends of the stretches in which ``mask`` is true."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2], edges[1::2]


def expand_window_mask(starts: np.ndarray, width: int) -> np.ndarray:
    """The mask of all positions inside a window, given the mask of those where one starts."""
    covered = starts.copy()
    for shift in range(1, width):
        covered[shift:] |= starts[:-shift]
    return covered


def group_start_mask(*sorted_keys: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before them in any of the keys."""
    heads = np.ones(len(sorted_keys[0]), bool)
    heads[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in sorted_keys])
    return heads


def duplicate_mask(heads: np.ndarray) -> np.ndarray:
    """Which rows share their group with another, given the result of ``group_heads``."""
    shared = ~heads
    shared[:-1] |= ~heads[1:]
    return shared


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, with the finaliser of SplitMix64."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def make_byte_reader(raw: bytes) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function that reads up to eight bytes from each of many places, as one integer each."""
    eight_bytes_at = np.ndarray(len(raw), "<u8", raw + bytes(8), strides=(1,))
    return (
        lambda starts, n_bytes: eight_bytes_at[starts]
        & _LOW_BYTE_MASKS[np.minimum(n_bytes, 8)]
    )


def to_binary(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The raw bytes of ``values[cuts[i]:cuts[i + 1]]`` for every ``i``, without a copy."""
    offsets = pa.array(cuts * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, buffers)


def from_binary(
    items: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """The inverse of ``to_binary``, for a binary or string array. Null items are empty."""
    items = (
        items.cast(pa.binary()).fill_null(b"")
        if items.null_count
        else items.cast(pa.binary())
    )
    _, offsets, data = items.buffers()
    cuts = np.frombuffer(offsets, np.int32, len(items) + 1, 4 * items.offset).astype(
        np.int64
    )
    values = np.frombuffer(data or b"", np.uint8)[cuts[0] : cuts[-1]].view(dtype)
    return values, (cuts - cuts[0]) // values.itemsize


def to_lists(values: np.ndarray | pa.Array, cuts: np.ndarray) -> pa.Array:
    """The lists ``values[cuts[i]:cuts[i + 1]]``."""
    return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), values)


def slice_by_size(items: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut strings or binaries into stretches of at most ``max_bytes``, or of one larger item."""
    ends = lengths_to_offsets(pc.binary_length(items).fill_null(0).to_numpy())
    start = 0
    while start < len(items):
        end = max(
            start + 1, int(np.searchsorted(ends, ends[start] + max_bytes, "right")) - 1
        )
        yield slice(start, end)
        start = end


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``text`` is bounded, which bounds a task's memory."""
    for batch in batches:
        yield from (batch[rows] for rows in slice_by_size(batch["text"], max_bytes))
