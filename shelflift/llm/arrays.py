"""Small NumPy and Arrow helpers for the code that runs inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio: an odd multiplier that spreads small differences over the high bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The places at which any key differs from the place before, the first place included."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For groups of the given sizes laid end to end: each element's group, and its place in that group."""
    group = np.repeat(np.arange(len(sizes)), sizes)
    return group, np.arange(len(group)) - (np.cumsum(sizes) - sizes)[group]


def chunk_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence into stretches that exceed ``budget`` in total size by less than their last element."""
    starts = run_starts((np.cumsum(sizes) - sizes) // budget).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column without nulls, and the bounds of its values in them."""
    values = values.cast(pa.large_binary())
    _, bounds, content = values.buffers()
    bounds = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(content: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``content`` between consecutive byte bounds, as a binary column."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Cut batches to about ``budget`` bytes of ``text``, so that memory does not depend on the batch size."""
    for batch in batches:
        for rows in chunk_slices(
            np.diff(unpack_binary_array(batch["text"])[1]), budget
        ):
            yield batch[rows]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``keys`` so that no group straddles two of them."""
    held = []
    for batch in batches:
        rows = pa.concat_batches([*held, batch])
        last = run_starts(*(rows[key].to_numpy() for key in keys))[-1]
        if last:
            yield rows[:last]
        held = [rows[last:]]
    yield from held


def mix64(values: np.ndarray) -> np.ndarray:
    """A fixed random-looking permutation of the unsigned 64-bit numbers."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _HASH_MULTIPLIER
    return mixed


def _doubling_steps(width: int) -> Iterator[int]:
    reached = 1
    while reached < width:
        step = min(reached, width - reached)
        yield step
        reached += step


def sliding_hash(values: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` consecutive values."""
    hashes = values.astype(np.uint64)
    for step in _doubling_steps(width):
        hashes = mix64(hashes[:-step] + np.uint64(step)) + hashes[step:]
    return mix64(hashes)


def sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """The place of the smallest of every ``width`` consecutive hashes, the first one among equals.

    Hashes are compared by their upper 32 bits, as the lower ones carry the place.
    """
    places = np.uint64(0xFFFFFFFF)
    lowest = (hashes & ~places) | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(width):
        lowest = np.minimum(lowest[:-step], lowest[step:])
    return (lowest & places).view(np.int64)
