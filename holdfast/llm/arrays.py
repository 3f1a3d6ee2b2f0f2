"""Arrow and NumPy helpers for the work inside tasks. *Bounds* are the n + 1 offsets that delimit n runs."""

import itertools
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive runs with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """``lengths[i]`` numbers from each ``starts[i]`` on, one run after the other."""
    bounds = lengths_to_offsets(lengths) * step
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(0, bounds[-1], step)


def find_group_offsets(*keys: np.ndarray) -> np.ndarray:
    """The bounds of the runs in which all ``keys`` stay the same."""
    changes = np.ones(len(keys[0]) + 1, bool)
    changes[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(changes)


def mixed(values: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit values scrambled one to one, with the multipliers of SplitMix64."""
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(32)
    return values


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and each text's bounds in them. A null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_string_array(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.string()
) -> pa.Array:
    """The runs of bytes as an array of strings, or of another ``kind`` with the same layout."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(kind, len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The runs of values as an array of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """The rows of a matrix as an array of lists."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def list_array_to_matrix(rows: pa.Array) -> np.ndarray:
    """One or more equally long lists as the rows of a matrix."""
    return rows.flatten().to_numpy().reshape(len(rows), -1)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """For every position, the eight bytes from there on as a little-endian number, with zeros past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=1
    )


def iter_slices_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Consecutive rows with about ``max_bytes`` of text. No text is cut, however long it is."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    return itertools.starmap(
        slice, itertools.pairwise(find_group_offsets(starts // max_bytes).tolist())
    )


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each has about ``max_bytes`` in its column ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices_by_bytes(batch["text"], max_bytes)
    )


def iter_group_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches sorted by the numeric ``keys``, recut so that none splits a group, each with its groups' bounds."""
    last_group = None
    for batch in filter(len, batches):
        batch = batch if last_group is None else pa.concat_batches([last_group, batch])
        bounds = find_group_offsets(*(batch[key].to_numpy() for key in keys))[:-1]
        last_group = batch[bounds[-1] :]
        if len(bounds) > 1:
            yield batch[: bounds[-1]], bounds
    if last_group is not None:
        yield last_group, np.array([0, len(last_group)])
