"""NumPy and Arrow idioms for the work inside tasks."""

import ctypes
import platform
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in slices of about this size, which bounds a task's scratch memory.
SLICE_BYTES = 4 << 20


def release_memory() -> None:
    """Hand freed memory back to the system. A worker outlives its task, and would keep all that it ever used."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges [start, start + length), one range after the other."""
    steps = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    steps += np.arange(len(steps))
    return steps


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts, followed by the end of the last."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct integer key with the positions that hold it, both ascending."""
    order = np.argsort(keys, kind="stable")
    for start, end in pairwise(find_run_boundaries(keys[order])):
        yield int(keys[order[start]]), order[start:end]


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cut the rows into runs of about `size` bytes. No text is cut."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    for start, end in pairwise(
        find_run_boundaries(np.cumsum(lengths) // size).tolist()
    ):
        yield slice(start, end)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split at ASCII white space: the distinct words, each occurrence's index among them, and each text's count."""
    split = pc.ascii_split_whitespace(texts.fill_null(""))
    encoded = split.flatten().dictionary_encode()
    return (
        encoded.dictionary.cast(pa.string()),
        encoded.indices.to_numpy(),
        pc.list_value_length(split).to_numpy(),
    )


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, Iterator[pa.RecordBatch]]]:
    """Stream the groups of a partition that is sorted by non-null `keys`, without holding a group in memory."""

    def pieces() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
            edges = np.unique(
                np.concatenate([find_run_boundaries(column) for column in columns])
            )
            for start, end in pairwise(edges.tolist()):
                yield tuple(column[start] for column in columns), batch[start:end]

    for key, group in groupby(pieces(), itemgetter(0)):
        yield key, map(itemgetter(1), group)
