"""Array helpers for tasks that emit lists of integers instead of one row per value."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from termselect.operators.evaluation import runs_in_tasks


@runs_in_tasks
def in_blocks(
    batches: Iterable[pa.RecordBatch], block_size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks, ending each once its total ``n_entries`` reaches ``block_size``."""
    block, remaining = [], block_size
    for batch in batches:
        while batch.num_rows:
            cumulative_entries = np.cumsum(batch["n_entries"].to_numpy())
            n_rows = min(
                np.searchsorted(cumulative_entries, remaining) + 1, batch.num_rows
            )
            block.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining = remaining - cumulative_entries[n_rows - 1]
            if remaining <= 0:
                yield pa.concat_batches(block)
                block, remaining = [], block_size
    if block:
        yield pa.concat_batches(block)


@runs_in_tasks
def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.ones(len(keys[0]), bool)
    is_start[1:] = np.any([key[1:] != key[:-1] for key in keys], axis=0)
    return np.flatnonzero(is_start)


@runs_in_tasks
def as_lists(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Split values into lists beginning at the offsets in ``starts``."""
    return pa.ListArray.from_arrays(np.append(starts, len(values)), values)


@runs_in_tasks
def uses_by_term(tokens: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct terms and each token's term and row index, sorted by term, then row."""
    encoded = tokens.flatten().dictionary_encode(null_encoding="encode")
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    occurrences = np.sort(
        term_ids * len(tokens) + tokens.value_parent_indices().to_numpy()
    )
    return encoded.dictionary, *np.divmod(occurrences, len(tokens))


@runs_in_tasks
def pack(values: np.ndarray, starts: np.ndarray) -> pa.BinaryArray:
    """Split non-negative integers like ``as_lists`` and varint-encode them (7 bits per byte)."""
    widths = np.ones(len(values), np.int64)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << bits
    offsets = np.append(0, np.cumsum(widths))
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while positions.size:
        has_more = values > 127
        data[positions] = values.astype(np.uint8) | has_more.view(np.uint8) << 7
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    list_offsets = offsets[np.append(starts, -1)].astype(np.int32)
    buffers = [None, pa.py_buffer(list_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


@runs_in_tasks
def unpack(packed: pa.BinaryArray) -> np.ndarray:
    """Decode varint-encoded lists into a single flat array."""
    data = np.frombuffer(b"".join(packed.to_pylist()), np.uint8)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    while pending.size:
        positions[pending] -= 1
        values[pending] = values[pending] << 7 | data[positions[pending]] & 127
        pending = pending[data[positions[pending] - 1] > 127]
    return values
