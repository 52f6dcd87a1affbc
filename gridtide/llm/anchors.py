"""Select candidate suffixes for detecting all duplicate windows, using winnowing (Schleimer et al., 2003).

A *window* is ``window`` consecutive bytes of a text. Its *anchor* (minimizer) is the position of its
minimum-hash k-gram, leftmost on ties. The anchor depends only on the window's bytes, so identical
windows have the same anchor at the same offset. Consecutive windows sharing an anchor form a *segment*.
"""

import numpy as np
import pyarrow as pa

from gridtide.llm.arrays import list_array, run_start_mask, splitmix64, struct_array
from gridtide.llm.suffix_sort import ExactLce
from gridtide.llm.texts import Texts

SEGMENTS_SCHEMA = "array<struct<key:long,start:int,n_windows:int,lead:int>>"

# Process windows in batches so the working arrays fit in the CPU cache.
_WINDOWS_PER_BATCH = 1 << 15
_BYTE_HASHES = splitmix64(np.arange(1, 257, dtype=np.uint64))


def find_segments(window: int, texts: Texts) -> pa.ListArray:
    """Return each text's segments: anchor hash (``key``), first window (``start``) and its anchor offset (``lead``).

    When periodic text produces a run of identical segments, only the first is emitted, plus one
    null-key entry covering the entire run, whose windows are already known to be duplicates.
    """
    batches = [
        _compute_segment_batch(offset, texts, window)
        for offset in range(0, len(texts.data) - window + 1, _WINDOWS_PER_BATCH)
    ]
    keys, starts, n_windows, anchor_offsets = np.concatenate(
        [np.empty((4, 0), np.int64), *batches], axis=1
    )

    is_repeat = ~run_start_mask(
        keys, n_windows, anchor_offsets, np.searchsorted(texts.bounds, starts, "right")
    )
    candidates = np.flatnonzero(is_repeat)
    sizes = n_windows[candidates] + window - 1
    is_repeat[candidates] = (
        ExactLce(texts.data).common(starts[candidates - 1], starts[candidates], sizes)
        == sizes
    )
    run_starts = np.flatnonzero(~is_repeat)
    run_lengths = np.diff(run_starts, append=len(is_repeat))

    output_indices = np.repeat(run_starts, 1 + (run_lengths > 1))
    is_run_entry = ~run_start_mask(output_indices)
    counts = n_windows[output_indices]
    counts[is_run_entry] *= run_lengths[run_lengths > 1]
    offsets = np.searchsorted(starts[output_indices], texts.bounds)
    segments = struct_array(
        key=pa.array(keys[output_indices], mask=is_run_entry),
        start=(
            starts[output_indices] - np.repeat(texts.bounds[:-1], np.diff(offsets))
        ).astype(np.int32),
        n_windows=counts.astype(np.int32),
        lead=anchor_offsets[output_indices].astype(np.int32),
    )
    return list_array(segments, offsets)


def _compute_segment_batch(offset: int, texts: Texts, window: int) -> np.ndarray:
    """Compute segment keys, starts, window counts and anchor offsets for one batch of windows."""
    hashes = _BYTE_HASHES.take(
        texts.data[offset : offset + _WINDOWS_PER_BATCH + window - 1]
    )
    k = 1
    while 2 * k <= window // 4:
        hashes = hashes[:-k] * (_BYTE_HASHES[k.bit_length()] | 1) + hashes[k:]
        k *= 2

    position_mask = np.uint64((1 << (_WINDOWS_PER_BATCH + window).bit_length()) - 1)
    minimizers = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    n_kgrams = window - k + 1
    while span < n_kgrams:
        shift = min(span, n_kgrams - span)
        minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
        span = span + shift

    # Split windows that cross a text boundary into separate segments, then drop them.
    boundaries = texts.bounds[
        slice(
            *np.searchsorted(
                texts.bounds, [offset, offset + _WINDOWS_PER_BATCH + window]
            )
        )
    ]
    split_points = np.concatenate([boundaries, boundaries - window + 1]) - offset
    is_segment_start = run_start_mask(minimizers)
    is_segment_start[
        split_points[(split_points >= 0) & (split_points < len(is_segment_start))]
    ] = True
    starts = np.flatnonzero(is_segment_start)
    anchors = (minimizers[starts] & position_mask).astype(np.int64)
    in_bounds = (
        offset + starts + window
        <= texts.bounds[np.searchsorted(texts.bounds, offset + starts, "right")]
    )
    n_windows = np.diff(starts, append=len(is_segment_start))
    return np.array(
        [hashes[anchors].view(np.int64), offset + starts, n_windows, anchors - starts]
    )[:, in_bounds]
