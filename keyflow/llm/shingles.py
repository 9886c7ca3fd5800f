"""Sets of hashed word shingles, computed batch by batch."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from keyflow.llm.segments import LOWER, hash_segments, mix, row_slices, split_words, text_buffer

_STEPS = np.random.default_rng(71).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_hashes(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Hashes of all runs of ``words`` words, a few megabytes of text at a time.

    Yields the first row of each part, its hashes, and where each row's hashes begin and end.
    ``A-Z`` is lower-cased; words lie between ASCII white space. A text with fewer words gives one
    hash of its whole sequence, a text without words none.
    """
    data, bounds = text_buffer(column)
    for first, last in row_slices(bounds):
        part = LOWER[data[bounds[first]:bounds[last]]]
        starts, ends, rows = split_words(part, bounds[first:last + 1] - bounds[first])
        hashes = hash_segments(part, starts, ends)
        counts = np.diff(rows)
        runs = np.zeros(len(hashes), np.uint64)
        for step in range(min(words, len(hashes))):
            runs[:len(hashes) - step] += hashes[step:] * _STEPS[step]
        for row in np.flatnonzero((counts > 0) & (counts < words)):
            own = slice(rows[row], rows[row + 1])
            runs[rows[row]] = np.sum(hashes[own] * _STEPS[:counts[row]], dtype=np.uint64) + np.uint64(counts[row])
        sizes = np.where(counts == 0, 0, np.maximum(counts - words + 1, 1))
        yield first, mix(runs), np.stack([rows[:-1], rows[:-1] + sizes])
