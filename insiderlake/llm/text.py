"""Helpers shared by the operators that read whole texts inside Python tasks."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are taken from an Arrow batch in runs of about this many bytes, so
# that their words, as Python strings, stay within some tens of megabytes.
SLICE_BYTES = 2_000_000

# Control characters that Python's ``split`` takes for white space although
# Unicode's White_Space property leaves them out.
SEPARATORS = re.compile("[\x1c-\x1f]")
CHUNK = re.compile("(?:[\x1c-\x1f]|\\S)+")


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """``texts`` in consecutive runs of about ``limit`` bytes (one text at least)."""
    if not len(texts):
        yield texts
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def chunks(text: str | None) -> list[str]:
    """The runs of characters between Unicode white space; none for null."""
    if not text:
        return []
    return CHUNK.findall(text) if SEPARATORS.search(text) else text.split()
