"""Cuts many texts into strings at once, over the UTF-8 bytes of an Arrow batch."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from matchlens.llm.text import raw_bytes

#: What each byte counts as when A to Z are read as a to z.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def cut(texts: pa.Array, inside: np.ndarray, fold: np.ndarray | None = None) -> tuple[pa.Array, np.ndarray]:
    """Every longest run of bytes that inside marks, and the number of the text each stands in.

    inside has one flag for each of the 256 bytes; all bytes from 128 on need the same flag, so that no
    character is cut apart. fold replaces bytes in the result.
    """
    data, offsets = raw_bytes(texts)
    within = inside[data]
    begins = within.copy()
    begins[1:] &= ~within[:-1]
    edge = offsets[offsets < len(data)]
    begins[edge] = within[edge]
    at = np.flatnonzero(begins)
    kept = data[within] if fold is None else fold[data[within]]
    starts = np.append(np.cumsum(within)[at] - 1, len(kept)).astype(np.int64)
    buffers = [None, pa.py_buffer(starts), pa.py_buffer(kept)]
    found = pa.Array.from_buffers(pa.large_string(), len(at), buffers)
    return found, np.searchsorted(offsets, at, "right") - 1
