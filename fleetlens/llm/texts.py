"""Words and token units of whole Arrow text batches, found on the UTF-8 bytes.

Python work per word is avoided: word boundaries come from vectorised byte
tests, and anything computed per word is computed once per distinct word of a
slice and gathered back with Arrow's ``take``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from types import ModuleType
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetlens.functions.shipping import ship_by_value

ship_by_value(__name__)

#: The white space that separates words, as a regular expression for the JVM.
SPACE = r"[\x20\x09-\x0D]+"
#: One word.
WORD = r"[^\x20\x09-\x0D]+"


class Words(NamedTuple):
    """Words of a slice: word ``i`` is ``data[offsets[i]:offsets[i + 1]]``; text ``t`` holds
    words ``first[t]`` to ``first[t + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray

    def array(self) -> pa.Array:
        return binary_array(self.offsets, self.data)


def kept_in_worker(name: str, make: Callable):
    """What ``make()`` returned the first time in this process.

    Python workers outlive tasks, but functions shipped by value start each task
    with fresh globals; this keeps vocabularies and encoded words for the next.
    """
    held = sys.modules.setdefault("_kept_in_worker", ModuleType("_kept_in_worker"))
    if not hasattr(held, name):
        setattr(held, name, make())
    return getattr(held, name)


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``max_bytes``; a longer text stays whole."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // max_bytes
    cuts = np.flatnonzero(np.diff(group)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(sizes)]):
        if b > a:
            yield batch.slice(a, b - a)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end (NULL counts as empty) and where each begins."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset: texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8)[at[0]: at[-1]] if data is not None and data.size else \
        np.empty(0, np.uint8)
    return raw, at - at[0]


def binary_array(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """A binary array over existing offsets and bytes."""
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(offsets, np.int32)),
        pa.py_buffer(np.ascontiguousarray(data))])


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary array end to end and its offsets."""
    _, offsets, data = values.buffers()
    at = np.frombuffer(offsets, np.int32)[values.offset: values.offset + len(values) + 1]
    if data is None or not data.size:
        return np.empty(0, np.uint8), at.astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]: at[-1]], at.astype(np.int64) - int(at[0])


def split_words(texts: pa.Array) -> Words:
    """Words ``[^\\x20\\x09-\\x0D]+`` of every text, in order."""
    raw, at = utf8_bytes(texts)
    inside = ~((raw == 32) | ((raw - np.uint8(9)) < 5))
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    kept = np.concatenate([[0], np.cumsum(inside, dtype=np.int64)])
    offsets = np.append(kept[starts], kept[-1])
    return Words(raw[inside], offsets, np.searchsorted(starts, at))


def split_units(texts: pa.Array) -> Words:
    """Cut every text into pieces that no match of a GPT-2 style split pattern crosses.

    Such a pattern attaches a single space to a visible character after it,
    ends a run of letters at the first other character, and starts afresh after
    a line break or tab before a visible character.  Only characters that are
    plainly of one kind (ASCII and Latin-1 letters) cause a cut, so a piece may
    hold several matches but never a part of one.
    """
    raw, at = utf8_bytes(texts)
    cut = np.zeros(len(raw), bool)
    if len(raw):
        before, after = raw[:-1], raw[1:]
        visible = (after > 32) & (after != 127) & ((after < 128) | (after == 0xC3) | (after > 0xE3))
        filled = at[:-1] < at[1:]
        heads = at[:-1][filled]
        visible[heads[1:] - 1] = False  # what follows there is another text
        cut[:-1] = (before == 32) & visible
        letter = ((before | 32) - np.uint8(97)) < 26
        accented = (before[1:] >= 128) & (before[1:] != 0x97) & (before[1:] != 0xB7) & (before[:-1] == 0xC3)
        letter[1:] |= accented
        other = (after < 128) & (((after | 32) - np.uint8(97)) >= 26)
        cut[1:] |= letter & other
        # The last of several line breaks is a match of its own: cut on both sides of it.
        alone = (before >= 9) & (before <= 13) & visible
        cut[1:] |= alone
        cut[:-1] |= alone
        cut[heads] = True
    starts = np.flatnonzero(cut)
    return Words(raw, np.append(starts, len(raw)), np.searchsorted(starts, at))


def per_unit(units: Words, value_of) -> tuple[np.ndarray, np.ndarray]:
    """Bytes per unit from ``value_of(list of distinct units)``, end to end, with each text's bounds."""
    coded = units.array().dictionary_encode()
    values = pa.array(value_of(coded.dictionary.to_pylist()), pa.binary())
    data, offsets = flat_bytes(values.take(coded.indices))
    return data, offsets[units.first]
