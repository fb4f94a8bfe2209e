"""Texts of an Arrow batch as flat arrays of units, so that work on them is done for many texts
at once and memory stays bounded."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text taken at once; a longer text is taken alone.
BYTES_AT_ONCE = 1 << 22


def slices(texts: pa.Array, most: int = BYTES_AT_ONCE) -> Iterator[slice]:
    """Consecutive ranges of about ``most`` bytes that cover the array, at least one."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts) or at == 0:
        taken = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, taken + most, side="right")))
        yield slice(at, to)
        at = to


def as_lists(units: pa.Array, owners: np.ndarray, n: int) -> pa.ListArray:
    """One list of units for each of ``n`` texts; ``owners`` are ascending."""
    offsets = np.concatenate(([0], np.cumsum(np.bincount(owners, minlength=n))))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), units)


@dataclass
class Words:
    """The words of several texts one after another: ``owners`` has each word's text, ``codes``
    a number that equal words share, ``distinct`` the word of each number."""

    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """A null text has no words."""
        lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        found, owners = pc.list_flatten(lists), pc.list_parent_indices(lists)
        real = pc.greater(pc.binary_length(found), 0)
        encoded = found.filter(real).dictionary_encode()
        return cls(owners.filter(real).to_numpy(), encoded.indices.to_numpy(), encoded.dictionary)
