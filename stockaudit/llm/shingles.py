"""Word shingles of texts as 64-bit numbers, and their SuperMinHash signatures.

Everything here works on plain bytes and numpy arrays inside Spark tasks.
Words are runs of anything but ASCII white space, after lower-casing A-Z,
which is exactly what ``bytes.lower().split()`` yields on UTF-8.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

#: Most slots that a signature can have, and what each rank adds to an element.
MAX_SLOTS = 1024
_OFFSETS = np.arange(1, MAX_SLOTS + 1, dtype=np.uint64) * _STEP

#: Random permutations of the signature slots that elements choose from.
PERMUTATIONS = 4096

#: Bytes of text, and texts, that are worked on at a time.
_BYTES, _TEXTS = 2 << 20, 512


def portions(batches: Iterable[pa.RecordBatch], column: int) -> Iterator[pa.RecordBatch]:
    """The rows of all batches in portions whose texts in ``column`` have a bounded
    size together. A text beyond that size is a portion of its own."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = taken = 0
        for i, size in enumerate(sizes):
            if i > start and (taken + size > _BYTES or i - start == _TEXTS):
                yield batch.slice(start, i - start)
                start, taken = i, 0
            taken += size
        if start < len(sizes):
            yield batch.slice(start)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit numbers that spreads every input bit."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the ``size``-word shingles of one text.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    words = text.lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    count = len(words) - width + 1
    shingles = np.full(count, width, np.uint64)
    for k in range(width):
        shingles = mix(shingles * _STEP + hashes[k:k + count])
    return np.unique(shingles)


@functools.cache
def slot_orders(slots: int) -> np.ndarray:
    """``PERMUTATIONS`` fixed random orders of the signature's slots."""
    rng = np.random.default_rng(slots)
    return np.argsort(rng.random((PERMUTATIONS, slots)), axis=1).astype(np.int64)


def superminhash(sets: list[np.ndarray], slots: int) -> np.ndarray:
    """SuperMinHash signatures, one row of ``slots`` numbers per set.

    Each element visits the slots in an order of its own and offers rank +
    random fraction to the slot it visits at that rank; a slot keeps its
    minimum. Ranks of one element differ between slots, which makes slots
    negatively correlated and the similarity estimate less noisy than with
    independent minima. A set stops as soon as all its slots are filled,
    because later ranks only offer larger numbers. Sets advance together, one
    rank at a time. Empty sets keep the largest number in every slot.
    """
    none = np.iinfo(np.int64).max
    signatures = np.full(len(sets) * slots, none, np.int64)
    lengths = np.fromiter(map(len, sets), np.int64, len(sets))
    if not lengths.sum():
        return signatures.reshape(len(sets), slots)
    elements = np.concatenate(sets)
    owners = np.repeat(np.arange(len(sets)), lengths)
    orders = slot_orders(slots)
    order = (elements & np.uint64(PERMUTATIONS - 1)).astype(np.int64)
    for rank in range(slots):
        target = owners * slots + orders[order, rank]
        fraction = mix(elements + _OFFSETS[rank]) >> np.uint64(16)
        np.minimum.at(signatures, target, (np.int64(rank) << np.int64(48)) | fraction.astype(np.int64))
        open_sets = (signatures.reshape(len(sets), slots) == none).any(axis=1)
        going = open_sets[owners]
        if not going.any():
            break
        if not going.all():
            elements, owners, order = elements[going], owners[going], order[going]
    return signatures.reshape(len(sets), slots)


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` neighbouring slots."""
    count, slots = signatures.shape
    bands = signatures.reshape(count, slots // rows, rows).astype(np.uint64)
    keys = np.broadcast_to(np.arange(slots // rows, dtype=np.uint64), bands.shape[:2]).copy()
    for k in range(rows):
        keys = mix(keys * _STEP + bands[:, :, k])
    return keys.view(np.int64)
