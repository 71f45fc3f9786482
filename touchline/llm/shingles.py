"""Word shingles and similarity sketches of many texts at once, in numpy.

Texts are handled as one byte buffer, so the cost is a few vector operations a
byte and no Python loop over words. A word is a run of bytes other than white
space (space, tab to carriage return), with A-Z lower-cased; a document's set
holds the 64-bit hashes of its distinct runs of a given number of words. A text
with fewer words has one shingle, the whole sequence; one without words has
none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Texts are hashed in groups of about this many bytes, which bounds memory.
CHUNK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking number for each byte, equal for A-Z and a-z."""
    folded = np.arange(256, dtype=np.uint64)
    folded[65:91] += np.uint64(32)
    return mix(folded + np.uint64(1)) | np.uint64(1)


_VALUES = _byte_values()
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _chunks(texts: list[bytes]) -> Iterator[list[bytes]]:
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > CHUNK_BYTES:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text) + 1
    if part:
        yield part


def _word_hashes(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, and where each text's words begin."""
    data = np.frombuffer(b" ".join(part) + b" ", dtype=np.uint8)
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    # sums of byte value times a power of the base: a word's share, shifted to the origin
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[data] * _powers(_BASE, len(data)))])
    words = mix((sums[ends] - sums[starts]) * _powers(_BASE_INVERSE, len(data))[starts])
    offsets = np.concatenate([[0], np.cumsum([len(text) + 1 for text in part])])
    return words, np.searchsorted(starts, offsets)


def shingle_sets(texts: list[bytes], length: int) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``length`` words, in order."""
    weights = mix(np.arange(1, length + 1, dtype=np.uint64)) | np.uint64(1)
    for part in _chunks(texts):
        words, bounds = _word_hashes(part)
        n = len(words) - length + 1
        runs = mix(sum(words[k:n + k] * weights[k] for k in range(length))) if n > 0 else words[:0]
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= length:
                found = np.sort(runs[a:b - length + 1])
                yield found[np.concatenate([[True], found[1:] != found[:-1]])]
            elif b > a:
                yield mix(np.sum(words[a:b] * weights[:b - a], keepdims=True) + np.uint64(b - a))
            else:
                yield words[:0]


def sketch(sets: list[np.ndarray], size: int) -> np.ndarray:
    """One row of ``size`` coordinates for each non-empty set.

    Fast similarity sketching: in each round every element falls into one
    hashed bin with a hashed value, and a bin keeps the least value of its
    first round that reached it. After ``size`` rounds, round ``size + k`` puts
    all elements into bin ``k``, so every coordinate is filled. Two sets agree
    in a coordinate with a chance equal to their similarity, and the share of
    agreeing coordinates is as concentrated as with independent ones.
    """
    empty = np.uint64(2**64 - 1)
    out = np.full(len(sets) * size, empty, dtype=np.uint64)
    elements = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
    low = np.uint64(32)
    for turn in range(2 * size):
        if not len(elements):
            break
        hashed = mix(elements + mix(np.array([turn + 1], np.uint64)))
        value = np.uint64(turn) << low | (hashed & np.uint64(0xFFFFFFFF))
        bins = ((hashed >> low) * np.uint64(size) >> low).astype(np.int64) if turn < size else turn - size
        np.minimum.at(out, owner * size + bins, value)
        left = (out.reshape(-1, size) == empty).any(axis=1)
        if not left.all():
            wanted = left[owner]
            elements, owner = elements[wanted], owner[wanted]
    return out.reshape(len(sets), size)


def band_keys(rows: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each sketch and band; equal keys mean that all coordinates of the band agree."""
    parts = rows.reshape(len(rows), bands, rows.shape[1] // bands)
    keys = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(parts.shape[2]):
        keys = mix(keys * _BASE + parts[:, :, k])
    return keys.astype(np.int64)
