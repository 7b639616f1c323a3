"""Hashes of the words and word sequences of whole texts, for many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled together; a longer text is handled alone.
BLOCK_BYTES = 1 << 21

_RANDOM = np.random.default_rng(20).integers(1, 1 << 63, 256 + 64, dtype=np.uint64) | np.uint64(1)
_BYTE_VALUES, _FACTORS = _RANDOM[:256].copy(), _RANDOM[256:]
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]  # A-Z count as a-z

#: Bytes of words: all but ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
#: Bytes of letters: A-Z, a-z and everything beyond ASCII.
LETTERS = np.arange(256) >= 128
LETTERS[65:91] = LETTERS[97:123] = True


def text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a column of texts into blocks: number of the first text, bytes, bounds of the texts in them.

    A block has ``size`` bytes at most, or one longer text.
    """
    texts = pa.array(texts.fill_null(""), pa.large_string()) if texts.null_count else texts.cast(pa.large_string())
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        last = min(last, len(texts))
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit numbers so that every bit of the result depends on every bit of ``x``."""
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ x >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ x >> np.uint64(33)


def word_hashes(data: np.ndarray, bounds: np.ndarray, alphabet: np.ndarray = NOT_SPACE,
                prefixes: tuple[int, ...] = ()) -> tuple[list[np.ndarray], np.ndarray]:
    """Hashes each run of ``alphabet`` bytes, A-Z lowered; runs end where a text ends.

    Returns the hashes of whole words, then those of their first n bytes for
    each n of ``prefixes``, and each text's number of words.
    """
    inside = alphabet[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][np.diff(bounds) > 0]
    first[edges] = inside[edges]
    counts = np.diff(np.concatenate(([0], np.cumsum(first)))[bounds])
    letters = data[inside]
    starts = np.flatnonzero(first[inside])
    if not len(starts):
        return [np.zeros(0, np.uint64)] * (1 + len(prefixes)), counts
    place = np.arange(len(letters)) - np.repeat(starts, np.diff(starts, append=len(letters)))
    powers = np.cumprod(np.full(place.max() + 1, _FACTORS[0]))
    values = _BYTE_VALUES[letters] * powers[place]
    hashes = [mix(np.add.reduceat(values, starts))]
    for n in prefixes:
        hashes.append(mix(np.add.reduceat(np.where(place < n, values, 0), starts) + np.uint64(n)))
    return hashes, counts


def shingle_sets(data: np.ndarray, bounds: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct sequences of ``words`` words, as ascending hashes one text after the other, and their number.

    A text with fewer words has its whole sequence as one; without words it
    has none.
    """
    (hashes,), counts = word_hashes(data, bounds)
    place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    begins = (left >= words) | (place == 0)
    padded = np.concatenate((hashes, np.zeros(words, np.uint64)))
    total = np.minimum(left, words).astype(np.uint64)
    for j in range(words):
        total += np.where(left > j, padded[j:len(hashes) + j], 0) * _FACTORS[1 + j]
    shingles = mix(total[begins])
    sizes = np.where(counts > 0, np.maximum(counts - words + 1, 1), 0)
    sets = [np.unique(x) for x in np.split(shingles, np.cumsum(sizes)[:-1])] if len(sizes) else []
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.array([len(x) for x in sets], np.int64)
