"""Word shingles of whole texts as 64-bit hashes, computed a batch of texts at a time.

Texts are Arrow string arrays.  Every function works on whole batches with
Arrow and numpy; no Python code runs per word.  Hashes depend only on the words,
so they agree between tasks and runs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MIX = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def coded_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text index of each word, place of each word in ``distinct``, distinct words), in order.

    Words are runs without ASCII white space; a null text has none.
    """
    split = pc.ascii_split_whitespace(texts)
    owner = pc.list_parent_indices(split).to_numpy(zero_copy_only=False).astype(np.int64)
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy(zero_copy_only=False)
    if not len(distinct):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, object)
    real = (distinct != "")[codes]
    return owner[real], codes[real], distinct


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text index, hash) of every word of every text, in order, with A-Z in lower case."""
    owner, codes, distinct = coded_words(pc.ascii_lower(texts))
    if not len(distinct):
        return owner, np.empty(0, np.uint64)
    return owner, pd.util.hash_array(distinct, categorize=False)[codes]


def shingle_sets(texts: pa.Array, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text as (offsets, hashes); text i owns hashes[offsets[i]:offsets[i+1]].

    A text of fewer than ``width`` words, but not none, has one shingle: all
    its words.  A text without words has none.  Hashes ascend within a text.
    """
    owner, words = word_hashes(texts)
    counts = np.bincount(owner, minlength=len(texts))
    ends = np.cumsum(counts)[owner]
    at = np.arange(len(words))
    left = ends - at  # words from here to the end of the text
    starts = (left >= width) | ((counts[owner] < width) & (left == counts[owner]))
    first = at[starts]
    hashed = np.full(len(first), np.uint64(width), np.uint64)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    for step in range(width):
        part = np.where(left[first] > step, padded[first + step], np.uint64(0))
        hashed = mix(hashed * MIX + part)
    owners = owner[first]
    order = np.lexsort((hashed, owners))
    hashed, owners = hashed[order], owners[order]
    new = np.ones(len(hashed), bool)
    new[1:] = (hashed[1:] != hashed[:-1]) | (owners[1:] != owners[:-1])
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owners[new], minlength=len(texts)))])
    return offsets.astype(np.int64), hashed[new]


def minhash(offsets: np.ndarray, hashes: np.ndarray, symbols: int) -> np.ndarray:
    """(texts, symbols) 16-bit MinHash symbols; rows of texts without shingles are zero.

    Two texts agree in a symbol with the probability of their sets' Jaccard
    similarity, and by chance once in 65,536 symbols.
    """
    out = np.zeros((len(offsets) - 1, symbols), np.uint16)
    full = np.flatnonzero(np.diff(offsets))
    if not len(full):
        return out
    starts = offsets[:-1][full]
    high = (hashes >> np.uint64(32)).astype(np.uint32)
    low = hashes.astype(np.uint32) | np.uint32(1)
    seeds = mix(np.arange(1, symbols + 1, dtype=np.uint64) * MIX)
    for k, seed in enumerate(seeds):
        permuted = (high ^ np.uint32(seed >> np.uint64(32))) * np.uint32((seed & np.uint64(0xFFFFFFFF)) | np.uint64(1))
        permuted ^= permuted >> np.uint32(15)
        permuted *= np.uint32(0x2C1B3C6D)
        permuted ^= low * np.uint32((seed >> np.uint64(16)) & np.uint64(0xFFFFFFFF) | np.uint64(1))
        least = np.minimum.reduceat(permuted, starts)
        least = (least ^ (least >> np.uint32(16))) * np.uint32(0x45D9F3B)
        out[full, k] = (least >> np.uint32(16)).astype(np.uint16)
    return out
