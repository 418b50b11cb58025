"""Simple-8b coding of unsigned integers in 64-bit words, a whole array at a time.

The top four bits of a word select how many values its other 60 bits hold and
how wide each is.  Values are coded in blocks of 240 that start on a word of
their own, so blocks are coded and decoded side by side, and any block can be
decoded alone from its word offset.  Values that do not fit 60 bits leave an
escape in their place and follow in a list.
"""

from __future__ import annotations

import numpy as np

#: Values per word and bits per value, by selector 0 to 15.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
BLOCK = 240
ESCAPE = np.uint64((1 << 60) - 1)
SLICE = 4096  # blocks handled at a time, to bound memory


def _selectors(width: np.ndarray) -> np.ndarray:
    """The selector that fits most values from each position of each block on."""
    blocks = len(width)
    most = np.concatenate([width, np.zeros((blocks, BLOCK), np.uint8)], axis=1)
    chosen = np.full((blocks, BLOCK), 15, np.uint8)
    reach = 1
    for selector in range(14, -1, -1):
        step = int(COUNTS[selector]) - reach
        np.maximum(most[:, : 2 * BLOCK - step], most[:, step:], out=most[:, : 2 * BLOCK - step])
        reach += step
        np.copyto(chosen, np.uint8(selector), where=most[:, :BLOCK] <= WIDTHS[selector])
    return chosen


def _encode_slice(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    blocks = -(-len(values) // BLOCK)
    room = np.zeros(blocks * BLOCK, np.uint64)
    room[: len(values)] = values
    table = np.zeros((blocks, 2 * BLOCK), np.uint64)
    table[:, :BLOCK] = room.reshape(blocks, BLOCK)
    # A double may round up to the next power of two; the width is then one bit more than needed.
    width = np.minimum(np.frexp(table[:, :BLOCK].astype(np.float64))[1], 60).astype(np.uint8)
    chosen = _selectors(width)
    end = np.full(blocks, BLOCK)
    end[-1] = len(values) - (blocks - 1) * BLOCK
    live, at, steps = np.arange(blocks), np.zeros(blocks, np.int64), []
    while len(live):
        selector = chosen[live, at]
        steps.append((live, at, selector))
        at = at + COUNTS[selector]
        going = at < end[live]
        live, at = live[going], at[going]
    block, start, selector = (np.concatenate(x) for x in zip(*steps))
    order = np.argsort(block, kind="stable")
    block, start, selector = block[order], start[order], selector[order]
    words = selector.astype(np.uint64) << np.uint64(60)
    for s in np.unique(selector):
        if WIDTHS[s]:
            rows = np.flatnonzero(selector == s)
            place, packed = block[rows] * (2 * BLOCK) + start[rows], words[rows]
            for k in range(COUNTS[s]):
                packed |= table.take(place + k) << np.uint64(k * WIDTHS[s])
            words[rows] = packed
    return words, np.bincount(block, minlength=blocks)


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, word offset of each block, values of the escapes in order)."""
    values = np.asarray(values, np.uint64)
    large = values >= ESCAPE
    escapes = values[large]
    if len(escapes):
        values = np.where(large, ESCAPE, values)
    parts = [_encode_slice(values[i : i + SLICE * BLOCK]) for i in range(0, len(values), SLICE * BLOCK)]
    if not parts:
        return np.empty(0, np.uint64), np.empty(0, np.int64), escapes
    sizes = np.concatenate([p[1] for p in parts])
    return np.concatenate([p[0] for p in parts]), np.cumsum(sizes) - sizes, escapes


def decode(words: np.ndarray, block_starts: np.ndarray, escapes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` values that ``encode`` was given."""
    out = np.empty(count, np.uint64)
    bounds = np.append(block_starts, len(words)).astype(np.int64)
    for first in range(0, len(block_starts), SLICE):
        cuts = bounds[first : first + SLICE + 1]
        part, blocks = words[cuts[0] : cuts[-1]], len(cuts) - 1
        selector = (part >> np.uint64(60)).astype(np.int64)
        held = COUNTS[selector]
        before = np.cumsum(held) - held
        block = np.repeat(np.arange(blocks), np.diff(cuts))
        start = before - before[cuts[:-1] - cuts[0]][block]
        table = np.zeros(blocks * 2 * BLOCK, np.uint64)
        for s in np.unique(selector):
            if WIDTHS[s]:
                rows = np.flatnonzero(selector == s)
                place, packed = block[rows] * (2 * BLOCK) + start[rows], part[rows]
                mask = np.uint64((1 << int(WIDTHS[s])) - 1)
                for k in range(COUNTS[s]):
                    table[place + k] = (packed >> np.uint64(k * WIDTHS[s])) & mask
        flat = table.reshape(blocks, 2 * BLOCK)[:, :BLOCK].reshape(-1)
        out[first * BLOCK : (first + blocks) * BLOCK] = flat[: count - first * BLOCK]
    if len(escapes):
        out[out == ESCAPE] = escapes
    return out
