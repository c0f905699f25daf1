"""Word and shingle hashes of a whole Arrow batch of texts at once.

A batch's texts lie one after another in a single UTF-8 buffer, so the words
of all of them are found and hashed with a few numpy passes over that buffer,
without a Python object per word.  Words are ``[^\\x20\\x09-\\x0D]+`` with A-Z
lower-cased.  Hashes have 64 bits and depend only on the words' bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_BASE = np.uint64(0xD6E8FEB86659FD93)
BLOCK_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values() -> np.ndarray:
    """A random-looking odd value per byte; upper-case letters share the lower-case one."""
    codes = np.arange(256, dtype=np.uint64)
    codes[65:91] += np.uint64(32)
    return mix(codes + np.uint64(1)) | np.uint64(1)


BYTE_VALUES = _byte_values()
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins (one entry more than texts).

    A null text is empty.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first, last = (int(starts[0]), int(starts[-1])) if len(texts) else (0, 0)
    raw = np.frombuffer(data, dtype=np.uint8)[first:last] if last > first else np.empty(0, np.uint8)
    return raw, starts - first


def word_spans(raw: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte start and end of every word, and for each text the index of its first word."""
    word = np.zeros(len(raw) + 2, dtype=bool)
    np.logical_not(IS_SPACE[raw], out=word[1:-1])
    begins = np.flatnonzero(word[1:-1] & ~word[:-2])
    ends = np.flatnonzero(word[1:-1] & ~word[2:]) + 1
    # A text's edge also ends a word: its neighbour in the buffer is another text.
    edges = np.unique(starts[1:-1]) if len(starts) > 2 else np.empty(0, np.int64)
    edges = edges[(edges > 0) & (edges < len(raw))]
    glued = edges[word[edges] & word[edges + 1]]
    if len(glued):
        begins = np.sort(np.concatenate([begins, glued]))
        ends = np.sort(np.concatenate([ends, glued]))
    return begins, ends, np.searchsorted(begins, starts)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _inverse(odd: np.uint64) -> np.uint64:
    return np.uint64(pow(int(odd), -1, 1 << 64))


_POWERS = _powers(WORD_BASE, BLOCK_BYTES)
_INVERSES = _powers(_inverse(WORD_BASE), BLOCK_BYTES)


def word_hashes(raw: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash per word, from prefix sums of a polynomial over the bytes."""
    out = np.empty(len(begins), dtype=np.uint64)
    done = 0
    while done < len(begins):
        base = int(begins[done])
        upto = int(np.searchsorted(ends, base + BLOCK_BYTES, side="right"))
        if upto == done:  # one word longer than a block
            value = np.uint64(0)
            for at in range(base, int(ends[done]), BLOCK_BYTES):
                part = BYTE_VALUES[raw[at : min(at + BLOCK_BYTES, int(ends[done]))]]
                value = mix(np.array([value + (part * _POWERS[: len(part)]).sum(dtype=np.uint64)]))[0]
            out[done] = value
            done += 1
            continue
        sums = np.zeros(int(ends[upto - 1]) - base + 1, dtype=np.uint64)
        np.cumsum(BYTE_VALUES[raw[base : int(ends[upto - 1])]] * _POWERS[: len(sums) - 1], out=sums[1:])
        b = begins[done:upto] - base
        out[done:upto] = (sums[ends[done:upto] - base] - sums[b]) * _INVERSES[b]
        done = upto
    return mix(out)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` words in ``words``; none if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, dtype=np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for k in range(size):
        total = total * SHINGLE_BASE + words[k : k + n]
    return mix(total)
