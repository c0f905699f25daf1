"""Byte-level BPE encoding of whole texts, from a ``tokenizers`` JSON file.

The file's vocabulary is loaded into ``tiktoken``, which gives the same ids
several times faster.  Texts longer than a chunk are encoded in overlapping
chunks.  Both encodings of an overlap are laid over the same byte offsets and
spliced where they share a token boundary that is stable: the end of a run of
letters or digits, or white space after another character.  There, the split into
words starts anew whatever lies around.  If an overlap has no such boundary, it is
widened until it has one.  If the whole chunk has none, a chunk of twice its size
takes its place.
"""

from __future__ import annotations

import functools
import json

import numpy as np
import regex
import tiktoken

#: The byte-level split into words; possessive forms only save backtracking.
SPLIT_PATTERN = (
    r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 1 << 8

_STABLE = regex.compile(r"(?<=\p{L})(?!\p{L})|(?<=\p{N})(?!\p{N})|(?<=\S)(?=\s)")


def _byte_of_symbol() -> dict[str, int]:
    """The byte each vocabulary symbol stands for: printable ones stand for themselves."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteTokenizer:
    """Encodes texts into the ids of one byte-level BPE vocabulary."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        pre, model = spec.get("pre_tokenizer") or {}, spec["model"]
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError(f"{path} does not describe a plain byte-level BPE tokenizer")
        symbols = _byte_of_symbol()
        special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(symbols[c] for c in word): i for word, i in model["vocab"].items() if word not in special}
        self.size = max([*ranks.values(), *special.values()]) + 1
        self._core = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special
        )
        self._special = set(special)
        self._margin = max(map(len, special), default=0) + 1
        self._bytes = np.zeros(self.size, dtype=np.int64)
        for word, i in ranks.items():
            self._bytes[i] = len(word)
        for word, i in special.items():
            self._bytes[i] = len(word.encode())

    def _ids(self, text: str) -> np.ndarray:
        return self._core.encode_to_numpy(text, allowed_special=self._special)

    def encode(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> np.ndarray:
        """The ids of ``text``; special tokens written in it count as such."""
        if len(text) <= chunk + overlap:
            return self._ids(text)
        pieces = []
        at, ids = 0, self._ids(text[: chunk + overlap])  # ids encode text[at:end]
        end = chunk + overlap
        while end < len(text):
            wide = overlap
            while True:
                start = max(at, end - wide)
                stop = min(len(text), end + max(chunk, end - at))
                following = self._ids(text[start:stop])
                cut = self._splice(text, at, end, ids, start, following)
                if cut:
                    break
                if start == at:  # the whole chunk has no stable boundary: encode it with the next one
                    cut = (0, 0)
                    break
                wide *= 2
            pieces.append(ids[: cut[0]])
            at, end, ids = start, stop, following[cut[1] :]
            if cut[1]:  # ids now begin at the boundary, not at the chunk's start
                at = start + len(self._text_of(text, start, stop, following[: cut[1]]))
        return np.concatenate([*pieces, ids])

    def _text_of(self, text: str, start: int, stop: int, ids: np.ndarray) -> str:
        length = int(self._bytes[ids].sum())
        return text[start:stop].encode("utf-8")[:length].decode("utf-8")

    def _splice(self, text, at, end, left, start, right) -> tuple[int, int] | None:
        """How many tokens to keep of ``left`` and to drop of ``right`` at a stable common boundary."""
        shared = text[start:end].encode("utf-8")
        before = len(text[at:start].encode("utf-8"))
        left_ends = np.cumsum(self._bytes[left]) - before
        right_ends = np.cumsum(self._bytes[right])
        safe = len(shared) - 4 * self._margin  # a special token cut off by the chunk's end lies behind this
        both = np.intersect1d(left_ends, right_ends, assume_unique=True)
        both = both[(both > 0) & (both < safe)]
        codes = np.frombuffer(text[start:end].encode("utf-32-le"), dtype="<u4")
        widths = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
        ends = np.concatenate([[0], np.cumsum(widths)])
        stable = [m.start() for m in _STABLE.finditer(text, start, end)]
        both = np.intersect1d(both, ends[np.array(stable, dtype=np.int64) - start])
        if not len(both):
            return None
        place = both[-1]
        return int(np.searchsorted(left_ends, place)) + 1, int(np.searchsorted(right_ends, place)) + 1


@functools.lru_cache(maxsize=4)
def tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer of a file, loaded once per process."""
    return ByteTokenizer(path)
