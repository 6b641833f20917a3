"""Encode texts by their blank-separated chunks, each distinct chunk once.

A running text repeats most of its words, and a tokenizer that never joins text
across "white space, then a visible character" gives each such chunk the same ids
wherever it stands. ``ChunkCache`` therefore looks chunks up and hands only new
ones to the encoder. The cache lives as long as the worker process and is bounded;
once full, unknown chunks are still encoded, just not remembered.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_ENTRIES = 400_000
LONGEST_KEPT = 64

#: Runs of blanks and line feeds, one of them at the end, or any other white space.
_UNEVEN = r"[ \n][ \n]|[ \n]$|[\t\v\f\r\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_SAFE_CUT = re.compile(r" (?=\S)")


def plain_word(chunk: str) -> tuple[str, str, str] | None:
    """The white space, Latin word and full stop or comma of a chunk that has no more than these.

    A dotted capital I is no plain letter: in small letters it is two characters, and tokenizers part them.
    """
    blank = chunk[:1] if chunk[:1] in (" ", "\n") else ""
    end = chunk[-1:] if chunk[-1:] in (".", ",") else ""
    word = chunk[len(blank):len(chunk) - len(end)]
    return (blank, word, end) if word.isalpha() and (word.isascii() or max(word) < "ɐ" and "İ" not in word) else None


class ChunkCache:
    """``encode(chunks) -> list[bytes]`` gives the ids of each chunk as little-endian uint32.

    A chunk starts with the blank or line feed before it, but for the first of a text.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], entries: int = CACHE_ENTRIES):
        self.encode, self.entries = encode, entries
        # Keys are chunks without their leading blank; those after a line feed keep it.
        self.known: dict[str, bytes] = {}

    def _coded(self, chunks: list[str]) -> list[bytes]:
        """Ids of distinct chunks that follow a blank or hold the line feed before them."""
        found, new = list(map(self.known.get, chunks)), []
        at = -1
        for _ in range(found.count(None)):
            at = found.index(None, at + 1)
            new.append(at)
        coded = self.encode([x if x[:1] == "\n" else " " + x for x in map(chunks.__getitem__, new)])
        room = self.entries - len(self.known)
        for at, ids in zip(new, coded):
            found[at] = ids
            if room > 0 and len(chunks[at]) <= LONGEST_KEPT:
                self.known[chunks[at]] = ids
                room -= 1
        return found

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each whole text of a string array; null counts as the empty text."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        uneven = pc.match_substring_regex(texts, _UNEVEN)
        out: list = [None] * len(texts)
        for i in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)):
            head, *rest = _SAFE_CUT.split(texts[i].as_py())
            out[i] = self.encode([head])[0] + b"".join(self._coded(rest))
        even = texts.filter(pc.invert(uneven))
        parts = pc.split_pattern(pc.replace_substring(even, "\n", " \n"), " ")
        ends = parts.offsets.to_numpy() - parts.offsets[0].as_py() if len(even) else np.zeros(1, dtype=np.int64)
        coded = parts.flatten().dictionary_encode()
        which = coded.indices.to_numpy().astype(np.int64)
        # The first chunk of a text has no white space before it, so it has an entry of its own.
        heads = [x or "" for x in parts.flatten().take(pa.array(ends[:-1])).to_pylist()]
        words = coded.dictionary  # without blanks, so one string carries them over at once
        whole = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), pa.scalar(" ", pa.large_string()))[0].as_py()
        table = self._coded(whole.split(" ") if len(words) else [])
        which[ends[:-1]] = len(table) + np.arange(len(heads))
        table += self.encode(heads)
        size = np.array([len(x) // 4 for x in table], dtype=np.int64)
        start, n = np.cumsum(size) - size, size[which]
        until = np.cumsum(n)
        flat = np.frombuffer(b"".join(table), dtype="<u4")[np.repeat(start[which] - until + n, n) + np.arange(n.sum())]
        cuts = np.r_[0, until][ends]
        for i, a, b in zip((i for i, x in enumerate(out) if x is None), cuts[:-1], cuts[1:]):
            out[i] = flat[a:b].tobytes()
        return out


def slices(lengths: list[int], most: int):
    """Ranges of consecutive rows that hold about ``most`` characters each, one row at least.

    When the next range is asked for, memory that Arrow has freed goes back to the system. Workers live
    on from task to task and would otherwise keep as much as their largest range ever took.
    """
    pool = pa.default_memory_pool()
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > most:
            yield start, i
            pool.release_unused()
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)
        pool.release_unused()
