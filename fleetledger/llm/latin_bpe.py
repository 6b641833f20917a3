"""Byte-level BPE for rank files, in linear time and with no merging of whole words.

A sequence of tokens is what BPE makes of its bytes exactly if each two neighbours are
what BPE makes of theirs. So a word needs no merges: an Aho-Corasick automaton finds the
longest token that starts at every byte, and these are chained from left to right. Where
the next token may not follow the last one, a shorter one is tried; where none may, the
last token is given up and with it, for good, the position behind it. Which tokens may be
neighbours is worked out once for each pair, from the parts that meet at their border, and remembered.

The automaton reads text, so each byte is written as the Latin-1 character of its value.
Words and tokens go in backwards: a match that ends at a byte then starts there.
"""

from __future__ import annotations

import base64
import hashlib
from array import array

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.chunks import ChunkCache, plain_word
from fleetledger.llm.tables import map_column, read, tokenizer_file

#: Letters and numbers that Unicode got after version 16, as ranges of code points. Rank files split text by version 16.
NEWER_LETTERS = """558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
    10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8 16EBB-16ED3 16FF2-16FF3 187F8-187FF
    18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
    1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"""
NEWER_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

#: What a worker remembers: words of up to so many characters, pairs of tokens, and pieces of text between blanks.
WORD_ENTRIES, WORD_CHARS, PAIR_ENTRIES, CHUNK_ENTRIES = 150_000, 40, 400_000, 250_000
NEVER = 1 << 40


def _characters(ranges: str) -> str:
    return "".join("-".join(rf"\U{int(x, 16):08X}" for x in r.split("-")) for r in ranges.split())


def split_pattern() -> regex.Pattern:
    """How a text is cut into words before merging: English endings, letters, numbers, signs, white space."""
    letter = rf"[\p{{L}}--[{_characters(NEWER_LETTERS)}]]"
    number = rf"[\p{{N}}--[{_characters(NEWER_NUMBERS)}]]"
    sign = rf"[^\s{letter}{number}]"
    return regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d| ?{letter}+| ?{number}+| ?{sign}+|\s+(?!\S)|\s+", regex.V1)


class LatinBpe:
    """The encoder of one rank file (``base64-token rank`` lines). A token's rank is its id."""

    def __init__(self, source: str):
        rows = (line.split() for line in source.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in rows}
        self.labels = [b""] * (max(self.ranks.values()) + 1)
        self.sizes, self._names = [0] * len(self.labels), [str(t) for t in range(len(self.labels))]
        self.packed = [array("I", [t]).tobytes() for t in range(len(self.labels))]
        self.shorter = [-1] * len(self.labels)  # the longest other token that a token starts with
        self.automaton = ahocorasick.Automaton()
        for label, t in self.ranks.items():
            self.labels[t], self.sizes[t] = label, len(label)
            self.shorter[t] = next((self.ranks[label[:n]] for n in range(len(label) - 1, 0, -1) if label[:n] in self.ranks), -1)
            self.automaton.add_word(label[::-1].decode("latin-1"), t)
        self.automaton.make_automaton()
        self._pairs: dict[int, bool] = {}
        self._edges: dict[tuple[int, bool], list | bool] = {}
        self._words: dict[str, bytes] = {}
        self._split = split_pattern()
        self.cache = ChunkCache(lambda chunks: [self.encode_chunk(c) for c in chunks], CHUNK_ENTRIES)

    def merged(self, word: bytes) -> list[int]:
        """BPE by its definition: join the two neighbours of the lowest rank, the first of equals, until none join."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == NEVER:
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def edge(self, t: int, right: bool) -> list[tuple[bytes, int]] | None:
        """The parts that stand at one end of a token while it is merged, each with the rank of the merge that ends it.

        None if a merge comes after one of higher rank, so that ranks don't tell when parts meet.
        """
        known = self._edges.get((t, right))
        if known is None:
            label, out = self.labels[t], []
            parts = [label[i:i + 1] for i in range(len(label))]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER or out and rank < out[-1][1]:
                    self._edges[t, right] = False
                    return None
                if i == (len(parts) - 2 if right else 0):
                    out.append((parts[-1 if right else 0], rank))
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
            known = self._edges[t, right] = [*out, (label, NEVER)]
        return known or None

    def neighbours(self, a: int, b: int) -> bool:
        """Whether BPE leaves token ``b`` right after ``a``: no two parts that meet at the border would merge first."""
        known = self._pairs.get(a << 20 | b)
        if known is not None:
            return known
        left, right = self.edge(a, True), self.edge(b, False)
        if left and right:
            known, i, j = True, 0, 0
            while known:
                (x, x_ends), (y, y_ends) = left[i], right[j]
                rank = self.ranks.get(x + y, NEVER)
                if rank < x_ends and rank <= y_ends and rank < NEVER:  # of equal ranks, the merge further left comes first
                    known = False
                elif x_ends == y_ends == NEVER:
                    break
                elif x_ends <= y_ends:
                    i += 1
                else:
                    j += 1
        else:
            known = self.merged(self.labels[a] + self.labels[b]) == [a, b]
        if len(self._pairs) < PAIR_ENTRIES:
            self._pairs[a << 20 | b] = known
        return known

    def encode_word(self, word: bytes) -> list[int]:
        """The ids of one word of a split text. A word that is a token is that token."""
        if word in self.ranks:
            return [self.ranks[word]]
        sizes, shorter, pairs, n = self.sizes, self.shorter, self._pairs, len(word)
        # Matches that end at one character come longest first; reversed, the longest is kept.
        longest = dict(reversed([*self.automaton.iter(word[::-1].decode("latin-1"))]))
        ids, at, dead, last, t = [], 0, set(), -1, longest[n - 1]
        while at < n:
            while t >= 0 and (at + sizes[t] in dead or last >= 0 and not (pairs.get(last << 20 | t) or self.neighbours(last, t))):
                t = shorter[t]
            if t < 0:
                dead.add(at)
                t = ids.pop()
                at -= sizes[t]
                t = shorter[t]
            else:
                ids.append(t)
                at += sizes[t]
                t = longest.get(n - 1 - at, -1)
            last = ids[-1] if ids else -1
        return ids

    def encode_chunk(self, chunk: str) -> bytes:
        """The packed ids of a piece of text that starts where a word does."""
        out, plain = [], plain_word(chunk)
        if plain:
            blank, word, end = plain
            words = [w for w in ((blank + word, end) if blank == " " else (blank, word, end)) if w]
        else:
            words = self._split.findall(chunk)
        for word in words:
            ids = self._words.get(word)
            if ids is None:
                ids = b"".join([self.packed[t] for t in self.encode_word(word.encode())])
                if len(word) <= WORD_CHARS and len(self._words) < WORD_ENTRIES:
                    self._words[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        return b"".join([self.labels[t] for t in np.frombuffer(ids, dtype="<u4").tolist()])

    def digest(self, ids: bytes) -> str:
        names = self._names
        return hashlib.sha256(",".join([names[t] for t in np.frombuffer(ids, dtype="<u4").tolist()]).encode()).hexdigest()


_LOADED: dict[bytes, LatinBpe] = {}


def latin_bpe(source: str) -> LatinBpe:
    """The worker's encoder of a rank file, built once."""
    key = hashlib.sha256(source.encode()).digest()
    if key not in _LOADED:
        _LOADED[key] = LatinBpe(source)
    return _LOADED[key]


def encode(docs: DataFrame, source: str, text: str = "text", out: str = "ids", decoded: str | None = None, digest: str | None = None) -> DataFrame:
    """Add ``out``: the ids of each whole text, packed as little-endian uint32.

    ``source`` is the text of a rank file. A null text is empty and gets no ids. There are
    no special tokens, so their names are ordinary text. On request the same pass adds ``decoded``, the
    bytes that the ids spell, and ``digest``, the SHA-256 of the ids as decimal numbers with commas
    between them. Columns already named so are replaced; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)
    kinds = {out: "binary"} | ({decoded: "binary"} if decoded else {}) | ({digest: "string"} if digest else {})

    def run(texts: pa.Array) -> tuple:
        bpe = latin_bpe(shared.value)
        ids = bpe.cache.ids(texts)
        return (ids, *([map(bpe.decode, ids)] if decoded else []), *([map(bpe.digest, ids)] if digest else []))

    return map_column(docs, text, kinds, lambda: run)


def decode(coded: DataFrame, source: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the bytes that packed ids spell, none for null. A column already named ``out`` is replaced."""
    shared = coded.sparkSession.sparkContext.broadcast(source)
    return map_column(coded, ids, {out: "binary"}, lambda: lambda rows: (
        [latin_bpe(shared.value).decode(x or b"") for x in rows.to_pylist()],))


def multilingual_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with the multilingual ranks and decode it; report counts and digests of ids and bytes."""
    source = tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizers)
    coded = encode(read(spark, root, "documents").select("doc_id", "text"), source, decoded="decoded", digest="ids_sha256")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids_sha256",
                        F.sha2("decoded", 256).alias("decoded_sha256"))
