"""Byte-pair encoding by a deterministic automaton over tokens.

The merges are compiled, in order, into an automaton that accepts exactly the
token sequences BPE can produce. It starts with one state that every byte token
loops on. The gadget of a merge (u, v -> uv) forbids v right after u and lets uv
stand wherever u v stood:

* arcs on u now lead to a new state, a copy of the old one without its arc on v;
* arcs on uv lead to where arcs on v lead.

All arcs with one label lead to one state, so the automaton has at most one state
more than there are merges. A copied state is kept as (parent, removed label), and
its arcs are looked up through that chain, so nothing quadratic is stored.

Every prefix of a word has exactly one accepted tokenization. Encoding walks the
word from left to right along accepted arcs whose labels spell it. Decoding emits the
bytes of the arc labels.
"""

from __future__ import annotations

import hashlib
import json
from array import array

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.chunks import ChunkCache, plain_word
from fleetledger.llm.library_tokens import byte_letters
from fleetledger.llm.tables import map_column, read, tokenizer_file

#: How byte-level tokenizers split a text before merging.
PRE_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: What a worker remembers: words, and how words end that have few bytes left.
WORD_ENTRIES, ENDINGS, ENDING_BYTES = 200_000, 300_000, 10


class Automaton:
    """A byte-level BPE vocabulary compiled from its tokenizer file (JSON text)."""

    def __init__(self, source: str):
        spec = json.loads(source)
        vocab, letters = spec["model"]["vocab"], {c: b for b, c in byte_letters().items()}
        self.labels: dict[int, bytes] = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        size = max([*self.labels, *self.special.values()]) + 1
        # Per token: the state its arcs lead to, the merge that made it, the merge's left part.
        self.target, self.rank, self.left = [0] * size, [-1] * size, [-1] * size
        # Per state: the state it copies, the label it lacks, the merge that made it.
        self.parent, self.removed, self.born = [-1], [-1], [-1]
        for k, pair in enumerate(spec["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            self._gadget(k, vocab[a], vocab[b], vocab[a + b])
        self._allowed: dict[int, bool] = {}
        self._endings: dict[tuple[int, bytes], bytes] = {}
        self.packed = [array("I", [t]).tobytes() for t in range(size)]
        self._spell()

    def _gadget(self, k: int, u: int, v: int, uv: int) -> None:
        before_u, before_v = self.target[u], self.target[v]
        self.parent.append(before_u)
        self.removed.append(v)
        self.born.append(k)
        self.target[u] = len(self.parent) - 1
        self.target[uv], self.rank[uv], self.left[uv] = before_v, k, u

    def _spell(self) -> None:
        """The table that spells labels: (node, byte) to node, and per node the longest label on the way to it."""
        arcs, self._arcs = {}, {}
        longest = [-1]
        self.sizes = [0] * len(self.target)
        self.shorter = [-1] * len(self.target)  # the longest other label that a label starts with
        for t in sorted(self.labels, key=lambda t: len(self.labels[t])):
            node, label = 0, self.labels[t]
            for b in label:
                key = node << 8 | b
                if key not in arcs:
                    arcs[key] = len(longest)
                    longest.append(longest[node])
                node = arcs[key]
            self.sizes[t], self.shorter[t], longest[node] = len(label), longest[node], t
        self._arcs, self._longest = arcs, longest

    def follows(self, state: int, token: int) -> bool:
        """Whether ``state`` has an arc labelled ``token``."""
        key = state << 20 | token
        known = self._allowed.get(key)
        if known is not None:
            return known
        while state:
            if self.rank[token] >= self.born[state]:
                token = self.left[token]  # the arc was made wherever the left part had one
            elif token == self.removed[state]:
                break
            else:
                state = self.parent[state]
        if len(self._allowed) < 1_000_000:
            self._allowed[key] = state == 0
        return state == 0

    def encode_word(self, word: bytes) -> bytes:
        """The ids of one pre-split word: the accepted path whose labels spell it.

        The longest label that fits is tried first. A position is given up once
        for all when the word cannot be finished from there, since only one
        accepted path leads to it. How short endings are finished is remembered.
        """
        arcs, longest, sizes, shorter, target, endings = self._arcs, self._longest, self.sizes, self.shorter, self.target, self._endings
        allowed, packed = self._allowed, self.packed
        at, state, n, ids, dead, tail = 0, 0, len(word), [], set(), b""
        while at < n:
            if n - at <= ENDING_BYTES:
                tail = endings.get((state, word[at:]))
                if tail is not None:
                    break
                tail = b""
            node = 0
            for b in word[at:]:
                nxt = arcs.get(node << 8 | b)
                if nxt is None:
                    break
                node = nxt
            t = longest[node]
            while t < 0 or at + sizes[t] in dead or not (allowed.get(state << 20 | t) or self.follows(state, t)):
                if t >= 0:
                    t = shorter[t]
                    continue
                dead.add(at)
                t = ids.pop()
                at -= sizes[t]
                state = target[ids[-1]] if ids else 0
                t = shorter[t]
            ids.append(t)
            at += sizes[t]
            state = target[t]
        while ids:
            t = ids.pop()
            at -= sizes[t]
            tail = packed[t] + tail
            if n - at <= ENDING_BYTES and len(endings) < ENDINGS:
                endings[target[ids[-1]] if ids else 0, word[at:]] = tail
        return tail


class Codec:
    """Whole texts to packed ids and back. Names of special tokens inside a text are those tokens."""

    def __init__(self, source: str):
        self.automaton = a = Automaton(source)
        self._split = regex.compile(PRE_SPLIT)
        self._special = regex.compile("(" + "|".join(map(regex.escape, sorted(a.special, key=len, reverse=True))) + ")"
                                      if a.special else r"((?!))")
        self._words: dict[str, bytes] = {}
        self.cache = ChunkCache(lambda chunks: [self.encode_chunk(c) for c in chunks])
        labels = {**a.labels, **{i: s.encode() for s, i in a.special.items()}}
        self._labels = [labels.get(i, b"") for i in range(max(labels) + 1)]

    def encode_chunk(self, chunk: str) -> bytes:
        a, words, out = self.automaton, self._words, []
        plain = plain_word(chunk)
        if plain:
            blank, word, end = plain
            parts = [blank + word] if blank == " " else [blank, word] if blank else [word]
            return b"".join([words.get(w) or self._encode_word(w) for w in (*parts, end) if w])
        for k, part in enumerate(self._special.split(chunk)):
            if k % 2:
                out.append(array("I", [a.special[part]]).tobytes())
                continue
            for w in self._split.findall(part):
                out.append(words.get(w) or self._encode_word(w))
        return b"".join(out)

    def _encode_word(self, word: str) -> bytes:
        ids = self.automaton.encode_word(word.encode())
        if len(self._words) < WORD_ENTRIES and len(word) < 40:
            self._words[word] = ids
        return ids

    def decode(self, ids: bytes) -> str:
        label = self._labels
        return b"".join([label[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


_LOADED: dict[bytes, Codec] = {}


def codec(source: str) -> Codec:
    key = hashlib.sha256(source.encode()).digest()
    if key not in _LOADED:
        _LOADED[key] = Codec(source)
    return _LOADED[key]


def encode(docs: DataFrame, source: str, text: str = "text", out: str = "ids", decoded: str | None = None) -> DataFrame:
    """Add ``out``: the ids of each whole text, packed as little-endian uint32.

    ``source`` is the JSON text of a byte-level tokenizer file. A null text is
    empty and gets no ids. With ``decoded``, a column of that name holds what the ids
    decode to. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def run(texts: pa.Array) -> tuple:
        c = codec(shared.value)
        ids = c.cache.ids(texts)
        return (ids, map(c.decode, ids)) if decoded else (ids,)

    return map_column(docs, text, {out: "binary"} | ({decoded: "string"} if decoded else {}), lambda: run)


def decode(coded: DataFrame, source: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add ``out``: the text that packed ids spell. Bytes that are no UTF-8 become replacement characters.

    Null ids give the empty text; a column already named ``out`` is replaced.
    """
    shared = coded.sparkSession.sparkContext.broadcast(source)
    return map_column(coded, ids, {out: "string"}, lambda: lambda rows: (
        [codec(shared.value).decode(x or b"") for x in rows.to_pylist()],))


def encoded_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; report token counts and digests of the ids and of the decoded text."""
    source = tokenizer_file("byte_bpe_50k.json", tokenizers)
    return encode(read(spark, root, "documents").select("doc_id", "text"), source, decoded="decoded").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
