"""Token ids from the ``tokenizers`` library, for use inside Spark tasks."""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array

import pyarrow as pa

from fleetledger.llm.chunks import LONGEST_KEPT, ChunkCache

WORD_ENTRIES = 200_000
MARK_ENTRIES = 10_000
_LOADED: dict[bytes, ChunkCache] = {}

#: A chunk of a blank or line feed, a Latin word and ASCII marks; only the word must be there. Marks that no letter follows
#: are a piece of their own. A dotted capital I is no plain letter: in small letters it is two characters, and tokenizers part them.
_MARKED_WORD = re.compile(r"([ \n]?)([A-Za-zªµºÀ-ÖØ-öø-įı-ɏ]+)([!-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


def _plain_word(spec: dict):
    """How the tokenizer hands a word of plain letters to its BPE model, or None if that is unknown.

    Gives a function of (blank before the word, word). Known are byte-level files
    that keep text as it is, and files that lower-case it and drop white space.
    """
    norm, pre = spec.get("normalizer"), spec.get("pre_tokenizer") or {}
    letters = byte_letters()
    spell = lambda s: s if s.isascii() else s.encode().decode("latin-1").translate(letters)
    if norm is None and pre.get("type") == "ByteLevel" and pre["use_regex"] and not pre["add_prefix_space"]:
        return lambda blank, word: letters[32] + spell(word) if blank else spell(word)
    kinds = [n["type"] for n in (norm or {}).get("normalizers", [])]
    parts = pre.get("pretokenizers", [])
    if kinds == ["NFC", "Replace", "Lowercase"] and [p["type"] for p in parts] == ["Split", "ByteLevel"] \
            and parts[0]["behavior"] == "Removed":
        return lambda blank, word: spell(word.lower())
    return None


class WholeTexts:
    """Same interface as ``ChunkCache``, for tokenizers whose chunks may depend on their neighbours."""

    def __init__(self, encode):
        self.encode = encode

    def ids(self, texts: pa.Array) -> list[bytes]:
        return self.encode([t or "" for t in texts.to_pylist()])


def encoder(source: str, word_entries: int = WORD_ENTRIES) -> ChunkCache | WholeTexts:
    """The worker's encoder for one tokenizer file, given as its JSON text.

    Special tokens are not added, and the file's truncation and padding are off. Beside the
    chunk cache it remembers up to ``word_entries`` words.
    """
    key = hashlib.sha256(source.encode()).digest()
    if key in _LOADED:
        return _LOADED[key]
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    t = Tokenizer.from_str(source)
    t.no_truncation()
    t.no_padding()
    plain, model = _plain_word(json.loads(source)), t.model

    def pack(ids: list[int]) -> bytes:
        return array("I", ids).tobytes()

    def whole(texts: list[str]) -> list[bytes]:
        out = []
        for i in range(0, len(texts), 500):
            out += [pack(e.ids) for e in t.encode_batch_fast(texts[i:i + 500], add_special_tokens=False)]
        return out

    edges = {"": b"", " ": b"", "\n": whole(["\n"])[0]}
    words: dict[str, bytes] = {}
    marks: dict[str, bytes] = {"": b""}

    def chunks(texts: list[str]) -> list[bytes]:
        """Plain words go straight to the BPE model."""
        out, other = [b""] * len(texts), []
        for k, found in enumerate(map(_MARKED_WORD.fullmatch, texts)):
            if found is None:
                other.append(k)
                continue
            blank, word, end = found.groups()
            ids = known.get(word) if blank == " " else None
            if ids is None:
                spelled = plain(blank if blank == " " else "", word)
                ids = words.get(spelled)
                if ids is None:
                    ids = pack([x.id for x in model.tokenize(spelled)])
                    # The chunk cache keeps unmarked words itself while it has room.
                    if len(words) < word_entries and (end or len(known) >= cache.entries):
                        words[spelled] = ids
            tail = marks.get(end)
            if tail is None:
                tail = whole([end])[0]
                if len(marks) < MARK_ENTRIES and len(end) <= LONGEST_KEPT:
                    marks[end] = tail
            out[k] = edges[blank] + ids + tail
        for k, ids in zip(other, whole([texts[k] for k in other])):
            out[k] = ids
        return out

    cache = ChunkCache(chunks)
    known = cache.known
    _LOADED[key] = cache if plain else WholeTexts(whole)
    return _LOADED[key]
