"""Turn repair, rank-file encoding and shared search against brute force, odd rows included.

All chats and texts in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from conftest import data_root

from fleetledger.llm import latin_bpe, library_tokens, shared_search, turn_repair
from fleetledger.llm.chunks import slices
from fleetledger.llm.tables import read, tokenizer_file

RANKS = "byte_bpe_multi_50k.tiktoken"
ODD_TEXTS = [None, "", " ", "a", "a  b   c\n\n d \t e ", "x <|endoftext|> y", "ab" * 20_000, "\x1c \x1c a", "日本語 テキスト 🎉🎉",
             "\nfirst\nsecond", "don't we'll IT'S 12,345.", "é ́a ﷺ İstanbul", "word " * 30_000, "՘a \U00018E00b 1\U00012550"]


# ---------------------------------------------------------------- rank-file encoding

def library():
    import tiktoken

    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = latin_bpe.latin_bpe(tokenizer_file(RANKS)).ranks
    return tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_those_of_the_library():
    rng = random.Random(5)
    mine, lib = latin_bpe.latin_bpe(tokenizer_file(RANKS)), library()
    tokens = sorted(mine.ranks)

    def text() -> str:
        kind = rng.randrange(4)
        if kind == 0:
            return b"".join(rng.choices(tokens, k=rng.randint(1, 12))).decode("utf-8", "ignore")
        if kind == 1:
            return "".join(chr(rng.choice([rng.randint(32, 126), rng.randint(0, 0xD7FF), rng.randint(0xE000, 0x3FFFF)])) for _ in range(20))
        return "".join(rng.choices("ab" if kind == 2 else " \n\t\r\x1c\x85　aéß1.'", k=rng.randint(1, 60)))

    texts = ODD_TEXTS + [text() for _ in range(5_000)]
    got = [np.frombuffer(x, dtype="<u4").tolist() for x in mine.cache.ids(pa.array(texts))]
    assert got == [lib.encode_ordinary(t or "") for t in texts]


def test_encoded_documents_decode_back(spark):
    source, schema = tokenizer_file(RANKS), "doc_id bigint, text string, ids string, decoded int"
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(ODD_TEXTS)] + [(3, "a", None, None), (None, None, None, None)], schema)
    rows = latin_bpe.decode(latin_bpe.encode(docs, source), source).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert all(bytes(r.decoded) == (r.text or "").encode() for r in rows)
    assert latin_bpe.decode(latin_bpe.encode(docs.limit(0), source), source).count() == 0


def test_digests_of_documents(spark):
    lib = library()
    texts = {r.doc_id: r.text or "" for r in read(spark, data_root("sf0.001"), "documents").collect()}
    rows = latin_bpe.multilingual_digests(spark, data_root("sf0.001")).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = lib.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest()


def test_ids_of_all_scripts_equal_those_of_the_library():
    from tokenizers import Tokenizer

    rng = random.Random(4)
    scripts = [(32, 126), (0xA0, 0x24F), (0x250, 0x52F), (0x530, 0x1FFF), (0x2000, 0x2FFF), (0x3000, 0xD7FF), (0xE000, 0xFFFF), (0x10000, 0x1FFFF)]
    texts = ["İstanbul", "x İİ İ.", "DİYARBAKIR İZMİR"]
    for _ in range(8_000):
        own = rng.choice(scripts)
        texts.append("".join(chr(rng.randint(*(own if rng.random() < 0.7 else rng.choice(scripts[:3])))) + " " * (rng.random() < 0.15)
                             for _ in range(rng.randint(1, 25))))
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        lib = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        lib.no_truncation()
        lib.no_padding()
        got = [np.frombuffer(x, dtype="<u4").tolist() for x in library_tokens.encoder(tokenizer_file(name)).ids(pa.array(texts))]
        assert got == [e.ids for e in lib.encode_batch(texts, add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_marks_after_words_are_encoded_apart(monkeypatch, name):
    import tokenizers

    lib, whole = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name)), []
    lib.no_truncation()
    lib.no_padding()

    class Watched:
        """The library's tokenizer, noting the texts that it splits itself."""
        from_str = classmethod(lambda cls, source: cls())
        no_truncation = no_padding = lambda self: None
        model = lib.model

        def encode(self, text, **options):
            return lib.encode(text, **options)

        def encode_batch_fast(self, texts, **options):
            whole.extend(texts)
            return lib.encode_batch_fast(texts, **options)

    monkeypatch.setattr(tokenizers, "Tokenizer", Watched)
    monkeypatch.setattr(library_tokens, "_LOADED", {})
    texts = [f"{w}{m} {w}{m}\n{w}{m}" for w in ("Wagen", "œuvre", "ÀÉ", "it", "Ωhm", "x1") for m in ("", ".", "!!", "%%%", ",%%%", "'", "'s", "_", "<|", "</w>")]
    got = [np.frombuffer(x, dtype="<u4").tolist() for x in library_tokens.encoder(tokenizer_file(name)).ids(pa.array(texts))]
    assert got == [e.ids for e in lib.encode_batch(texts, add_special_tokens=False)]
    assert "Wagen" not in "".join(t for t in whole if t[-1:] in "!%")


# ---------------------------------------------------------------- shared search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = {c: c + 32 for c in range(65, 91)}


def best_by_brute_force(docs: list[tuple], items: list[tuple], top: int = 10) -> list[tuple]:
    counts = [(i, Counter(TERM.findall((t or "").translate(SMALL)))) for i, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df, out = Counter(t for _, c in counts for t in c), []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 25 + 75 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in TERM.findall((text or "").translate(SMALL)) if t in c)
            if score > 0:
                scores.append((-score, i is None, i or 0))
        out += [(item, k, None if null else i, -s) for k, (s, null, i) in enumerate(sorted(scores)[:top], 1)]
    return out


def key(row: tuple) -> tuple:
    return tuple((x is not None, x or 0) for x in row)


@pytest.mark.parametrize("block_terms", [200_000, 20])
def test_best_documents_equal_brute_force(spark, block_terms):
    rng = random.Random(3)
    words = ["the", "The", "of", "naïve", "ÉTÉ", "été", "x9", "wagon", "axle", "repair", "_", "-", "日本"]
    text = lambda n: " ".join(rng.choices(words, k=n))
    docs = [(i, text(rng.randint(0, 30))) for i in range(300)] + [(7, "axle axle"), (7, "axle axle"), (None, "axle axle"), (400, None), (401, ""), (402, "wagon " * 50_000)]
    items = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(20, None), (21, "..."), (22, "unknownword"), (None, "axle"), (3, "axle axle repair")]
    d = spark.createDataFrame([(*r, 1) for r in docs], "doc_id bigint, text string, score int").repartition(5)
    got = shared_search.ranked(d, spark.createDataFrame(items, "item_id bigint, text string"), block_terms=block_terms)
    assert sorted(map(tuple, got.collect()), key=key) == sorted(best_by_brute_force(docs, items), key=key)


def test_search_in_or_for_nothing(spark):
    docs = spark.createDataFrame([(1, "axle")], "doc_id bigint, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert shared_search.ranked(docs.limit(0), items).count() == 0
    assert shared_search.ranked(docs, items.limit(0)).count() == 0


def test_shared_sums_add_up_to_every_item():
    items = [(1, "a b c d"), (2, "a b c e e"), (3, "b a c d e"), (4, "f")]
    plan = shared_search.sharing_plan(items)
    assert plan.pairs, "three items share terms"
    held = [Counter() for _ in range(plan.leaves)]
    words = list(plan.vocabulary)
    for term, leaf, n in plan.leaf_terms.tolist():
        held[leaf][words[term]] += n
    for a, b in plan.pairs:
        held.append(held[a] + held[b])
    assert [sum((held[node] for node in roots), Counter()) for roots in plan.roots] == [Counter(shared_search.terms(t)) for _, t in items]


# ---------------------------------------------------------------- turn repair

def repaired_by_brute_force(turns: list[tuple]) -> tuple:
    """(gaps, blank, duplicate, truncated, illegal, cost, audit, digest) by a search over all edits."""
    turns = sorted(((t, r or "", x or "") for t, r, x in turns), key=lambda x: (x[0] is not None, x[0] or 0, x[1].encode(), x[2].encode()))
    numbers, seen, faults = [t for t, _, _ in turns if t is not None], set(), []
    for _, role, text in turns:
        end = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated")
        seen.add((role, text))
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if (i, last) in done:
            continue
        done.add((i, last))
        if i == len(turns) and last in ("", "a"):
            break
        steps = [(2, "I", i, r, (f"{name}:",)) for r, name in (("u", "user"), ("a", "assistant"))]
        if i < len(turns):
            _, role, text = turns[i]
            heapq.heappush(heap, (cost + 3, audit + "D", i + 1, last, out))
            if faults[i] not in ("blank", "duplicate"):
                cut = faults[i] == "truncated"
                steps += [(2 + cut, "R", i + 1, r, (f"{name}:{text}",)) for r, name in (("u", "user"), ("a", "assistant"))]
                steps.append((cut, "K", i + 1, role[:1], (f"{role}:{text}",)))
        for price, letter, at, r, line in steps:
            if r and r in follows[last]:
                heapq.heappush(heap, (cost + price, audit + letter, at, r, out + line))
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    return (gaps, *(faults.count(f) for f in turn_repair.FAULTS), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest())


def broken_chats() -> dict:
    rng = random.Random(11)
    texts = ["Hello.", "Yes!", "cut off", "", " \n", "Why?", "ok", None]
    turn = lambda: (rng.choice([None, *range(12)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None]), rng.choice(texts + [f"Number {rng.random()}."] * 8))
    chats = {i: [turn() for _ in range(rng.randint(1, 14))] for i in range(150)}
    return chats | {None: [turn() for _ in range(5)], 900: [(k, "user", "again.") for k in range(40)]}


TURNS = "conv_id bigint, turn bigint, role string, text string, fault int"


@pytest.mark.parametrize("bits", [14, 2])
def test_repair_equals_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(turn_repair, "SEGMENT_BITS", bits)  # with 2, most chats span several segments
    chats = broken_chats()
    turns = spark.createDataFrame([(c, *t, 1) for c, ts in chats.items() for t in ts], TURNS).repartition(6)
    got = {r[0]: tuple(r)[1:] for r in turn_repair.repair_report(turn_repair.repair_plan(turns)).collect()}
    assert got == {c: repaired_by_brute_force(ts) for c, ts in chats.items()}


def test_repaired_turns_are_well_formed(spark):
    chats = broken_chats()
    turns = spark.createDataFrame([(c, *t, 1) for c, ts in chats.items() for t in ts], TURNS)
    plan = turn_repair.repair_plan(turns)
    report = {r.conv_id: r.repaired_sha256 for r in turn_repair.repair_report(plan).collect()}
    lines: dict = {c: [] for c in chats}
    for r in sorted(turn_repair.repaired_turns(plan).collect(), key=lambda r: (r.row, r.place)):
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    for c, said in lines.items():
        assert re.fullmatch(r"(s?(ua)+)?", "".join(x[0] for x in said))
        assert hashlib.sha256("\n".join(said).encode()).hexdigest() == report[c]


def test_long_chat_and_none(spark):
    long = [(1, k, ("user", "assistant")[k % 2], f"{k}.", 1) for k in range(40_000)]
    turns = spark.createDataFrame(long + [(2, 0, "user", "x" * 2_000_000, 1)], TURNS)
    got = {r.conv_id: r for r in turn_repair.repair_report(turn_repair.repair_plan(turns)).collect()}
    assert (got[1].cost, got[1].audit) == (0, "K" * 40_000)
    assert (got[2].cost, got[2].audit, got[2].truncated) == (3, "D", 1)
    assert turn_repair.repair_report(turn_repair.repair_plan(turns.limit(0))).count() == 0


def test_memory_of_a_slice_is_given_back():
    def resident() -> int:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    before, most = resident(), 0
    for _ in slices([1, 1, 1], 1):
        columns = [pa.array(np.arange(12_500)).cast(pa.int32()).cast(pa.int64()) for _ in range(1000)]
        most = max(most, resident())
        del columns
    assert most - before > 80_000_000
    assert resident() - before < (most - before) / 2
