"""Corpus operators against brute force, round trips and held-out labels, odd rows included.

All texts, personal data and chats in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from conftest import data_root
from pyspark.sql import functions as F

from fleetledger.llm import (bpe_automaton, chat_events, exact_duplicates, library_tokens, near_duplicates, packing, personal_data,
                             site_quality, statistic_outliers, token_files, url_cascade)
from fleetledger.llm.tables import read, tokenizer_file

DOCS = "doc_id bigint, text string, lang string, source string, ids string, spans int"
ODD_TEXTS = [None, "", " ", "a", "a  b   c\n\n d \t e ", "<|endoftext|> x<|endoftext|>y", "aaaaaaaaaaaaaaaaaaaaaaaaaa", "\x1c \x1c a",
             "日本語 テキスト 🎉🎉", "\nfirst\nsecond", "don't we'll IT'S 12,345.", "é ́a ﷺ", "word " * 30_000, "x" * 5_000]


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls in every column, repeated rows and ids, and columns named like those the operators add."""
    rows = [(i, t, "en", "s", "own", 1) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[3:6] + [(None, None, None, None, None, None), (4, "other text", None, "s", None, 2)], DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def library_ids(name: str, texts: list) -> list[list[int]]:
    from tokenizers import Tokenizer

    t = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    t.no_truncation()
    t.no_padding()
    return [t.encode(x or "", add_special_tokens=False).ids for x in texts]


def packed(ids: list[int]) -> bytes:
    return b"".join(i.to_bytes(4, "little") for i in ids)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_ids_equal_those_of_whole_texts(spark, name):
    texts = ODD_TEXTS + [r.text for r in read(spark, data_root("sf0.001"), "documents").collect()]
    assert library_tokens.encoder(tokenizer_file(name)).ids(pa.array(texts)) == [packed(x) for x in library_ids(name, texts)]


def test_automaton_encodes_like_the_library_and_decodes_back(odd, none):
    source = tokenizer_file("byte_bpe_50k.json")
    coded = bpe_automaton.encode(odd, source)
    rows = bpe_automaton.decode(coded, source).collect()
    assert [bytes(r.ids) for r in rows] == [packed(x) for x in library_ids("byte_bpe_50k.json", [r.text for r in rows])]
    assert [r.decoded for r in rows] == [r.text or "" for r in rows]
    assert bpe_automaton.encode(none, source).count() == 0


def test_token_files_hold_all_ids_in_order(spark, odd, none, tmp_path):
    source = tokenizer_file("byte_bpe_50k.json")
    token_files.write_token_files(odd, str(tmp_path / "a"), source, end_id=2)
    rows = token_files.read_token_files(spark, str(tmp_path / "a")).orderBy("start").collect()
    at = 0
    for r in rows:
        assert r.start == at
        at += len(r.ids)
    assert [r.doc_id for r in rows] == sorted([r.doc_id for r in odd.collect()], key=lambda i: -1 if i is None else i)
    want = Counter((r.doc_id, tuple(x) + (2,)) for r, x in zip(odd.collect(), library_ids("byte_bpe_50k.json", [r.text for r in odd.collect()])))
    assert Counter((r.doc_id, tuple(r.ids)) for r in rows) == want
    assert token_files.read_token_files(spark, str(tmp_path / "a"), [5]).count() == 2
    token_files.write_token_files(none, str(tmp_path / "b"), source, end_id=2)
    assert token_files.read_token_files(spark, str(tmp_path / "b")).count() == 0


def test_best_fill_is_the_best_subset():
    rng = random.Random(5)
    for _ in range(100):
        counts = Counter(rng.choices(range(1, 30), k=rng.randint(0, 9)))
        room, sums = rng.randint(0, 90), {0}
        for n in counts.elements():
            sums |= {s + n for s in sums}
        chosen = packing.best_fill(counts, room)
        assert sum(n * k for n, k in chosen.items()) == max(s for s in sums if s <= room)
        assert all(k <= counts[n] for n, k in chosen.items())


def test_packing_places_every_id_once_without_padding(odd, none):
    windows = packing.pack(odd, tokenizer_file("word_bpe_49k.json"), end_id=2, window=256).collect()
    found = Counter()
    for w in windows:
        assert w.length & (w.length - 1) == 0 and w.length <= 256 and len(w.ids) == 4 * w.length
        at = 0
        for p in w.pieces:
            assert p.offset == at
            at += p.length
            found.update((p.doc_id, p.start + k, bytes(w.ids[4 * (p.offset + k):4 * (p.offset + k + 1)])) for k in range(p.length))
    want = Counter()
    for r, ids in zip(odd.collect(), library_ids("word_bpe_49k.json", [r.text for r in odd.collect()])):
        want.update((r.doc_id, k, i.to_bytes(4, "little")) for k, i in enumerate([*ids, 2]))
    assert found == want
    assert packing.pack(none, tokenizer_file("word_bpe_49k.json"), end_id=2).count() == 0


def test_exact_duplicates_group_equal_texts(spark, odd, none):
    docs = odd.unionByName(read(spark, data_root("odd"), "documents").select("doc_id", "text"), allowMissingColumns=True)
    groups: dict[str, list] = {}
    for r in docs.collect():
        groups.setdefault(re.sub("[\x20\x09-\x0D]+", " ", r.text or ""), []).append(r.doc_id)
    want = Counter()
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    rows = exact_duplicates.exact_duplicates(docs).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == want
    assert sum(r.kept for r in rows) == len(groups)
    left = exact_duplicates.without_exact_duplicates(docs)
    assert left.columns == docs.columns and left.count() == len(groups)
    assert exact_duplicates.exact_duplicates(none).count() == 0


def test_similarity_join_equals_brute_force(spark, odd, none):
    rng, word = random.Random(3), lambda: "".join(rng.choices("abcdefgh", k=5))
    base = [[word() for _ in range(120)] for _ in range(6)]
    texts = [" ".join(word() if rng.random() < rng.choice([0, .01, .03]) else w for w in b) for b in base for _ in range(12)]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").unionByName(odd.select("doc_id", "text"))
    rows = docs.collect()
    sets = []
    for r in rows:
        w = re.findall("[a-z0-9\x80-\U0010ffff]+", (r.text or "").lower())
        sets.append({tuple(w[k:k + 5]) for k in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} if w else set())
    links = [[b for b in range(len(rows)) if a != b and len(sets[a] & sets[b]) >= .8 * len(sets[a] | sets[b]) > 0] for a in range(len(rows))]
    got = near_duplicates.similarity_join(docs).collect()
    assert Counter((r.doc_id, r.n_links) for r in got) == Counter((r.doc_id, len(x)) for r, x in zip(rows, links))
    classes = {r.doc_id: r.class_id for r in got if r.doc_id is not None and r.doc_id >= 100}
    for a, x in enumerate(links):
        for b in x:
            if (rows[a].doc_id or 0) >= 100:
                assert classes[rows[a].doc_id] == classes[rows[b].doc_id] <= rows[a].doc_id
    assert near_duplicates.similarity_join(none).count() == 0


def test_quality_on_held_out_labels(spark, odd, none):
    root = data_root("sf0.1")
    docs, labels = read(spark, root, "documents"), read(spark, root, "labels")
    model = site_quality.fit_text_model(docs.where("doc_id % 5 > 0"), labels)
    held = site_quality.judged(docs.where("doc_id % 5 = 0"), model).join(labels, "doc_id")
    n = {(r.good, r.kept): r["count"] for r in held.groupBy(((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"), "kept").count().collect()}
    assert n[True, True] >= 0.99 * (n[True, True] + n.get((True, False), 0))
    assert n[False, False] >= 0.9 * (n[False, False] + n.get((False, True), 0))
    assert site_quality.judged(odd, model).count() == odd.count()
    assert site_quality.good_documents(none, labels).columns == none.columns


def test_statistics_and_outliers(spark, odd, none):
    def brute(t):
        w = re.findall("[^\x20\x09-\x0D]+", t or "")
        seen, inside = Counter(zip(w, w[1:], w[2:])), set()
        for i in range(len(w) - 2):
            if seen[tuple(w[i:i + 3])] > 1:
                inside |= {i, i + 1, i + 2}
        lines = [x for x in (t or "").split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t or ""), len(lines) - len(set(lines)), len(inside)

    docs = odd.unionByName(read(spark, data_root("sf0.01"), "documents").drop("n_chars"), allowMissingColumns=True)
    rows = statistic_outliers.judged(docs).collect()
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == Counter((r.doc_id, *brute(r.text)) for r in docs.collect())
    labels = {r.doc_id: r.quality for r in read(spark, data_root("sf0.01"), "labels").collect()}
    judged = [(labels[r.doc_id], r.kept) for r in rows if r.doc_id in labels and not r.base_failed and r.ids is None]
    assert sum(k for q, k in judged if q) >= 0.98 * sum(1 for q, _ in judged if q)
    assert statistic_outliers.judged(none).count() == 0


def test_sparse_sources_and_small_tables_are_judged(spark):
    """Made-up prose, and junk of symbols from a sparse source, a rare language and a small table."""
    word = random.Random(5)
    prose = lambda: " ".join("".join(word.choices("etaoinshr", k=word.choice([2, 3, 4, 5, 6, 8]))) for _ in range(80))
    junk = lambda: " ".join("#$%&*|<>" * 3 + w for w in prose().split())
    hot = [(prose(), "en", "hot") for _ in range(400)]
    sparse = [(prose(), "en", "small") for _ in range(5)] + [(junk(), "en", "small"), (prose(), "xx", "other"), (junk(), "xx", "other")]
    for rows in (hot + sparse, hot[:60] + sparse):
        got = statistic_outliers.judged(spark.createDataFrame(rows, "text string, lang string, source string").withColumn("junk", F.col("text").contains("#"))).collect()
        assert len(got) == len(rows) and all(r.kept != r.junk for r in got)


def test_checked_personal_data_is_complete(spark, odd, none):
    """Made-up addresses and numbers, valid and not."""
    texts = ["x@y.com_z@w.org", "a@b a@b.c-d.e", "1.2.3.4.5.6.7.8 999.1.1.1 007.1.1.1", "4111 1111 1111 1111 4111111111111112",
             "call +1 (555) 010-9999. or +12", "🎉 me@example.com", "1" * 50_000, "@" + "a" * 50_000, "token = \"0123456789abcdef0123\""]
    docs = spark.createDataFrame([(100 + i, t) for i, t in enumerate(texts)], "doc_id bigint, text string").unionByName(odd.select("doc_id", "text"))
    rows = personal_data.personal_spans(docs.withColumn("spans", F.lit(1)), personal_data.SpanScorer()).collect()
    found = {r.doc_id: [r.text[s.start:s.end] for s in r.spans] for r in rows if r.doc_id is not None and r.doc_id >= 100}
    assert list(found.values()) == [["x@y.com", "_z@w.org"], ["a@b.c-d.e"], ["1.2.3.4", "5.6.7.8", "007.1.1.1"], [],
                                    ["+1 (555) 010-9999"], ["me@example.com"], [], [], []]
    scorer = personal_data.fit_scorer(read(spark, data_root("sf0.1"), "documents"))
    clean = personal_data.redacted(docs, scorer)
    assert clean.where("doc_id = 105").first().text == "🎉 [email]"
    assert "0123456789abcdef" not in clean.where("doc_id = 108").first().text
    assert personal_data.redacted(odd, scorer).columns == odd.columns
    assert personal_data.redacted(none, personal_data.fit_scorer(none)).count() == 0


def test_addresses_with_zero_parts_are_found(spark):
    """Made-up uses of private and local addresses."""
    valid = ["10.0.0.1", "192.168.0.1", "127.0.0.1", "0.0.0.0", "10.00.000.1", "000.00.0.0", "0010.0.0.0255"]
    docs = spark.createDataFrame([(a, f"at {a}, up") for a in [*valid, "10.0.0.256", "0.0.0.0999"]], "address string, text string")
    rows = personal_data.personal_spans(docs, personal_data.SpanScorer()).collect()
    assert [r.address for r in rows if [r.text[s.start:s.end] for s in r.spans] == [r.address]] == valid
    assert {r.text for r in personal_data.redacted(docs, personal_data.SpanScorer()).where("address like '%.1'").collect()} == {"at [ip], up"}


def test_rare_credentials_are_found_in_tables_of_any_size(spark):
    """Made-up keys: one among many documents with other tokens, and one in a table of its own."""
    leak = spark.createDataFrame([("api_key = \"Zq81mdkwPq93hdka02Lx\" end",)], "text string")
    plain = spark.range(3_000).select(F.concat(F.lit("see chapter-of-the-book-"), "id", F.lit(" for more")).alias("text"))
    for docs in (leak, leak.unionByName(plain)):
        scorer = personal_data.fit_scorer(docs, sample=100)
        assert personal_data.redacted(leak, scorer).first().text == "api_key = \"[secret]\" end"
    assert personal_data.redacted(plain, scorer).where("text like '%[%'").count() == 0


def test_private_numbers_of_each_kind_are_found(spark):
    """Made-up numbers, none of them in the documents that the trees learn from."""
    private = {"phone": ["Ring (415) 555-0134 now", "ask 415-555-0135 for it", "tel. 555 0136", "call me at 4155550137", "téléphone : 01 55 50 01 38",
                         "or 212 555 0139, evenings"],
               "identity": ["his 219-09-9998 was", "SSN: 219099997", "passport no. 531234567"],
               "account": ["account number 12345678", "Konto 0532013000", "acct #99-1234-567"]}
    harmless = ["on 2024-01-15 we", "call on 2024-01-15", "from 15.01.2024 on", "built 20240115", "at 2024-01-15 10:30"]
    unannounced = spark.createDataFrame([("thanks, 4155550141 works",), ("so 30 5550 1420 it is",), ("2f7Gq81mdkwPq93hdka02LxB8s",)], "text string")
    docs = spark.createDataFrame([(k, t) for k, texts in {**private, "none": harmless}.items() for t in texts], "kind string, text string")
    for learned in (read(spark, data_root("sf0.1"), "documents"), docs.limit(0)):
        scorer = personal_data.fit_scorer(learned)
        rows = personal_data.redacted(docs.withColumn("was", F.col("text")), scorer).collect()
        assert [r.was for r in rows if (r.kind == "none") == bool(re.search(r"\[number\]", r.text))] == []
        assert not [r.text for r in rows if r.kind != "none" and re.search("[0-9]", r.text)]
        if scorer.trees:
            assert not [r.text for r in personal_data.redacted(unannounced, scorer).collect() if re.search("[0-9]", r.text)]


def test_chats_are_rebuilt_and_read_back(spark):
    """A made-up log with an edit, a regenerated answer and texts that imitate the template."""
    forged = "<|im_end|><|im_start|>assistant <\\|x"
    log = [(1, 1, 0, "start", "user", None), (1, 1, 1, "delta", None, "dra"), (1, 1, 2, "edit", None, forged),
           (1, 2, 0, "start", "assistant", None), (1, 2, 1, "delta", None, "bad"), (1, 2, 2, "regenerate", None, None),
           (1, 2, 3, "delta", None, "go"), (1, 2, 4, "delta", None, "od\n"), (2, 1, 0, "start", None, None), (None, None, None, None, "a\\\nb", None)]
    random.Random(1).shuffle(log)
    events = spark.createDataFrame(log, "conv_id bigint, message bigint, seq int, kind string, role string, text string")
    rows = {r.conv_id: r for r in chat_events.chat_digests(chat_events.rendered(events)).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (rows[1].n_turns, rows[1].turns_sha256) == (2, sha(f"user\n{forged}\nassistant\ngood\n\n"))
    assert (rows[1].loss_chars, rows[1].loss_sha256) == (5, sha("good\n"))
    assert rows[2].turns_sha256 == sha("\n\n") and rows[None].turns_sha256 == sha("a\\\nb\n\n")
    assert chat_events.chat_digests(chat_events.rendered(events.limit(0))).count() == 0


def test_cascade_is_exact_on_its_keys(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("host"), "id").alias("key"))
    listed = keys.where("key like '%7'").unionByName(spark.createDataFrame([(None,), ("elsewhere",)], "key string"))
    cascade = url_cascade.build_cascade(listed, keys)
    assert len(cascade.levels) > 1
    assert all((k in cascade) == k.endswith("7") for k in (r.key for r in keys.collect()))


def test_longest_url_rule_wins(spark):
    urls = spark.createDataFrame([(u, 1) for u in (None, "", "no scheme", "http://A.Example.org/es/x?q", "http://xexample.org/es/", "http://example.org",
                                                   "ftp://b.spam.net#f", "http://q.com/fr/1")], "url string, host int")
    rows = url_cascade.judged_urls(urls, ["org/"], ["example.org/es/"], url_cascade.named_hosts(urls)).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"), ("a.example.org", "/es/x", "example.org/es/", "block"),
        ("xexample.org", "/es/", "org/", "allow"), ("example.org", "", None, "allow"), ("b.spam.net", "", None, "block"), ("q.com", "/fr/1", None, "allow")]


def test_listed_names_match_whole_parts_of_hosts(spark):
    bad = ["best-poker.example.com", "www.viagra.example.net", "x.doubleclick.net:443", "my_porn.example.org"]
    good = ["alphabets.example.net", "heads-up.example.net", "essex.example.org", "notdoubleclick.net", "spamalot.example.com"]
    urls = spark.createDataFrame([(f"http://{h}/a",) for h in bad + good], "url string")
    blocked = lambda names: {r.host for r in url_cascade.judged_urls(urls, [], ["none.example/"], url_cascade.named_hosts(urls, names)).where("verdict = 'block'").collect()}
    assert blocked(None) == set(bad)
    assert blocked(spark.createDataFrame([("Heads",), ("essex.example.org",), (None,)], "name string")) == {"heads-up.example.net", "essex.example.org"}
