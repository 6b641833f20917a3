"""Corpus operators on texts with very many matches, on groups of short near copies, and on tables whose columns bear helper names.

All texts and personal data in this file are made up for the tests.
"""

from __future__ import annotations

import random
import re
import time

import numpy as np
from pyspark.sql import functions as F

from fleetledger.llm import exact_duplicates, near_duplicates, personal_data, site_quality

NO_TREES = personal_data.SpanScorer()


def luhn(digits: str) -> bool:
    twice = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in twice)) % 10 == 0


BASE = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(re.sub(r"\D", "", m)) <= 19 and luhn(re.sub(r"\D", "", m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
}


def base_spans(text: str) -> list[tuple]:
    return sorted((m.start(), no, m.end(), kind) for no, (kind, (pattern, valid)) in enumerate(BASE.items())
                  for m in re.finditer(pattern, text) if valid(m[0]))


def covered(text: str, spans: list[tuple]) -> str:
    out, at = [], 0
    for start, _, end, kind in spans:
        if start >= at:
            out += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join(out) + text[at:]


def test_checked_spans_equal_plain_search(spark):
    rng = random.Random(8)
    bits = ["a@b.c", "@", ".", "1", "4111 1111 1111 1111", "10.0.0.1", "256.1.1.1", "+49 (30) 1234-567", "+", " ", "-", "é🎉", "x", "9", "(", "0"]
    texts = ["".join(rng.choices(bits, k=rng.randint(0, 25))) for _ in range(3_000)] + ["a@b.c " * 700]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for r in personal_data.personal_spans(docs, NO_TREES).collect():
        assert [tuple(s) for s in r.spans] == base_spans(r.text)
    for r in personal_data.redacted(docs, NO_TREES).collect():
        assert r.text == covered(texts[r.doc_id], base_spans(texts[r.doc_id]))


def test_a_text_with_very_many_addresses_takes_seconds(spark):
    text = " ".join(f"user{i}@example.com" for i in range(40_000))
    docs = spark.createDataFrame([(1, text)], "doc_id int, text string")
    began = time.time()
    [row] = personal_data.redacted(docs, NO_TREES).collect()
    assert row.text == " ".join(["[email]"] * 40_000)
    assert time.time() - began < 60


HELPERS = ["_email", "_ip", "_card", "_phone", "_secret", "_number", "_spans", "_digest", "evidence", "p_bad", "kept"]


def test_columns_named_like_helpers_keep_their_values(spark):
    own = {name: f"own {name}" for name in HELPERS}
    docs = spark.createDataFrame([(i, f"Mail a{i}@b.org or call.", "en", "s") for i in range(6)] + [(7, None, "en", "s")],
                                 "doc_id bigint, text string, lang string, source string").withColumns({c: F.lit(v) for c, v in own.items()})
    labels = spark.createDataFrame([(i, i % 2, 0) for i in range(6)], "doc_id bigint, quality int, toxic int")
    for result in (personal_data.redacted(docs, NO_TREES), exact_duplicates.without_exact_duplicates(docs), site_quality.good_documents(docs, labels)):
        assert result.columns == docs.columns
        assert all(r[c] == v for r in result.collect() for c, v in own.items())


def test_a_filter_section_costs_what_it_holds():
    keys = np.array([5, 5, 1 << 40], dtype=np.uint64)
    part = exact_duplicates.QuotientFilter.build(keys, np.ones(3, dtype=np.int64), 60)
    row = part.row(3)
    assert sum(len(v) for k, v in row.items() if k != "section") < 200
    back = exact_duplicates.QuotientFilter.from_row(row["runs"], row["remainders"], row["counts"])
    assert (back.keys(60) == [5, 1 << 40]).all() and (back.counts == [2, 1]).all()


def test_many_short_near_copies_are_all_linked(spark, monkeypatch):
    """With small blocks a group of near copies spans many of them; every pair is still judged."""
    words = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{words} parcel {i}") for i in range(400)], "doc_id bigint, text string")
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 64)
    rows = near_duplicates.similarity_join(docs).collect()
    assert {r.class_id for r in rows} == {0} and {r.n_links for r in rows} == {399}
