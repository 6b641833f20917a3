"""Ranked word search for many items at once, with the sums that items share taken once.

An item's score of a document is a sum over the item's terms, so two items that hold the same
terms have a part of their sums in common. A plan is mined from the items before any document
is scored:

* Terms that occur in exactly the same items make one leaf, whose sum is needed only as a whole.
* Items are lists of leaves, the most shared first. A pair of neighbours that stands in several
  items becomes a node of its own, again and again, until no pair repeats. Nodes may share nodes,
  so this gives a directed acyclic graph with items at its ends.

Documents are read once to count the items' terms in each. A second pass over these counts, which
are much smaller than the texts, fills one accumulator per leaf and adds along the graph. Every
task keeps the best documents of each item that it has seen; only those are shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.llm.chunks import slices
from fleetledger.llm.tables import read, stored

#: Items are searched in blocks of about this many terms, so the plan that tasks hold is bounded.
BLOCK_TERMS = 200_000
SLICE_CHARS = 2_500_000
#: Accumulator cells that a task holds at once (8 bytes each).
CELLS = 4_000_000
LAST_ID = np.iinfo(np.int64).max

#: Every ASCII character that is no letter or digit ends a term; A-Z become small letters.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in UTF-8, repeats included; none for null."""
    return (text or "").encode().translate(_FOLD).split()


@dataclass
class SharingPlan:
    """How the scores of a block of items are summed.

    Leaves come first among the nodes; node ``leaves + k`` is the sum of the two in ``pairs[k]``.
    ``leaf_terms`` holds (term, leaf, times) rows sorted by term, ``roots`` the nodes of each item.
    """

    vocabulary: dict[bytes, int]
    items: list[int]
    leaves: int
    leaf_terms: np.ndarray
    pairs: list[tuple[int, int]] = field(default_factory=list)
    roots: list[list[int]] = field(default_factory=list)


def sharing_plan(items: list[tuple[int, str | None]]) -> SharingPlan:
    """Mine the shared term sets of (item id, text) rows."""
    vocabulary: dict[bytes, int] = {}
    holders: dict[tuple[int, int], list[int]] = {}  # (term, k): the items that hold the term k times or more
    for at, (_, text) in enumerate(items):
        for term, n in Counter(terms(text)).items():
            t = vocabulary.setdefault(term, len(vocabulary))
            for k in range(n):
                holders.setdefault((t, k), []).append(at)
    leaf_of: dict[tuple[int, ...], int] = {}
    times = Counter((t, leaf_of.setdefault(tuple(who), len(leaf_of))) for (t, _), who in holders.items())
    lists: list[list[int]] = [[] for _ in items]
    for who, leaf in sorted(leaf_of.items(), key=lambda x: (-len(x[0]), x[1])):
        for at in who:
            lists[at].append(leaf)
    rows = np.array(sorted((t, leaf, n) for (t, leaf), n in times.items()), dtype=np.int64).reshape(-1, 3)
    plan = SharingPlan(vocabulary, [i for i, _ in items], len(leaf_of), rows, roots=lists)
    while True:
        seen = Counter(pair for nodes in plan.roots for pair in zip(nodes, nodes[1:]))
        made = {pair: None for pair, n in seen.most_common() if n > 1}
        if not made:
            return plan
        for at, nodes in enumerate(plan.roots):
            plan.roots[at] = _joined(nodes, made, plan)


def _joined(nodes: list[int], made: dict[tuple[int, int], int | None], plan: SharingPlan) -> list[int]:
    """``nodes`` with neighbours that are a pair of ``made`` replaced by the node of that pair, from the left."""
    out, i = [], 0
    while i < len(nodes):
        pair = tuple(nodes[i:i + 2])
        if pair in made:
            if made[pair] is None:
                made[pair] = plan.leaves + len(plan.pairs)
                plan.pairs.append(pair)
            out.append(made[pair])
            i += 2
        else:
            out.append(nodes[i])
            i += 1
    return out


COUNTS = "doc_id bigint, n bigint, terms binary, times binary"


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document: its number of terms, and which terms of ``vocabulary`` it holds how often (packed int32)."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for b in batches:
            for i, j in slices(pc.fill_null(pc.binary_length(b.column(1)), 0).to_pylist(), SLICE_CHARS):
                sizes, which, times = [], [], []
                for text in b.column(1).slice(i, j - i).to_pylist():
                    words = terms(text)
                    found = np.array([t for t in map(number, words) if t is not None], dtype=np.int32)
                    held, n = np.unique(found, return_counts=True)
                    sizes.append(len(words))
                    which.append(held.tobytes())
                    times.append(n.astype(np.int32).tobytes())
                yield pa.RecordBatch.from_arrays([b.column(0).slice(i, j - i), pa.array(sizes, pa.int64()), pa.array(which, pa.binary()),
                                                  pa.array(times, pa.binary())], names=["doc_id", "n", "terms", "times"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, COUNTS)


def holding_documents(counts: DataFrame, size: int) -> np.ndarray:
    """In how many documents each of the ``size`` terms of a vocabulary occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(size, dtype=np.int64)
        for b in batches:
            df += np.bincount(np.frombuffer(b"".join(b.column(0).to_pylist()), dtype=np.int32), minlength=size)
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(df[held])], names=["term", "df"])

    df = np.zeros(size, dtype=np.int64)
    for term, n in counts.select("terms").mapInArrow(run, "term bigint, df bigint").groupBy("term").agg(F.sum("df")).collect():
        df[term] = n
    return df


def _best(item: np.ndarray, score: np.ndarray, doc: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``top`` rows of each item by falling score, then rising document."""
    order = np.lexsort((doc, -score, item))
    item, score, doc = item[order], score[order], doc[order]
    rank = np.arange(len(item)) - np.searchsorted(item, item)
    return item[rank < top], score[rank < top], doc[rank < top]


def best_of_tasks(counts: DataFrame, plan: SharingPlan, weights: np.ndarray, n_docs: int, n_terms: int, top: int) -> DataFrame:
    """Every task's ``top`` documents of each item: ``item`` (place in the plan), ``doc_id``, ``score``."""
    shared = counts.sparkSession.sparkContext.broadcast((plan, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan, weights = shared.value
        nodes, items = plan.leaves + len(plan.pairs), len(plan.items)
        first = np.searchsorted(plan.leaf_terms[:, 0], np.arange(len(weights) + 1))
        item = score = doc = np.zeros(0, dtype=np.int64)
        floor = np.zeros((items, 1), dtype=np.int64)  # a score must reach this to be among the best so far
        step = max(1, CELLS // (nodes + items + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                b = batch.slice(at, step)
                ids = pc.fill_null(b.column(0), LAST_ID).to_numpy(zero_copy_only=False)
                held = [np.frombuffer(x, dtype=np.int32) for x in b.column(2).to_pylist()]
                row = np.repeat(np.arange(len(held)), [len(x) for x in held])
                term = np.concatenate(held).astype(np.int64)
                tf = np.frombuffer(b"".join(b.column(3).to_pylist()), dtype=np.int32).astype(np.int64)
                m = 100 - 75 + 75 * b.column(1).to_numpy() * n_docs // max(n_terms, 1)
                part = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[row]))
                leaves = first[term + 1] - first[term]  # of each term; one row for each of them
                stop = np.cumsum(leaves)
                pick = np.repeat(first[term] - stop + leaves, leaves) + np.arange(leaves.sum())
                sums = np.zeros((nodes, len(held)), dtype=np.int64)
                np.add.at(sums, (plan.leaf_terms[pick, 1], np.repeat(row, leaves)), np.repeat(part, leaves) * plan.leaf_terms[pick, 2])
                for k, (a, c) in enumerate(plan.pairs):
                    np.add(sums[a], sums[c], out=sums[plan.leaves + k])
                scores = np.stack([sums[roots].sum(axis=0) for roots in plan.roots])
                new = np.nonzero((scores > 0) & (scores >= floor))
                item, score, doc = _best(np.r_[item, new[0]], np.r_[score, scores[new]], np.r_[doc, ids[new[1]]], top)
                full = np.flatnonzero(np.bincount(item, minlength=items) == top)
                floor[full, 0] = score[np.searchsorted(item, full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(item), pa.array(doc), pa.array(score)], names=["item", "doc_id", "score"])

    return counts.mapInArrow(run, "item bigint, doc_id bigint, score bigint")


def ranked(docs: DataFrame, items: DataFrame, top: int = 10, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents of ``docs`` for each row of ``items``: ``item_id``, ``rank``, ``doc_id``, ``score``.

    ``docs`` needs ``doc_id`` and ``text``, ``items`` needs ``item_id`` and ``text``; other columns are
    not read. Only scores above 0 count, and equal scores go by document id, null last. A null or empty
    text has no terms: such an item has no result, and such a document is in none. Rows of ``docs`` that
    repeat are ranked each; items that share an id are searched each under that id.

    With N documents that have a term and L terms in all, a term that occurs in df documents weighs
    ``w = floor(1000 ln((2N + 2) / (2df + 1)))``. A document of n terms that holds it tf times gets
    ``w * (10^9 tf div (1000 tf + 8m))`` with ``m = 25 + 75 n N div L``.
    """
    spark, out = docs.sparkSession, []
    items = items.select(F.col("item_id").cast("bigint").alias("item_id"), "text")
    # At most one term for two characters; a block is what the driver plans and the tasks hold at once.
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // (2 * block_terms)
    for k in range(blocks):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        plan = sharing_plan([(r.item_id, r.text) for r in block.collect()])
        if not plan.vocabulary:
            continue
        counts = stored(term_counts(docs, plan.vocabulary), "term-counts")
        n_docs, n_terms = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = holding_documents(counts, len(plan.vocabulary))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in df.tolist()], dtype=np.int64)
        names = spark.createDataFrame(list(enumerate(plan.items)), "item bigint, item_id bigint")
        best = best_of_tasks(counts, plan, weights, n_docs, n_terms, top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        out.append(best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                   .join(F.broadcast(names), "item")
                   .select("item_id", "rank", F.nullif("doc_id", F.lit(int(LAST_ID))).alias("doc_id"), "score"))
    if not out:
        return spark.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best, of all documents."""
    return ranked(read(spark, root, "documents"), read(spark, root, "benchmark"))
