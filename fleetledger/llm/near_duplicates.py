"""Similarity join of texts on word n-grams, with Bayesian pruning of candidates.

Words are runs of ASCII letters, digits and other non-ASCII characters, in lower case.
A text is the set of its five-word shingles; a text of one to four words is one shingle.
Texts of equal sets form one node of the join, so copies cost nothing further.

1. Every node gets 80 MinHash values, read as 20 bands of 4. Nodes that agree in a band
   are candidates; a pair at the threshold agrees in one with probability 0.99997.
2. Candidates compare their values a few at a time. With m of n values equal, similarity
   has a Beta(m + 1, n - m + 1) posterior; a pair is dropped once the probability of
   reaching the threshold is below the tolerance. What survives joins nodes to groups.
3. Inside a group all pairs are verified on the shingles themselves.

A large bucket or group is cut into blocks, and each task compares two blocks, so memory
stays bounded. Tasks return one row per node with its count of partners and one link that
ties it to its class, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.tables import read, small_side, stored
from fleetledger.operators.components import connected_components

SHINGLE = 5
THRESHOLD = 0.8
TOLERANCE = 1e-4
BANDS, ROWS = 20, 4
#: Values compared before each pruning decision.
LOOKS = (8, 16, 32, 48, 80)
#: Nodes in a block of a bucket; texts and shingles in a block of a group. All pairs of texts of two blocks are in memory at once.
BLOCK_NODES = 1024
BLOCK_TEXTS = 2048
BLOCK_SHINGLES = 500_000
SLICE_CHARS = 500_000
SLICE_SHINGLES = 30_000

_RANDOM = np.random.default_rng(20)
_LETTER = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_PLACE = _RANDOM.integers(1, 2**63, SHINGLE, dtype=np.uint64) | np.uint64(1)
_HASH = _RANDOM.integers(1, 2**63, (2, BANDS * ROWS), dtype=np.uint64) | np.uint64(1)
_IN_WORD = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])
_STEP = 0x9E3779B97F4A7C15


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(31)) * np.uint64(0x7FB5D329728EA185)
    return (x ^ x >> np.uint64(27)) * np.uint64(0x81DADEF4BC2DD44D) ^ x >> np.uint64(33)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; none for null and wordless texts."""
    low = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
    ends = np.frombuffer(low.buffers()[1], dtype=np.int64)[low.offset:low.offset + len(low) + 1]
    data = np.frombuffer(low.buffers()[2] or b"", dtype=np.uint8)[ends[0]:ends[-1]]
    ends = ends - ends[0]
    if not len(data):
        return [np.zeros(0, dtype=np.uint64)] * len(low)
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    at_text = ends[:-1][ends[:-1] < len(data)]
    begins[at_text] = inside[at_text]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return [np.zeros(0, dtype=np.uint64)] * len(low)
    # A word's hash is the sum of its letters' numbers, each times a power for its place.
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    place[~inside] = 0
    powers = np.cumprod(np.r_[np.uint64(1), np.full(int(place.max()), _STEP, dtype=np.uint64)], dtype=np.uint64)
    words = _mix(np.add.reduceat(np.where(inside, _LETTER[data] * powers[place], np.uint64(0)), starts))
    first = np.searchsorted(starts, ends)
    wide = np.concatenate([words, np.zeros(SHINGLE, dtype=np.uint64)])
    grams = sum((wide[k:k + len(words)] * _PLACE[k] for k in range(1, SHINGLE)), words * _PLACE[0])
    grams, out = _mix(grams), []
    for i, j in zip(first[:-1], first[1:]):
        if j - i >= SHINGLE:
            out.append(np.unique(grams[i:j - SHINGLE + 1]))
        else:
            out.append(_mix((words[i:j] * _PLACE[:j - i]).sum(keepdims=True, dtype=np.uint64)) if j > i else words[:0])
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of MinHash values (uint32) per set; zeros for an empty set."""
    out = np.zeros((len(sets), BANDS * ROWS), dtype=np.uint32)
    full = [i for i, s in enumerate(sets) if len(s)]
    while full:
        total, k = 0, 0
        while k < len(full) and (not k or total + len(sets[full[k]]) <= SLICE_SHINGLES):
            total += len(sets[full[k]])
            k += 1
        rows, full = full[:k], full[k:]
        flat = np.concatenate([sets[i] for i in rows])
        cuts = np.cumsum([0, *(len(sets[i]) for i in rows[:-1])])
        for h in range(BANDS * ROWS):
            out[rows, h] = np.minimum.reduceat(flat * _HASH[0, h] + _HASH[1, h], cuts) >> np.uint64(32)
    return out


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from fleetledger.llm.chunks import slices

    for b in batches:
        sizes = pc.fill_null(pc.binary_length(b.column(2)), 0).to_pylist()
        for i, j in slices(sizes, SLICE_CHARS):
            sets = shingle_sets(b.column(2).slice(i, j - i))
            marks = signatures(sets)
            node = [int(_mix(s).sum(dtype=np.uint64) >> np.uint64(1)) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays([
                b.column(0).slice(i, j - i), b.column(1).slice(i, j - i), pa.array(node, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()), pa.array([m.tobytes() for m in marks], pa.binary())],
                names=["doc_id", "text_key", "node", "n_shingles", "marks"])


def least_matches(looks: tuple[int, ...] = LOOKS, threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """For each look, the fewest equal values with which a pair may still reach the threshold.

    The posterior tail of Beta(m + 1, n - m + 1) above t is the chance of at most m
    successes in n + 1 trials of probability t.
    """
    def tail(m: int, n: int) -> float:
        return sum(math.comb(n + 1, k) * threshold**k * (1 - threshold) ** (n + 1 - k) for k in range(m + 1))

    return [next(m for m in range(n + 1) if tail(m, n) >= tolerance or m == n) for n in looks]


def surviving_pairs(a: np.ndarray, b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the pairs between two blocks of signatures that outlast every look."""
    left, right = [], []
    needed = least_matches()
    for i in range(len(a)):
        j = np.arange(i + 1 if same else 0, len(b))
        equal, at = np.zeros(len(j), dtype=np.int32), 0
        for n, least in zip(LOOKS, needed):
            equal += (b[j, at:n] == a[i, at:n]).sum(axis=1, dtype=np.int32)
            at, keep = n, equal >= least
            j, equal = j[keep], equal[keep]
            if not len(j):
                break
        left.append(np.full(len(j), i))
        right.append(j)
    return np.concatenate(left), np.concatenate(right)


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` rows, the smallest row it is connected with."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    return label


def _blocked(rows: DataFrame, key: str, blocks: str) -> DataFrame:
    """Send each row of a group cut into ``blocks`` parts to all pairs of parts that hold its own.

    Adds ``part``, the row's own part, and ``lo`` and ``hi``, the pair of parts it is sent to.
    """
    part = F.pmod(F.xxhash64("node"), F.col(blocks)).cast("int")
    return (rows.withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), (F.col(blocks) - 1).cast("int"))))
            .withColumns({"lo": F.least("part", "other"), "hi": F.greatest("part", "other")}).drop("other", blocks))


def _bucket_links(table: pa.Table) -> pa.Table:
    """Links that join the surviving candidates of a bucket, or of two blocks of it."""
    node = table.column("node").to_numpy()
    marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), dtype=np.uint32).reshape(-1, BANDS * ROWS)
    part, lo = table.column("part").to_numpy(), table.column("lo")[0].as_py()
    one, two = np.flatnonzero(part == lo), np.flatnonzero(part != lo)
    if table.column("hi")[0].as_py() == lo:
        i, j = surviving_pairs(marks[one], marks[one], True)
        i, j = one[i], one[j]
    else:
        i, j = surviving_pairs(marks[one], marks[two], False)
        i, j = one[i], two[j]
    root = roots(len(node), i, j)
    tied = root != np.arange(len(node))
    return pa.table({"a": node[tied], "b": node[root[tied]]})


def similar(sets: list[np.ndarray], one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Whether each pair of a set in ``one`` and a set in ``two`` reaches the threshold, exactly."""
    sizes = np.array([len(s) for s in sets])
    rows, flat = np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets)
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    rows, column = rows[shared], column[shared]
    kept = np.unique(column)
    column = np.searchsorted(kept, column)
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    common = np.zeros((len(one), len(two)), dtype=np.float32)
    width = max(1, min(4096, 2_000_000 // len(sets)))
    for start in range(0, len(kept), width):
        i, j = np.searchsorted(column, [start, start + width])
        block = np.zeros((len(sets), min(width, len(kept) - start)), dtype=np.float32)
        block[rows[i:j], column[i:j] - start] = 1
        common += block[one] @ block[two].T
    union = sizes[one][:, None] + sizes[two][None, :] - common
    return common >= THRESHOLD * union - 1e-3


def _verified(table: pa.Table) -> pa.Table:
    """Partners and one link to its class for each node of a group, or of two blocks of it."""
    node, first = np.unique(table.column("node").to_numpy(), return_index=True)
    table = table.take(first)
    sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("shingles").to_pylist()]
    part, lo = table.column("part").to_numpy(), table.column("lo")[0].as_py()
    copies, count = table.column("copies").to_numpy(), np.zeros(len(node), dtype=np.int64)
    one = np.flatnonzero(part == lo)
    two = one if table.column("hi")[0].as_py() == lo else np.flatnonzero(part != lo)
    if len(one) and len(two):
        linked = similar(sets, one, two)
        if two is one:
            np.fill_diagonal(linked, False)
            count[one] = linked @ copies[one]
        else:
            count[one], count[two] = linked @ copies[two], copies[one] @ linked
        i, j = np.nonzero(linked)
        root = roots(len(node), one[i], two[j])
    else:
        root = np.arange(len(node))
    return pa.table({"node": node, "root": node[root], "links": count})


def similarity_join(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, text_key, class_id, n_links``.

    ``n_links`` counts the other documents at a Jaccard similarity of 0.8 or more, copies
    included. ``class_id`` is the smallest ``doc_id`` among all that such links connect. A
    document without words has no links and is its own class. ``text_key`` is the 64-bit
    hash of the text, which tells apart rows that share an id. Only ``doc_id`` and
    ``text`` are read.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    rows = stored(texts.mapInArrow(_profiles, "doc_id bigint, text_key bigint, node bigint, n_shingles bigint, marks binary"), "profiles")
    nodes = stored(rows.where("node is not null").groupBy("node").agg(
        F.min("text_key").alias("text_key"), F.count("*").alias("copies"), F.max("n_shingles").alias("n_shingles")), "nodes")

    # Buckets with two nodes or more, and only their members' signatures.
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)),
                        lambda i: F.xxhash64(i, F.substring("marks", (i * 4 * ROWS + 1), F.lit(4 * ROWS))))
    keyed = rows.where("node is not null").select("node", "text_key", F.explode(bands).alias("bucket"))
    keyed = keyed.join(nodes.select("node", "text_key"), ["node", "text_key"], "left_semi").select("node", "bucket").distinct()
    keyed = stored(keyed, "buckets")
    full = keyed.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select(
        "bucket", F.ceil(F.col("n") / BLOCK_NODES).alias("blocks"))
    members = stored(keyed.join(small_side(stored(full, "full-buckets")), "bucket"), "members")
    marked = rows.join(small_side(stored(members.select("node").distinct(), "marked")), "node", "left_semi")
    marked = marked.select("node", "marks").dropDuplicates(["node"])
    links = _blocked(members.join(marked, "node"), "bucket", "blocks").groupBy("bucket", "lo", "hi").applyInArrow(
        _bucket_links, "a bigint, b bigint")
    groups = stored(connected_components(stored(links.distinct(), "candidates")).join(nodes, "node"), "groups")

    # Verify every pair of a group on its shingles.
    weights = groups.groupBy("component").agg(F.ceil(
        F.greatest(F.sum("n_shingles") / BLOCK_SHINGLES, F.count("*") / BLOCK_TEXTS)).alias("blocks"))
    placed = stored(groups.join(weights, "component").select("component", "node", "text_key", "copies", "blocks"), "placed")
    sets = texts.join(small_side(placed), "text_key").select("component", "node", "copies", "blocks", "text").mapInArrow(
        _with_shingles, "component bigint, node bigint, copies bigint, blocks bigint, shingles binary")
    once = sets.dropDuplicates(["component", "node"])
    checked = stored(_blocked(once, "component", "blocks").groupBy("component", "lo", "hi").applyInArrow(
        _verified, "node bigint, root bigint, links bigint"), "verified")
    classes = connected_components(checked.select("node", "root"), "node", "root")
    counts = checked.groupBy("node").agg(F.sum("links").alias("links"))
    found = nodes.select("node", "copies").join(classes, "node", "left").join(counts, "node", "left").select(
        "node", F.coalesce("component", "node").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    whole = stored(rows.drop("marks").join(found, "node", "left"), "classes")
    names = whole.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("class_id"))
    return whole.join(names, "class", "left").select(
        "doc_id", "text_key", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def _with_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from fleetledger.llm.chunks import slices

    for b in batches:
        sizes = pc.fill_null(pc.binary_length(b.column(4)), 0).to_pylist()
        for i, j in slices(sizes, SLICE_CHARS):
            part = b.slice(i, j - i)
            sets = pa.array([s.tobytes() for s in shingle_sets(part.column(4))], pa.binary())
            yield pa.RecordBatch.from_arrays([*part.columns[:4], sets], names=[*part.schema.names[:4], "shingles"])


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, and of each class the document with the smallest id.

    Rows of a class that share the smallest id all stay when their texts differ.
    """
    gone = stored(similarity_join(docs).where("class_id <> doc_id or (doc_id is null and class_id is not null)")
                  .select("doc_id", F.col("text_key").alias("_key")).distinct(), "near-copies")
    return docs.join(small_side(gone), docs["doc_id"].eqNullSafe(gone["doc_id"]) & (F.xxhash64(docs["text"]) == gone["_key"]), "left_anti")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """The class and the number of similar documents of every document."""
    return similarity_join(read(spark, root, "documents")).drop("text_key")
