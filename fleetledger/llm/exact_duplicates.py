"""Exact duplicates found with counting quotient filters.

Each partition counts the 64-bit fingerprints of its texts in a quotient filter: the
high bits of a fingerprint (the quotient) name a run, and the run keeps the sorted low
bits (the remainders) with their counts. Filters merge without loss by merging sorted
remainders. They travel in sections of neighbouring quotients, so the merge is spread
over tasks, and a text repeated a million times is one counted entry per partition.

Only texts whose fingerprint was counted more than once are compared, byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.tables import read, set_aside, small_side, stored

#: Fingerprints that one section of the merged filter holds on average, at most.
SECTION_ENTRIES = 500_000
RUN_BITS = 12


def normalised(text: Column) -> Column:
    """The text with each run of white space replaced by one blank; null counts as empty."""
    # Single blanks are left alone, so only other runs cost a replacement.
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " ")


class QuotientFilter:
    """One section of a filter: run ends by quotient, then sorted remainders with counts.

    ``low`` is the number of fingerprint bits below the section number.
    """

    def __init__(self, ends: np.ndarray, remainders: np.ndarray, counts: np.ndarray):
        self.ends, self.remainders, self.counts = ends, remainders, counts

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray, low: int) -> QuotientFilter:
        """From sorted keys (a fingerprint's ``low`` lower bits), which may repeat."""
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=np.int64)
        keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        shift = np.uint64(low - RUN_BITS)
        runs = np.bincount((keys >> shift).astype(np.int64), minlength=1 << RUN_BITS)
        return cls(np.cumsum(runs), keys & ((np.uint64(1) << shift) - np.uint64(1)), counts)

    def keys(self, low: int) -> np.ndarray:
        quotient = np.repeat(np.arange(1 << RUN_BITS, dtype=np.uint64), np.diff(self.ends, prepend=0))
        return quotient << np.uint64(low - RUN_BITS) | self.remainders

    @classmethod
    def merge(cls, parts: list[QuotientFilter], low: int) -> QuotientFilter:
        keys = np.concatenate([p.keys(low) for p in parts])
        order = np.argsort(keys, kind="stable")  # the parts are sorted runs, which this merges
        return cls.build(keys[order], np.concatenate([p.counts for p in parts])[order], low)

    def row(self, section: int) -> dict:
        """The filter for its way to other tasks. Of its runs only those are sent that hold something."""
        sizes = np.diff(self.ends, prepend=0)
        filled = np.flatnonzero(sizes)
        return {"section": section, "runs": np.stack([filled, sizes[filled]]).astype("<i4").tobytes(),
                "remainders": self.remainders.astype("<u8").tobytes(), "counts": self.counts.astype("<i8").tobytes()}

    @classmethod
    def from_row(cls, runs: bytes, remainders: bytes, counts: bytes) -> QuotientFilter:
        filled, sizes = np.frombuffer(runs, "<i4").reshape(2, -1)
        ends = np.zeros(1 << RUN_BITS, dtype=np.int64)
        ends[filled] = sizes
        return cls(np.cumsum(ends), np.frombuffer(remainders, "<u8"), np.frombuffer(counts, "<i8"))


_SECTION = pa.schema([("section", pa.int32()), ("runs", pa.binary()), ("remainders", pa.binary()), ("counts", pa.binary())])


def repeated_fingerprints(prints: DataFrame, column: str = "fingerprint") -> DataFrame:
    """The values of a bigint column that occur more than once, counted with merged quotient filters."""
    rows = prints.count()
    least = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(least - 1, rows // SECTION_ENTRIES, 1).bit_length()
    low = 64 - bits

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b.column(0).to_numpy(zero_copy_only=False) for b in batches]
        keys = np.sort(np.concatenate(seen).astype(np.int64).view(np.uint64)) if seen else np.zeros(0, dtype=np.uint64)
        cuts = np.searchsorted(keys >> np.uint64(low), np.arange((1 << bits) + 1, dtype=np.uint64))
        mask = (np.uint64(1) << np.uint64(low)) - np.uint64(1)
        out = [QuotientFilter.build(keys[i:j] & mask, np.ones(j - i, dtype=np.int64), low).row(s)
               for s, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if j > i]
        yield pa.RecordBatch.from_pylist(out, _SECTION)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        parts = [QuotientFilter.from_row(*r) for r in zip(*(table.column(c).to_pylist() for c in ("runs", "remainders", "counts")))]
        whole = QuotientFilter.merge(parts, low)
        keys = whole.keys(low)[whole.counts > 1] | np.uint64(key[0].as_py()) << np.uint64(low)
        return pa.table({column: pa.array(keys.view(np.int64))})

    sections = prints.select(column).mapInArrow(build, "section int, runs binary, remainders binary, counts binary")
    return sections.groupBy("section").applyInArrow(merge, f"{column} bigint")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are the same bytes after ``normalised``. Of equal texts
    the row with the smallest ``doc_id`` stays; of rows that also share the id, one.
    A null id is larger than any other. Only ``doc_id`` and ``text`` are read.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("body")).withColumn("fingerprint", F.xxhash64("body"))
    digests = stored(texts.select("doc_id", "fingerprint", F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256")), "digests")
    repeated = stored(repeated_fingerprints(digests), "repeated")
    groups = (texts.join(small_side(repeated), "fingerprint", "left_semi")
              .groupBy("body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .select(F.sha2(F.col("body").cast("binary"), 256).alias("text_sha256"), "keep_id", "group_size"))
    # Groups are made of equal bytes; a digest shared by two of them would be an error, never a merged group.
    groups = groups.groupBy("text_sha256").agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
                                               F.count("*").alias("texts"))
    groups = groups.withColumn("group_size", F.when(F.col("texts") == 1, F.col("group_size"))
                               .otherwise(F.raise_error("two texts share a SHA-256 digest").cast("bigint"))).drop("texts")
    single = digests.join(small_side(repeated), "fingerprint", "left_anti").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    # Rows that share id and text are counted and written out again, so that one of them can stay and no text's rows meet in one task.
    rows = digests.join(small_side(repeated), "fingerprint", "left_semi").groupBy("text_sha256", "doc_id").agg(F.count("*").alias("rows"))
    among = (rows.join(groups, "text_sha256").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows"))))
             .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)))
    return single.unionByName(among.select(*single.columns))


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with all its columns, and one row for each distinct text."""
    decided = stored(exact_duplicates(docs).where("group_size > 1").select("doc_id", "text_sha256", "kept"), "copies")
    docs, back = set_aside(docs, ["_digest"])
    rows = docs.withColumn("_digest", F.sha2(normalised(F.col("text")).cast("binary"), 256))
    per_row = decided.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("stays"), F.count("*").alias("twins"))
    match = lambda side: rows["doc_id"].eqNullSafe(side["doc_id"]) & (rows["_digest"] == side["text_sha256"])
    gone = per_row.where("not stays or twins > 1")
    twins = per_row.where("stays and twins > 1")
    once = rows.join(small_side(gone), match(gone), "left_anti")
    # Rows that share id and text cannot be told apart by them, so one of each is picked.
    picked = rows.join(small_side(twins), match(twins), "left_semi").dropDuplicates(["doc_id", "_digest"])
    return once.unionByName(picked).drop("_digest").withColumnsRenamed(back)


def duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the copy that stays, the size of its group and the digest of its text."""
    return exact_duplicates(read(spark, root, "documents"))
