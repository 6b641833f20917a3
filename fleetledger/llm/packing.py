"""Pack token ids of documents into training windows with minimum bin slack.

A document longer than a window fills whole windows first. What remains of each
document waits in a pool. For every window the longest waiting piece is taken, and a
subset-sum over the lengths in the pool, kept as a bitset, finds the lengths that fill
the rest of the window best. The counts of each length are then traced back. While the
pool is large, this nearly always fills a window exactly; otherwise one more piece is
cut to fit.

Every task packs the documents of its own partition, so nothing is shuffled, and the
pool has a fixed size. The last ids of a partition go to windows whose sizes are powers
of two, so no window needs padding.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.chunks import slices
from fleetledger.llm.library_tokens import encoder
from fleetledger.llm.tables import read, tokenizer_file

WINDOW = 4096
POOL_TOKENS = 1_000_000
SLICE_CHARS = 2_500_000
SCHEMA = ("sequence_id bigint, length int, ids binary, "
          "pieces array<struct<doc_id:bigint,start:bigint,length:bigint,doc_tokens:bigint,offset:bigint>>")
_PIECE = pa.struct([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens", "offset")])
_ARROW = pa.schema([("sequence_id", pa.int64()), ("length", pa.int32()), ("ids", pa.binary()), ("pieces", pa.list_(_PIECE))])


def best_fill(counts: dict[int, int], room: int) -> dict[int, int]:
    """The multiset of lengths whose sum is closest to ``room`` without passing it.

    ``counts`` says how often each length is there. Bit s of the bitset is set when s
    can be reached; counts are taken in doubling bundles, each traced back at the end.
    """
    reach, steps = 1, []
    keep = (1 << room + 1) - 1
    for size in sorted(counts, reverse=True):
        left, bundle = min(counts[size], room // size if size else 0), 1
        while left and not reach >> room & 1:
            k = min(bundle, left)
            steps.append((size, k, reach))
            reach |= reach << size * k & keep
            left -= k
            bundle *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for size, k, before in reversed(steps):
        if not before >> total & 1:
            chosen[size] += k
            total -= size * k
    return dict(chosen)


class Packer:
    """Deals pieces to windows. A piece is (doc_id, start, ids, tokens of its document)."""

    def __init__(self, window: int = WINDOW, pool: int = POOL_TOKENS):
        self.window, self.pool = window, pool
        self.waiting: dict[int, list[tuple]] = defaultdict(list)
        self.tokens = 0

    def _wait(self, piece: tuple) -> None:
        n = len(piece[2]) // 4
        if n:
            self.waiting[n].append(piece)
            self.tokens += n

    def _take(self, size: int) -> tuple:
        piece = self.waiting[size].pop()
        if not self.waiting[size]:
            del self.waiting[size]
        self.tokens -= size
        return piece

    def add(self, doc_id: int | None, ids: bytes) -> Iterator[list[tuple]]:
        """Windows that became full with this document."""
        total, step, at = len(ids) // 4, 4 * self.window, 0
        while len(ids) - at >= step:
            yield [(doc_id, at // 4, ids[at:at + step], total)]
            at += step
        self._wait((doc_id, at // 4, ids[at:], total))
        while self.tokens > self.pool:
            yield self._fill(self.window)

    def _fill(self, size: int) -> list[tuple]:
        """One window of exactly ``size`` tokens; the pool holds as many at least."""
        out, room = [], size
        largest = max((n for n in self.waiting if n <= room), default=0)
        if largest:
            out.append(self._take(largest))
            room -= largest
        for n, k in best_fill({n: len(p) for n, p in self.waiting.items()}, room).items():
            out += [self._take(n) for _ in range(k)]
            room -= n * k
        if room:
            doc_id, start, ids, total = self._take(max(self.waiting))
            out.append((doc_id, start, ids[:4 * room], total))
            self._wait((doc_id, start + room, ids[4 * room:], total))
        return out

    def finish(self) -> Iterator[list[tuple]]:
        while self.tokens:
            yield self._fill(min(self.window, 1 << self.tokens.bit_length() - 1))


def pack(docs: DataFrame, source: str, end_id: int, window: int = WINDOW) -> DataFrame:
    """Encode every whole text, append ``end_id``, and pack all ids into windows (a power of two).

    One row per window: ``sequence_id``, ``length``, ``ids`` (packed little-endian
    uint32) and its ``pieces``, each with its document, its place there and its offset
    in the window. A null text is empty and gives its end id alone. Repeated rows are
    packed once each. Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(shared.value).ids, Packer(window)
        number, end = TaskContext.get().partitionId() << 32, np.array([end_id], dtype="<u4").tobytes()

        def table(windows: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal number
            rows = []
            for w in windows:
                at, pieces = 0, []
                for doc_id, start, ids, total in w:
                    pieces.append({"doc_id": doc_id, "start": start, "length": len(ids) // 4, "doc_tokens": total, "offset": at})
                    at += len(ids) // 4
                rows.append({"sequence_id": number, "length": at, "ids": b"".join(p[2] for p in w), "pieces": pieces})
                number += 1
            return pa.RecordBatch.from_pylist(rows, _ARROW)

        for b in batches:
            names, sizes = b.column(0).to_pylist(), pc.binary_length(b.column(1)).fill_null(0).to_pylist()
            for i, j in slices(sizes, SLICE_CHARS):
                coded = encode(b.column(1).slice(i, j - i))
                if full := [w for d, ids in zip(names[i:j], coded) for w in packer.add(d, ids + end)]:
                    yield table(full)
        if rest := list(packer.finish()):
            yield table(rest)

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(run, SCHEMA)


def packed_pieces(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pack all documents and list every piece with its place and the CRC-32 of its ids."""
    source = tokenizer_file("word_bpe_49k.json", tokenizers)
    windows = pack(read(spark, root, "documents"), source, end_id=2)
    return windows.select("sequence_id", F.explode(F.transform("pieces", lambda p: F.struct(
        p["doc_id"].alias("doc_id"), p["start"].alias("start"), p["length"].alias("length"),
        F.crc32(F.substring("ids", (4 * p["offset"] + 1).cast("int"), (4 * p["length"]).cast("int"))).alias("ids_crc32"),
        p["doc_tokens"].alias("doc_tokens"), p["offset"].alias("offset")))).alias("p")
    ).select("p.doc_id", "p.start", "p.length", "p.ids_crc32", "p.doc_tokens", "sequence_id", "p.offset")
