"""Token ids of a corpus as ORC files.

One row per document, in ascending document id over the whole set of files. The ids
are an integer list, which ORC stores with run-length encoding. Stripes can be read
in parallel; row indexes and Bloom filters on the document id let a reader with a
list of ids skip the other stripes and row groups.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.llm.chunks import slices
from fleetledger.llm.library_tokens import encoder
from fleetledger.llm.tables import read, small_side, tokenizer_file
from fleetledger.session import work_dir

STRIPE_BYTES = 64 << 20
SLICE_CHARS = 2_500_000
WORD_ENTRIES = 400_000
#: File columns: ``part`` numbers the files' writers in id order, ``part_start`` counts the ids before a document there.
FILE_SCHEMA = "doc_id bigint, part int, part_start bigint, n_tokens bigint, ids array<int>"


def write_token_files(docs: DataFrame, path: str, source: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id`` and write the ids to ORC files under ``path``.

    ``source`` is the JSON text of a tokenizer file. A null text is empty, so only
    its end id is written. Null document ids come first; rows that share an id stay
    side by side. Only ``doc_id`` and ``text`` are read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, start = encoder(shared.value, WORD_ENTRIES).ids, TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        for b in batches:
            sizes = pc.binary_length(b.column(1)).fill_null(0).to_pylist()
            for i, j in slices(sizes, SLICE_CHARS):
                ids = encode(b.column(1).slice(i, j - i))
                stops = np.cumsum([0, *(len(x) // 4 + 1 for x in ids)])
                values = np.frombuffer(end.join([*ids, b""]), dtype="<i4")
                yield pa.RecordBatch.from_arrays([
                    b.column(0).slice(i, j - i), pa.array(np.full(j - i, part, dtype=np.int32)), pa.array(start + stops[:-1]), pa.array(np.diff(stops)),
                    pa.ListArray.from_arrays(pa.array(stops.astype(np.int32)), pa.array(values))],
                    names=["doc_id", "part", "part_start", "n_tokens", "ids"])
                start += int(stops[-1])

    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(run, FILE_SCHEMA)
     .write.option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true")
     .option("orc.stripe.size", STRIPE_BYTES).orc(path))


def read_token_files(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of the files: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    With ``doc_ids`` only those are read; the condition reaches the file reader,
    which prunes by stripe statistics, row index and Bloom filter.
    """
    rows = spark.read.schema(FILE_SCHEMA).orc(path)
    # One row for each writer, so this table is as small as the list of files.
    parts = rows.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("total"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    if doc_ids is not None:
        rows = rows.where(F.col("doc_id").isin(doc_ids))
    return rows.join(small_side(parts), "part").select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "ids")


def checksums(rows: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``n_tokens`` and ``ids_crc32``, the CRC-32 of the ids as little-endian uint32."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids = b.column(2)
            data = memoryview(np.ascontiguousarray(ids.values.to_numpy(zero_copy_only=False), dtype="<i4")).cast("B")
            at = ids.offsets.to_numpy()
            yield pa.RecordBatch.from_arrays([
                b.column(0), b.column(1), pa.array(np.diff(at).astype(np.int64)),
                pa.array([zlib.crc32(data[4 * i:4 * j]) for i, j in zip(at[:-1], at[1:])], pa.int64())],
                names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.select("doc_id", "start", "ids").mapInArrow(
        run, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def stored_token_checksums(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token files of all documents to the work folder and report, from the files, where each document lies."""
    path = f"{work_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(read(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json", tokenizers), end_id=2)
    return checksums(read_token_files(spark, path))
