"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.chunks import slices
from fleetledger.session import work_dir

#: White space of the text rules: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = r"[\x20\x09-\x0D]"


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, name: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to a new folder in the shared work folder and read it back.

    This cuts lineage: later steps read committed files, so a lost executor
    costs a reread and not a recomputation.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.format(fmt).save(path)
    return spark.read.schema(df.schema).format(fmt).load(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The text of one tokenizer file; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def set_aside(df: DataFrame, names: Iterable[str]) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with its columns called ``names`` renamed out of the way, and a map of the new names to the old ones.

    ``withColumnsRenamed`` of that map gives them back once the columns that took their names are gone.
    """
    taken = {c.lower() for c in df.columns}
    back = {}
    for c in df.columns:
        if c in names:
            new = next(n for n in (f"own_{i}_{c}" for i in range(len(taken) + 1)) if n.lower() not in taken)
            back[new] = c
    return df.withColumnsRenamed({old: new for new, old in back.items()}), back


#: A join side of at most this many narrow rows is sent to every task.
BROADCAST_ROWS = 500_000


def small_side(df: DataFrame, most: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored, narrow table for broadcast if it is counted to be small; else Spark joins by shuffle."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df


#: Bytes of a column that a function gets at once, give or take one value.
SLICE_BYTES = 2_500_000


def map_column(df: DataFrame, column: str, out: dict[str, str], make: Callable[[], Callable[[pa.Array], tuple]]) -> DataFrame:
    """Add the columns ``out`` (names and Spark types), made from a string or binary ``column``.

    ``make`` runs once for each task and gives a function from a slice of that column to
    one list for each new column. All other columns pass through; those already named
    like a new one are replaced.
    """
    df = df.select(*[c for c in df.columns if c not in out])
    at = df.columns.index(column)
    schema = df.limit(0).withColumns({c: F.lit(None).cast(kind) for c, kind in out.items()}).schema
    kinds = [{"binary": pa.binary(), "string": pa.string(), "double": pa.float64()}[kind] for kind in out.values()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for b in batches:
            sizes = pc.fill_null(pc.binary_length(b.column(at)), 0).to_pylist()
            for i, j in slices(sizes, SLICE_BYTES):
                part = b.slice(i, j - i)
                new = [pa.array(v, kind) for v, kind in zip(convert(part.column(at)), kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=[*part.schema.names, *out])

    return df.mapInArrow(run, schema)


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}
STREAM_ROWS = 2000


def stream_rows(df: DataFrame, out: dict[str, str], run: Callable[[Iterator[tuple]], Iterator[tuple]]) -> DataFrame:
    """Pass the rows of each partition, in their order, through a generator that holds few of them at a time.

    ``out`` names the columns of the rows it yields and their Spark types.
    """
    kinds = [_ARROW[kind] for kind in out.values()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], names=list(out))

    def batches(given: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for row in run(row for b in given for row in zip(*(c.to_pylist() for c in b.columns))):
            held.append(row)
            if len(held) == STREAM_ROWS:
                yield batch(held)
                held = []
        if held:
            yield batch(held)

    return df.mapInArrow(batches, ", ".join(f"{name} {kind}" for name, kind in out.items()))
