"""URL filter by cascades of Bloom filters.

A Bloom filter never misses a listed key but lets some others through. The keys that can
come up are known: all those of the corpus. So a second filter holds the corpus keys that
wrongly pass the first, a third the listed keys that wrongly pass the second, and so on
until no key is wrong. The depth of the first filter that a key fails says whether it is
listed, exactly for every key of the corpus, and no join is needed to ask.

A key is a host or parent domain with the start of a path, such as ``example.org/en/``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from importlib.resources import files

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.tables import read, small_side, stored

ALLOW = ("org/", "com/fr/")
BLOCK = ("example.org/es/", "example.org/en/1", "com/de/")
#: The list that is used if none is given: one word of host names, or one host, a line.
LISTED_NAMES = "listed_names.txt"

#: Bits per key and hash functions: the first filter lets one key in about 250 through, later ones one in about 50.
FIRST, LATER = (12, 8), (8, 6)
#: Bits of one row of Spark's bitmap functions.
PIECE = 32768


def split_url(url: str | None) -> tuple[str, str]:
    """Host (A-Z in lower case) and path; both are empty for null and for text without ``://``."""
    _, mark, rest = (url or "").partition("://")
    if not mark:
        return "", ""
    rest = rest.split("#", 1)[0].split("?", 1)[0]
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


_LOWER = {c: c + 32 for c in range(65, 91)}


def candidate_keys(host: str, path: str, lengths: Iterable[int]) -> list[str]:
    """The host and its parent domains, each with the starts of the path of the given lengths; longest first."""
    hosts = [host] + [host[i + 1:] for i, c in enumerate(host) if c == "."]
    starts = [path[:n] for n in lengths if n <= len(path)]
    return sorted({h + s for h in hosts for s in starts}, key=lambda k: (-len(k), k))


def _places(key: str, level: int, bits: int, hashes: int) -> list[int]:
    h = xxhash.xxh3_128_intdigest(key, seed=level)
    one, two = h & (1 << 64) - 1, h >> 64 | 1
    return [(one + i * two) % bits for i in range(hashes)]


class Cascade:
    """The filters in order, each as (bits, number of bits, hash functions)."""

    def __init__(self, levels: list[tuple[bytes, int, int]] | None = None):
        self.levels = levels or []

    def depth(self, key: str) -> int:
        """How many filters in a row let the key through."""
        for level, (bits, size, hashes) in enumerate(self.levels):
            if any(not bits[p >> 3] >> (p & 7) & 1 for p in _places(key, level, size, hashes)):
                return level
        return len(self.levels)

    def __contains__(self, key: str) -> bool:
        return self.depth(key) % 2 == 1


def _mapped_keys(keys: DataFrame, fn: Callable[[str], Iterable[int]], out: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            yield pa.RecordBatch.from_arrays([pa.array([v for k in b.column(0).to_pylist() for v in fn(k)], pa.int64())], names=[out])

    return keys.mapInArrow(run, f"{out} bigint")


def _passing(keys: DataFrame, cascade: Cascade) -> DataFrame:
    """The keys that every filter so far lets through."""
    shared = keys.sparkSession.sparkContext.broadcast(cascade)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            c = shared.value
            yield b.filter(pa.array([c.depth(k) == len(c.levels) for k in b.column(0).to_pylist()], pa.bool_()))

    return keys.mapInArrow(run, "key string")


def build_cascade(listed: DataFrame, universe: DataFrame) -> Cascade:
    """The cascade that separates ``listed`` from the other keys of ``universe`` (columns ``key``).

    Null keys are ignored. The first filter takes 12 bits a listed key, and every later
    one holds a small share of the keys before it, so the whole is about two bytes a
    listed key. Only these bits reach the driver, set by set; the keys stay in Spark.
    """
    inside = stored(listed.where("key is not null").select("key").distinct(), "listed-keys")
    outside = stored(universe.where("key is not null").select("key").distinct().join(inside, "key", "left_anti"), "other-keys")
    cascade, turn = Cascade(), (inside, outside)
    while n := turn[0].count():
        per_key, hashes = FIRST if not cascade.levels else LATER
        level, size = len(cascade.levels), max(64, n * per_key)
        places = _mapped_keys(turn[0], lambda k: _places(k, level, size, hashes), "place")
        pieces = places.groupBy(F.floor(F.col("place") / PIECE).alias("piece")).agg(
            F.bitmap_construct_agg(F.col("place") % PIECE).alias("bits"))
        bits = bytearray(-(-size // PIECE) * PIECE // 8)
        for r in pieces.toLocalIterator():
            bits[r["piece"] * PIECE // 8:r["piece"] * PIECE // 8 + len(r["bits"])] = r["bits"]
        cascade.levels.append((bytes(bits), size, hashes))
        # What the new filter should stop but lets through is the next one's content.
        turn = stored(_passing(turn[1], cascade), "passing-keys"), turn[0]
    return cascade


def _url_keys(urls: DataFrame, lengths: tuple[int, ...]) -> DataFrame:
    """All distinct candidate keys of a column ``url``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys = {k for u in b.column(0).to_pylist() for k in candidate_keys(*split_url(u), lengths)}
            yield pa.RecordBatch.from_arrays([pa.array(sorted(keys), pa.string())], names=["key"])

    return urls.select("url").mapInArrow(run, "key string").distinct()


def judged_urls(urls: DataFrame, allow: Iterable[str], block: Iterable[str], listed: DataFrame) -> DataFrame:
    """Add ``host, path, rule, verdict`` to each row by its ``url``.

    A rule is a domain with the start of a path and fits subdomains, too; the longest
    one that fits decides. Without one a url is blocked if its host or a parent domain
    is ``listed`` (column ``key``, hosts). Existing columns of these names are replaced.
    """
    spark, rules = urls.sparkSession, {"allow": tuple(allow), "block": tuple(block)}
    lengths = tuple(sorted({len(r) - r.index("/") for kind in rules.values() for r in kind}))
    keys = stored(_url_keys(urls, lengths), "url-keys")
    filters = {verdict: build_cascade(spark.createDataFrame([(r,) for r in kind], "key string"), keys) for verdict, kind in rules.items()}
    filters["listed"] = build_cascade(listed, _url_keys(urls, (0,)))
    shared = spark.sparkContext.broadcast(filters)
    rest = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    at = rest.index("url")

    def judge(url: str | None) -> tuple:
        host, path = split_url(url)
        for key in candidate_keys(host, path, lengths):
            for verdict in rules:
                if key in shared.value[verdict]:
                    return host, path, key, verdict
        bad = any(k in shared.value["listed"] for k in candidate_keys(host, path, (0,)))
        return host, path, None, "block" if bad else "allow"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            columns = list(zip(*map(judge, b.column(at).to_pylist()))) or [()] * 4
            yield pa.RecordBatch.from_arrays([*b.columns, *(pa.array(c, pa.string()) for c in columns)],
                                             names=[*b.schema.names, "host", "path", "rule", "verdict"])

    kept = urls.select(*rest)
    schema = kept.limit(0).withColumns({c: F.lit(None).cast("string") for c in ("host", "path", "rule", "verdict")}).schema
    return kept.mapInArrow(run, schema)


def listed_names(spark: SparkSession) -> DataFrame:
    """The list beside this module as a table with the column ``name``."""
    lines = files(__package__).joinpath(LISTED_NAMES).read_text(encoding="utf-8").splitlines()
    return spark.createDataFrame([(x.strip(),) for x in lines if x.strip() and not x.startswith("#")], "name string")


def named_hosts(urls: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """The hosts and parent domains of a column ``url`` that ``names`` (column ``name``) lists.

    A name with a dot is a host. Any other is a word, which must be a whole part of the
    host between dots, hyphens and underscores. Without ``names``, ``listed_names`` is used.
    """
    names = listed_names(urls.sparkSession) if names is None else names
    names = stored(names.select(F.lower("name").alias("name")).where("name <> ''").distinct(), "names")
    host = F.regexp_replace("key", ":[0-9]*$", "")
    parts = _url_keys(urls, (0,)).select("key", F.explode(F.array_distinct(F.concat(F.array(host), F.split(host, "[._-]")))).alias("name"))
    return parts.join(small_side(names), "name", "left_semi").select("key").distinct()


def page_verdicts(spark: SparkSession, root: str, names: DataFrame | None = None) -> DataFrame:
    """Host, path, rule and verdict of every page; ``names`` as for ``named_hosts``."""
    urls = read(spark, root, "pages").select("page_id", "url")
    return judged_urls(urls, ALLOW, BLOCK, named_hosts(urls, names)).drop("url")
