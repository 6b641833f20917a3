"""Quality rules: text statistics, and robust multivariate outliers among them.

Every step is a column expression or an aggregate. Statistics of a text are turned into
a small vector. For each language and source a minimum-covariance-determinant estimate
is found by concentration steps: keep the three quarters of the vectors that lie closest,
take their mean and covariance, measure all distances anew, repeat. Texts whose
Mahalanobis distance is beyond the threshold are rejected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.tables import SPACE, read, small_side, stored

FEATURES = ("word_length", "symbols", "repeats", "lines")
#: Smallest standard deviation of each feature, so that a group of very even texts tolerates small differences.
LEAST_DEVIATION = (0.04, 0.08, 0.08, 0.12)
#: Median of the squared distance under a normal distribution with four features.
MEDIAN_DISTANCE = 3.357
CUTOFF = 60.0
CORE_SHARE = 0.75
STEPS = 4
#: A group with fewer vectors is judged by the estimate of its whole language, and a smaller language by that of the whole table.
LEAST_ROWS = 200
#: Fewer vectors than five a feature give no estimate at all.
LEAST_TABLE = 5 * len(FEATURES)


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace each whole text by its word and line counts; a null text has none.

    ``n_repeat_words`` counts the words inside three-word windows that occur at least
    twice in the text. Windows are compared by the upper bits of their 64-bit hash,
    which leaves over 40 bits for texts of a million words.
    """
    shown = [c for c in docs.columns if c != text and c not in {"n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines"}]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    one = docs.select(*shown, F.filter(F.split(body, SPACE + "+"), lambda w: w != "").alias("_words"), lines.alias("_lines"),
                      (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))).cast("bigint").alias("n_symbols"))
    one = one.select(*shown, "_words", "n_symbols", F.size("_words").cast("bigint").alias("n_words"),
                     F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
                     F.size("_lines").cast("bigint").alias("n_lines"),
                     (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"))
    # A window is its hash with the position in the low bits, so equal windows are neighbours once sorted.
    low = F.pow(F.lit(2), F.length(F.bin("n_words"))).cast("bigint") - 1
    word = lambda i: F.get("_words", i)
    window = lambda i: F.coalesce(F.xxhash64(word(i), word(i + 1), word(i + 2)).bitwiseAND(F.bitwise_not(low)).bitwiseOR(i.cast("bigint")),
                                  F.lit(0).cast("bigint"))
    stats = [*shown, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_lines"]
    two = one.select(*stats, low.alias("_low"), F.when(F.col("n_words") > 2, F.sort_array(F.transform(
        F.sequence(F.lit(0), (F.col("n_words") - 3).cast("int")), window))).otherwise(F.array().cast("array<bigint>")).alias("_windows"))
    same = lambda x, y: F.coalesce(x.bitwiseXOR(y) <= F.col("_low"), F.lit(False)) & (x.bitwiseXOR(y) >= 0)
    repeated = F.filter("_windows", lambda x, i: same(x, F.get("_windows", i + 1)) | ((i > 0) & same(x, F.get("_windows", i - 1))))
    three = two.select(*stats, F.sort_array(F.transform(repeated, lambda x: F.coalesce(
        x.bitwiseAND(F.col("_low")), F.lit(0).cast("bigint")))).alias("_at"))
    covered = F.transform("_at", lambda x, i: F.least(F.lit(3).cast("bigint"), x - F.when(i > 0, F.get("_at", i - 1)).otherwise(-3)))
    return three.select(*stats, F.aggregate(covered, F.lit(0).cast("bigint"), lambda a, x: a + x).alias("n_repeat_words"))


def _vector() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words),
            F.sqrt(F.col("n_symbols") / words),
            F.sqrt(F.col("n_repeat_words") / words),
            F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)))]


def _cholesky(groups: DataFrame) -> DataFrame:
    """Add the lower triangle ``l_i_j`` of each group's covariance ``c_i_j``."""
    for i in range(len(FEATURES)):
        for j in range(i + 1):
            rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}"), range(j), F.col(f"c_{i}_{j}"))
            value = F.sqrt(F.greatest(rest, F.lit(LEAST_DEVIATION[i] ** 2))) if i == j else rest / F.col(f"l_{j}_{j}")
            groups = groups.withColumn(f"l_{i}_{j}", value)
    return groups.drop(*[f"c_{i}_{j}" for i in range(len(FEATURES)) for j in range(i + 1)])


def _with_distance(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Add the squared Mahalanobis distance of each vector to its group, by forward substitution."""
    out = rows.join(small_side(groups), ["_lang", "_source"])
    for i in range(len(FEATURES)):
        rest = reduce(lambda a, k: a - F.col(f"l_{i}_{k}") * F.col(f"z_{k}"), range(i), F.col(f"x_{i}") - F.col(f"m_{i}"))
        out = out.withColumn(f"z_{i}", rest / F.col(f"l_{i}_{i}"))
    return out.withColumn("distance", sum((F.col(f"z_{i}") ** 2 for i in range(len(FEATURES))), F.lit(0.0)))


def _moments(rows: DataFrame) -> DataFrame:
    d = range(len(FEATURES))
    return _cholesky(rows.groupBy("_lang", "_source").agg(
        *[F.avg(f"x_{i}").alias(f"m_{i}") for i in d],
        *[F.covar_pop(f"x_{i}", f"x_{j}").alias(f"c_{i}_{j}") for i in d for j in range(i + 1)]))


def _memberships(fit: DataFrame) -> DataFrame:
    """For each language and source (``of_lang, of_source``) the groups whose estimates its texts count for.

    These are its own group, the whole language and the whole table (``*``), each if
    anything is judged by it. ``judges`` marks the one that judges these texts.
    """
    sizes = stored(fit.groupBy("_lang", "_source").agg(F.count("*").alias("n")), "sizes")
    languages = sizes.groupBy("_lang").agg(F.sum("n").alias("n_lang"), (F.min("n") < LEAST_ROWS).alias("sparse"))
    table = languages.agg((F.min("n_lang") < LEAST_ROWS).alias("rare"))
    level = F.when(F.col("n_lang") < LEAST_ROWS, 2).when(F.col("n") < LEAST_ROWS, 1).otherwise(0)
    group = lambda no, lang, source, used: F.when(used, F.struct(lang.alias("_lang"), source.alias("_source"), (level == no).alias("judges")))
    groups = F.array_compact(F.array(
        group(0, F.col("_lang"), F.col("_source"), level == 0),
        group(1, F.col("_lang"), F.lit("*"), F.col("sparse") & (F.col("n_lang") >= LEAST_ROWS)),
        group(2, F.lit("*"), F.lit("*"), F.col("rare"))))
    return stored(sizes.join(languages, "_lang").crossJoin(F.broadcast(table)).select(
        F.col("_lang").alias("of_lang"), F.col("_source").alias("of_source"), F.explode(groups).alias("group")).select("of_lang", "of_source", "group.*"), "groups")


def judged(docs: DataFrame, cutoff: float = CUTOFF) -> DataFrame:
    """Add statistics, ``base_failed``, ``distance`` and ``kept`` to each document.

    ``base_failed`` marks texts of under 50 words or with over half of their words in
    repeated windows. The others are measured against the texts of their language and
    source, small groups against those of the whole language or table. Null languages and
    sources form groups of their own. A table of under ``LEAST_TABLE`` such texts rejects
    none of them by distance.
    """
    stats = text_statistics(docs).withColumn(
        "base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    stats = stored(stats.select("*", *[x.alias(f"x_{i}") for i, x in enumerate(_vector())]), "statistics")
    named = stats.withColumns({f"_{c}": F.coalesce(F.concat(F.lit("="), c), F.lit("null")) for c in ("lang", "source")})
    fit = named.where("not base_failed")
    at = (F.col("_lang") == F.col("of_lang")) & (F.col("_source") == F.col("of_source"))
    rows = fit.join(small_side(_memberships(fit).withColumnsRenamed({"_lang": "to_lang", "_source": "to_source"})), at)
    rows = rows.drop("_lang", "_source", "of_lang", "of_source").withColumnsRenamed({"to_lang": "_lang", "to_source": "_source"})
    d = range(len(FEATURES))
    # The first centre is the median of each feature, the first spread its middle half.
    quartiles = rows.groupBy("_lang", "_source").agg(*[F.percentile_approx(f"x_{i}", [0.25, 0.5, 0.75]).alias(f"q_{i}") for i in d])
    groups = stored(_cholesky(quartiles.select("_lang", "_source", *[F.col(f"q_{i}")[1].alias(f"m_{i}") for i in d], *[
        (((F.col(f"q_{i}")[2] - F.col(f"q_{i}")[0]) / 1.35) ** 2 if i == j else F.lit(0.0)).alias(f"c_{i}_{j}")
        for i in d for j in range(i + 1)])), "estimate")
    for _ in range(STEPS):
        near = _with_distance(rows, groups)
        core = near.groupBy("_lang", "_source").agg(F.percentile_approx("distance", CORE_SHARE).alias("edge"))
        core = near.join(small_side(stored(core, "edges")), ["_lang", "_source"]).where("distance <= edge")
        groups = stored(_moments(core), "estimate")
    far = _with_distance(rows, groups)
    # The core is narrower than the whole group; its median distance says by how much.
    middle = far.groupBy("_lang", "_source").agg(F.percentile_approx("distance", 0.5).alias("median"), F.count("*").alias("n"))
    far = far.join(small_side(stored(middle, "medians")), ["_lang", "_source"]).withColumn(
        "distance", F.col("distance") / F.greatest(F.col("median") / MEDIAN_DISTANCE, F.lit(1.0)))
    kept = far.where("judges").withColumn("kept", (F.col("distance") <= cutoff) | (F.col("n") < LEAST_TABLE))
    failed = stats.where("base_failed").withColumns({"distance": F.lit(None).cast("double"), "kept": F.lit(False)})
    return kept.select(*failed.columns).unionByName(failed).drop(*[f"x_{i}" for i in d])


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = read(spark, root, "documents").select("doc_id", "lang", "source", "text")
    return judged(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept", "distance")
