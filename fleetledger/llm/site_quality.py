"""Document quality from a text classifier and from the sites that documents come from.

A logistic model reads each text: which telling words and beginnings of words it has, and how
it is built (share of symbols, capitals, distinct words and words said twice running, size). It is fitted on a bounded sample of labelled
documents. Its evidence is then combined with where a document stands. Sites, and the
sections of a site, have a rate of bad documents each. A site's rate is shrunk toward the
rate of all documents and a section's toward its site, the more so the fewer documents it
has; how strongly is estimated from how much rates differ (empirical Bayes).
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.tables import map_column, read, set_aside, small_side, stored

#: Labelled documents that the text model is fitted on, at most (about).
SAMPLE_DOCUMENTS = 20_000
#: Words and traits that the model may use.
MODEL_FEATURES = 400
LEAST_DOCUMENTS = 8
PENALTY = 0.1
#: Letters of a longer word that stand for all its endings.
STEM = 5
SURE = 1e-4

_WORD = re.compile(r"[^\W\d_]+")
_SYMBOLS, _CAPITALS = b"#*$%&|<>!", bytes(range(65, 91))


def traits(text: str | None) -> tuple[set[str], list[str]]:
    """The distinct lower-case words and word beginnings of a text, and marks for how it is built."""
    raw = (text or "").encode()
    words = _WORD.findall((text or "").lower())
    distinct, size = set(words), max(len(raw), 1)
    share = lambda chars: len(raw) - len(raw.translate(None, chars))
    step = lambda x: int(1000 * x).bit_length()
    again = sum(map(str.__eq__, words, words[1:])) / max(len(words), 1)
    stems = {w[:STEM] + "-" for w in distinct if len(w) > STEM}
    return distinct | stems, [f"#symbols {step(share(_SYMBOLS) / size)}", f"#capitals {step(share(_CAPITALS) / size)}",
                      f"#distinct {int(10 * len(distinct) / max(len(words), 1))} of {min(len(words).bit_length(), 12)}",
                      f"#words {min(len(words).bit_length(), 8)}", f"#again {int(20 * again).bit_length()}"]


class TextModel:
    """Log-odds of a bad document: an intercept and a weight for each feature that is present."""

    def __init__(self, intercept: float = 0.0, weights: dict[str, float] | None = None):
        self.intercept, self.weights = intercept, weights or {}
        self.names = frozenset(self.weights)

    def features(self, text: str | None) -> list[str]:
        words, marks = traits(text)
        return [*(words & self.names), *(m for m in marks if m in self.names)]

    def probabilities(self, texts: list[str | None]) -> list[float]:
        odds = np.array([self.intercept + sum(map(self.weights.__getitem__, self.features(t))) for t in texts])
        return np.clip(1 / (1 + np.exp(-np.clip(odds, -30, 30))), SURE, 1 - SURE).tolist()


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the first column is the intercept."""
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], PENALTY)
    ridge[0] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (y - p) - ridge * w)
        w += step
        if abs(step).max() < 1e-6:
            break
    return w


def fit_text_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> TextModel:
    """Fit on about ``sample`` labelled documents at most; bad are those of low quality and toxic ones.

    Labels are ``doc_id, quality, toxic``; rows with a null are left out, and a document
    with several labels is bad if one says so. Without both classes every text is even odds.
    """
    marks = labels.where("doc_id is not null and quality is not null and toxic is not null").groupBy("doc_id").agg(
        F.max(((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")).alias("bad"))
    marks = marks.sample(min(1.0, sample / max(marks.count(), 1)), seed=11)
    rows = docs.select("doc_id", "text").join(small_side(stored(marks, "labels")), "doc_id").select("text", "bad")
    rows = stored(rows, "labelled")

    def features(texts: pa.Array) -> tuple[list[str]]:
        return ([" \n".join([*w, *m]) for w, m in map(traits, texts.to_pylist())],)

    seen = map_column(rows, "text", {"found": "string"}, lambda: features).select("bad", F.explode(F.split("found", " \n")).alias("feature"))
    totals = {r["bad"]: r["n"] for r in rows.groupBy("bad").agg(F.count("*").alias("n")).collect()}
    if len(totals) < 2:
        return TextModel()
    good, bad = totals[0], totals[1]
    counts = seen.groupBy("feature").agg(F.sum("bad").alias("b"), F.count("*").alias("n")).where(F.col("n") >= LEAST_DOCUMENTS)
    expected = F.col("n") * bad / (good + bad)
    # Words count against a text, never for it; how it is built may do both.
    telling = counts.where((F.col("b") > expected) | F.col("feature").startswith("#")).withColumn("gain", (F.col("b") - expected) ** 2 / expected / (1 - F.col("n") / (good + bad + 1)))
    names = [r["feature"] for r in telling.orderBy(F.desc("gain"), "feature").limit(MODEL_FEATURES).collect()]
    chosen, place = TextModel(0.0, dict.fromkeys(names, 0.0)), {n: i + 1 for i, n in enumerate(names)}

    def present(texts: pa.Array) -> tuple[list[str]]:
        return ([",".join(str(place[f]) for f in chosen.features(t)) for t in texts.to_pylist()],)

    sparse = map_column(rows, "text", {"found": "string"}, lambda: present).select("bad", "found").collect()
    x = np.zeros((len(sparse), len(names) + 1), dtype=np.float32)
    x[:, 0] = 1
    for i, r in enumerate(sparse):
        x[i, [int(k) for k in r["found"].split(",") if k]] = 1
    w = _logistic(x, np.array([r["bad"] for r in sparse], dtype=float))
    return TextModel(float(w[0]), dict(zip(names, w[1:].tolist())))


def _strength(rate: str, prior: Column, n: str) -> Column:
    """How many documents a prior counts for, from how far group rates differ beyond chance (method of moments).

    Groups with more documents weigh more. Rates that differ no more than chance give a strong prior.
    """
    weight = F.col(n)
    spread = F.sum(weight * (F.col(rate) - prior) ** 2) / F.sum(weight)
    chance = F.sum(prior * (1 - prior)) / F.sum(weight)
    between = F.greatest(spread - chance, F.lit(1e-6))
    return F.greatest(F.avg(prior * (1 - prior)) / between - 1, F.lit(1.0))


def site_rates(scored: DataFrame, site: str, section: str) -> DataFrame:
    """Per site and section: the sums and prior strengths that a document's own prior is made of.

    Sites and sections are compared as they are; nulls form one of their own.
    """
    parts = stored(scored.groupBy(F.col(site).alias("_site"), F.col(section).alias("_section")).agg(
        F.sum("evidence").alias("bad"), F.count("*").alias("n")), "sections")
    sites = parts.groupBy("_site").agg(F.sum("bad").alias("site_bad"), F.sum("n").alias("site_n"))
    total = parts.agg((F.sum("bad") / F.sum("n")).alias("rate")).first()["rate"] or 0.5
    at_site = sites.withColumn("rate", F.col("site_bad") / F.col("site_n"))
    k_site = at_site.agg(_strength("rate", F.lit(total), "site_n").alias("k")).first()["k"] or 1.0
    sites = sites.withColumn("site_rate", (F.col("site_bad") + k_site * total) / (F.col("site_n") + k_site))
    both = parts.join(sites.withColumnRenamed("_site", "_of"), F.col("_site").eqNullSafe(F.col("_of"))).drop("_of")
    k_part = both.withColumn("rate", F.col("bad") / F.col("n")).agg(_strength("rate", F.col("site_rate"), "n").alias("k")).first()["k"] or 1.0
    return stored(both.select("_site", "_section", "bad", "n", "site_rate", F.lit(float(k_part)).alias("k"),
                              F.lit(float(total)).alias("overall")), "sites")


def judged(docs: DataFrame, model: TextModel, site: str = "source", section: str = "lang", with_text: bool = True) -> DataFrame:
    """Add ``evidence`` (the text model's probability), ``p_bad`` (with the site's part) and ``kept``.

    Each text is scored once and stored with its evidence (``with_text=False`` leaves the text
    out), since the rates of all sites must be known before any document is judged. A document's own evidence is taken out of its section's rate before it is judged by
    that rate. Null texts are judged as empty. Documents that are more likely bad than not
    are rejected.
    """
    docs = docs.select(*[c for c in docs.columns if c not in ("evidence", "p_bad", "kept")])
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = map_column(docs, "text", {"evidence": "double"}, lambda: lambda t: (shared.value.probabilities(t.to_pylist()),))
    scored = stored(scored if with_text else scored.drop("text"), "evidence")
    rates = site_rates(scored, site, section)
    odds = lambda p: F.log(p / (1 - p))
    prior = (F.greatest(F.col("bad") - F.col("evidence"), F.lit(0.0)) + F.col("k") * F.col("site_rate")) / (F.col("n") - 1 + F.col("k"))
    prior = F.least(F.greatest(prior, F.lit(SURE)), F.lit(1 - SURE))
    sure = F.least(F.greatest(F.col("overall"), F.lit(SURE)), F.lit(1 - SURE))
    at = scored[site].eqNullSafe(rates["_site"]) & scored[section].eqNullSafe(rates["_section"])
    logit = odds(F.col("evidence")) + odds(prior) - odds(sure)
    return (scored.join(small_side(rates), at, "left").withColumn("p_bad", 1 / (1 + F.exp(-logit)))
            .withColumn("kept", F.col("p_bad") <= 0.5).select(*scored.columns, "p_bad", "kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the documents that are rejected."""
    rows, back = set_aside(docs, ["evidence", "p_bad", "kept"])
    return judged(rows, fit_text_model(docs, labels)).where("kept").drop("evidence", "p_bad", "kept").withColumnsRenamed(back).select(*docs.columns)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Evidence, posterior and verdict of every document."""
    docs = read(spark, root, "documents").select("doc_id", "source", "lang", "text")
    return judged(docs, fit_text_model(docs, read(spark, root, "labels")), with_text=False)
