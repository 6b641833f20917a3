"""Find and redact personal data with column expressions only.

Generous patterns propose spans, which may overlap. E-mail addresses, IPv4 addresses,
card numbers and phone numbers that pass their format checks are always kept. Other
proposals (long tokens and number groups) are kept if their form or the words before
them say that they are private. What is left is scored by boosted trees over the form of
the span and the words around it. The trees learn from the private spans of all documents
and from a sample of the others, and are then written out as one expression, so scoring
is an ordinary projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm.tables import read, set_aside, stored

#: Checked kinds in report order. The patterns match what their plainer forms would; possessive
#: repeats and look-behinds only keep long runs of one character class from being tried again.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Proposals to decide on: long tokens with a digit, and groups of at least seven digits, which an area code in brackets may precede.
PROPOSALS = {
    "secret": r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]{0,64}[0-9])[A-Za-z0-9_+/-]{16,}+",
    "number": r"(?<![0-9.+-])(?:\([0-9]{2,5}\)[\x20.-]?)?[0-9](?:[\x20.-]?[0-9]){6,}+",
}
KINDS = [*PATTERNS, *PROPOSALS]
CONTEXT = 24
OCTETS = r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(?:\.|\z)){4}\z"

SAMPLE_DOCUMENTS = 20_000
#: Spans of each class that the trees learn from at most.
CLASS_SPANS = 20_000
#: Parts that spans are dealt into by their text, and every which one is held out.
PARTS, HELD_OUT = 64, 4
WANTED_PRECISION = 0.95
SPANS = "array<struct<start:int,end:int,match:string,left:string,right:string>>"
FEATURES = ["chars", "digits", "capitals", "letters", "hex_run", "marks", "named", "quoted", "joined", "n_digits", "groups", "inner"]

#: Words before a number that tell what it is, in the languages of the corpora.
NUMBER_WORDS = {
    "identity": "ssn|social security|passport|identity|national id|tax id|taxpayer|driver'?s? licen[cs]e|ausweis|steuer-?id|passeport|pasaporte|dni|nie",
    "account": "account|acct|iban|card|routing|konto|kontonummer|compte|cuenta|tarjeta|carte|karte",
    "phone": "phone|telephone|tel|mobile|cell|fax|whatsapp|call|telefon|handy|téléphone|portable|teléfono|móvil",
}
#: What may stand between such a word and the number.
FILLERS = r"(?:[\x20.:=#\"'(-]|(?<![a-z])(?:me|us|at|on|is|no|nr|num|number|nummer|numéro|número|code)(?![a-z]))*\z"
#: Forms that tell by themselves: social security numbers, and ten digits written like a phone number.
IDENTITY_FORM = r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}\z"
PHONE_FORM = r"^(?:1[\x20.-])?(?:\([0-9]{3}\)[\x20.-]?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}\z"
#: Dates, which a time may follow. Eight digits in one run are a date unless the words before them say otherwise.
DATE_FORM = (r"^(?:(?:19|20)[0-9]{2}([\x20.-])(?:0?[1-9]|1[0-2])\1(?:0?[1-9]|[12][0-9]|3[01])"
             r"|(?:0?[1-9]|[12][0-9]|3[01])([\x20.-])(?:0?[1-9]|[12][0-9]|3[01])\2(?:19|20)[0-9]{2})(?:[\x20.-]+[0-9]{1,2}){0,3}\z")
PLAIN_DATE = r"^(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])\z"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    digits = _digits(match)
    n = F.length(digits)

    def value(i: Column) -> Column:
        d = F.ascii(F.substr(digits, i, F.lit(1))) - 48
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.when((n - i) % 2 == 1, twice).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), lambda a, i: a + value(i)) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    size = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(OCTETS)
    if kind == "card":
        return size.between(14, 19) & _luhn(match)
    if kind == "phone":
        return size.between(10, 15)
    return F.lit(True)


#: Long arrays are worked on in parts of so many entries.
PART = 128


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is worked out once, however often it is read there."""
    return F.transform(F.array(value), use)[0]


def _part_numbers(entries: Column) -> Column:
    return F.sequence(F.lit(0), F.floor(F.greatest(F.size(entries) - 1, F.lit(0)) / PART).cast("int"))


def _before(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each of an array of whole numbers, ``merge`` of all those before it, from 0 on.

    A fold that appends its results would copy all of them at each step. Here each part starts from one
    fold over the parts before it, so thousands of entries cost little more than their number.
    """
    def of_part(every: Column, no: Column) -> Column:
        given = F.struct(F.aggregate(F.slice(every, 1, no * PART), F.lit(0), merge).alias("so_far"),
                         F.slice(every, no * PART + 1, PART).alias("own"))
        return _let(given, lambda x: F.transform(x["own"], lambda _, i: F.aggregate(F.slice(x["own"], 1, i), x["so_far"], merge)))

    return _let(numbers, lambda every: F.flatten(F.transform(_part_numbers(every), lambda no: of_part(every, no))))


def _spans(kind: str, body: Column, found: Column) -> Column:
    """The places of all matches: what lies between them tells where each one starts."""
    between = F.split(body, PATTERNS.get(kind) or PROPOSALS[kind], -1)
    # There is one more gap than there are matches, so the last entry has no match.
    pairs = F.arrays_zip(found.alias("match"), between.alias("gap"), F.slice(between, 2, 2**31 - 1).alias("next"))

    def span(pair: Column, at: Column) -> Column:
        start = at + F.length(pair["gap"])
        return F.struct(start.alias("start"), (start + F.length(pair["match"])).alias("end"), pair["match"].alias("match"),
                        F.right(pair["gap"], F.lit(CONTEXT)).alias("left"), F.left(pair["next"], F.lit(CONTEXT)).alias("right"))

    size = lambda pair: F.length(pair["gap"]) + F.coalesce(F.length(pair["match"]), F.lit(0))
    spans = _let(pairs, lambda x: F.zip_with(x, _before(F.transform(x, size), lambda a, b: a + b), span))
    return F.when(F.size(found) > 0, F.filter(spans, lambda s: s["match"].isNotNull() & _valid(kind, s["match"])))


#: A cheap test that a text may hold the kind at all.
HINTS = {"email": lambda t: t.contains("@"), "ip": lambda t: t.rlike(r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"),
         "phone": lambda t: t.contains("+")}


def proposals(docs: DataFrame, text: str = "text", kinds: Iterable[str] = KINDS) -> DataFrame:
    """Add one array of spans per kind, named ``_<kind>``; offsets count code points. Null where there are none."""
    body = F.coalesce(F.col(text), F.lit(""))
    every = {k: PATTERNS.get(k) or PROPOSALS[k] for k in kinds}
    hinted = lambda k, found: F.when(HINTS[k](body), found) if k in HINTS else found
    matches = docs.withColumns({f"_{k}": hinted(k, F.regexp_extract_all(body, F.lit(p), F.lit(0))) for k, p in every.items()})
    return matches.withColumns({f"_{k}": _spans(k, body, F.col(f"_{k}")) for k in every})


def _features(s: Column) -> list[Column]:
    match, n = s["match"], F.length(s["match"])
    share = lambda keep: F.length(F.regexp_replace(match, f"[^{keep}]", "")) / n
    flag = lambda c: c.cast("double")
    return [n.cast("double"), share("0-9"), share("A-Z"), share("A-Za-z"), flag(match.rlike("[0-9a-f]{12,}")), share("_+/.\\x20-"),
            flag(s["left"].rlike(r"(?i)(?:key|token|secret|pass|card|phone|tel|id)[a-z]*[\x20:=\"']*\z")),
            flag(s["left"].rlike("[\"']\\z")), flag(s["left"].rlike(r"[=:/]\x20?[\"']?\z")),
            F.length(_digits(match)).cast("double"), F.size(F.split(match, "[^0-9]+")).cast("double"),
            flag(s["left"].rlike(r"[\p{L}_]\z"))]


def _evidence(s: Column) -> Column:
    """Why a span is certainly private, or null.

    Credentials are tokens assigned to a credential name or with a well-known key prefix.
    Numbers are private by the words before them or by their form, unless they are dates.
    """
    match, left = s["match"], s["left"]
    credential = (left.rlike(r"(?i)(?:key|token|secret|password|pwd)\x20?[=:]\x20?[\"']?\z")
                  | match.rlike(r"^(?:AKIA|ghp_|sk-|xox)[A-Za-z0-9_-]{12,}"))
    number = match.rlike(r"^[0-9(][0-9\x20().-]*\z") & ~match.rlike(DATE_FORM)
    told = {kind: left.rlike(rf"(?iu)(?<!\p{{L}})(?:{words}){FILLERS}") for kind, words in NUMBER_WORDS.items()}
    size = F.length(_digits(match))
    return (F.when(credential, "credential").when(~number, None)
            .when(told["identity"] | match.rlike(IDENTITY_FORM), "identity")
            .when(told["account"], "account")
            .when(size.between(7, 15) & (told["phone"] | match.rlike(PHONE_FORM)), "phone")
            .when(size.between(14, 19), F.when(_luhn(match), "account")))


def _national(s: Column) -> Column:
    """An international phone number as it is written at home: without country code, also with blanks only, and in one run of digits."""
    home = F.regexp_replace(s["match"], r"^\+[0-9]{1,3}[\x20.-]*", "")
    forms = [home, F.trim(F.regexp_replace(home, "[^0-9]+", " ")), _digits(home)]
    return F.filter(F.array(*[s.withField("match", f) for f in forms]), lambda x: F.length(_digits(x["match"])) >= 7)


class SpanScorer:
    """Boosted trees as one column expression, with the threshold that held-out spans called for.

    With ``evident``, spans that are certainly private are selected whatever their score.
    """

    def __init__(self, model: GBTClassificationModel | None = None, threshold: float = float("inf"), evident: bool = False):
        self.threshold, self.evident = threshold, evident
        self.trees = [(w, t._call_java("rootNode")) for w, t in zip(model.treeWeights, model.trees)] if model else []

    def score(self, features: list[Column]) -> Column:
        def walk(node) -> Column:
            if node.subtreeDepth() == 0:
                return F.lit(float(node.prediction()))
            split = node.split()
            return F.when(features[split.featureIndex()] <= float(split.threshold()), walk(node.leftChild())).otherwise(walk(node.rightChild()))

        return sum((F.lit(float(w)) * walk(root) for w, root in self.trees), F.lit(0.0))

    def selects(self, s: Column) -> Column:
        certain = _evidence(s).isNotNull() if self.evident else F.lit(False)
        known = reduce(or_, (s["match"].rlike(p) for p in (DATE_FORM, PLAIN_DATE, OCTETS)))  # dates are harmless, addresses have a kind
        return certain | (~known & (self.score(_features(s)) >= self.threshold)) if self.trees else certain


def _examples(docs: DataFrame, share: float) -> DataFrame:
    """Spans ``s`` with their class: the private ones of all documents, the ``other`` ones of a share of them.

    International phone numbers serve as examples of national ones. Each private span is
    also learned without the words before it, so that its form alone can tell. Addresses
    and parts of phone numbers, which are found as such, are no examples.
    """
    found = proposals(docs.select("text", (F.rand(7) < share).alias("drawn")), kinds=["phone", *PROPOSALS])
    none = F.array().cast(SPANS)
    proposed = F.filter(F.concat(*[F.coalesce(f"_{k}", none) for k in PROPOSALS]),
                        lambda s: ~s["match"].rlike(OCTETS) & ~s["left"].rlike(r"\+[0-9][\x20().0-9-]*\z"))
    given = F.transform(proposed, lambda s: F.struct(_evidence(s).alias("class"), s.alias("s")))
    phones = F.transform(F.flatten(F.transform(F.coalesce("_phone", none), _national)), lambda s: F.struct(F.lit("phone").alias("class"), s.alias("s")))
    spans = found.select("drawn", F.explode(F.concat(given, phones)).alias("e")).select("drawn", "e.*").where("drawn or class is not null")
    bare = F.col("s").withField("left", F.lit(" "))
    return spans.select(F.coalesce("class", F.lit("other")).alias("class"),
                        F.explode(F.when(F.col("class").isNull(), F.array("s")).otherwise(F.array("s", bare))).alias("s"))


def _held_out(sizes: dict[str, dict[int, int]]) -> dict[str, tuple[list[int], list[int]]]:
    """For each class the parts to learn from and those held out. A class of a single part serves as both."""
    parts = {c: sorted(n) for c, n in sizes.items()}
    return {c: ([p for i, p in enumerate(of) if i % HELD_OUT] or of, of[::HELD_OUT]) for c, of in parts.items()}


def fit_scorer(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> SpanScorer:
    """Fit the trees on the private spans of all documents and the others of about ``sample`` documents.

    Both sides weigh the same, and so does each class of private spans, so that the result
    does not depend on how rare they are. About three quarters of each class train the
    trees. On the others, the lowest score from which ``WANTED_PRECISION`` of the weight is
    private becomes the threshold. Without spans of both sides only evidence selects.
    """
    share = min(1.0, sample / max(docs.count(), 1))
    s = F.col("s")
    rows = stored(_examples(docs, share).select("class", F.pmod(F.xxhash64("s.match"), F.lit(PARTS)).cast("int").alias("part"), F.rand(11).alias("draw"),
                                                *[c.alias(n) for n, c in zip(FEATURES, _features(s))]), "spans")
    counts = {r["class"]: r["n"] for r in rows.groupBy("class").agg(F.count("*").alias("n")).collect()}
    if len(counts) < 2 or "other" not in counts:
        return SpanScorer(evident=True)
    by_class = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), F.col("class"))
    rows = rows.where(F.col("draw") < by_class({c: CLASS_SPANS / n for c, n in counts.items()}))
    sizes: dict[str, dict[int, int]] = {}
    for r in rows.groupBy("class", "part").agg(F.count("*").alias("n")).collect():  # at most PARTS rows a class
        sizes.setdefault(r["class"], {})[r["part"]] = r["n"]
    folds = _held_out(sizes)

    def fold(no: int) -> DataFrame:
        total = {c: sum(sizes[c][p] for p in parts[no]) for c, parts in folds.items()}
        weight = {c: sum(total.values()) / 2 / n / (1 if c == "other" else len(total) - 1) for c, n in total.items()}
        chosen = reduce(or_, ((F.col("class") == c) & F.col("part").isin(parts[no]) for c, parts in folds.items()))
        return rows.where(chosen).withColumns({"label": (F.col("class") != "other").cast("double"), "weight": by_class(weight)})

    train = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(fold(0))
    model = GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=8, maxDepth=3, seed=7).fit(train)
    scorer = SpanScorer(model, evident=True)
    held = fold(1).groupBy(F.round(scorer.score([F.col(n) for n in FEATURES]), 3).alias("score")).agg(
        F.sum(F.col("label") * F.col("weight")).alias("private"), F.sum("weight").alias("n"))
    private = total = 0
    for r in sorted(held.collect(), key=lambda r: -r["score"]):  # one row per distinct score of a few small trees
        private, total = private + r["private"], total + r["n"]
        if private >= WANTED_PRECISION * total:
            scorer.threshold = r["score"] - 0.0005
    return scorer


def _place(no: int, kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(s["start"].alias("start"), F.lit(no).alias("kind_no"), s["end"].alias("end"), F.lit(kind).alias("kind"))


def personal_spans(docs: DataFrame, scorer: SpanScorer, out: str = "spans") -> DataFrame:
    """Add ``out``: an array of (start, kind_no, end, kind), sorted, for each whole text.

    Checked kinds are complete; selected proposals may overlap them. A null or empty
    text has no spans. An existing column ``out`` is replaced; all others stay.
    """
    chosen = []
    for no, kind in enumerate(KINDS):
        found = F.col(f"_{kind}")
        if kind in PROPOSALS:
            found = F.filter(found, scorer.selects)
        chosen.append(F.coalesce(F.transform(found, _place(no, kind)), F.array().cast("array<struct<start:int,kind_no:int,end:int,kind:string>>")))
    docs, back = set_aside(docs.drop(out), [f"_{k}" for k in KINDS])
    found = proposals(docs).withColumn(out, F.sort_array(F.concat(*chosen)))
    return found.drop(*[f"_{k}" for k in KINDS]).withColumnsRenamed(back)


def redacted(docs: DataFrame, scorer: SpanScorer) -> DataFrame:
    """``docs`` with every personal span of ``text`` replaced by its kind in brackets; null texts stay null.

    Where spans overlap, the first one names the replacement and all are covered. All other columns stay.
    """
    text, ends = F.col("text"), F.transform("_spans", lambda s: s["end"])
    piece = lambda s, after: F.struct(after.alias("after"), s["start"].alias("start"), s["kind"].alias("kind"))
    pieces = F.filter(F.zip_with("_spans", _before(ends, lambda a, b: F.greatest(a, b)), piece), lambda p: p["start"] >= p["after"])

    def written(part: Column) -> Column:
        """The text of one part of the pieces. It is cut out once, so that a piece is sought in it and not in the whole text."""
        first = part[0]["after"]
        own = lambda body, p: F.concat(F.substr(body, p["after"] - first + 1, p["start"] - p["after"]), F.lit("["), p["kind"], F.lit("]"))
        return _let(F.substr(text, first + 1, F.element_at(part, -1)["start"] - first),
                    lambda body: F.array_join(F.transform(part, lambda p: own(body, p)), ""))

    parts = _let(pieces, lambda every: F.transform(F.transform(_part_numbers(every), lambda no: F.slice(every, no * PART + 1, PART)), written))
    clean = F.concat(F.array_join(parts, ""), F.substr(text, F.array_max(ends) + 1, F.length(text)))
    rows, back = set_aside(docs, ["_spans"])
    return (personal_spans(rows, scorer, out="_spans").withColumn("text", F.when(F.size("_spans") > 0, clean).otherwise(text))
            .drop("_spans").withColumnsRenamed(back).select(*docs.columns))


def private_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts, places and digest of the personal data of every document."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("spans", lambda s: s["kind_no"] < len(PATTERNS))

    def count(no: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind_no"] == no)).cast("bigint")

    return personal_spans(docs, fit_scorer(docs)).select(
        "doc_id", *[count(no).alias(f"n_{kind}") for no, kind in enumerate(PATTERNS)],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
