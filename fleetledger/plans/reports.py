"""Cost classes and the monthly report tables built on the leased ledger.

Every table is an aggregate of the leased lines of the period, labelled with
reporting wagon types and reporting owners from the hand-kept sheets. Totals
come from their own global aggregates, so they exist on empty input.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.config import DEFAULT, ReportConfig
from fleetledger.functions import null_safe_not_in, word_prefix_match
from fleetledger.operators.lookup import checked, unique_lookup
from fleetledger.operators.totals import (conditional_sum, crosstab_measures, money, stack_rows, sums_with_total,
                                          with_total, zero)
from fleetledger.plans.ledger import ENRICHMENT_CTES as _ENRICHMENT_CTES
from fleetledger.plans.ledger import Enrichment, all_periods_predicate, enrich
from fleetledger.sinks import stored
from fleetledger.sources import TableSource

CLASSES = ("receipt", "planned", "current", "prep")
WRITEOFF_CLASSES = ("planned", "current", "prep")
SUMMARY_BASE = ("prep", "current_writeoff", "current_receipt", "planned_writeoff", "planned_receipt")
SUMMARY_MEASURES = SUMMARY_BASE + ("current_net", "current_and_prep", "planned_net", "total")
STATEMENT_MEASURES = ("prep", "current_writeoff", "current_receipt", "planned_writeoff", "planned_receipt",
                      "current_net", "planned_net", "total")


# ---------------------------------------------------------------- classification

def cost_class(cfg: ReportConfig = DEFAULT) -> Column:
    """The line's cost class by the account and work-type rules, NULL when none applies.

    The classes cannot overlap: receipts have accounts of their own and the
    other three share no work type. Missing cost centres and offset accounts
    are allowed, as in the source rules.
    """
    acc, wt = F.col("account"), F.col("work_type")
    centre_ok = null_safe_not_in(F.col("cost_centre"), cfg.excluded_cost_centres)
    receipt = acc.isin(*cfg.receipt_accounts) & wt.isin(*cfg.receipt_work_types)
    planned = (wt.isin(*cfg.planned_work_types) & centre_ok
               & (acc.isin(*cfg.planned_accounts)
                  | (acc.isin(*cfg.planned_offset_accounts)
                     & ~F.col("offset_account").eqNullSafe(F.lit(cfg.excluded_offset_account)))))
    current = wt.isin(*cfg.current_work_types) & centre_ok & acc.isin(*cfg.current_accounts)
    prep = acc.isin(*cfg.prep_accounts) & wt.isin(*cfg.prep_work_types) & F.col("report_item").isin(
        *cfg.prep_report_items)
    return (F.when(receipt, "receipt").when(planned, "planned").when(current, "current")
            .when(prep, "prep"))


def classify(lines: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    return lines.withColumn("cost_class", cost_class(cfg))


def not_uninvoiced(cfg: ReportConfig = DEFAULT) -> Column:
    """False only for lines whose account text is exactly the uninvoiced-works text."""
    return ~F.col("account_name").eqNullSafe(F.lit(cfg.uninvoiced))


# ---------------------------------------------------------------- reporting labels

def with_report_type(lines: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``report_type``: the type's reporting group from the type sheet, else the type."""
    rt = unique_lookup(types, "wagon_type", "report_type", "type_lookup")
    return (lines.join(rt, "wagon_type", "left")
            .withColumn("report_type", F.coalesce(checked("report_type", "type_lookup", "wagon_type"),
                                                  F.col("wagon_type")))
            .drop("report_type__conflict"))


def with_report_owner(lines: DataFrame, counterparties: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add ``report_owner``: the group name for owners with a group prefix, else the
    contract's counterparty from the sheet, else the owner."""
    cp = unique_lookup(counterparties, "contract_no", "report_owner", "counterparties")
    return (lines.join(cp, "contract_no", "left")
            .withColumn("report_owner",
                        F.when(word_prefix_match(F.col("owner"), cfg.group_prefixes), F.lit(cfg.group_name))
                        .otherwise(F.coalesce(checked("report_owner", "counterparties", "contract_no"),
                                              F.col("owner"))))
            .drop("report_owner__conflict"))


def report_labels(lines: DataFrame, types: DataFrame, counterparties: DataFrame,
                  cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Add both reporting labels."""
    return with_report_owner(with_report_type(lines, types), counterparties, cfg)


def summary_population(classified_leased: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Classified leased lines that reach the summary: a known wagon type, and no
    uninvoiced works outside receipts."""
    return classified_leased.where(
        F.col("cost_class").isNotNull() & F.col("wagon_type").isNotNull()
        & ((F.col("cost_class") == "receipt") | not_uninvoiced(cfg)))


def summary_sums(amount: str = "amount") -> dict[str, Column]:
    """The sums behind the summary measures, each NULL where no line takes part."""
    cls, wt = F.col("cost_class"), F.col("work_type")
    return {
        "prep": conditional_sum(amount, cls == "prep"),
        "current_writeoff": conditional_sum(amount, cls == "current"),
        "current_receipt": conditional_sum(amount, (cls == "receipt") & (wt == 114)),
        "planned_writeoff": conditional_sum(amount, cls == "planned"),
        "planned_receipt": conditional_sum(amount, (cls == "receipt") & (wt == 111)),
    }


def _derive_summary(df: DataFrame) -> DataFrame:
    for m in SUMMARY_BASE:
        df = df.withColumn(m, money(zero(F.col(m))))
    return (df.withColumn("current_net", money(F.col("current_writeoff") + F.col("current_receipt")))
            .withColumn("current_and_prep", money(F.col("current_net") + F.col("prep")))
            .withColumn("planned_net", money(F.col("planned_writeoff") + F.col("planned_receipt")))
            .withColumn("total", money(F.col("current_and_prep") + F.col("planned_net"))))


def summarise(population: DataFrame, keys: list[str]) -> DataFrame:
    """The nine summary measures per ``keys``; absent parts count 0."""
    aggs = summary_sums()
    detail = population.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])
    return _derive_summary(detail).select(*keys, *SUMMARY_MEASURES)


def summary_with_total(population: DataFrame, keys: list[str]) -> DataFrame:
    detail = summarise(population, keys)
    total = _derive_summary(population.agg(*[e.alias(n) for n, e in summary_sums().items()]))
    for k in keys:
        total = total.withColumn(k, F.lit(None).cast("string"))
    return with_total(detail, total.select(*keys, *SUMMARY_MEASURES))


# ---------------------------------------------------------------- class totals and cross-tabs

def class_totals(classified_leased: DataFrame, labelled: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per write-off class, cost by (type, owner, contract) with labels, and one total row per class."""
    pop = labelled.where(F.col("cost_class").isin(*WRITEOFF_CLASSES) & F.col("wagon_type").isNotNull()
                         & not_uninvoiced(cfg))
    keys = ["cost_class", "wagon_type", "owner", "contract_no", "report_type", "report_owner"]
    detail = pop.groupBy(*keys).agg(money(F.sum("amount")).alias("amount"))
    sums = pop.agg(*[money(zero(conditional_sum("amount", F.col("cost_class") == c))).alias(c)
                     for c in WRITEOFF_CLASSES])
    total = sums.select(F.inline(F.array(*[F.struct(F.lit(c).alias("cost_class"), F.col(c).alias("amount"))
                                           for c in WRITEOFF_CLASSES])))
    return with_total(detail, total).select(*keys, "amount", "is_total")


def receipt_crosstab(labelled: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Leased receipts by work type per (type, owner, contract), with row sums and a total row."""
    pop = labelled.where((F.col("cost_class") == "receipt") & F.col("wagon_type").isNotNull())
    keys = ["wagon_type", "owner", "contract_no", "report_type", "report_owner"]
    measures = crosstab_measures("amount", "work_type", cfg.crosstab_work_types, "work_")
    out = sums_with_total(pop, keys, measures, zero_in_total=["amount"])
    return out.select(*keys, *measures, "is_total")


def focus_lessor(lines: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Lines whose owner has a word starting with the focus lessor's prefix."""
    return lines.where(word_prefix_match(F.col("owner"), [cfg.focus_prefix]))


def _year_filter(df: DataFrame, year: int | None) -> DataFrame:
    return df if year is None else df.where(F.col("doc_year") == year)


def lessor_wagon_totals(focus_classified: DataFrame, year: int | None = None,
                        cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Focus-lessor cost per (class, type, contract, wagon) and one total row per class."""
    pop = _year_filter(focus_classified.where(
        F.col("cost_class").isin(*WRITEOFF_CLASSES) & F.col("wagon_type").isNotNull()
        & F.col("wagon_no").isNotNull() & not_uninvoiced(cfg)), year)
    keys = ["cost_class", "wagon_type", "contract_no", "wagon_no"]
    detail = pop.groupBy(*keys).agg(money(F.sum("amount")).alias("amount"))
    sums = pop.agg(*[money(zero(conditional_sum("amount", F.col("cost_class") == c))).alias(c)
                     for c in WRITEOFF_CLASSES])
    total = sums.select(F.inline(F.array(*[F.struct(F.lit(c).alias("cost_class"), F.col(c).alias("amount"))
                                           for c in WRITEOFF_CLASSES])))
    return with_total(detail, total).select(*keys, "amount", "is_total")


def lessor_wagon_receipts(focus_classified: DataFrame, year: int | None = None,
                          cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Focus-lessor receipts by work type per (type, contract, wagon), two report items left
    out, with a total row."""
    pop = _year_filter(focus_classified.where(
        (F.col("cost_class") == "receipt") & F.col("wagon_type").isNotNull() & F.col("wagon_no").isNotNull()
        & null_safe_not_in(F.col("report_item"), cfg.lessor_excluded_items)), year)
    keys = ["wagon_type", "contract_no", "wagon_no"]
    measures = crosstab_measures("amount", "work_type", cfg.crosstab_work_types, "work_")
    return sums_with_total(pop, keys, measures, zero_in_total=["amount"]).select(*keys, *measures, "is_total")


def wagon_prep_mean(totals: DataFrame) -> DataFrame:
    """Per wagon, the mean of its preparation sums over its (type, contract) rows."""
    prep = totals.where(~F.col("is_total") & (F.col("cost_class") == "prep"))
    return prep.groupBy("wagon_no").agg(
        F.round(F.avg("amount"), 6).cast("decimal(24,6)").alias("prep_mean"))


# ---------------------------------------------------------------- watchlist and statements

def watchlist_wagons(watchlist: DataFrame) -> DataFrame:
    return watchlist.where(F.col("wagon_no").isNotNull()).select("wagon_no").distinct()


def watchlist_costs(watchlist: DataFrame, receipts: DataFrame, totals: DataFrame, prep_mean: DataFrame,
                    reconciled: bool = False) -> DataFrame:
    """Six cost measures per watchlist wagon from the focus-lessor drill-down.

    By default the measures keep the source arithmetic: receipts of every work
    type count as current receipts and again, with type 114 a third time, as
    planned receipts, and preparation is the mean of the wagon's group sums.
    ``reconciled`` takes receipts by their own work type and sums preparation.
    Each input is aggregated per wagon before it meets the watchlist.
    """
    r = (receipts.where(~F.col("is_total")).groupBy("wagon_no")
         .agg(F.sum("amount").alias("r_amount"), F.sum("work_114").alias("r_114"),
              F.sum("work_111").alias("r_111")))
    t = (totals.where(~F.col("is_total")).groupBy("wagon_no")
         .agg(*[conditional_sum("amount", F.col("cost_class") == c).alias(f"t_{c}") for c in WRITEOFF_CLASSES]))
    df = watchlist_wagons(watchlist).join(r, "wagon_no", "left").join(t, "wagon_no", "left")
    scale = 2 if reconciled else 6
    if reconciled:
        cols = {"current_receipt": zero(F.col("r_114")), "planned_receipt": zero(F.col("r_111")),
                "prep": zero(F.col("t_prep"))}
    else:
        df = df.join(prep_mean, "wagon_no", "left")
        cols = {"current_receipt": zero(F.col("r_amount")),
                "planned_receipt": zero(F.col("r_amount")) + zero(F.col("r_114")),
                "prep": zero(F.col("prep_mean"))}
    cols["planned_writeoff"] = zero(F.col("t_planned"))
    cols["current_writeoff"] = zero(F.col("t_current"))
    order = ["current_receipt", "planned_receipt", "planned_writeoff", "current_writeoff", "prep"]
    out = df.select("wagon_no", *[money(cols[c], scale).alias(c) for c in order])
    return out.withColumn("total", money(sum((F.col(c) for c in order[1:]), F.col(order[0])), scale))


def watchlist_totals(all_years: DataFrame, focus_year: DataFrame, scale: int = 6) -> DataFrame:
    """Two rows, ``all`` and ``focus_year``, summing every watchlist row, with net figures."""
    parts = ("prep", "current_writeoff", "current_receipt", "planned_writeoff", "planned_receipt", "total")

    def one(df: DataFrame, scope: str) -> DataFrame:
        s = df.agg(*[money(zero(F.sum(c)), scale).alias(c) for c in parts])
        return s.select(F.lit(scope).alias("scope"), *parts)

    both = one(all_years, "all").unionByName(one(focus_year, "focus_year"))
    return both.select("scope", "prep", "current_writeoff", "current_receipt", "planned_writeoff",
                       "planned_receipt",
                       money(F.col("current_writeoff") + F.col("current_receipt"), scale).alias("current_net"),
                       money(F.col("planned_writeoff") + F.col("planned_receipt"), scale).alias("planned_net"),
                       "total")


def _with_nets(df: DataFrame, scale: int = 2) -> DataFrame:
    return (df.withColumn("current_net", money(F.col("current_writeoff") + F.col("current_receipt"), scale))
            .withColumn("planned_net", money(F.col("planned_writeoff") + F.col("planned_receipt"), scale))
            .withColumn("total", money(F.col("current_net") + F.col("prep") + F.col("planned_net"), scale)))


def control_totals(summary: DataFrame, year_totals: DataFrame, year_receipts: DataFrame,
                   cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Rows ``group`` (summary measures of the lessor group) and ``focus_year`` (the focus
    lessor's drill-down sums for the focus year; planned receipts are not part of them)."""
    g = (summary.where(~F.col("is_total") & (F.col("report_owner") == cfg.group_name))
         .agg(*[money(zero(F.sum(m))).alias(m) for m in SUMMARY_BASE])
         .select(F.lit("group").alias("scope"), *SUMMARY_BASE))
    t = year_totals.where(~F.col("is_total")).agg(
        *[money(zero(conditional_sum("amount", F.col("cost_class") == c))).alias(c) for c in WRITEOFF_CLASSES])
    r = year_receipts.where(~F.col("is_total")).agg(money(zero(F.sum("work_114"))).alias("current_receipt"))
    y = (t.unionByName(r, allowMissingColumns=True)
         .agg(*[F.sum(c).alias(c) for c in ("prep", "current", "planned", "current_receipt")])
         .select(F.lit("focus_year").alias("scope"), money(zero(F.col("prep"))).alias("prep"),
                 money(zero(F.col("current"))).alias("current_writeoff"),
                 money(zero(F.col("current_receipt"))).alias("current_receipt"),
                 money(zero(F.col("planned"))).alias("planned_writeoff"),
                 money(F.lit(0)).alias("planned_receipt")))
    return _with_nets(g.unionByName(y)).select("scope", *STATEMENT_MEASURES)


def statement(parts: dict[str, DataFrame], rows: list[tuple[int, str, str]], scale: int = 6) -> DataFrame:
    """Fixed statement rows from one-row scopes.

    ``parts`` maps a scope letter to a frame with one row of the statement
    measures; each of ``rows`` is (row number, label, formula) where the
    formula adds and subtracts scope letters, such as ``"G-W"``. The scopes
    are unioned and folded by one global aggregate, so no join is needed.
    """
    tagged = None
    for tag, df in parts.items():
        d = df.select(F.lit(tag).alias("_tag"), *STATEMENT_MEASURES)
        tagged = d if tagged is None else tagged.unionByName(d)
    one = tagged.agg(*[zero(conditional_sum(m, F.col("_tag") == tag)).alias(f"{tag}__{m}")
                       for tag in parts for m in STATEMENT_MEASURES])

    def formula(expr: str, m: str) -> Column:
        out, sign, name = None, 1, ""
        for ch in expr + "+":
            if ch in "+-":
                term = F.col(f"{name}__{m}") * sign
                out = term if out is None else out + term
                sign, name = (1 if ch == "+" else -1), ""
            else:
                name += ch
        return out

    spec = [(n, label, {m: formula(f, m) for m in STATEMENT_MEASURES}) for n, label, f in rows]
    return stack_rows(one, spec, STATEMENT_MEASURES, scale)


# ---------------------------------------------------------------- report context

#: What the report tables divide leased cost by, or filter it by.
FACT_KEYS = ["fiscal_year", "fiscal_period", "doc_year", "cost_class", "wagon_type", "owner", "contract_no", "wagon_no",
             "work_type", "account_name", "report_item"]


def cost_facts(leased: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Classified leased cost summed by ``FACT_KEYS``: ``amount``, and ``lines`` that it comes from.

    Account and item texts stay only where a report rule asks for them, so they don't part rows for nothing.
    """
    only = lambda column, texts: F.when(F.col(column).isin(*texts), F.col(column))
    return (classify(leased, cfg).where(F.col("cost_class").isNotNull())
            .withColumns({"account_name": only("account_name", [cfg.uninvoiced]),
                          "report_item": only("report_item", cfg.lessor_excluded_items)})
            .groupBy(*FACT_KEYS).agg(money(F.sum("amount")).alias("amount"), F.count(F.lit(1)).alias("lines")))


class PeriodReport:
    """The report tables of one run, all built from one stored table of cost facts."""

    def __init__(self, spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT, selection: Column | None = None,
                 leased: DataFrame | None = None, store: bool = True):
        self.spark, self.root, self.cfg = spark, root, cfg
        self.tables = TableSource(spark, root)
        self.enrichment: Enrichment = enrich(self.tables, cfg, selection)
        self._leased = self.enrichment.leased if leased is None else leased
        self._store = store

    @property
    def classified(self) -> DataFrame:
        return classify(self.enrichment.enriched, self.cfg)

    @cached_property
    def classified_leased(self) -> DataFrame:
        """The cost facts of the leased lines, written once to the work folder.

        Every report table reads another slice of them. They are far fewer than the lines,
        and reading them back spares each slice the ledger scan and the enrichment. A job that
        reads them only once can do without the copy (``store=False``).
        """
        facts = cost_facts(self._leased, self.cfg)
        return stored(facts, "cost-facts") if self._store else facts

    @property
    def labelled(self) -> DataFrame:
        return report_labels(self.classified_leased, self.tables.type_lookup, self.tables.counterparties, self.cfg)

    @property
    def summary_labelled(self) -> DataFrame:
        return report_labels(summary_population(self.classified_leased, self.cfg), self.tables.type_lookup,
                             self.tables.counterparties, self.cfg)

    def cost_summary(self) -> DataFrame:
        return summary_with_total(self.summary_labelled, ["report_type", "report_owner"])

    def focus_classified(self) -> DataFrame:
        return focus_lessor(self.classified_leased, self.cfg)

    def wagon_totals(self, year: int | None = None) -> DataFrame:
        return lessor_wagon_totals(self.focus_classified(), year, self.cfg)

    def wagon_receipts(self, year: int | None = None) -> DataFrame:
        return lessor_wagon_receipts(self.focus_classified(), year, self.cfg)

    def watchlist(self, year: int | None = None, reconciled: bool = False) -> DataFrame:
        t = self.wagon_totals(year)
        return watchlist_costs(self.tables.watchlist, self.wagon_receipts(year), t, wagon_prep_mean(t), reconciled)

    def control_totals(self) -> DataFrame:
        y = self.cfg.focus_year
        return control_totals(self.cost_summary(), self.wagon_totals(y), self.wagon_receipts(y), self.cfg)

    def watchlist_totals(self) -> DataFrame:
        return watchlist_totals(self.watchlist(), self.watchlist(self.cfg.focus_year))

    def lessor_statement(self) -> DataFrame:
        """Extended leases, wagons to withdraw and the lessor group total."""
        from fleetledger import config as C

        ct, wt = self.control_totals(), self.watchlist_totals()
        parts = {"G": ct.where(F.col("scope") == "group"), "W": wt.where(F.col("scope") == "all")}
        return statement(parts, [(1, C.LABEL_EXTENDED, "G-W"), (2, C.LABEL_WITHDRAWN, "W"),
                                 (3, C.LABEL_TOTAL, "G")])

    def lessor_year_statement(self) -> DataFrame:
        """The group reconciliation split by the focus year, with the source populations."""
        ct, wt = self.control_totals(), self.watchlist_totals()
        parts = {"G": ct.where(F.col("scope") == "group"), "Y": ct.where(F.col("scope") == "focus_year"),
                 "V": wt.where(F.col("scope") == "focus_year")}
        return statement(parts, _year_rows(self.cfg))

    def reconciled_year_statement(self) -> DataFrame:
        """The focus-year reconciliation with one population throughout.

        Every figure comes from the summary population of the lessor group
        (reporting owner equal to the group name), so the rows add up: the focus
        year's sums include planned receipts, the withdrawn row is the focus-year
        cost of watchlist wagons, and the earlier-years row is what the group
        spent on documents dated in other years.
        """
        group = self.summary_labelled.where(F.col("report_owner") == self.cfg.group_name)
        in_year = _year_filter(group, self.cfg.focus_year)
        withdrawn = in_year.join(watchlist_wagons(self.tables.watchlist), "wagon_no", "left_semi")

        def scope(df: DataFrame) -> DataFrame:
            return _derive_summary(df.agg(*[e.alias(n) for n, e in summary_sums().items()])).select(*STATEMENT_MEASURES)

        return statement({"G": scope(group), "Y": scope(in_year), "V": scope(withdrawn)}, _year_rows(self.cfg))


# ---------------------------------------------------------------- jobs over a landing folder

def classify_costs(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cost class of every enriched line of the period."""
    return PeriodReport(spark, root, cfg).classified.select("line_id", "owner", "amount", "cost_class")


def cost_summary(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Nine repair-cost measures by reporting type and owner, with a grand total row."""
    return PeriodReport(spark, root, cfg).cost_summary()


def class_totals_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per write-off class, leased cost by type, owner and contract, with class totals."""
    r = PeriodReport(spark, root, cfg)
    return class_totals(r.classified_leased, r.labelled, cfg)


def receipt_crosstab_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Leased receipts cross-tabulated by work type."""
    return receipt_crosstab(PeriodReport(spark, root, cfg).labelled, cfg)


def focus_lessor_lines(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Leased lines of the focus lessor."""
    r = PeriodReport(spark, root, cfg)
    return focus_lessor(r.enrichment.leased, cfg).select("line_id", "owner", "wagon_no", "amount")


def lessor_wagon_totals_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT,
                            year: int | None = None) -> DataFrame:
    """Focus-lessor drill-down of write-off classes per wagon."""
    return PeriodReport(spark, root, cfg).wagon_totals(year)


def lessor_wagon_receipts_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT,
                              year: int | None = None) -> DataFrame:
    """Focus-lessor drill-down of receipts per wagon."""
    return PeriodReport(spark, root, cfg).wagon_receipts(year)


def wagon_prep_mean_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Mean preparation cost of each focus-lessor wagon over its groups."""
    return wagon_prep_mean(PeriodReport(spark, root, cfg).wagon_totals())


def lessor_control_totals(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Control sums of the lessor group and of the focus lessor's focus year."""
    return PeriodReport(spark, root, cfg).control_totals()


def report_owner_map(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Reporting owner of each leased (owner, contract) pair with its line count."""
    r = PeriodReport(spark, root, cfg)
    pairs = r.enrichment.leased.groupBy("owner", "contract_no").agg(F.count(F.lit(1)).alias("lines"))
    return with_report_owner(pairs, r.tables.counterparties, cfg).select("owner", "contract_no", "report_owner",
                                                                         "lines")


def watchlist_costs_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Watchlist wagon costs over all document years, source arithmetic."""
    return PeriodReport(spark, root, cfg).watchlist()


def watchlist_costs_focus_year(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Watchlist wagon costs over documents of the focus year."""
    return PeriodReport(spark, root, cfg).watchlist(cfg.focus_year)


def watchlist_costs_reconciled(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Watchlist wagon costs with receipts by their own work type and preparation summed."""
    return PeriodReport(spark, root, cfg).watchlist(reconciled=True)


def watchlist_totals_job(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Watchlist totals for all years and the focus year."""
    return PeriodReport(spark, root, cfg).watchlist_totals()


def lessor_statement(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Extended leases, wagons to withdraw and the lessor group total."""
    return PeriodReport(spark, root, cfg).lessor_statement()


def _year_rows(cfg: ReportConfig) -> list[tuple[int, str, str]]:
    from fleetledger import config as C

    y = cfg.focus_year
    return [(1, C.LABEL_EXTENDED, "Y-V"), (2, C.LABEL_WITHDRAWN, "V"), (3, f"Ремонты за {y}", "Y"),
            (4, f"Ремонты до {y}", "G-Y"), (5, C.LABEL_TOTAL, "G")]


def lessor_year_statement(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The group reconciliation split by the focus year, with the source populations."""
    return PeriodReport(spark, root, cfg).lessor_year_statement()


def lessor_year_statement_reconciled(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The focus-year reconciliation with one population throughout."""
    return PeriodReport(spark, root, cfg).reconciled_year_statement()


# ---------------------------------------------------------------- every period at once

def monthly_cost_trend(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The summary detail rows of every regular posting period, computed in one pass."""
    r = PeriodReport(spark, root, cfg, all_periods_predicate(cfg), store=False)
    return summarise(r.summary_labelled, ["fiscal_year", "fiscal_period", "report_type", "report_owner"])


def report_owner_share(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each reporting owner's share of its period's total leased repair cost."""
    trend = monthly_cost_trend(spark, root, cfg)
    per_owner = trend.groupBy("fiscal_year", "fiscal_period", "report_owner").agg(
        money(F.sum("total")).alias("total"))
    period_sum = F.sum("total").over(Window.partitionBy("fiscal_year", "fiscal_period"))
    return per_owner.withColumn(
        "share", F.when(period_sum != 0, F.col("total").cast("double") / period_sum.cast("double")))


def receipt_balance(lines: DataFrame, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Write-offs against receipts per period, owner, contract and kind of repair.

    ``lines`` are leased lines with their ``cost_class``. Current repairs are invoiced as
    receipts of the current work types, planned ones as those of ``planned_receipt_work_type``.
    Receipts are mostly negative, so ``balance`` is what no receipt has covered yet.
    """
    kind, work = F.col("cost_class"), F.col("work_type")
    receipt = kind == "receipt"
    repair = (F.when(kind.isin("current", "planned") & not_uninvoiced(cfg), kind)
              .when(receipt & work.isin(*cfg.current_work_types), "current")
              .when(receipt & (work == cfg.planned_receipt_work_type), "planned"))
    total = lambda side: money(F.coalesce(F.sum(F.when(side, F.col("amount"))), F.lit(0)))
    sides = lines.withColumn("repair", repair).where("repair is not null").groupBy(
        "fiscal_year", "fiscal_period", "owner", "contract_no", "repair").agg(
        F.count_if(~receipt).alias("writeoff_lines"), F.count_if(receipt).alias("receipt_lines"),
        total(~receipt).alias("writeoff"), total(receipt).alias("receipt"))
    return (sides.withColumn("balance", money(F.col("writeoff") + F.col("receipt")))
            .withColumn("status", F.when(F.col("receipt_lines") == 0, "no_receipt")
                        .when(F.col("writeoff_lines") == 0, "no_writeoff").otherwise("matched")))


def lessor_receipt_reconciliation(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Unmatched invoices: receipts against write-offs of leased repairs in every posting period."""
    leased = enrich(TableSource(spark, root), cfg, all_periods_predicate(cfg)).leased
    return receipt_balance(classify(leased, cfg), cfg)


def wagon_cost_top10(spark: SparkSession, root: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The ten leased wagons with the highest classified cost in every posting period.

    Per-wagon sums are combined map-side, so a busy wagon costs one row per
    task; the top-10 filter on ``row_number`` is planned as a group limit that
    keeps ten rows per period before the final sort.
    """
    r = PeriodReport(spark, root, cfg, all_periods_predicate(cfg), store=False)
    lines = r.classified_leased.where(F.col("cost_class").isNotNull() & F.col("wagon_no").isNotNull())
    per_wagon = lines.groupBy("fiscal_year", "fiscal_period", "wagon_no").agg(
        money(F.sum("amount")).alias("cost"), F.sum("lines").alias("lines"))
    w = Window.partitionBy("fiscal_year", "fiscal_period").orderBy(F.col("cost").desc_nulls_last(), "wagon_no")
    return (per_wagon.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 10)
            .select("fiscal_year", "fiscal_period", "rank", "wagon_no", "cost", "lines"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements with the default run date; tests compare the jobs with them.


_CENTRES = ", ".join(str(c) for c in DEFAULT.excluded_cost_centres)
_UNINVOICED = "'Работы по ремонту вагонов, неотфактурованные'"
_MEASURES = """
  coalesce(sum(amount) FILTER (WHERE cost_class = 'prep'), 0) AS prep,
  coalesce(sum(amount) FILTER (WHERE cost_class = 'current'), 0) AS current_writeoff,
  coalesce(sum(amount) FILTER (WHERE cost_class = 'receipt' AND work_type = 114), 0) AS current_receipt,
  coalesce(sum(amount) FILTER (WHERE cost_class = 'planned'), 0) AS planned_writeoff,
  coalesce(sum(amount) FILTER (WHERE cost_class = 'receipt' AND work_type = 111), 0) AS planned_receipt"""
_DERIVED = """prep, current_writeoff, current_receipt, planned_writeoff, planned_receipt,
  current_writeoff + current_receipt AS current_net,
  current_writeoff + current_receipt + prep AS current_and_prep,
  planned_writeoff + planned_receipt AS planned_net,
  current_writeoff + current_receipt + prep + planned_writeoff + planned_receipt AS total"""
_CROSSTAB = """
  sum(amount) FILTER (WHERE work_type = 111) AS work_111, sum(amount) FILTER (WHERE work_type = 112) AS work_112,
  sum(amount) FILTER (WHERE work_type = 113) AS work_113, sum(amount) FILTER (WHERE work_type = 114) AS work_114,
  sum(amount) FILTER (WHERE work_type = 121) AS work_121"""


def _lessor_ctes(suffix: str, year_filter: str) -> str:
    return f""",
lwt_pop{suffix} AS (
  SELECT * FROM fc WHERE cost_class IN ('planned', 'current', 'prep') AND wagon_type IS NOT NULL
    AND wagon_no IS NOT NULL AND account_name IS DISTINCT FROM {_UNINVOICED} {year_filter}
),
lwt{suffix} AS (
  SELECT cost_class, wagon_type, contract_no, wagon_no, sum(amount) AS amount, FALSE AS is_total
  FROM lwt_pop{suffix} GROUP BY cost_class, wagon_type, contract_no, wagon_no
  UNION ALL
  SELECT c.cls, NULL, NULL, NULL, coalesce((SELECT sum(amount) FROM lwt_pop{suffix} p WHERE p.cost_class = c.cls), 0),
    TRUE FROM (VALUES ('planned'), ('current'), ('prep')) c(cls)
),
lwr_pop{suffix} AS (
  SELECT * FROM fc WHERE cost_class = 'receipt' AND wagon_type IS NOT NULL AND wagon_no IS NOT NULL
    AND (report_item IS NULL OR report_item NOT IN ('3.2.1.1.2.2. Услуги по ТОР вагонов (арендованные)',
                                                    '3.3.2 Пропарка на арендованных ППС')) {year_filter}
),
lwr{suffix} AS (
  SELECT wagon_type, contract_no, wagon_no, {_CROSSTAB}, sum(amount) AS amount, FALSE AS is_total
  FROM lwr_pop{suffix} GROUP BY wagon_type, contract_no, wagon_no
  UNION ALL
  SELECT NULL, NULL, NULL, {_CROSSTAB}, coalesce(sum(amount), 0), TRUE FROM lwr_pop{suffix}
),
pm{suffix} AS (
  SELECT wagon_no, round(avg(amount), 6) AS prep_mean FROM lwt{suffix}
  WHERE NOT is_total AND cost_class = 'prep' GROUP BY wagon_no
),
wr{suffix} AS (
  SELECT wagon_no, sum(amount) AS ra, sum(work_114) AS r114, sum(work_111) AS r111
  FROM lwr{suffix} WHERE NOT is_total GROUP BY wagon_no
),
wt{suffix} AS (
  SELECT wagon_no, sum(amount) FILTER (WHERE cost_class = 'planned') AS tp,
    sum(amount) FILTER (WHERE cost_class = 'current') AS tc, sum(amount) FILTER (WHERE cost_class = 'prep') AS tr
  FROM lwt{suffix} WHERE NOT is_total GROUP BY wagon_no
),
wc{suffix} AS (
  SELECT wl.wagon_no, coalesce(ra, 0) AS current_receipt, coalesce(ra, 0) + coalesce(r114, 0) AS planned_receipt,
    coalesce(tp, 0) AS planned_writeoff, coalesce(tc, 0) AS current_writeoff, coalesce(prep_mean, 0) AS prep,
    coalesce(ra, 0) + coalesce(ra, 0) + coalesce(r114, 0) + coalesce(tp, 0) + coalesce(tc, 0)
      + coalesce(prep_mean, 0) AS total
  FROM wl LEFT JOIN wr{suffix} USING (wagon_no) LEFT JOIN wt{suffix} USING (wagon_no)
    LEFT JOIN pm{suffix} USING (wagon_no)
),
wcr{suffix} AS (
  SELECT wl.wagon_no, coalesce(r114, 0) AS current_receipt, coalesce(r111, 0) AS planned_receipt,
    coalesce(tp, 0) AS planned_writeoff, coalesce(tc, 0) AS current_writeoff, coalesce(tr, 0) AS prep,
    coalesce(r114, 0) + coalesce(r111, 0) + coalesce(tp, 0) + coalesce(tc, 0) + coalesce(tr, 0) AS total
  FROM wl LEFT JOIN wr{suffix} USING (wagon_no) LEFT JOIN wt{suffix} USING (wagon_no)
)"""


REPORT_CTES = _ENRICHMENT_CTES + rf""",
classified AS (
  SELECT *, CASE
    WHEN account IN (9110302100, 9110303100) AND work_type IN (111, 112, 113, 114, 121) THEN 'receipt'
    WHEN work_type IN (111, 112, 190) AND (cost_centre IS NULL OR cost_centre NOT IN ({_CENTRES}))
      AND (account IN (3101001000, 3101002000, 3502001000, 3502001100, 3502002000)
           OR (account IN (3661100001, 3661200001, 3661300001) AND offset_account IS DISTINCT FROM 804100011))
      THEN 'planned'
    WHEN work_type = 114 AND (cost_centre IS NULL OR cost_centre NOT IN ({_CENTRES}))
      AND account IN (3101001000, 3101002000, 3501009000, 3502001000, 3502002000) THEN 'current'
    WHEN account IN (3501009000, 3501024000) AND work_type IN (113, 122)
      AND report_item IN ('3.5.1.1 Коммерческая подготовка', '3.5.1.2 Техническая подготовка') THEN 'prep'
  END AS cost_class
  FROM enriched
),
cl AS (SELECT * FROM classified WHERE owner IS NOT NULL AND owner NOT IN ('0', 'ОАО ПГК')),
rtl AS (SELECT wagon_type, min(report_type) AS rt FROM type_lookup WHERE report_type IS NOT NULL GROUP BY 1),
cpl AS (SELECT contract_no, min(report_owner) AS ro FROM counterparties WHERE report_owner IS NOT NULL GROUP BY 1),
labelled AS (
  SELECT c.*, coalesce(rtl.rt, c.wagon_type) AS report_type,
    CASE WHEN regexp_matches(c.owner, '(^|[^\p{{L}}\p{{N}}_])(ВТБ|ФинансБизнесГрупп)') THEN 'ВТБ-Лизинг'
         ELSE coalesce(cpl.ro, c.owner) END AS report_owner
  FROM cl c LEFT JOIN rtl ON rtl.wagon_type = c.wagon_type LEFT JOIN cpl ON cpl.contract_no = c.contract_no
),
pop AS (
  SELECT * FROM labelled WHERE cost_class IS NOT NULL AND wagon_type IS NOT NULL
    AND (cost_class = 'receipt' OR account_name IS DISTINCT FROM {_UNINVOICED})
),
summary AS (
  SELECT report_type, report_owner, FALSE AS is_total, {_MEASURES} FROM pop GROUP BY report_type, report_owner
  UNION ALL
  SELECT NULL, NULL, TRUE, {_MEASURES} FROM pop
),
fc AS (SELECT * FROM cl WHERE regexp_matches(owner, '(^|[^\p{{L}}\p{{N}}_])(ВТБ)')),
wl AS (SELECT DISTINCT wagon_no FROM watchlist WHERE wagon_no IS NOT NULL)""" + _lessor_ctes("", "") + _lessor_ctes(
    "_y", "AND year(doc_date) = 2022") + f""",
control AS (
  SELECT 'group' AS scope, coalesce(sum(prep), 0) AS prep, coalesce(sum(current_writeoff), 0) AS current_writeoff,
    coalesce(sum(current_receipt), 0) AS current_receipt, coalesce(sum(planned_writeoff), 0) AS planned_writeoff,
    coalesce(sum(planned_receipt), 0) AS planned_receipt
  FROM summary WHERE NOT is_total AND report_owner = 'ВТБ-Лизинг'
  UNION ALL
  SELECT 'focus_year',
    coalesce((SELECT sum(amount) FROM lwt_y WHERE NOT is_total AND cost_class = 'prep'), 0),
    coalesce((SELECT sum(amount) FROM lwt_y WHERE NOT is_total AND cost_class = 'current'), 0),
    coalesce((SELECT sum(work_114) FROM lwr_y WHERE NOT is_total), 0),
    coalesce((SELECT sum(amount) FROM lwt_y WHERE NOT is_total AND cost_class = 'planned'), 0),
    0
),
control_totals AS (
  SELECT scope, prep, current_writeoff, current_receipt, planned_writeoff, planned_receipt,
    current_writeoff + current_receipt AS current_net, planned_writeoff + planned_receipt AS planned_net,
    current_writeoff + current_receipt + prep + planned_writeoff + planned_receipt AS total
  FROM control
),
wtot AS (
  SELECT scope, prep, current_writeoff, current_receipt, planned_writeoff, planned_receipt,
    current_writeoff + current_receipt AS current_net, planned_writeoff + planned_receipt AS planned_net, total
  FROM (
    SELECT 'all' AS scope, coalesce(sum(prep), 0) AS prep, coalesce(sum(current_writeoff), 0) AS current_writeoff,
      coalesce(sum(current_receipt), 0) AS current_receipt, coalesce(sum(planned_writeoff), 0) AS planned_writeoff,
      coalesce(sum(planned_receipt), 0) AS planned_receipt, coalesce(sum(total), 0) AS total FROM wc
    UNION ALL
    SELECT 'focus_year', coalesce(sum(prep), 0), coalesce(sum(current_writeoff), 0),
      coalesce(sum(current_receipt), 0), coalesce(sum(planned_writeoff), 0), coalesce(sum(planned_receipt), 0),
      coalesce(sum(total), 0) FROM wc_y)
)
"""

CLASSIFY_COSTS_SQL = REPORT_CTES + "SELECT line_id, owner, amount, cost_class FROM classified"
COST_SUMMARY_SQL = REPORT_CTES + f"SELECT report_type, report_owner, {_DERIVED}, is_total FROM summary"
CLASS_TOTALS_SQL = REPORT_CTES + f""",
ct_pop AS (
  SELECT * FROM labelled WHERE cost_class IN ('planned', 'current', 'prep') AND wagon_type IS NOT NULL
    AND account_name IS DISTINCT FROM {_UNINVOICED}
)
SELECT cost_class, wagon_type, owner, contract_no, report_type, report_owner, sum(amount) AS amount,
  FALSE AS is_total
FROM ct_pop GROUP BY cost_class, wagon_type, owner, contract_no, report_type, report_owner
UNION ALL
SELECT c.cls, NULL, NULL, NULL, NULL, NULL,
  coalesce((SELECT sum(amount) FROM ct_pop p WHERE p.cost_class = c.cls), 0), TRUE
FROM (VALUES ('planned'), ('current'), ('prep')) c(cls)"""
RECEIPT_CROSSTAB_SQL = REPORT_CTES + f""",
rc_pop AS (SELECT * FROM labelled WHERE cost_class = 'receipt' AND wagon_type IS NOT NULL)
SELECT wagon_type, owner, contract_no, report_type, report_owner, {_CROSSTAB}, sum(amount) AS amount,
  FALSE AS is_total
FROM rc_pop GROUP BY wagon_type, owner, contract_no, report_type, report_owner
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, {_CROSSTAB}, coalesce(sum(amount), 0), TRUE FROM rc_pop"""
FOCUS_LESSOR_LINES_SQL = REPORT_CTES + r"""
SELECT line_id, owner, wagon_no, amount FROM leased WHERE regexp_matches(owner, '(^|[^\p{L}\p{N}_])(ВТБ)')"""
LESSOR_WAGON_TOTALS_SQL = REPORT_CTES + "SELECT * FROM lwt"
LESSOR_WAGON_RECEIPTS_SQL = REPORT_CTES + "SELECT * FROM lwr"
WAGON_PREP_MEAN_SQL = REPORT_CTES + "SELECT * FROM pm"
LESSOR_CONTROL_TOTALS_SQL = REPORT_CTES + "SELECT * FROM control_totals"
REPORT_OWNER_MAP_SQL = REPORT_CTES + r"""
SELECT l.owner, l.contract_no,
  CASE WHEN regexp_matches(l.owner, '(^|[^\p{L}\p{N}_])(ВТБ|ФинансБизнесГрупп)') THEN 'ВТБ-Лизинг'
       ELSE coalesce(cpl.ro, l.owner) END AS report_owner, count(*) AS lines
FROM leased l LEFT JOIN cpl ON cpl.contract_no = l.contract_no GROUP BY l.owner, l.contract_no, cpl.ro"""
WATCHLIST_COSTS_SQL = REPORT_CTES + "SELECT * FROM wc"
WATCHLIST_COSTS_FOCUS_YEAR_SQL = REPORT_CTES + "SELECT * FROM wc_y"
WATCHLIST_COSTS_RECONCILED_SQL = REPORT_CTES + "SELECT * FROM wcr"
WATCHLIST_TOTALS_SQL = REPORT_CTES + "SELECT * FROM wtot"
_STMT = "prep, current_writeoff, current_receipt, planned_writeoff, planned_receipt, current_net, planned_net, total"


def _stmt_row(n: int, label: str, plus: str, minus: str | None = None) -> str:
    cols = ", ".join(f"{plus}.{m}" + (f" - {minus}.{m}" if minus else "") + f" AS {m}" for m in _STMT.split(", "))
    return f"SELECT {n} AS row_no, '{label}' AS label, {cols}"


LESSOR_STATEMENT_SQL = REPORT_CTES + """,
g AS (SELECT * FROM control_totals WHERE scope = 'group'), w AS (SELECT * FROM wtot WHERE scope = 'all')
""" + " UNION ALL ".join([
    _stmt_row(1, "Пролонгированная аренда", "g", "w") + " FROM g, w",
    _stmt_row(2, "Вагоны к выводу", "w") + " FROM w",
    _stmt_row(3, "ИТОГО", "g") + " FROM g"])
LESSOR_YEAR_STATEMENT_SQL = REPORT_CTES + """,
g AS (SELECT * FROM control_totals WHERE scope = 'group'), y AS (SELECT * FROM control_totals WHERE scope = 'focus_year'),
v AS (SELECT * FROM wtot WHERE scope = 'focus_year')
""" + " UNION ALL ".join([
    _stmt_row(1, "Пролонгированная аренда", "y", "v") + " FROM y, v",
    _stmt_row(2, "Вагоны к выводу", "v") + " FROM v",
    _stmt_row(3, "Ремонты за 2022", "y") + " FROM y",
    _stmt_row(4, "Ремонты до 2022", "g", "y") + " FROM g, y",
    _stmt_row(5, "ИТОГО", "g") + " FROM g"])

# The default run's period only.
LESSOR_RECEIPT_RECONCILIATION_SQL = REPORT_CTES + """,
sides AS (
  SELECT *, CASE WHEN cost_class = 'receipt' THEN CASE work_type WHEN 114 THEN 'current' WHEN 111 THEN 'planned' END
    WHEN cost_class <> 'prep' AND account_name IS DISTINCT FROM 'Работы по ремонту вагонов, неотфактурованные'
    THEN cost_class END AS repair
  FROM cl
), sums AS (
  SELECT fiscal_year, fiscal_period, owner, contract_no, repair,
    count(*) FILTER (cost_class <> 'receipt') AS writeoff_lines, count(*) FILTER (cost_class = 'receipt') AS receipt_lines,
    coalesce(sum(amount) FILTER (cost_class <> 'receipt'), 0) AS writeoff,
    coalesce(sum(amount) FILTER (cost_class = 'receipt'), 0) AS receipt
  FROM sides WHERE repair IS NOT NULL GROUP BY ALL
)
SELECT *, writeoff + receipt AS balance, CASE WHEN receipt_lines = 0 THEN 'no_receipt'
  WHEN writeoff_lines = 0 THEN 'no_writeoff' ELSE 'matched' END AS status
FROM sums"""
