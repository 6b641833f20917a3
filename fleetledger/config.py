"""Business rules of the repair-cost report, gathered in one frozen object.

Every rule value below is a default: a job receives a ``ReportConfig`` and may
replace any field, so a changed account plan or a new lessor needs no code
change.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

# Ledger accounts of each cost class, in the order the rules list them.
RECEIPT_ACCOUNTS = (9110302100, 9110303100)
PLANNED_ACCOUNTS = (3101001000, 3101002000, 3502001000, 3502001100, 3502002000)
PLANNED_OFFSET_ACCOUNTS = (3661100001, 3661200001, 3661300001)
CURRENT_ACCOUNTS = (3101001000, 3101002000, 3501009000, 3502001000, 3502002000)
PREP_ACCOUNTS = (3501009000, 3501024000)

# The twelve repair accounts the period extract selects.
REPAIR_ACCOUNTS = (
    9110302100, 9110303100, 3101001000, 3101002000, 3502001000, 3502001100,
    3502002000, 3661100001, 3661200001, 3661300001, 3501009000, 3501024000,
)

# Maintenance work types of each class.
RECEIPT_WORK_TYPES = (111, 112, 113, 114, 121)
PLANNED_WORK_TYPES = (111, 112, 190)
CURRENT_WORK_TYPES = (114,)
# Receipts of this work type invoice planned repairs.
PLANNED_RECEIPT_WORK_TYPE = 111
PREP_WORK_TYPES = (113, 122)
# Work types kept by the enrichment.
REPAIR_WORK_TYPES = (111, 112, 113, 114, 121, 122, 190)
# Work types that get their own column in receipt cross-tabs.
CROSSTAB_WORK_TYPES = (111, 112, 113, 114, 121)

# Planned-repair lines on the offset accounts are excluded with this offset account.
EXCLUDED_OFFSET_ACCOUNT = 804100011

# Report items that make a line a preparation cost.
PREP_REPORT_ITEMS = ("3.5.1.1 Коммерческая подготовка", "3.5.1.2 Техническая подготовка")

# Cost centres excluded from planned and current repairs.
EXCLUDED_COST_CENTRES = (
    1010042044, 1010042046, 1010042047, 1010042048, 1010042147, 1010042148, 1010043017, 1010043019,
    1010082044, 1010082046, 1010082047, 1010082048, 1010092000, 1010092046, 1010092047, 1010092048,
    1010094400, 1010103018, 1010132048, 1010134400, 1010991001, 1010991002, 1010991004, 1010991009,
    1010991011, 1010991014, 1010991015,
)

# Account text of works not yet invoiced; such lines leave every total but receipts.
UNINVOICED = "Работы по ремонту вагонов, неотфактурованные"

# Report items excluded from the focus lessor's receipts.
LESSOR_EXCLUDED_ITEMS = (
    "3.2.1.1.2.2. Услуги по ТОР вагонов (арендованные)",
    "3.3.2 Пропарка на арендованных ППС",
)

# Lease act type that hands a wagon over (Latin K).
LEASE_ACT_TYPE = "K1"
# Owner of wagons with no lease history, and of leases whose partner has no name.
DEFAULT_OWNER = 'ПАО "ПГК"'
# Ownership label of every other owner.
LESSOR_LABEL = "Арендодатель"
# Owner names that mean the own fleet, and the name they become.
OWN_ALIASES = ('ПАО "НЛМК"', 'ПАО "ПГК"')
OWN_NAME = "ОАО ПГК"
# Change-log decoding: names that mean the own fleet, and the steel-works name.
CHANGELOG_OWN_NAMES = ('ПАО "ПГК"', 'Центральный аппарат ПАО "ПГК"')
CHANGELOG_STEEL_NAME = 'ПАО "НЛМК"'
CHANGELOG_STEEL_OWNER = "НЛМК"

# Owner-name prefixes reported as one lessor group, and the group's report name.
GROUP_PREFIXES = ("ВТБ", "ФинансБизнесГрупп")
GROUP_NAME = "ВТБ-Лизинг"
# Prefix of the lessor that gets its own drill-down.
FOCUS_PREFIX = "ВТБ"
FOCUS_YEAR = 2022

# Orders dated before this day are not looked up.
MIN_ORDER_DATE = dt.date(2018, 12, 22)
# Open validity bounds.
OPEN_BEGIN = dt.date(1000, 1, 1)
OPEN_END = dt.date(9999, 12, 31)

# Lower-case nominative Russian month names, January first, for period labels.
MONTH_NAMES = (
    "январь", "февраль", "март", "апрель", "май", "июнь",
    "июль", "август", "сентябрь", "октябрь", "ноябрь", "декабрь",
)
PERIOD_LABEL_SUFFIX = "привлеченные"

# Names of the printed sheets: receipts, one for each write-off class, and the wagons to withdraw.
SHEET_RECEIPTS = "Оприход"
SHEET_CLASSES = {"current": "ТР-2", "planned": "ПЛР", "prep": "ППВ"}
SHEET_WATCHLIST = "Вагоны ВТБЛ"

# Statement row labels.
LABEL_EXTENDED = "Пролонгированная аренда"
LABEL_WITHDRAWN = "Вагоны к выводу"
LABEL_TOTAL = "ИТОГО"

DEFAULT_RUN_DATE = dt.date(2022, 7, 22)


@dataclass(frozen=True)
class ReportConfig:
    """All rules of one report run; the defaults are the published rules."""

    run_date: dt.date = DEFAULT_RUN_DATE
    repair_accounts: tuple = REPAIR_ACCOUNTS
    repair_work_types: tuple = REPAIR_WORK_TYPES
    receipt_accounts: tuple = RECEIPT_ACCOUNTS
    receipt_work_types: tuple = RECEIPT_WORK_TYPES
    planned_accounts: tuple = PLANNED_ACCOUNTS
    planned_offset_accounts: tuple = PLANNED_OFFSET_ACCOUNTS
    planned_work_types: tuple = PLANNED_WORK_TYPES
    excluded_offset_account: int = EXCLUDED_OFFSET_ACCOUNT
    current_accounts: tuple = CURRENT_ACCOUNTS
    current_work_types: tuple = CURRENT_WORK_TYPES
    planned_receipt_work_type: int = PLANNED_RECEIPT_WORK_TYPE
    prep_accounts: tuple = PREP_ACCOUNTS
    prep_work_types: tuple = PREP_WORK_TYPES
    prep_report_items: tuple = PREP_REPORT_ITEMS
    excluded_cost_centres: tuple = EXCLUDED_COST_CENTRES
    uninvoiced: str = UNINVOICED
    lessor_excluded_items: tuple = LESSOR_EXCLUDED_ITEMS
    crosstab_work_types: tuple = CROSSTAB_WORK_TYPES
    lease_act_type: str = LEASE_ACT_TYPE
    default_owner: str = DEFAULT_OWNER
    lessor_label: str = LESSOR_LABEL
    own_aliases: tuple = OWN_ALIASES
    own_name: str = OWN_NAME
    group_prefixes: tuple = GROUP_PREFIXES
    group_name: str = GROUP_NAME
    focus_prefix: str = FOCUS_PREFIX
    focus_year: int = FOCUS_YEAR
    min_order_date: dt.date = MIN_ORDER_DATE
    with_work_centres: bool = False
    reconciled: bool = False

    @property
    def period(self) -> tuple[int, int]:
        """Posting year and period of the run: the calendar month before the run date."""
        first = self.run_date.replace(day=1)
        prev = first - dt.timedelta(days=1)
        return prev.year, prev.month

    def with_period(self, year: int, period: int) -> "ReportConfig":
        """The same rules with the run date moved into the month after ``year``-``period``."""
        if period == 12:
            return replace(self, run_date=dt.date(year + 1, 1, 1))
        return replace(self, run_date=dt.date(year, period + 1, 1))

    def settings_key(self) -> str:
        """A stable text naming the period and every setting that changes stage output."""
        y, m = self.period
        parts = [f"y={y}", f"m={m:02d}", f"wc={int(self.with_work_centres)}",
                 f"rec={int(self.reconciled)}"]
        rules = repr((self.repair_accounts, self.repair_work_types, self.min_order_date,
                      self.lease_act_type, self.default_owner, self.own_aliases, self.own_name, self.lessor_label))
        import hashlib

        parts.append("rules=" + hashlib.sha1(rules.encode("utf-8")).hexdigest()[:12])
        return "/".join(parts)


DEFAULT = ReportConfig()
