"""Find the cheapest edits that make broken conversations well-formed.

A conversation is well-formed if it is empty, or if a system turn may come first and then
user and assistant take turns, the assistant last. Edits, by their letters:

======  ======================================================  ====
``K``   keep the turn; it must have the right role              0
``R``   give the turn the role ``user`` or ``assistant``         2
``D``   delete the turn; blank turns and repeats must go         3
``I``   insert an empty turn of ``user`` or ``assistant``        2
======  ======================================================  ====

A cut-off turn that stays costs 1 more. Of the cheapest edits, those whose letters come first
in the alphabet are taken.

What is left to pay from a turn on depends only on what came just before it, so it is a vector
of four costs, and less its minimum it takes only a few values. Following the Four Russians, tables hold
what every block of ``BLOCK`` turns makes of every such vector. A conversation is read from its end,
one lookup a block. Then the blocks are opened from the other end, turn by turn; as all that can
follow is priced by then, the first letter that keeps to the least cost is the right one.

Turns are sorted over all tasks and numbered, and only one byte a turn passes through these two steps.
It passes in segments of bounded length, so a conversation of any length is never held as a whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.tables import SPACE, stored, stream_rows

BLOCK = 4
SEGMENT_BITS = 14  # a segment holds at most 2 ** 14 turns
FAULTS = ("blank", "duplicate", "truncated")

#: What came last: nothing, a system, a user or an assistant turn. A conversation may end after the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Symbols: 0 is no turn, 1 one that must go; then per role (other, system, user, assistant) a sound and a cut-off one.
SYMBOLS = 10
NAMES = {USER: "user", ASSISTANT: "assistant"}


def _may_follow(state: int, role: int) -> bool:
    return state == START if role == SYSTEM else state != USER if role == USER else role == ASSISTANT and state == USER


def _choices(state: int, symbol: int, before: list[int] | None, after: list[int]) -> Iterator[tuple[str, int, int]]:
    """(letter, next state, cost to the end) of each edit at a turn, by letter. Without ``before``, none are inserts.

    ``before`` and ``after`` are the costs from each state on, with and without this turn ahead.
    """
    role, cut = (symbol - 2) // 2, symbol % 2
    if symbol:
        yield "D", state, 3 + after[state]
    if before is not None:
        yield from (("I", r, 2 + before[r]) for r in NAMES if _may_follow(state, r))
    if symbol > 1:
        if _may_follow(state, role):
            yield "K", role, cut + after[role]
        yield from (("R", r, 2 + cut + after[r]) for r in NAMES if _may_follow(state, r))


def _priced(symbol: int, after: list[int]) -> list[int]:
    """The costs from each state on with one more turn ahead."""
    if not symbol:
        return after
    costs = [min(c for *_, c in _choices(s, symbol, None, after)) for s in range(4)]
    for _ in range(3):  # no more than three inserts in a row can pay
        costs = [min(costs[s], *(2 + costs[r] for r in NAMES if _may_follow(s, r))) for s in range(4)]
    return costs


class BlockTables:
    """What each symbol, and each block of symbols, makes of each normalised vector of costs."""

    def __init__(self) -> None:
        self.vectors = [(0, 4, 2, 0)]  # with no turn left, only inserts can complete a conversation
        known, steps = {self.vectors[0]: 0}, []
        for vector in self.vectors:  # grows until no new vector appears
            steps.append([])
            for symbol in range(SYMBOLS):
                costs = _priced(symbol, list(vector))
                new = tuple(c - min(costs) for c in costs)
                if new not in known:
                    known[new] = len(self.vectors)
                    self.vectors.append(new)
                steps[-1].append(known[new])
        self.step = np.array(steps, dtype=np.uint8)
        self.block = self.step  # [vector, symbols of the block as a decimal number], the last symbol read first
        for k in range(1, BLOCK):
            codes = np.arange(SYMBOLS ** (k + 1))
            self.block = self.step[self.block[:, codes % SYMBOLS ** k], codes // SYMBOLS ** k]
        self.next_edit = cache(self._next_edit)

    def entered(self, symbols: np.ndarray, vector: int) -> tuple[list[int], int]:
        """The vector behind each block of a segment, and the one before the segment, given the one behind it."""
        padded = np.r_[np.zeros(-len(symbols) % BLOCK, dtype=np.int64), symbols].reshape(-1, BLOCK)
        behind = []
        for code in (padded @ SYMBOLS ** np.arange(BLOCK - 1, -1, -1))[::-1].tolist():
            behind.append(vector)
            vector = int(self.block[vector, code])
        return behind[::-1], vector

    def _next_edit(self, vector: int, symbol: int, state: int) -> tuple[str, str, int]:
        """Edits up to and with one turn: their letters, the roles they leave (``-`` for none) and the state after them.

        Symbol 0 stands for the end of the conversation: there, only inserts may come.
        """
        after = list(self.vectors[vector])
        before, letters, roles = _priced(symbol, after), "", ""
        while symbol or before[state]:
            letter, state = next((x, s) for x, s, c in _choices(state, symbol, before, after) if c == before[state])
            letters += letter
            roles += "-" if letter == "D" else "-sua"[state]
            if letter != "I":
                break
        return letters, roles, state

    def edits(self, symbols: np.ndarray, behind: list[int], state: int) -> Iterator[tuple[str, str, int]]:
        """Open the blocks of a segment in reading order: the edits of each turn."""
        at = -(-len(symbols) % BLOCK)
        for vector in behind:
            part = symbols[max(at, 0):at + BLOCK].tolist()
            at += BLOCK
            vectors = [vector]
            for symbol in part[:0:-1]:
                vectors.append(int(self.step[vectors[-1], symbol]))
            for symbol, v in zip(part, reversed(vectors)):
                found = self.next_edit(v, symbol, state)
                state = found[2]
                yield found


@cache
def block_tables() -> BlockTables:
    """The tables of this worker, built once."""
    return BlockTables()


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns in order of conversation and turn, with ``row`` rising in that order."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"), text.alias("text"))
    # Range bounds are sampled to the driver, so they see only the start of a text; the sort within a task sees all of it.
    rows = (rows.repartitionByRange("conv_id", "turn", "role", F.left("text", F.lit(40)))
            .sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("row", F.monotonically_increasing_id()))
    return stored(rows, "numbered-turns")


def _faults(rows: DataFrame) -> DataFrame:
    """The first fault of each numbered turn: ``conv_id``, ``row``, ``role``, ``fault``."""
    said = rows.select("conv_id", "role", F.sha2("text", 256).alias("said"), "row", F.regexp_replace("text", SPACE, "").alias("seen"))
    said = said.select("conv_id", "role", "said", "row", (F.col("seen") == "").alias("blank"),
                       (~F.right("seen", F.lit(1)).isin(".", "!", "?")).alias("cut"))
    # Repeats are found from one row for each repeated text, so a text said very often is not gathered.
    first = said.where(~F.col("blank")).groupBy("conv_id", "role", "said").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    first = first.where("n > 1").alias("f")
    same = F.col("s.conv_id").eqNullSafe(F.col("f.conv_id")) & (F.col("s.role") == F.col("f.role")) & (F.col("s.said") == F.col("f.said"))
    fault = (F.when(F.col("blank"), "blank").when(F.col("row") > F.col("first"), "duplicate").when(F.col("cut"), "truncated"))
    return stored(said.alias("s").join(first, same, "left").select("s.conv_id", "s.row", "s.role", fault.alias("fault")), "turn-faults")


def repair_plan(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, one row for each turn.

    ``turns`` needs ``conv_id`` and ``turn`` (whole numbers), ``role`` and ``text``; other columns are not
    read. Null turns come first; turns that share a number are taken by role, then text. A null role or text
    is empty. Rows without ``conv_id`` are one conversation. An empty table gives an empty plan.

    ``row`` numbers the turns in order. ``fault`` is the first of: ``blank`` (white space only), ``duplicate``
    (role and text were said before in the conversation), ``truncated`` (does not end a sentence), else null.
    ``edits`` holds the letters of the inserts before the turn, of its own edit and, for the last
    turn, of the inserts behind it. ``roles`` has the initial of the role that each leaves, ``-`` for none.
    """
    rows = _numbered(turns)
    faults = _faults(rows)
    role = F.when(F.col("role") == "", 0).otherwise(F.instr(F.lit("sua"), F.left("role", F.lit(1))))
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), 1).otherwise(2 + 2 * role + F.when(F.col("fault").isNull(), 0).otherwise(1))
    segment = F.shiftright("row", SEGMENT_BITS)
    parts = (faults.select("conv_id", "row", symbol.cast("int").alias("symbol")).groupBy("conv_id", segment.alias("segment"))
             .agg(F.min("row").alias("first"), F.sort_array(F.collect_list(F.struct("row", "symbol"))).alias("symbols"))
             .select("conv_id", "first", F.concat_ws("", F.transform("symbols", lambda x: x.symbol.cast("string"))).alias("symbols")))

    def priced(segments: Iterator[tuple]) -> Iterator[tuple]:
        tables, at, vector = block_tables(), (), 0
        for conv, first, symbols in segments:
            last = at != (conv,)
            at, behind, vector = (conv,), *tables.entered(_digits(symbols), 0 if last else vector)
            yield conv, first, symbols, bytes(behind), last

    def opened(segments: Iterator[tuple]) -> Iterator[tuple]:
        tables, at, state = block_tables(), (), START
        for conv, first, symbols, behind, last in segments:
            if at != (conv,):
                at, state = (conv,), START
            for k, (letters, roles, state) in enumerate(tables.edits(_digits(symbols), list(behind), state), 1):
                if last and k == len(symbols):
                    more = tables.next_edit(0, 0, state)
                    letters, roles = letters + more[0], roles + more[1]
                yield first + k - 1, letters, roles

    kinds = {"conv_id": "bigint", "first": "bigint", "symbols": "string", "behind": "binary", "last": "boolean"}
    backward = parts.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("first"))
    forward = stream_rows(backward, kinds, priced).sortWithinPartitions("conv_id", "first")
    edits = stream_rows(forward, {"row": "bigint", "edits": "string", "roles": "string"}, opened)
    return rows.join(faults.select("row", "fault").join(edits, "row"), "row")


def _digits(symbols: str) -> np.ndarray:
    return np.frombuffer(symbols.encode(), dtype=np.uint8).astype(np.int64) - 48


def repaired_turns(plan: DataFrame) -> DataFrame:
    """The conversations after the edits of a plan: ``conv_id``, ``row``, ``place`` (order within a row), ``role``, ``text``."""
    new = F.when(F.col("letter") == "K", F.col("role")).when(F.col("initial") == "u", "user").otherwise("assistant")
    return (plan.select("*", F.explode(F.sequence(F.lit(1), F.length("edits"))).alias("place"))
            .withColumns({"letter": F.substring("edits", F.col("place"), F.lit(1)), "initial": F.substring("roles", F.col("place"), F.lit(1))})
            .where(F.col("letter") != "D")
            .select("conv_id", "row", "place", new.alias("role"), F.when(F.col("letter") == "I", "").otherwise(F.col("text")).alias("text")))


REPORT = {"conv_id": "bigint", "gaps": "bigint", "blank": "bigint", "duplicate": "bigint", "truncated": "bigint", "illegal": "bigint",
          "cost": "bigint", "audit": "string", "repaired_sha256": "string"}


def repair_report(plan: DataFrame) -> DataFrame:
    """One row for each conversation of a plan.

    ``gaps`` counts the turn numbers missing between the least and the greatest, ``illegal`` the neighbours whose
    roles may not follow each other; then come the faults, the cost and the letters of all edits, and
    the digest of the repaired ``role:text`` lines. That digest needs a conversation's turns one after another, so
    they pass through one task, which holds none but the current one.
    """

    def reports(rows: Iterator[tuple]) -> Iterator[tuple]:
        at = None
        for conv, turn, role, text, fault, edits, roles in rows:
            if at is None or at[0] != conv:
                if at:
                    yield _line(*at)
                at = conv, [], dict.fromkeys(("turns", "illegal", "cost", *FAULTS), 0), hashlib.sha256()
                least = seen = before = None
                wrote = False
            _, audit, n, digest = at
            if turn is not None:
                least = turn if least is None else least
                n["turns"] += turn != seen
                seen, n["gaps"] = turn, turn - least + 1
            n["illegal"] += before is not None and before + role[:1] not in ("su", "ua", "au")
            before = role[:1]
            if fault:
                n[fault] += 1
            for letter, initial in zip(edits, roles):
                n["cost"] += {"D": 3, "I": 2, "R": 2, "K": 0}[letter] + (letter in "KR" and fault == "truncated")
                if letter != "D":
                    name = role if letter == "K" else "user" if initial == "u" else "assistant"
                    digest.update(("\n" * wrote + f"{name}:{'' if letter == 'I' else text}").encode())
                    wrote = True
            audit.append(edits)
        if at:
            yield _line(*at)

    return stream_rows(plan.select("conv_id", "row", "turn", "role", "text", "fault", "edits", "roles").repartition("conv_id")
                       .sortWithinPartitions("conv_id", "row").drop("row"), REPORT, reports)


def _line(conv: int | None, audit: list[str], n: dict[str, int], digest) -> tuple:
    return (conv, n.get("gaps", 0) - n["turns"], *(n[f] for f in FAULTS), n["illegal"], n["cost"], "".join(audit), digest.hexdigest())
