"""Repair the structure of conversations at the least cost.

A sound conversation is empty, or has an optional system turn and then turns of user and assistant
in alternation, the assistant's last. Turns can be kept, deleted, given to the other role, and empty
turns can be inserted; each edit has its cost. The cheapest edits are found by iterative deepening:
a depth-first search tries the edits in the order of their letters and gives up beyond a bound on the
cost, which then grows until a path gets through. States that failed are remembered with what was left
to spend there. So the first path found is the cheapest, and the first in order among equals.

Long conversations are searched in stretches, from the last to the first: each is searched from every
role that may stand before it, and what the later ones cost from there is known by then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm.tables import written

BLANK, DUPLICATE, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"
DELETE, INSERT, KEEP, CHANGE = "D", "I", "K", "R"
_COST = {DELETE: 2, INSERT: 5, KEEP: 0, CHANGE: 1}
_KEPT_TRUNCATED = 5
#: The initials of the roles that may follow each role; "" stands before the first turn.
_FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
_ROLES = {"u": "user", "a": "assistant"}
#: What is still to be inserted after the last turn.
_MISSING = {"": "", "s": "II", "u": "I", "a": ""}
_STRETCH = 16


def _next_turn(state: str) -> str:
    """The role of a turn that is inserted or changed after ``state``."""
    return _FOLLOWS[state][-1]


@lru_cache(maxsize=1 << 15)
def _search(turns: str, start: str, ahead: tuple[tuple[str, int], ...]) -> tuple[int, str, str]:
    """(cost, edits, last role) of the cheapest way through ``turns`` after the role ``start``.

    ``turns`` has one letter for each turn: its role's initial (``-`` for others), a capital if it is
    truncated (``+`` for others), or ``x`` if it must go. ``ahead`` tells what follows cost after each role.
    """
    later = dict(ahead)
    least = [min(later.values())]
    for turn in reversed(turns):
        least.append(least[-1] + (0 if turn in "sua-" else _COST[DELETE]))
    least.reverse()
    failed: dict[tuple[int, str], int] = {}

    def options(turn: str, state: str) -> Iterator[tuple[str, int, int, str]]:
        """(edit, cost, turns used up, role after it), in the order of the letters."""
        yield DELETE, _COST[DELETE], 1, state
        yield INSERT, _COST[INSERT], 0, _next_turn(state)
        if turn != "x":
            more = _KEPT_TRUNCATED if turn in "SUA+" else 0
            if turn.lower() in _FOLLOWS[state]:
                yield KEEP, _COST[KEEP] + more, 1, turn.lower()
            yield CHANGE, _COST[CHANGE] + more, 1, _next_turn(state)

    def visit(at: int, state: str, left: int) -> tuple[str, str] | None:
        if at == len(turns):
            return ("", state) if later[state] <= left else None
        if left < least[at] or left <= failed.get((at, state), -1):
            return None
        for edit, cost, used, after in options(turns[at], state):
            found = visit(at + used, after, left - cost) if cost <= left else None
            if found is not None:
                return edit + found[0], found[1]
        failed[at, state] = left
        return None

    bound = least[0]
    while (found := visit(0, start, bound)) is None:
        bound += 1
    return bound, *found


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, letters of the edits in order) for a conversation with one letter a turn, as in :func:`_search`."""
    ahead = tuple((state, _COST[INSERT] * len(edits)) for state, edits in _MISSING.items())
    ways = []
    for start in reversed(range(0, len(turns), _STRETCH)):
        stretch = turns[start : start + _STRETCH]
        ways.append({state: _search(stretch, state, ahead) for state in (_FOLLOWS if start else [""])})
        ahead = tuple((state, way[0]) for state, way in ways[-1].items())
    state, edits = "", []
    for way in reversed(ways):
        _, some, state = way[state]
        edits.append(some)
    return dict(ahead)[""], "".join(edits) + _MISSING[state]


def _edited(initials: list[str], edits: str) -> Iterator[tuple[int | None, str | None]]:
    """(number of the turn, its new role) for each turn of the repaired conversation; inserted ones have no number."""
    at, state = 0, ""
    for edit in edits:
        number = None if edit == INSERT else at
        at += edit != INSERT
        if edit != DELETE:
            state = initials[number] if edit == KEEP else _next_turn(state)
            yield number, None if edit == KEEP else _ROLES[state]


def _diagnosed(turns: list[dict]) -> dict:
    """Faults, cheapest edits and repaired turns of one conversation, whose turns are in order."""
    seen, faults = set(), []
    for turn in turns:
        again = turn["same"] in seen
        seen.add(turn["same"])
        faults.append(DUPLICATE if again and turn["fault"] != BLANK else turn["fault"])
    initials = [turn["initial"] for turn in turns]
    letters = [i if i and i in "sua" else "-" for i in initials]
    marked = ["x" if f in (BLANK, DUPLICATE) else (i.upper() if i != "-" else "+") if f == TRUNCATED else i for i, f in zip(letters, faults)]
    cost, audit = cheapest_edits("".join(marked))
    numbers = {turn["turn"] for turn in turns} - {None}
    repaired = [(None if n is None else turns[n]["place"], role) for n, role in _edited(initials, audit)]
    return {
        "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        **{fault: faults.count(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)},
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "cost": cost,
        "audit": audit,
        "repaired": [{"position": i, "place": place, "role": role} for i, (place, role) in enumerate(repaired)],
    }


def repair(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(report, repaired) of conversations given as one row a turn.

    The report has one row per conversation: ``conv_id``, the number of missing turn numbers (``gaps``), of
    ``blank``, ``duplicate`` and ``truncated`` turns (a turn counts once, for the first of these), of ``illegal``
    neighbours, the ``cost`` of the repair and its ``audit``: the edits' letters (Delete, Insert, Keep, Rerole).
    The repaired conversations come as ``conv_id``, ``position`` from 0, ``role`` and ``text``.

    Turns go by number, those without one first, then by role and the beginning of the text. Blank and
    duplicate turns are always deleted; null roles and texts count as empty. An empty table gives two
    empty ones. The turns' texts stay spread; a conversation's turns meet in one task with a few dozen
    bytes each, since its audit needs a letter for each of them in one value anyway.
    """
    role_, text_ = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    rows = turns.select(
        F.col(conversation).alias("conv_id"), F.col(turn).cast("long").alias("turn"), role_.alias("role"), text_.alias("text"), F.monotonically_increasing_id().alias("place")
    )
    rows = written(rows, "turns")
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*+\z", 1)
    fault = F.when(last == "", BLANK).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    order = [F.col("turn").isNotNull().alias("numbered"), "turn", "role", F.substring("text", 1, 32).alias("start")]
    same = F.unhex(F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))).alias("same")
    light = F.struct(*order, same, "place", F.substring("role", 1, 1).alias("initial"), fault.alias("fault"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(light)).alias("turns"))
    used = ("turn", "same", "place", "initial", "fault")
    grouped = grouped.withColumn("turns", F.transform("turns", lambda t: F.struct(*(t[name].alias(name) for name in used))))
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    schema = f"conv_id {grouped.schema['conv_id'].dataType.simpleString()}, {', '.join(f'{name} long' for name in counts)}, audit string"
    schema += ", repaired array<struct<position: long, place: long, role: string>>"
    turn_type = pa.struct([("position", pa.int64()), ("place", pa.int64()), ("role", pa.string())])

    def diagnose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_diagnosed(own.as_py()) for own in batch["turns"]]
            columns = {name: pa.array([one[name] for one in found], pa.int64()) for name in counts}
            columns["audit"] = pa.array([one["audit"] for one in found], pa.string())
            columns["repaired"] = pa.array([one["repaired"] for one in found], pa.list_(turn_type))
            yield pa.RecordBatch.from_pydict({"conv_id": batch["conv_id"], **columns})

    found = written(grouped.mapInArrow(diagnose, schema), "repairs")
    edits = found.select("conv_id", F.inline("repaired")).withColumnRenamed("role", "new_role")
    originals = rows.select("place", "role", "text")
    repaired = edits.join(originals, "place", "left").select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return found.drop("repaired"), repaired


def fingerprints(repaired: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's ``role:text`` parts, joined by line ends.

    A conversation's texts pass through one task in order, a batch at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, state = None, None
        for batch in batches:
            done = []
            for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if state is None or conversation != now:
                    if state is not None:
                        done.append((now, state.hexdigest()))
                    now, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.encode())
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in done], batch["conv_id"].type), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([now], batch["conv_id"].type), pa.array([state.hexdigest()])], ["conv_id", "sha256"])

    lines = repaired.select("conv_id", "position", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "position")
    return ordered.mapInArrow(digest, f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, sha256 string")
