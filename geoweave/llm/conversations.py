"""Repair the order of speakers in chats by the cheapest edits.

A sound chat is an optional system turn, then user and assistant in turn, the
assistant last.  Every turn is kept, given another role or deleted, and
empty turns may be inserted; the cheapest edits win, and among those the ones
whose letters (D, I, K, R, in order) come first in the alphabet.

The costs to finish a chat from each turn and each state of the grammar are
worked out from the end.  What remains are arcs that lie on a cheapest path.  They are
ranked by the letters that follow them: first by one letter, then by two, four, eight
and so on, since the rank of a run is given by the ranks of its halves.  Pointers
doubled along the way lead from the least arc of a chat to every later edit.

Texts stay out of this: a turn is one character that tells its role and its fault.
They meet the edits again in a stream sorted by chat, so a chat of any length
needs little memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geoweave.session import checkpointed

SPACE = " \t\n\x0b\x0c\r"
ROLES, FAULTS = "sua-", "fdt"  # system, user, assistant, another; fine, to be deleted, truncated
LETTERS = "DIKR"
DELETE, INSERT, KEEP, REROLE, TRUNCATED = 2, 5, 0, 1, 5
# States: 0 before the first turn, 1 to 3 after a system, user or assistant turn.  Where a role leads from each state:
NEXT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}, "-": {}}
ENDS = (0, 3)
NEVER = 10 ** 9
PIECE = 30_000


@cache
def arcs(code: str, after: tuple[int, ...]) -> tuple[int, tuple[int, ...], tuple[tuple[int, ...], ...]]:
    """The arcs on cheapest paths at one turn, given what each state costs behind it.

    `code` is the turn's role and fault, or empty behind the last turn.  Returns the least cost of any
    state, the states' costs above it, and for each state and letter where the arc leads: 4 and up
    for a state behind this turn, below 4 for a state in front of it, -1 for no arc.
    """
    found: list[dict[int, tuple[int, int]]] = []
    for state in range(4):
        ways = {}
        target = next(NEXT[role][state] for role in "ua" if state in NEXT[role])
        ways[1] = (INSERT, target)
        if code:
            role, fault = code
            ways[0] = (DELETE + after[state], 4 + state)
            extra = TRUNCATED if fault == "t" else 0
            if fault != "d":
                if state in NEXT[role]:
                    ways[2] = (KEEP + extra + after[NEXT[role][state]], 4 + NEXT[role][state])
                if NEXT[role].get(state) != target:
                    ways[3] = (REROLE + extra + after[target], 4 + target)
        found.append(ways)
    costs = [0 if not code and state in ENDS else NEVER for state in range(4)]
    for _ in range(4):  # three insertions in a row reach every state
        costs = [min([costs[s], *(c + (costs[to] if to < 4 else 0) for c, to in found[s].values())]) for s in range(4)]
    ended = [not code and state in ENDS for state in range(4)]
    best = tuple(tuple(
        found[s][letter][1] if not ended[s] and letter in found[s] and costs[s] == found[s][letter][0] + (
            costs[found[s][letter][1]] if found[s][letter][1] < 4 else 0) else -1
        for letter in range(4)) for s in range(4))
    least = min(costs)
    return least, tuple(c - least for c in costs), best


def cheapest_arcs(chats: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """The arcs of all turns of all chats, one row of places each with a last one behind every chat.

    Returns the distinct tables of arcs, the table of each place, the place where each chat starts,
    and each chat's cost.
    """
    tables: dict[tuple, int] = {}
    places, starts, costs = [], [], []
    for chat in chats:
        total, after, own = 0, (0, 0, 0, 0), []
        for code in ["", *(chat[i:i + 2] for i in range(len(chat) - 2, -2, -2))]:
            least, after, best = arcs(code, after)
            total += least
            own.append(tables.setdefault(best, len(tables)))
        starts.append(len(places))
        places.extend(reversed(own))
        costs.append(total + after[0])
    return np.array(list(tables), np.int64).reshape(-1, 4, 4), np.array(places), np.array(starts), costs


def least_edits(chats: list[str]) -> Iterator[tuple[str, str, int]]:
    """For each chat, given as the codes of its turns: the letters of its edits, the role behind each, and the cost."""
    tables, places, starts, costs = cheapest_arcs(chats)
    letters = np.zeros(0, np.int64)
    states, begins, entry = letters, np.zeros(len(chats), np.int64), None
    for low in range(0, len(places), PIECE):
        part = places[low:low + PIECE]
        own = np.flatnonzero((starts >= low) & (starts < low + PIECE))
        nodes = (starts[own] - low) * 4
        if entry is not None:
            nodes = np.concatenate([[entry], nodes])
        letter, state, sizes, entry = least_paths(tables[part], nodes)
        ends = len(letters) + np.cumsum(sizes)
        begins[own] = (ends - sizes)[-len(own):] if len(own) else 0
        letters, states = np.concatenate([letters, letter]), np.concatenate([states, state])
    audit = np.frombuffer(LETTERS.encode(), np.uint8)[letters].tobytes().decode()
    roles = np.frombuffer(b"-sua", np.uint8)[states].tobytes().decode()
    for i, j, cost in zip(begins, [*begins[1:], len(letters)], costs):
        yield audit[i:j], roles[i:j], cost


def least_paths(to: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, int | None]:
    """The least path from each node of `starts` until it ends or leaves these places.

    `to` holds the arcs by place, state and letter.  Returns the letters and the states they lead to, all paths
    one after another, the paths' lengths, and the node of the next places at which the last path goes on.
    """
    n = len(to)
    place = np.arange(n)[:, None, None]
    leads = np.where(to >= 4, (place + 1) * 4 + to - 4, place * 4 + to)
    real = (to >= 0).ravel()
    arc = np.flatnonzero(real)
    head, letter = leads.ravel()[arc], arc % 4
    end = len(arc)  # stands for the end of a path; its rank is the least

    rank = np.append(letter + 1, 0)
    follow = np.append(least_at(head, arc, rank, n), end)
    jumps, length = [follow], np.append(np.ones(end, np.int64), 0)
    while (follow < end).any():
        rank = np.unique(rank * (end + 5) + rank[follow], return_inverse=True)[1]
        length = length + length[follow]
        follow = follow[follow]
        jumps.append(follow)

    first = least_at(starts, arc, rank, n)
    sizes = length[first]
    at = np.repeat(first, sizes)
    steps = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    for k, jump in enumerate(jumps):
        at = np.where(steps >> k & 1, jump[at], at)
    beyond = int(head[at[-1]]) - n * 4 if len(at) else -1
    return letter[at], head[at] % 4 * (letter[at] != 0), sizes, beyond if beyond >= 0 else None


def least_at(nodes: np.ndarray, arc: np.ndarray, rank: np.ndarray, places: int) -> np.ndarray:
    """The arc of least rank that leaves each node, or len(arc) if none does."""
    order = np.lexsort((rank[:-1], arc // 4))
    node, first = np.unique(arc[order] // 4, return_index=True)
    best = np.full(places * 4 + 4, len(arc))
    best[node] = order[first]
    return best[nodes]


def placed_turns(turns: DataFrame, chat: str, turn: str, role: str, text: str) -> DataFrame:
    """The turns in their order: `at` grows along each chat, and a long chat lies in several partitions."""
    name = F.when(F.col(chat).isNull(), "").otherwise(F.concat(F.lit("="), F.col(chat).cast("string")))
    own = turns.select(name.alias("chat"), F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                       F.coalesce(text, F.lit("")).alias("text"))
    own = own.withColumn("said", F.sha2(F.concat_ws("\0", "role", "text"), 256))
    own = own.repartitionByRange("chat", F.asc_nulls_first("turn"), "said")
    own = own.sortWithinPartitions("chat", F.asc_nulls_first("turn"), "said")
    return checkpointed(own.withColumn("at", F.monotonically_increasing_id()))


def repair_conversations(turns: DataFrame, chat: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Faults and cheapest edits of every chat, and its repaired turns.

    The first table has one row per chat: gaps (turn numbers missing between its least and greatest), the turns
    whose first fault is blank, duplicate (role and text occur earlier) or truncated (no `.`, `!` or `?` at the
    end), illegal (neighbours that may not follow each other), cost, and audit, the letters of the edits.
    The second has the turns that stay: step (place in the audit), edit, turn, role and text.

    Null texts are blank and null roles are no role.  Turns without a number come first, turns of one number in a
    fixed order that keeps copies together.  Turns without a chat id make one chat.  Other columns are ignored,
    and an empty table gives two empty tables.
    """
    placed = placed_turns(turns, chat, turn, role, text)
    ending = F.rtrim(F.col("text"), F.lit(SPACE))
    firsts = placed.groupBy("chat", "said").agg(F.min("at").alias("first_at"))
    blank, initial = F.col("ending") == "", F.substring("role", 1, 1)
    fault = (F.when(blank, "blank").when(F.col("at") > F.col("first_at"), "duplicate")
             .when(~F.col("ending").isin(".", "!", "?"), "truncated"))
    judged = placed.select("chat", "at", "turn", "said", initial.alias("initial"), F.right(ending, F.lit(1)).alias("ending"))
    judged = judged.join(firsts, ["chat", "said"]).withColumn("fault", fault)
    code = F.concat(F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-"),
                    F.when(F.col("fault").isNull(), "f").when(F.col("fault") == "truncated", "t").otherwise("d"))

    def joined(rows: Column) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(rows)), lambda r: r["codes"]), "")

    parts = judged.groupBy("chat", F.shiftright("at", 33).alias("part")).agg(
        joined(F.struct("at", code.alias("codes"))).alias("codes"),
        *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    chats = parts.groupBy("chat").agg(
        joined(F.struct("part", "codes")).alias("codes"), *[F.sum(f).alias(f) for f in ("blank", "duplicate", "truncated")])
    gaps = placed.groupBy("chat").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    solve = F.pandas_udf(edits_of, "audit string, roles string, cost long, illegal long")
    chats = checkpointed(chats.join(gaps, "chat").withColumn("found", solve("codes")))

    heads = chats.select("chat", F.lit(-1).cast("long").alias("at"), F.lit(None).cast("string").alias("turn"),
                         F.col("found.roles").alias("role"), F.col("found.audit").alias("text"))
    merged = heads.unionByName(placed.select("chat", "at", F.col("turn").cast("string"), "role", "text"))
    merged = merged.repartition("chat").sortWithinPartitions("chat", "at")
    kept = merged.mapInPandas(apply_edits, "chat string, step long, edit string, turn string, role string, text string")

    def original(rows: DataFrame, *columns: str | Column) -> DataFrame:
        name = F.when(F.col("chat") != "", F.substr("chat", F.lit(2))).cast(turns.schema[chat].dataType)
        return rows.select(name.alias(chat), *columns)

    faults = original(chats, "gaps", "blank", "duplicate", "truncated", "found.illegal", "found.cost", "found.audit")
    return faults, original(kept, "step", "edit", F.col("turn").cast(turns.schema[turn].dataType), "role", "text")


def edits_of(codes: pd.Series) -> pd.DataFrame:
    """The edits and cost of each chat, and how many neighbours may not follow each other before the repair."""
    found = pd.DataFrame(least_edits(list(codes)), columns=["audit", "roles", "cost"])
    found["illegal"] = [sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(c[::2], c[2::2]))) for c in codes]
    return found


def apply_edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The turns that stay.  Each chat begins with a row that holds its edits; its turns follow in order."""
    names = {"u": "user", "a": "assistant"}
    audit = roles = ""
    step = 0
    for batch in batches:
        out = []
        for chat, at, turn, role, text in zip(*(batch[c] for c in ("chat", "at", "turn", "role", "text"))):
            if at < 0:
                audit, roles, step = text, role, 0
            else:
                edit = audit[step]
                if edit != "D":
                    out.append((chat, step, edit, turn, role if edit == "K" else names[roles[step]], text))
                step += 1
            while audit[step:step + 1] == "I":
                out.append((chat, step, "I", None, names[roles[step]], ""))
                step += 1
        yield pd.DataFrame(out, columns=["chat", "step", "edit", "turn", "role", "text"])


def conversation_digests(turns: DataFrame, chat: str = "conv_id", order: str = "step") -> DataFrame:
    """SHA-256 of each chat's `role:text` lines in order, as repaired_sha256.  Turns stream by, none is held."""
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, running = None, None
        for batch in batches:
            done = []
            for name, role, text in zip(batch["name"], batch["role"], batch["text"]):
                line = f"{role}:{text}".encode("utf-8", "replace")
                if name == now:
                    running.update(b"\n" + line)
                    continue
                if running:
                    done.append((now, running.hexdigest()))
                now, running = name, hashlib.sha256(line)
            yield pd.DataFrame(done, columns=["name", "repaired_sha256"])
        if running:
            yield pd.DataFrame([(now, running.hexdigest())], columns=["name", "repaired_sha256"])

    name = F.coalesce(F.concat(F.lit("="), F.col(chat).cast("string")), F.lit(""))
    rows = turns.select(name.alias("name"), F.col(order).alias("place"), "role", "text")
    found = rows.repartition("name").sortWithinPartitions("name", "place").mapInPandas(
        digest, "name string, repaired_sha256 string")
    original = F.when(F.col("name") != "", F.substr("name", F.lit(2))).cast(turns.schema[chat].dataType)
    return found.select(original.alias(chat), "repaired_sha256")


def repair_report(all_chats: DataFrame, turns: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the repaired turns for every conv_id of `all_chats`, those without turns too."""
    faults, kept = repair_conversations(turns)
    digests = conversation_digests(kept)
    ids = all_chats.select(F.col("conv_id").alias("id")).distinct()
    out = ids.join(faults, F.col("id").eqNullSafe(faults["conv_id"]), "left").drop("conv_id")
    out = out.join(digests, F.col("id").eqNullSafe(digests["conv_id"]), "left").drop("conv_id")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return out.select(
        F.col("id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))
