"""Repairs of made-up chats against a search over all edits."""

import hashlib
import random

import pytest

from geoweave.llm import conversations
from geoweave.llm.conversations import conversation_digests, least_edits, repair_conversations, repair_report


def search(codes):
    """Least (cost, letters, roles) over all edits, turn by turn from the end."""
    allowed = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    memo = {}

    def best(i, before, inserts):
        key = i, before, inserts
        if key not in memo:
            ways = [(0, "", "")] if i == len(codes) and before in ("", "a") else []
            if inserts < 3:
                ways += [(5 + c, "I" + e, r + t) for r in "ua" if r in allowed[before]
                         for c, e, t in [best(i, r, inserts + 1)]]
            if i < len(codes):
                role, fault = codes[i]
                c, e, t = best(i + 1, before, 0)
                ways.append((2 + c, "D" + e, "-" + t))
                if fault != "d":
                    extra = 5 if fault == "t" else 0
                    for target in {role, "u", "a"} & set(allowed[before]):
                        c, e, t = best(i + 1, target, 0)
                        ways.append((extra + (target != role) + c, ("K" if target == role else "R") + e, target + t))
            memo[key] = min(ways, default=(10 ** 6, "", ""))
        return memo[key]

    return best(0, "", 0)


@pytest.mark.parametrize("piece", [3, 50, 30_000])
def test_least_edits_equal_search(monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rng = random.Random(piece)
    chats = [[rng.choice("suuaaua-") + rng.choice("ffffdt") for _ in range(rng.choice([1, 2, 3, 5, 8, 30]))] for _ in range(400)]
    for chat, (letters, roles, cost) in zip(chats, least_edits(["".join(c) for c in chats])):
        assert (cost, letters, roles) == search(chat), chat


def test_faults_edits_and_turns(spark):
    # Made-up chats; the ids and numbers are arbitrary.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "  "),
        (2, None, "system", "Be kind."), (2, 1, "assistant", "Sure."),
        (3, 7, None, None), (None, 1, "user", "Who?"), (None, 2, "assistant", "cut off"), (None, 3, "assistant", "Me."),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr(
        "*", "'kept' AS step", "1 AS chat", "2 AS at")
    faults, kept = repair_conversations(turns)
    found = {r.conv_id: tuple(r)[1:] for r in faults.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, letters
    assert found[1] == (2, 1, 1, 0, 1, 4, "KKDD")
    assert found[2] == (0, 0, 0, 0, 1, 1, "RK")
    assert found[3] == (0, 1, 0, 0, 0, 2, "D")
    assert found[None] == (0, 0, 0, 1, 1, 2, "KDK")
    lines = {}
    for r in sorted(kept.collect(), key=lambda r: r.step):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert lines == {1: ["user:Hi.", "assistant:Hello!"], 2: ["user:Be kind.", "assistant:Sure."], None: ["user:Who?", "assistant:Me."]}
    digests = {r.conv_id: r.repaired_sha256 for r in conversation_digests(kept).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_chats_without_turns_and_empty_tables(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi.")], "conv_id long, turn long, role string, text string")
    report = repair_report(turns, turns.limit(0)).collect()
    assert [tuple(r) for r in report] == [(1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())]
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0


def test_long_chats_are_split(spark):
    # One made-up chat of 20,000 turns holds nearly all rows.
    rows = spark.range(20_000).selectExpr(
        "1L AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role", "concat('Turn ', id, '.') AS text")
    faults, kept = repair_conversations(rows)
    assert faults.select("cost", "audit").first() == (0, "K" * 20_000)
    assert kept.count() == 20_000
