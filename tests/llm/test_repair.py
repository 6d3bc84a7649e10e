"""Repair of chats against a search over all edits."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256
from itertools import product

from isobar.llm import queries, repair

FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def search(roles: str, faults: str) -> tuple[int, str]:
    """The cheapest edits by trying all of them in the order of cost, then letters."""
    waiting, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, at, last = heapq.heappop(waiting)
        if (at, last) in seen:
            continue
        seen.add((at, last))
        if at == len(roles) and last in ("", "a"):
            return cost, edits
        due = [r for r in FOLLOWS[last] if r != "s"]
        for role in due:
            heapq.heappush(waiting, (cost + 3, edits + "I", at, role))
        if at < len(roles):
            heapq.heappush(waiting, (cost + 4, edits + "D", at + 1, last))
            if faults[at] not in "bd":
                extra = 3 * (faults[at] == "t")
                if roles[at] in FOLLOWS[last]:
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, roles[at]))
                for role in due:
                    heapq.heappush(waiting, (cost + extra + 3, edits + "R", at + 1, role))


def test_edits_are_the_cheapest_and_the_first_by_letter():
    pick = random.Random(1)
    short = ["".join(r) for n in range(4) for r in product("sua?", repeat=n)]
    runs = ["".join(pick.choice("sua?") * pick.choice([1, 1, 2, 7]) for _ in range(pick.randrange(3, 12))) for _ in range(500)]
    for roles in short + runs:
        faults = "".join(pick.choices("---tbd", k=len(roles)))
        assert repair.cheapest_edits(roles, faults) == search(roles, faults)


def test_a_very_long_conversation():
    cost, edits = repair.cheapest_edits("u" * 1_000_001, "-" * 1_000_001)
    assert cost == 3 * 500_001 and len(edits) == 1_000_002


def brute(rows: list[tuple]) -> dict[int | None, tuple]:
    chats: dict[int | None, list[tuple]] = {}
    for conv, turn, role, text in rows:
        chats.setdefault(conv, []).append((turn is not None, turn or 0, role or "", sha256((text or "").encode()).digest(), text or ""))
    found = {}
    for conv, turns in chats.items():
        turns.sort()
        seen: set[tuple] = set()
        faults = ""
        for _, _, role, _, text in turns:
            said = re.sub(r"[\x20\x09-\x0D]", "", text)
            faults += "b" if not said else "d" if (role, text) in seen else "-" if said[-1] in ".!?" else "t"
            seen.add((role, text))
        roles = "".join(t[2][:1] if t[2][:1] in ("s", "u", "a") else "?" for t in turns)
        numbers = {t[1] for t in turns if t[0]}
        gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:]))
        cost, edits = search(roles, faults)
        said, rest = [], list(turns)
        for edit in edits:
            turn = None if edit == "I" else rest.pop(0)
            due = "assistant" if said and said[-1][0][:1] == "u" else "user"
            if edit != "D":
                said.append((turn[2] if edit == "K" else due, turn[4] if turn else ""))
        lines = "\n".join(f"{role}:{text}" for role, text in said)
        found[conv] = (gaps, *map(faults.count, "bdt"), illegal, cost, edits, sha256(lines.encode()).hexdigest())
    return found


def test_chats_with_every_fault_equal_the_search(spark):
    """Made-up chats with lost, repeated, empty and cut turns, unknown roles and nulls."""
    pick = random.Random(4)
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    texts = ["Yes.", "Well then?", "no end", " \n", "", None, "One\n\ntwo! ", "日本。", "x" * 70_000 + ".", "a:b."]
    rows = [(pick.choice([*range(60), None]), pick.choice([None, *range(12)]), pick.choice(roles), pick.choice(texts)) for _ in range(500)]
    rows += rows[:40]
    turns = spark.createDataFrame([(*r, 1, 2) for r in rows], "conv_id long, turn long, role string, text string, audit int, print int")
    others = spark.createDataFrame([(i,) for i in range(70)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in queries.repaired_chats(turns, others).collect()}
    want = {conv: told for conv, told in brute(rows).items() if conv is not None}
    sound = (0, 0, 0, 0, 0, 0, "", sha256(b"").hexdigest())
    assert found == {i: want.get(i, sound) for i in range(70)}
    alone = {r.conv_id: r.audit for r in repair.audit_turns(turns).collect()}
    assert alone[None] == brute(rows)[None][6]


def test_no_turns(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert queries.repaired_chats(none, none).collect() == []
