"""Conversation repair against all possible edits; all turns here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from furrow.llm import audits, conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
COMPLETE = re.compile(r"(s?(ua)+)?")


def cheapest_by_hand(turns: str) -> tuple[int, str]:
    """Try every edit of every turn, with up to two inserted turns before each and at the end."""
    choices = []
    for turn in turns:
        stays = turn.isupper()
        edits = [(3, "D", "")]
        if turn != "-":
            edits += [(stays, "K", turn.lower()), (2 + stays, "R", "u"), (2 + stays, "R", "a")]
        choices += [INSERTS, edits]
    best = (99, "")
    for edits in itertools.product(*choices, INSERTS):
        if COMPLETE.fullmatch("".join(role for _, _, role in edits)):
            best = min(best, (sum(cost for cost, _, _ in edits), "".join(edit for _, edit, _ in edits)))
    return best


INSERTS = [(2 * len(roles), "I" * len(roles), "".join(roles)) for n in range(3) for roles in itertools.product("ua", repeat=n)]


def test_edits_are_the_cheapest_and_least():
    for length, letters in enumerate(("", "suaoSA-", "suaoSA-", "suA-")):
        for turns in itertools.product(letters, repeat=length):
            assert audits.cheapest_edits("".join(turns)) == cheapest_by_hand("".join(turns))[1], turns


@pytest.mark.parametrize("letters", ["sua-UAo", "u", "uuuuuuuuua", "ao"])
def test_edits_in_steps_equal_edits_at_once(letters):
    rng = random.Random(letters)
    turns = "".join(rng.choices(letters, k=3_000))
    search, edits = audits.AuditSearch(), ""
    for at in range(0, len(turns), 70):
        search.read(turns[at : at + 70])
        edits += search.settled()
    assert edits + search.end() == audits.cheapest_edits(turns)


def test_equal_hashes_are_verified(monkeypatch):
    monkeypatch.setattr(audits, "_MODULUS", 1)
    for turns in ("uuaao", "aouu-a", "suusaa"):
        assert audits.cheapest_edits.__wrapped__(turns) == backward(turns)


def backward(turns: str) -> str:
    """The same edits by costs from the end, then the least letter at each turn."""
    follows = {"": "u", "s": "u", "u": "a", "a": "u"}
    after = {"": 0, "a": 0, "u": 2, "s": 4}
    costs = [after]
    def options(turn, last, rest):
        found = [(3 + rest[last], "D", last)]
        if turn != "-":
            cut = turn.isupper()
            if turn.lower() == follows[last] or turn in "sS" and last == "":
                found.append((cut + rest[turn.lower()], "K", turn.lower()))
            found.append((2 + cut + rest[follows[last]], "R", follows[last]))
        return found
    for turn in reversed(turns):
        now = {last: min(options(turn, last, costs[0]))[0] for last in follows}
        for _ in range(2):
            now = {last: min(cost, 2 + now[follows[last]]) for last, cost in now.items()}
        costs.insert(0, now)
    at, last, edits = 0, "", ""
    while at < len(turns) or costs[at][last]:
        found = [(2 + costs[at][follows[last]], "I", follows[last])]
        found += options(turns[at], last, costs[at + 1]) if at < len(turns) else []
        _, edit, last = min(option for option in found if option[0] == costs[at][last])
        at += edit != "I"
        edits += edit
    return edits


@pytest.mark.parametrize("seed", range(3))
def test_long_conversations_equal_costs_from_the_end(seed):
    turns = "".join(random.Random(seed).choices("suaoUA-", k=400))
    assert audits.cheapest_edits(turns) == backward(turns)


def rows_of_conversations():
    rng = random.Random(8)
    rows = []
    for conv_id in [*range(60), None]:
        for turn in range(rng.randint(1, 7)):
            role = rng.choice(["user", "assistant", "assistant", "user", "system", "tool", "", None])
            text = rng.choice(["Yes.", "Yes.", "No! \n", "cut off", " \t", "", None, "why? ", "end."])
            rows += [(conv_id, rng.choice([turn, turn, turn + 2, None]), role, text, "x")] * rng.choice([1, 1, 1, 2])
    return rows


def test_report_equals_a_plain_walk(spark):
    rows = rows_of_conversations()
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    ids = spark.createDataFrame([(i,) for i in [*range(62), None, 5]], "conv_id long")
    found = {row.conv_id: row for row in conversations.repair_report(table, ids).collect()}
    assert len(found) == 63
    for conv_id, row in found.items():
        turns = [(t, r if r is not None else " ", x if x is not None else " ") for c, t, r, x, _ in rows if c == conv_id]
        turns.sort(key=lambda turn: (turn[0] is not None, turn[0] or 0, turn[1].encode(), turn[2].encode()))
        faults, letters = [], ""
        for at, (_, role, text) in enumerate(turns):
            solid = re.sub(r"[\x20\x09-\x0D]", "", text)
            same = any(turn[1:] == (role, text) for turn in turns[:at])
            faults.append("blank" if not solid else "duplicate" if same else "truncated" if solid[-1] not in ".!?" else None)
            letter = role[:1] if role[:1] in tuple("sua") else "o"
            letters += "-" if faults[-1] in ("blank", "duplicate") else letter.upper() if faults[-1] else letter
        numbers = {turn[0] for turn in turns} - {None}
        pairs = [a[1][:1] + b[1][:1] for a, b in itertools.pairwise(turns)]
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        assert [row.blank, row.duplicate, row.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        assert row.audit == backward(letters)
        lines, last, waiting, cost = [], "", iter(zip(turns, faults)), 0
        for edit in row.audit:
            (_, role, text), fault = ((0, "", ""), None) if edit == "I" else next(waiting)
            cost += {"K": 0, "R": 2, "D": 3, "I": 2}[edit] + (fault == "truncated" and edit != "D")
            if edit != "D":
                last = role[0] if edit == "K" else {"": "u", "s": "u", "u": "a", "a": "u"}[last]
                lines.append(f"{role if edit == 'K' else {'u': 'user', 'a': 'assistant'}[last]}:{text}")
        assert row.cost == cost
        assert row.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_repaired_turns_are_complete(spark):
    repaired = conversations.repair(spark.createDataFrame(rows_of_conversations(), SCHEMA)).collect()
    for conv_id in {row.conv_id for row in repaired}:
        kept = [row for row in repaired if row.conv_id == conv_id and row.edit != "D"]
        assert COMPLETE.fullmatch("".join(row.role[0] for row in kept))


def test_long_conversations_leave_memory_in_blocks():
    import pyarrow as pa

    count = 3 * conversations.BLOCK
    columns = {
        "conv_id": [1] * count + [2], "turn": [*range(count), 0], "role": [*(["user", "assistant"] * (count // 2)), "user"],
        "text": [*(f"{i}." for i in range(count)), "a."], "again": [False] * (count + 1),
    }
    batches = pa.table(columns).to_batches(max_chunksize=7_000)
    rows = [batch.num_rows for batch in conversations._edited(iter(batches))]
    assert sum(rows) == count + 2 and rows[1] >= 10_000 - 7_000


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert conversations.repair_report(empty).count() == conversations.repair_report(empty, empty).count() == 0
    assert conversations.repair(empty).count() == 0
