"""Repairs of conversations against a search of all edits, and odd rows."""

import random
import re
from itertools import product

from cdmforge.llm import conversation_repair as repair
from cdmforge.llm.queries import repaired_conversations

from .plain import sha256

SOUND = re.compile(r"(s?(ua)+)?\Z")


def all_repairs(turns):
    """Cheapest of all ways to edit (role initial, fault) pairs, found by trying each of them."""
    ways = []
    choices = [["D"] if fault in ("blank", "duplicate") else ["D", "K", "Ru", "Ra"] for _, fault in turns]
    for edits in product(*choices):
        for added in product(["", "u", "a"], repeat=len(turns) + 1):
            cost, roles, audit = 0, added[0], "I" * len(added[0])
            for (role, fault), edit, after in zip(turns, edits, added[1:]):
                cost += {"D": 4, "K": 0, "R": 3}[edit[0]] + 3 * (edit != "D" and fault == "truncated")
                roles += {"D": "", "K": role}.get(edit, edit[1:]) + after
                audit += edit[0] + "I" * len(after)
            if SOUND.match(roles):
                ways.append((cost + 3 * sum(map(len, added)), audit))
    return min(ways)


def code(role, fault):
    return repair.CODES[repair.FAULTS.index(fault) * len(repair.ROLES) + repair.ROLES.index(role)]


def test_repairs_are_the_cheapest_of_all():
    rng = random.Random(3)
    for _ in range(150):
        turns = [(rng.choice("?suaua"), rng.choice([*repair.FAULTS, "fine", "fine"])) for _ in range(rng.randrange(5))]
        assert repair.cheapest_edits("".join(code(*turn) for turn in turns)) == all_repairs(turns), turns


def test_long_conversations_are_joined_from_blocks(monkeypatch):
    rng = random.Random(4)
    long = ["".join(rng.choice(repair.CODES) for _ in range(n)) for n in (1, 7, 8, 9, 100, 777)]
    whole = [repair.cheapest_edits(codes) for codes in long]
    monkeypatch.setattr(repair, "BLOCK", 8)
    assert [repair.cheapest_edits(codes) for codes in long] == whole


def repaired(spark, rows):
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    return {r.conv_id: r for r in repaired_conversations(turns, turns.select("conv_id").distinct()).collect()}


def test_faults_and_repaired_texts(spark):
    # Turns made up for this test.
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 3, "assistant", "Because"),
            (1, 4, "user", " \n"), (1, 5, "user", "Why?"), (1, 6, "user", "And then?"),
            (2, 0, "user", "One."), (2, 0, "user", "One."), (2, None, "tool", "Two."), (3, 5, "assistant", "Alone.")]
    got = repaired(spark, rows)
    assert tuple(got[1])[1:8] == (1, 1, 1, 1, 2, 14, "KKKDDKI")
    assert got[1].repaired_sha256 == sha256("system:Be brief.\nuser:Why?\nassistant:Because\nuser:And then?\nassistant:")
    assert tuple(got[2])[1:8] == (0, 0, 1, 0, 2, 10, "RRD")
    assert got[2].repaired_sha256 == sha256("user:Two.\nassistant:One.")
    assert tuple(got[3])[1:8] == (0, 0, 0, 0, 0, 3, "IK")
    assert got[3].repaired_sha256 == sha256("user:\nassistant:Alone.")


def test_odd_rows(spark):
    # Turns made up for this test.
    rows = [(None, None, None, None), (7, 2, "user", "x" * 2_000_000 + "."), (7, 3, "", "?")]
    got = repaired(spark, rows)
    assert (got[None].blank, got[None].audit, got[None].repaired_sha256) == (1, "D", sha256(""))
    assert (got[7].audit, got[7].illegal) == ("KR", 1)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (alone,) = repaired_conversations(turns.limit(0), spark.createDataFrame([(9,)], "conv_id long")).collect()
    assert tuple(alone) == (9, 0, 0, 0, 0, 0, 0, "", sha256(""))
    assert repaired_conversations(turns.limit(0), turns.limit(0)).count() == 0


def test_one_conversation_with_most_turns(spark):
    rows = [(1, i, "ua"[i % 2], f"Turn {i}.") for i in range(5000)]
    got = repaired(spark, rows)[1]
    assert (got.cost, got.audit) == (0, "K" * 5000)
    assert got.repaired_sha256 == sha256("\n".join(f"{'ua'[i % 2]}:Turn {i}." for i in range(5000)))
