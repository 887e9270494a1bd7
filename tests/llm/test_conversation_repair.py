"""Repairs against a search through all edits; the turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from cohortkit.llm.conversation_repair import Conversation, lightest_repairs, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def all_repairs(turns, inserts=3):
    """Every way to edit the turns: cost, letters, roles."""
    best = None
    options = []
    for turn in turns:
        initial, mark = turn[:-1], turn[-1]
        extra = 3 if mark == "~" else 0
        keep = [] if mark == "!" else [(extra, "K", initial), (3 + extra, "R", "u"), (3 + extra, "R", "a")]
        options.append([*keep, (4, "D", "")])
    gaps = [[(3 * n, "I" * n, "".join(r)) for n in range(inserts) for r in itertools.product("ua", repeat=n)]] * (len(turns) + 1)
    slots = [x for pair in itertools.zip_longest(gaps, options) for x in pair if x]
    for chosen in itertools.product(*slots):
        cost = sum(c[0] for c in chosen)
        if best is None or cost <= best[0]:
            if SOUND.fullmatch("".join(c[2] for c in chosen)):
                found = (cost, "".join(c[1] for c in chosen))
                best = found if best is None else min(best, found)
    return best


def test_repairs_are_the_lightest():
    rng = random.Random(4)
    for size in (0, 1, 1, 2, 2, 2, 3, 3, 3, 3):
        turns = tuple(rng.choice("suax") + rng.choice("...~!") for _ in range(size))
        ((_, cost, edits),) = lightest_repairs(turns, (("", 0, ""),), True)
        assert (cost, edits) == all_repairs(turns, 3 if size < 3 else 2), turns


def test_blocks_give_the_same_edits():
    from collections import namedtuple

    row = namedtuple("row", "turn role text code")
    rng = random.Random(8)
    for _ in range(200):
        rows = [row(str(i), "user", "x", rng.choice("suax") + rng.choice("....~!")) for i in range(rng.randint(1, 60))]
        results = []
        for block in (1, 7, 1000):
            out, conversation = [], Conversation("1")
            for r in rows:
                conversation.add(r, out, block)
            conversation.finish(out)
            results.append(out)
        assert results[0] == results[1] == results[2]


def test_repaired_turns(spark):
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 1, "user", "Hello?"), (1, 2, "user", "Yes."), (1, 3, "assistant", " \n"),
        (None, None, None, None), (None, 1, "user", "Why not"), (None, 2, "assistant", "So."),
    ]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn int, role string, text string, edit string")
    out = repair_conversations(table).orderBy("conv_id", "place").collect()
    assert [(r.conv_id, r.edit, r.turn, r.role, r.text, r.cost) for r in out] == [
        (None, "D", None, None, None, 4), (None, "K", 1, "user", "Why not", 3), (None, "K", 2, "assistant", "So.", 0),
        (1, "K", 0, "system", "Be brief.", 0), (1, "K", 1, "user", "Hello?", 0), (1, "D", 1, None, None, 4),
        (1, "R", 2, "assistant", "Yes.", 3), (1, "D", 3, None, None, 4),
    ]
    assert repair_conversations(table.limit(0)).count() == 0


def test_very_long_conversation(spark):
    rows = spark.range(60_000).selectExpr("7L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    out = repair_conversations(rows)
    assert out.where("edit = 'K'").count() == 60_000
