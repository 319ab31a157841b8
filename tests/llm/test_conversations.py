"""Repairing conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from luxgrid.llm import conversations as c

SHAPE = re.compile(r"(s?(ua)+)?")


def every_repair(turns, costs):
    """All edits of a few turns, with at most two insertions at any place, that give the wanted shape."""
    inserts = [w for n in range(3) for w in product("ua", repeat=n)]
    for choice in product(*[[(i, e) for i in inserts for e in ("D", "K", "Ru", "Ra")] for _ in turns], [(i, "") for i in inserts]):
        cost, letters, shape = 0, "", ""
        for (added, edit), (role, fault) in zip(choice, [*turns, (None, None)], strict=True):
            cost += costs.insert * len(added)
            letters += "I" * len(added) + edit[:1]
            shape += "".join(added)
            if edit and edit != "D":
                if fault in ("blank", "duplicate"):
                    break
                cost += costs.truncated * (fault == "truncated") + costs.rerole * (edit[0] == "R")
                shape += edit[1:] or (role[:1] or " ")
            elif edit:
                cost += costs.delete
        else:
            if SHAPE.fullmatch(shape):
                yield cost, letters


TURN = st.tuples(st.sampled_from(["system", "user", "assistant", "tool", ""]), st.sampled_from([None, None, None, "truncated", "blank"]))
COSTS = st.sampled_from([c.Costs(), c.Costs(rerole=4, delete=9, insert=1, truncated=1), c.Costs(rerole=3, delete=3, insert=3, truncated=0)])


@settings(max_examples=120, deadline=None)
@given(st.lists(TURN, max_size=3), COSTS)
def test_edits_are_the_cheapest_and_first_by_letter(turns, costs):
    found = list(c.cheapest_edits(bytes(c.code(*t) for t in turns), costs))
    assert (sum(e[1] for e in found), "".join(e[0] for e in found)) == min(every_repair(turns, costs))


@settings(max_examples=60, deadline=None)
@given(st.lists(TURN, min_size=20, max_size=200))
def test_checkpoints_do_not_change_the_edits(turns):
    codes, costs = bytes(c.code(*t) for t in turns), c.Costs()
    vectors = [c.least_costs(None, [0, c.inf, c.inf, 0], costs)]
    for t in reversed(codes):
        vectors.append(c.least_costs(t, vectors[-1], costs))
    found = list(c.cheapest_edits(codes))
    assert sum(e[1] for e in found) == vectors[-1][c.START]
    assert sum(e[0] != "I" for e in found) == len(codes)


SCHEMA = "conv_id long, turn long, role string, text string, step string, fault int"


def table(spark, rows):
    return spark.createDataFrame([(*r, "clash", 7) for r in rows], SCHEMA).repartition(3)


def audit(spark, rows, ids=()):
    turns = table(spark, rows)
    every = turns.select("conv_id").union(spark.createDataFrame([(i,) for i in ids], "conv_id long"))
    return {r.conv_id: tuple(r)[1:] for r in c.audit(c.repair(turns), every).collect()}


def digest(*turns):
    return hashlib.sha256("\n".join(turns).encode()).hexdigest()


def test_worked_examples(spark):
    found = audit(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi! \n"),
        (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 3, "user", "Two."), (2, 9, "assistant", " \t"),
        (3, None, "user", "No number."), (3, None, None, None), (3, 5, "assistant", "cut of"),
        (None, 1, "assistant", "Lone."),
        (5, 2, "tool", "Data."), (5, 4, "tool", "More."),
    ], ids=[8])
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.", "user:Hello?", "assistant:Hi! \n")),
        2: (7, 1, 1, 0, 2, 5, "KRDD", digest("user:One.", "assistant:Two.")),
        3: (0, 1, 0, 1, 1, 6, "DDD", digest()),
        None: (0, 0, 0, 0, 0, 2, "D", digest()),
        5: (1, 0, 0, 0, 1, 2, "RR", digest("user:Data.", "assistant:More.")),
        8: (0, 0, 0, 0, 0, 0, "", digest()),
    }


def test_a_repaired_conversation_is_whole(spark, folder):
    turns = spark.read.parquet(f"{folder}/conversations.parquet")
    edits = c.repair(turns).collect()
    assert sum(e.edit != "I" for e in edits) == turns.count()
    roles = {}
    for e in sorted(edits, key=lambda e: (e.conv_id, e.step)):
        roles[e.conv_id] = roles.get(e.conv_id, "") + (e.role or "")[:1]
        assert (e.edit == "D") == (e.text is None)
    assert all(SHAPE.fullmatch(r) for r in roles.values())


def test_a_very_long_conversation(spark):
    rows = spark.range(200_000).selectExpr("1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text")
    found = c.audit(c.repair(rows), rows).first()
    assert (found.cost, found.audit) == (0, "K" * 200_000)


def test_an_empty_table(spark):
    none = table(spark, [(1, 1, "user", "x")]).limit(0)
    assert c.repair(none).count() == 0
    assert c.audit(c.repair(none), none).count() == 0


def test_inserting_must_cost_something():
    with pytest.raises(ValueError):
        list(c.cheapest_edits(b"", c.Costs(insert=0)))
