"""Preference formatting on made-up conversations, against a plain Python rendering."""

from __future__ import annotations

from itertools import takewhile

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cellforge.llm.preferences import as_examples, format_preferences

SCHEMA = "pair_id long, turn long, role string, text string, part string"


@pytest.fixture
def render(spark):
    def table(rows):
        return spark.createDataFrame([(*row, "extra") for row in rows], SCHEMA)
    return lambda chosen, rejected: format_preferences(table(chosen), table(rejected))


def rendered(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


def test_shared_turns_become_the_prompt(render):
    start = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello")]
    row, = as_examples(render([*start, (1, 2, "assistant", "Hi!"), (1, 3, "user", "Bye")],
                              [*start, (1, 2, "assistant", "What?")])).collect()
    assert row.prompt == rendered([("system", "Be kind."), ("user", "Hello")])
    assert row.chosen == rendered([("assistant", "Hi!"), ("user", "Bye")])
    assert row.rejected == rendered([("assistant", "What?")])
    assert [row.chosen[start:end] for start, end in row.chosen_learn] == ["Hi!<|im_end|>\n"]
    assert [row.rejected[start:end] for start, end in row.rejected_learn] == ["What?<|im_end|>\n"]


def test_odd_rows(render):
    rows = render([(1, 0, None, None), (1, 0, None, None), (2, 5, "user", "only chosen"), (None, 0, "user", "x"), (3, None, "user", "x")],
                  [(1, 0, "user", "")]).collect()
    assert [(row.pair_id, row.part, row.turn, row.body, row.learn) for row in sorted(rows)] == [
        (1, "prompt", 0, "<|im_end|>\n", False), (2, "chosen", 5, "only chosen<|im_end|>\n", False)]
    assert render([], []).count() == 0


TURNS = st.lists(st.tuples(st.sampled_from(["user", "assistant"]), st.sampled_from(["a", "b", ""])), max_size=5)


def test_many_pairs_equal_plain_rendering(render):
    @settings(max_examples=3, deadline=None)
    @given(st.lists(st.tuples(TURNS, TURNS), min_size=30, max_size=60))
    def check(pairs):
        tables = [[(i, turn, *said) for i, pair in enumerate(pairs) for turn, said in enumerate(pair[side])] for side in (0, 1)]
        got = {row.pair_id: (row.prompt, row.chosen, row.rejected) for row in as_examples(render(*tables)).collect()}
        want = {}
        for i, (chosen, rejected) in enumerate(pairs):
            shared = len(list(takewhile(lambda both: both[0] == both[1], zip(chosen, rejected))))
            if chosen or rejected:
                want[i] = rendered(chosen[:shared]), rendered(chosen[shared:]), rendered(rejected[shared:])
        assert got == want
    check()


def test_no_python_in_the_plan(render):
    plan = render([], [])._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
