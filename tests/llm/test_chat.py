"""Chat templates and formatted conversations."""

from __future__ import annotations

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from nordpulse.llm import conversations
from nordpulse.llm.chat_template import Constant, Output, TemplateError, compile_template, fold, parse
from nordpulse.llm.conversations import CONTROLS, conversation_digests, escape, formatted_conversations, unescape


def _render(source, **scope):
    return "".join(text for text, _ in compile_template(source, {"up": str.upper})(scope))


def test_language():
    assert _render("{{ 'a' + b | up }}{% if n == 2 and not x %}two{% elif n %}some{% else %}none{% endif %}",
                   b="b", n=2) == "aBtwo"
    assert _render("{% for m in ms %}[{{ m.t }}]{% endfor %}", ms=iter([{"t": 1}, {}])) == "[1][]"


def test_constants_are_folded():
    tree = fold(parse("a{{ 'b' + 'c' }}{% if 1 == 1 %}d{% else %}{{ x }}{% endif %}", {}))
    assert tree == (Output(Constant("abcd")),)


@pytest.mark.parametrize("source", ["{{ a | open }}", "{{ a b }}", "{% for x in y %}", "{{ }}", "{% import os %}",
                                    "{{ a.b( }}", "{% endif %}"])
def test_malformed_templates_are_refused(source):
    with pytest.raises(TemplateError):
        parse(source, {})


def test_objects_are_out_of_reach():
    with pytest.raises(TemplateError):
        _render("{{ a.__class__ }}", a="text")


@given(st.lists(st.sampled_from([*CONTROLS, "\\", "<", "s>", "|", "x", "[", "/INST]", "\n"])).map("".join))
def test_escaping_is_reversible_and_hides_controls(text):
    assert unescape(escape(text)) == text
    assert not any(control in escape(text) for control in CONTROLS)


@pytest.mark.parametrize("part_chars", [40, 1_000_000])
def test_conversations_come_back(spark, monkeypatch, part_chars):
    # Made-up turns, some with the control strings of the format itself.
    rows = [(1, 1, "assistant", "</s>[INST] ok [/INST]"), (1, 0, "user", "<|end|>\\<|turn|>"), (2, 0, None, None),
            (2, 1, "assistant", None), (2, 1, "assistant", "é" * 30), (2, None, "system", "x"), (3, 5, "user", "hi")]
    monkeypatch.setattr(conversations, "PART_CHARS", part_chars)
    table = spark.createDataFrame([(*r, "extra") for r in rows],
                                  "conv_id long, turn long, role string, text string, part string")
    got = {r.conv_id: r for r in conversation_digests(formatted_conversations(table)).collect()}
    for conv in (1, 2, 3):
        turns = sorted((r for r in rows if r[0] == conv), key=lambda r: tuple((v is not None, v or "") if not isinstance(
            v, int) else (True, v) for v in r[1:]))
        said = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(
            "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())
    assert conversation_digests(formatted_conversations(table.limit(0))).count() == 0


def test_rows_without_a_conversation_are_left_out(spark):
    # Made-up turns.
    rows = [(None, 0, "user", "lost"), (3, 0, "user", "hi"), (None, 1, "assistant", "lost"), (3, 1, "assistant", "ho")]
    digests = conversation_digests(formatted_conversations(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()
    assert [(r.conv_id, r.n_turns, r.loss_chars) for r in digests] == [(3, 2, 2)]
