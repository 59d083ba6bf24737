"""Format conversations as training text and mark what the assistant wrote."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame

from nordpulse.llm.chat_template import compile_template

# Strings that steer a model or mark turns.  Within texts they get a backslash
# after their first character, and one more if they have some already.
CONTROLS = ("<s>", "</s>", "[INST]", "[/INST]", "<|turn|>", "<|text|>", "<|end|>")
_ESCAPE = re.compile("|".join(rf"{re.escape(c[0])}(?=\\*{re.escape(c[1:])})" for c in CONTROLS))
_UNESCAPE = re.compile("|".join(rf"({re.escape(c[0])})\\(?=\\*{re.escape(c[1:])})" for c in CONTROLS))

TEMPLATE = (
    "{% for message in messages %}<|turn|>{{ message.role | escape }}<|text|>"
    "{% if message.role == 'assistant' %}{% generation %}{{ message.text | escape }}{% endgeneration %}"
    "{% else %}{{ message.text | escape }}{% endif %}<|end|>{% endfor %}")
_TURN = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.S)

# A formatted conversation is given out in parts of about this many characters.
PART_CHARS = 1_000_000
PARTS = "conv_id long, part int, text string, learnt array<struct<begin: int, end: int>>"


def escape(text: str | None) -> str:
    """``text`` without any control string; null becomes empty."""
    return _ESCAPE.sub(lambda m: m[0] + "\\", text or "")


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return _UNESCAPE.sub(lambda m: next(filter(None, m.groups())), text)


def _by_conversation(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """The rows of each conversation, as they come, from sorted batches."""
    rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
    ahead = next(rows, None)

    def own(conv_id: int) -> Iterator[tuple]:
        nonlocal ahead
        while ahead is not None and ahead[0] == conv_id:
            row, ahead = ahead, next(rows, None)
            yield row

    while ahead is not None:
        turns = own(ahead[0])
        yield ahead[0], turns
        for _ in turns:
            pass


def _format(template: str):
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        render = compile_template(template, {"escape": escape})
        rows, held = [], 0

        def frame() -> pd.DataFrame:
            columns = ["conv_id", "part", "text", "learnt"]
            return pd.DataFrame({c: pd.Series(v, dtype=object) for c, v in zip(columns, zip(*rows))})

        for conv_id, turns in _by_conversation(batches):
            part, pieces, learnt, length = 0, [], [], 0
            messages = ({"role": role, "text": text} for _, role, text in turns)
            for piece, is_learnt in render({"messages": messages}):
                if is_learnt:
                    learnt.append({"begin": length, "end": length + len(piece)})
                pieces.append(piece)
                length += len(piece)
                if length >= PART_CHARS:
                    rows.append((conv_id, part, "".join(pieces), learnt))
                    yield frame()
                    rows, held = [], 0
                    part, pieces, learnt, length = part + 1, [], [], 0
            if length or not part:
                rows.append((conv_id, part, "".join(pieces), learnt))
                held += length
            if held >= PART_CHARS:
                yield frame()
                rows, held = [], 0
        if rows:
            yield frame()
    return parts


def formatted_conversations(conversations: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Conversations as text: ``conv_id``, ``part``, ``text``, ``learnt``.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row
    per turn.  Turns are taken by ``turn``, then role and text; nulls sort
    first, and null roles and texts are empty.  Rows without a ``conv_id`` belong
    to no conversation and are left out.  ``learnt`` has the stretches of
    the part, in characters, under the template's generation tags.  Most
    conversations have one part; very long ones have several, in order and cut
    between pieces of the template, so no task holds one whole.
    """
    turns = (conversations.select("conv_id", "turn", "role", "text").where("conv_id is not null").repartition("conv_id")
             .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text"))
    return turns.mapInPandas(_format(template), PARTS)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    whole = _whole(batches)
    while rows := list(islice(whole, 10_000)):
        yield pd.DataFrame(rows, columns=columns)


def _whole(batches: Iterator[pd.DataFrame]) -> Iterator[tuple]:
    for conv_id, parts in _by_conversation(batches):
        turns, loss = hashlib.sha256(), hashlib.sha256()
        n_turns = loss_chars = chars = 0
        rest = ""
        for _, _, text, learnt in parts:
            chars += len(text)
            for stretch in learnt:
                said = unescape(text[stretch["begin"]:stretch["end"]])
                loss_chars += len(said)
                loss.update(said.encode())
            rest, end = rest + text, 0
            for turn in _TURN.finditer(rest):
                turns.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                n_turns, end = n_turns + 1, turn.end()
            rest = rest[end:]
        yield conv_id, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turn counts, lengths and SHA-256 digests.

    ``turns_sha256`` is over role, line feed, text, line feed of every turn,
    ``loss_sha256`` over all learnt text.  ``formatted`` must come straight from
    :func:`formatted_conversations` with the default template, whose order it needs.
    """
    return formatted.mapInPandas(_digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                           "loss_sha256 string, formatted_chars long")
