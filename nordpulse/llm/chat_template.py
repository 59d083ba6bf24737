"""A small template language for chat formats, compiled to Python closures.

Templates consist of text, ``{{ expression }}`` and the tags ``for``, ``if``,
``elif``, ``else`` and ``generation``, which marks what a model shall learn to
write.  Expressions know string and integer constants, names, ``name.field``,
``+``, ``==``, ``!=``, ``not``, ``and``, ``or``, parentheses and ``| filter``.
Only mappings and the given filters can be reached, so a template cannot touch
Python objects.  A template is parsed into a syntax tree, constant parts are
folded, and the rest becomes closures that yield text piece by piece.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

Scope = dict[str, Any]
# A piece of output and whether it stands within a generation tag.
Piece = tuple[str, bool]

_TAG = re.compile(r"\{\{(.*?)\}\}|\{%-?(.*?)-?%\}", re.S)
_TOKEN = re.compile(r"""\s*(?:(?P<string>'[^']*'|"[^"]*")|(?P<number>\d+)|(?P<name>\w+)|(?P<sign>==|!=|[.+|()]))""")


class TemplateError(ValueError):
    """The template is malformed or reaches for something it may not use."""


@dataclass(frozen=True)
class Constant:
    value: Any


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    """A function of the language applied to operands."""
    function: Callable
    operands: tuple


@dataclass(frozen=True)
class Output:
    value: Any


@dataclass(frozen=True)
class Loop:
    name: str
    items: Any
    body: tuple


@dataclass(frozen=True)
class Choice:
    condition: Any
    body: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


def _field(value: Any, key: str) -> Any:
    if not isinstance(value, dict):
        raise TemplateError(f"only mappings have fields, not {type(value).__name__}")
    return value.get(key)


def _either(a: Any, b: Any) -> Any:
    return a or b


def _both(a: Any, b: Any) -> Any:
    return a and b


class _Expression:
    """Recursive descent over one expression."""

    def __init__(self, source: str, filters: dict[str, Callable]) -> None:
        self.tokens: list[tuple[str, str]] = []
        self.filters = filters
        source, at = source.strip(), 0
        while at < len(source):
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected text in expression: {source[at:]!r}")
            self.tokens.append((match.lastgroup, match[match.lastgroup]))
            at = match.end()
        self.at = 0

    def take(self, *texts: str) -> str | None:
        if self.at < len(self.tokens) and self.tokens[self.at][0] != "string" \
                and self.tokens[self.at][1] in texts:
            self.at += 1
            return self.tokens[self.at - 1][1]
        return None

    def parse(self) -> Any:
        tree = self.chain("or")
        if self.at < len(self.tokens):
            raise TemplateError(f"unexpected {self.tokens[self.at][1]!r}")
        return tree

    # Operators from the loosest to the tightest.
    LEVELS = {"or": (("or",), "and"), "and": (("and",), "=="), "==": (("==", "!="), "+"), "+": (("+",), None)}
    FUNCTIONS = {"or": _either, "and": _both, "==": operator.eq, "!=": operator.ne, "+": operator.add}

    def chain(self, level: str | None) -> Any:
        if level is None:
            return self.filtered()
        signs, tighter = self.LEVELS[level]
        tree = self.chain(tighter)
        while sign := self.take(*signs):
            tree = Call(self.FUNCTIONS[sign], (tree, self.chain(tighter)))
        return tree

    def filtered(self) -> Any:
        if self.take("not"):
            return Call(operator.not_, (self.filtered(),))
        tree = self.primary()
        while self.take("|"):
            name = self.word()
            if name not in self.filters:
                raise TemplateError(f"unknown filter {name!r}")
            tree = Call(self.filters[name], (tree,))
        return tree

    def word(self) -> str:
        if self.at >= len(self.tokens) or self.tokens[self.at][0] != "name":
            raise TemplateError("a name is missing")
        self.at += 1
        return self.tokens[self.at - 1][1]

    def primary(self) -> Any:
        if self.take("("):
            tree = self.chain("or")
            if not self.take(")"):
                raise TemplateError("a parenthesis is not closed")
            return tree
        if self.at >= len(self.tokens):
            raise TemplateError("the expression ends too early")
        kind, text = self.tokens[self.at]
        if kind == "sign":
            raise TemplateError(f"unexpected {text!r}")
        self.at += 1
        if kind != "name":
            return Constant(text[1:-1] if kind == "string" else int(text))
        tree: Any = Name(text)
        while self.take("."):
            tree = Call(_field, (tree, Constant(self.word())))
        return tree


def parse(source: str, filters: dict[str, Callable]) -> tuple:
    """The syntax tree of a template."""
    parts: list[tuple[str, str]] = []
    end = 0
    for match in _TAG.finditer(source):
        parts.append(("text", source[end:match.start()]))
        parts.append(("output", match[1]) if match[1] is not None else ("tag", match[2].strip()))
        end = match.end()
    parts.append(("text", source[end:]))
    parts.reverse()

    def expression(text: str) -> Any:
        return _Expression(text, filters).parse()

    def block(*ends: str) -> tuple[tuple, str]:
        nodes: list[Any] = []
        while parts:
            kind, text = parts.pop()
            word, _, rest = text.partition(" ")
            if kind == "text":
                nodes.append(Output(Constant(text)))
            elif kind == "output":
                nodes.append(Output(expression(text)))
            elif word in ends:
                return tuple(nodes), text
            elif word == "for":
                name, _, items = rest.partition(" in ")
                nodes.append(Loop(name.strip(), expression(items), block("endfor")[0]))
            elif word == "if":
                nodes.append(choice(rest))
            elif word == "generation":
                nodes.append(Generation(block("endgeneration")[0]))
            else:
                raise TemplateError(f"unexpected tag {text!r}")
        if ends:
            raise TemplateError(f"{ends[-1]} is missing")
        return tuple(nodes), ""

    def choice(condition: str) -> Choice:
        body, end_tag = block("elif", "else", "endif")
        otherwise: tuple = ()
        if end_tag.startswith("elif"):
            otherwise = (choice(end_tag[4:]),)
        elif end_tag == "else":
            otherwise = block("endif")[0]
        return Choice(expression(condition), body, otherwise)

    return block()[0]


def fold(node: Any) -> Any:
    """The tree with constant expressions, choices and neighbouring texts worked out."""
    if isinstance(node, tuple):
        nodes: list[Any] = []
        for part in map(fold, node):
            for item in part if isinstance(part, tuple) else (part,):
                constant = isinstance(item, Output) and isinstance(item.value, Constant)
                if constant and item.value.value in ("", None):
                    continue
                if constant and nodes and isinstance(nodes[-1], Output) and isinstance(nodes[-1].value, Constant):
                    nodes[-1] = Output(Constant(str(nodes[-1].value.value) + str(item.value.value)))
                else:
                    nodes.append(item)
        return tuple(nodes)
    if isinstance(node, Call):
        operands = tuple(map(fold, node.operands))
        if all(isinstance(o, Constant) for o in operands):
            return Constant(node.function(*(o.value for o in operands)))
        return Call(node.function, operands)
    if isinstance(node, Output):
        return Output(fold(node.value))
    if isinstance(node, Loop):
        return Loop(node.name, fold(node.items), fold(node.body))
    if isinstance(node, Generation):
        return Generation(fold(node.body))
    if isinstance(node, Choice):
        condition = fold(node.condition)
        if isinstance(condition, Constant):
            return fold(node.body if condition.value else node.otherwise)
        return Choice(condition, fold(node.body), fold(node.otherwise))
    return node


def _value(node: Any) -> Callable[[Scope], Any]:
    if isinstance(node, Constant):
        return lambda scope: node.value
    if isinstance(node, Name):
        return lambda scope: scope.get(node.name)
    operands = tuple(map(_value, node.operands))
    return lambda scope: node.function(*(operand(scope) for operand in operands))


def _emitter(nodes: tuple, learnt: bool) -> Callable[[Scope], Iterator[Piece]]:
    """A closure that yields the pieces of a list of nodes."""
    steps = [_node(node, learnt) for node in nodes]

    def emit(scope: Scope) -> Iterator[Piece]:
        for step in steps:
            yield from step(scope)
    return emit


def _node(node: Any, learnt: bool) -> Callable[[Scope], Iterable[Piece]]:
    if isinstance(node, Output):
        value = _value(node.value)
        return lambda scope: (("" if (v := value(scope)) is None else str(v), learnt),)
    if isinstance(node, Generation):
        return _emitter(node.body, True)
    if isinstance(node, Choice):
        condition, body = _value(node.condition), _emitter(node.body, learnt)
        otherwise = _emitter(node.otherwise, learnt)
        return lambda scope: (body if condition(scope) else otherwise)(scope)
    items, body = _value(node.items), _emitter(node.body, learnt)

    def loop(scope: Scope) -> Iterator[Piece]:
        for item in items(scope) or ():
            yield from body({**scope, node.name: item})
    return loop


def compile_template(source: str, filters: dict[str, Callable]) -> Callable[[Scope], Iterator[Piece]]:
    """A renderer: given names, it yields pieces of text and whether they are to be learnt.

    ``for`` takes its items one by one, so a conversation may be an iterator of
    any length.
    """
    return _emitter(fold(parse(source, filters)), False)
