"""A small, safe template language for chat formats.

Templates hold text, ``{{ value }}`` outputs and ``{% ... %}`` blocks: ``for x in list``, ``if``
with ``elif`` and ``else``, and ``generation``, which marks what a model is trained to write.
Values are names, fields (``turn.role``), strings, ``==``, ``!=``, ``not``, ``and``, ``or``, ``~``
(joining) and filters after ``|``. Fields are looked up in mappings only and filters are the
given functions, so a template reaches nothing else.

A template is parsed into a syntax tree, constant parts are computed once, and the rest becomes
nested Python functions.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\})", re.DOTALL)
_TOKEN = re.compile(r"""\s*(?:("[^"]*"|'[^']*')|(==|!=|[().|~])|(\w+))""")

Filters = Mapping[str, Callable[[object], object]]


class TemplateError(ValueError):
    """The template breaks the language's rules."""


@dataclass(frozen=True)
class Constant:
    value: object


@dataclass(frozen=True)
class Name:
    name: str


@dataclass(frozen=True)
class Call:
    """An operation on values: a field, a filter or an operator."""

    kind: str
    arguments: tuple
    detail: str = ""


@dataclass(frozen=True)
class Output:
    value: object


@dataclass(frozen=True)
class For:
    name: str
    items: object
    body: tuple


@dataclass(frozen=True)
class If:
    condition: object
    body: tuple
    otherwise: tuple


@dataclass(frozen=True)
class Generation:
    body: tuple


@dataclass
class Rendered:
    """Text parts, their total length, and the (start, end) of generated text."""

    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)

    def add(self, value: object) -> None:
        text = "" if value is None else str(value)
        self.parts.append(text)
        self.length += len(text)


class _Values:
    """Parser of one tag's value."""

    def __init__(self, source: str):
        self.tokens, at, source = [], 0, source.strip()
        while at < len(source):
            match = _TOKEN.match(source, at)
            if not match:
                raise TemplateError(f"unexpected text: {source[at:]!r}")
            self.tokens.append(match[0].strip())
            at = match.end()

    def take(self, *wanted: str) -> str | None:
        if self.tokens and (not wanted or self.tokens[0] in wanted):
            return self.tokens.pop(0)
        return None

    def parse(self) -> object:
        value = self.either()
        if self.tokens:
            raise TemplateError(f"unexpected {self.tokens[0]!r}")
        return value

    def _chain(self, operators: tuple[str, ...], part: Callable[[], object]) -> object:
        value = part()
        while operator := self.take(*operators):
            value = Call(operator, (value, part()))
        return value

    def either(self) -> object:
        return self._chain(("or",), lambda: self._chain(("and",), self.negation))

    def negation(self) -> object:
        if self.take("not"):
            return Call("not", (self.negation(),))
        return self._chain(("==", "!="), lambda: self._chain(("~",), self.filtered))

    def filtered(self) -> object:
        value = self.single()
        while self.take("|"):
            value = Call("filter", (value,), self.word())
        return value

    def single(self) -> object:
        if self.take("("):
            value = self.either()
            if not self.take(")"):
                raise TemplateError("missing )")
        elif self.tokens and self.tokens[0][0] in "\"'":
            value = Constant(self.take()[1:-1])
        else:
            value = Name(self.word())
        while self.take("."):
            value = Call("field", (value,), self.word())
        return value

    def word(self) -> str:
        token = self.take()
        if not token or not token.isidentifier():
            raise TemplateError(f"expected a name, found {token!r}")
        return token


def parse(source: str) -> tuple:
    """The syntax tree of a template."""
    pieces = [p for p in _TAG.split(source) if p]

    def block(*ends: str) -> tuple[tuple, str]:
        nodes = []
        while pieces:
            piece = pieces.pop(0)
            if piece.startswith("{{"):
                nodes.append(Output(_Values(piece[2:-2]).parse()))
            elif not piece.startswith("{%"):
                nodes.append(Output(Constant(piece)))
            else:
                word, _, rest = piece[2:-2].strip().partition(" ")
                if word in ends:
                    return tuple(nodes), f"{word} {rest}"
                nodes.append(statement(word, rest))
        if ends:
            raise TemplateError(f"missing {ends[-1]}")
        return tuple(nodes), ""

    def condition(rest: str) -> If:
        body, end = block("elif", "else", "endif")
        word, _, following = end.partition(" ")
        otherwise: tuple = ()
        if word == "elif":
            otherwise = (condition(following),)
        elif word == "else":
            otherwise, _ = block("endif")
        return If(_Values(rest).parse(), body, otherwise)

    def statement(word: str, rest: str) -> object:
        if word == "if":
            return condition(rest)
        if word == "for":
            name, _, items = rest.partition(" in ")
            if not name.strip().isidentifier():
                raise TemplateError(f"not a loop: {rest!r}")
            return For(name.strip(), _Values(items).parse(), block("endfor")[0])
        if word == "generation":
            return Generation(block("endgeneration")[0])
        raise TemplateError(f"unknown block {word!r}")

    return block()[0]


def _apply(call: Call, values: list, filters: Filters) -> object:
    match call.kind:
        case "field":
            return values[0].get(call.detail) if isinstance(values[0], Mapping) else None
        case "filter":
            return filters[call.detail](values[0])
        case "not":
            return not values[0]
        case "==":
            return values[0] == values[1]
        case "!=":
            return values[0] != values[1]
        case "~":
            return "".join("" if v is None else str(v) for v in values)
        case "and":
            return values[0] and values[1]
        case "or":
            return values[0] or values[1]


def fold(node: object, filters: Filters) -> object:
    """The node with everything computed that needs no conversation."""
    match node:
        case Call(kind, arguments, detail):
            if kind == "filter" and detail not in filters:
                raise TemplateError(f"unknown filter {detail!r}")
            call = Call(kind, tuple(fold(a, filters) for a in arguments), detail)
            if all(isinstance(a, Constant) for a in call.arguments):
                return Constant(_apply(call, [a.value for a in call.arguments], filters))
            return call
        case Output(value):
            return Output(fold(value, filters))
        case For(name, items, body):
            return For(name, fold(items, filters), fold_body(body, filters))
        case If(condition, body, otherwise):
            return If(fold(condition, filters), fold_body(body, filters), fold_body(otherwise, filters))
        case Generation(body):
            return Generation(fold_body(body, filters))
    return node


def fold_body(body: tuple, filters: Filters) -> tuple:
    """Folded nodes: decided conditions give way to their branch, constant texts join."""
    nodes: list = []
    for node in (fold(n, filters) for n in body):
        if isinstance(node, If) and isinstance(node.condition, Constant):
            branch = node.body if node.condition.value else node.otherwise
        else:
            branch = (node,)
        for part in branch:
            last = nodes[-1] if nodes else None
            if all(isinstance(n, Output) and isinstance(n.value, Constant) for n in (last, part)):
                nodes[-1] = Output(Constant(_apply(Call("~", ()), [last.value.value, part.value.value], filters)))
            else:
                nodes.append(part)
    return tuple(nodes)


def _value(node: object, filters: Filters) -> Callable[[dict], object]:
    match node:
        case Constant(value):
            return lambda scope: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Call(arguments=arguments):
            parts = [_value(a, filters) for a in arguments]
            return lambda scope: _apply(node, [p(scope) for p in parts], filters)


def _body(body: tuple, filters: Filters) -> Callable[[dict, Rendered], None]:
    steps = [_step(node, filters) for node in body]

    def run(scope: dict, out: Rendered) -> None:
        for step in steps:
            step(scope, out)

    return run


def _step(node: object, filters: Filters) -> Callable[[dict, Rendered], None]:
    match node:
        case Output(value):
            get = _value(value, filters)
            return lambda scope, out: out.add(get(scope))
        case If(condition, body, otherwise):
            holds, then, other = _value(condition, filters), _body(body, filters), _body(otherwise, filters)
            return lambda scope, out: then(scope, out) if holds(scope) else other(scope, out)
        case For(name, items, body):
            each, inner = _value(items, filters), _body(body, filters)

            def loop(scope: dict, out: Rendered) -> None:
                for item in each(scope) or ():
                    inner({**scope, name: item}, out)

            return loop
        case Generation(body):
            inner = _body(body, filters)

            def generation(scope: dict, out: Rendered) -> None:
                start = out.length
                inner(scope, out)
                out.generated.append((start, out.length))

            return generation


def compile_template(source: str, filters: Filters) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function of the template's names that returns the text and its generated spans."""
    run = _body(fold_body(parse(source), filters), filters)

    def render(**names: object) -> tuple[str, list[tuple[int, int]]]:
        out = Rendered()
        run(names, out)
        return "".join(out.parts), out.generated

    return render
