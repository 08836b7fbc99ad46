"""Parser and abstract syntax tree (AST) for the chat template language, a small subset of Jinja.

    {{ value }}    {# comment #}    {% set name = value %}    {% for name in values %} {% endfor %}
    {% if test %} {% elif test %} {% else %} {% endif %}      {% generation %} {% endgeneration %}

Expressions support strings, integers, lists, ``true``, ``false``, ``none``, names, ``a.b``, ``a[b]``,
``a[b:c]``, filters such as ``a | trim``, the operators in ``_PRECEDENCE``, ``not`` and ``a if b else c``.
A dash just inside a delimiter, as in ``{%-`` or ``-%}``, strips the whitespace on that side.
"""

import ast
import re
from collections import deque
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template fails to compile or to render a conversation."""


class Constant(NamedTuple):
    """A compile-time constant."""

    value: object


class Name(NamedTuple):
    """A variable reference."""

    name: str


class Apply(NamedTuple):
    """An operator or filter applied to its operands."""

    operation: str
    operands: tuple


class Conditional(NamedTuple):
    """A conditional expression that evaluates only the selected branch."""

    test: tuple
    then: tuple
    otherwise: tuple


class Output(NamedTuple):
    """A statement that writes a value to the output."""

    value: tuple


class Assign(NamedTuple):
    """A variable assignment, scoped to the current iteration of the enclosing loop."""

    name: str
    value: tuple


class Branch(NamedTuple):
    """An ``if``/``else`` statement."""

    test: tuple
    then: list
    otherwise: list


class Loop(NamedTuple):
    """A ``for`` loop that runs its body once per value."""

    name: str
    values: tuple
    body: list


class Generation(NamedTuple):
    """A ``generation`` block, whose output is included in the loss spans."""

    body: list


Expression = Constant | Name | Apply | Conditional
Statement = Output | Assign | Branch | Loop | Generation

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_OPENING = re.compile(r"\{([{%#])(-?)")
_CLOSING = {
    "{": re.compile(rf"((?:{_STRING}|[^'\"])*?)(?:-\}}\}}\s*|\}}\}})", re.DOTALL),
    "%": re.compile(rf"((?:{_STRING}|[^'\"])*?)(?:-%\}}\s*|%\}})", re.DOTALL),
    "#": re.compile(r"(.*?)(?:-#\}\s*|#\})", re.DOTALL),
}
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL)
_LITERALS = {"true": True, "false": False, "none": None}
_COMPARISONS = ("==", "!=", "<", "<=", ">", ">=", "in")
# Binary operator precedence (higher binds tighter). Unary "not" falls between "and" and the comparisons.
_PRECEDENCE = {
    "or": 1,
    "and": 2,
    **dict.fromkeys(_COMPARISONS, 4),
    "+": 5,
    "-": 5,
    "~": 6,
    "%": 7,
}
_NOT_PRECEDENCE = 3


def parse(source: str) -> list[Statement]:
    """Parse a template into an AST."""
    return _parse_body(_split_tags(source))[0]


class _Tag:
    """The token stream of a single tag, with a precedence-climbing expression parser."""

    def __init__(self, source: str):
        self._source = source
        self._tokens = deque(_TOKEN.findall(source))

    def error(self, message: str) -> TemplateError:
        return TemplateError(f"{message} in '{self._source.strip()}'.")

    def peek(self) -> str:
        return self._tokens[0] if self._tokens else ""

    def accept(self, token: str) -> bool:
        return self.peek() == token and bool(self._tokens.popleft())

    def expect(self, token: str) -> None:
        if not self.accept(token):
            raise self.error(f"Expected '{token}'")

    def end(self) -> None:
        if self._tokens:
            raise self.error(f"Unexpected '{self.peek()}'")

    def name(self) -> str:
        if not self.peek().isidentifier():
            raise self.error("Expected a name")
        return self._tokens.popleft()

    def last_expression(self) -> Expression:
        value = self._expression()
        self.end()
        return value

    def _expression(self) -> Expression:
        value = self._binary(0)
        if not self.accept("if"):
            return value
        return Conditional(
            self._binary(0),
            value,
            self._expression() if self.accept("else") else Constant(None),
        )

    def _binary(self, parent_precedence: int) -> Expression:
        left = (
            Apply("not", (self._binary(_NOT_PRECEDENCE),))
            if self.accept("not")
            else self._with_suffixes(self._atom())
        )
        while _PRECEDENCE.get(self.peek(), 0) > parent_precedence:
            operator = self._tokens.popleft()
            right = self._binary(_PRECEDENCE[operator])
            short_circuit_nodes = {
                "and": Conditional(left, right, left),
                "or": Conditional(left, left, right),
            }
            left = short_circuit_nodes.get(operator, Apply(operator, (left, right)))
        return left

    def _atom(self) -> Expression:
        if self.accept("("):
            value = self._expression()
            self.expect(")")
            return value
        if self.accept("["):
            return Apply("list", self._expressions_until("]"))
        if self.accept("-"):
            return Apply("-", (Constant(0), self._with_suffixes(self._atom())))
        if self.peek().isdecimal():
            return Constant(int(self._tokens.popleft()))
        if self.peek().startswith(("'", '"')):
            return Constant(
                ast.literal_eval(self._tokens.popleft().replace("\n", "\\n"))
            )
        name = self.name()
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Name(name)
        )

    def _with_suffixes(self, value: Expression) -> Expression:
        while True:
            if self.accept("."):
                value = Apply("item", (value, Constant(self.name())))
            elif self.accept("["):
                value = self._subscript(value)
                self.expect("]")
            elif self.accept("|"):
                value = Apply(
                    f"|{self.name()}",
                    (
                        value,
                        *(self._expressions_until(")") if self.accept("(") else ()),
                    ),
                )
            else:
                return value

    def _subscript(self, value: Expression) -> Expression:
        start = Constant(None) if self.peek() == ":" else self._expression()
        if not self.accept(":"):
            return Apply("item", (value, start))
        return Apply(
            "slice",
            (
                value,
                start,
                Constant(None) if self.peek() == "]" else self._expression(),
            ),
        )

    def _expressions_until(self, closing_token: str) -> tuple:
        values = []
        while not self.accept(closing_token):
            values.append(self._expression())
            if self.peek() != closing_token:
                self.expect(",")
        return tuple(values)


def _split_tags(source: str) -> deque[Output | _Tag]:
    """Split a template into ``Output`` nodes for text and expressions, and unparsed tags for statements."""
    parts, position = deque(), 0
    while opening := _OPENING.search(source, position):
        kind, trim_marker = opening.groups()
        text = source[position : opening.start()]
        parts.append(Output(Constant(text.rstrip() if trim_marker else text)))
        if not (closing := _CLOSING[kind].match(source, opening.end())):
            raise TemplateError(
                f"The tag at character {opening.start()} is not closed."
            )
        if kind != "#":
            parts.append(
                _Tag(closing[1])
                if kind == "%"
                else Output(_Tag(closing[1]).last_expression())
            )
        position = closing.end()
    parts.append(Output(Constant(source[position:])))
    return parts


def _parse_body(
    parts: deque, *end_keywords: str
) -> tuple[list[Statement], _Tag | None]:
    """Parse statements until a tag starts with one of ``end_keywords``, and return them with that tag."""
    body = []
    while parts:
        part = parts.popleft()
        if isinstance(part, _Tag) and part.peek() in end_keywords:
            return body, part
        body.append(_parse_statement(part, parts) if isinstance(part, _Tag) else part)
    if end_keywords:
        raise TemplateError(f"The template ends before '{end_keywords[-1]}'.")
    return body, None


def _parse_closed_body(parts: deque, end_keyword: str) -> list[Statement]:
    body, tag = _parse_body(parts, end_keyword)
    tag.expect(end_keyword)
    tag.end()
    return body


def _parse_statement(tag: _Tag, parts: deque) -> Statement:
    match tag.name():
        case "if":
            return _parse_branch(tag, parts)
        case "for":
            name = tag.name()
            tag.expect("in")
            return Loop(
                name, tag.last_expression(), _parse_closed_body(parts, "endfor")
            )
        case "set":
            name = tag.name()
            tag.expect("=")
            return Assign(name, tag.last_expression())
        case "generation":
            tag.end()
            return Generation(_parse_closed_body(parts, "endgeneration"))
    raise tag.error("Unexpected statement")


def _parse_branch(tag: _Tag, parts: deque) -> Branch:
    test = tag.last_expression()
    then_body, closing_tag = _parse_body(parts, "elif", "else", "endif")
    keyword = closing_tag.name()
    if keyword == "elif":
        return Branch(test, then_body, [_parse_branch(closing_tag, parts)])
    closing_tag.end()
    return Branch(
        test, then_body, _parse_closed_body(parts, "endif") if keyword == "else" else []
    )
