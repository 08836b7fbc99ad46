"""Compile a template's syntax tree to Python closures, with constant folding.

Templates are sandboxed by construction. They can only apply ``_OPERATIONS`` to plain data: there is
no attribute access, function call or recursion, and loops can only iterate over existing values.
"""

import json
import operator
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from lanecost.llm.chat.syntax import (
    Apply,
    Assign,
    Branch,
    Conditional,
    Constant,
    Expression,
    Generation,
    Loop,
    Name,
    Output,
    Statement,
    TemplateError,
    parse,
)


class Rendered(NamedTuple):
    """Rendered text and the start and end offsets, in code points, of each ``generation`` block's output."""

    text: str
    loss_spans: list[tuple[int, int]]


def compile_template(
    source: str, constants: Mapping[str, object]
) -> Callable[[list[dict]], Rendered]:
    """Return a function that renders ``messages``. Undefined names and missing items are None and render as empty."""
    render_body = _compile_body(fold_constants(parse(source), constants), masked=False)

    def render(messages: list[dict]) -> Rendered:
        buffer = _RenderBuffer()
        try:
            render_body({"messages": messages}, buffer)
        except _OPERATION_ERRORS as error:
            raise TemplateError(f"The template failed: {error}") from error
        return Rendered("".join(buffer.parts), buffer.spans)

    return render


def fold_constants(
    body: list[Statement], constants: Mapping[str, object]
) -> list[Statement]:
    """Evaluate constant expressions, eliminate dead branches and merge adjacent literal text."""
    folded = []
    for statement in (new for old in body for new in _fold_statement(old, constants)):
        match folded[-1:], statement:
            case _, Output(Constant("" | None)):
                pass
            case [Output(Constant(previous))], Output(Constant(value)):
                folded[-1] = Output(Constant(_to_text(previous) + _to_text(value)))
            case _:
                folded.append(statement)
    return folded


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    if isinstance(container, dict):
        return container.get(key)
    in_range = (
        isinstance(container, list | str)
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    )
    return container[key] if in_range else None


_OPERATIONS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "+": operator.add,
    "-": operator.sub,
    "%": lambda left, right: operator.index(left) % right,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "in": lambda value, values: value in values,
    "not": operator.not_,
    "list": lambda *values: list(values),
    "item": _get_item,
    "slice": lambda values, start, end: values[start:end],
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|default": lambda value, fallback: fallback if value is None else value,
    "|join": lambda values, separator="": _to_text(separator).join(
        map(_to_text, values)
    ),
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|replace": lambda value, old, new: _to_text(value).replace(old, new),
    "|tojson": lambda value: json.dumps(value, ensure_ascii=False),
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
}
_OPERATION_ERRORS = (TypeError, LookupError, ArithmeticError)


def _fold_statement(
    statement: Statement, constants: Mapping[str, object]
) -> Iterator[Statement]:
    match statement:
        case Assign(name, _) | Loop(name, _, _) if name in constants:
            raise TemplateError(f"'{name}' is a constant and cannot be set.")
        case Assign(name, value):
            yield Assign(name, _fold_expression(value, constants))
        case Loop(name, values, body):
            yield Loop(
                name,
                _fold_expression(values, constants),
                fold_constants(body, constants),
            )
        case Output(value):
            yield Output(_fold_expression(value, constants))
        case Generation(body):
            yield Generation(fold_constants(body, constants))
        case Branch(test, then, otherwise):
            test = _fold_expression(test, constants)
            then = fold_constants(then, constants)
            otherwise = fold_constants(otherwise, constants)
            if isinstance(test, Constant):
                yield from then if test.value else otherwise
            else:
                yield Branch(test, then, otherwise)


def _fold_expression(
    expression: Expression, constants: Mapping[str, object]
) -> Expression:
    match expression:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Conditional():
            test, then, otherwise = (
                _fold_expression(child, constants) for child in expression
            )
            return (
                (then if test.value else otherwise)
                if isinstance(test, Constant)
                else Conditional(test, then, otherwise)
            )
        case Apply(operation, _) if operation not in _OPERATIONS:
            raise TemplateError(f"There is no filter '{operation.removeprefix('|')}'.")
        case Apply(operation, operands):
            return _evaluate_if_constant(
                Apply(
                    operation, tuple(_fold_expression(o, constants) for o in operands)
                )
            )
    return expression


def _evaluate_if_constant(expression: Apply) -> Expression:
    if not all(isinstance(operand, Constant) for operand in expression.operands):
        return expression
    try:
        return Constant(
            _OPERATIONS[expression.operation](
                *(operand.value for operand in expression.operands)
            )
        )
    except _OPERATION_ERRORS:
        # Defer the error to render time, since the expression may be in a branch that never runs.
        return expression


class _RenderBuffer:
    """Accumulates the output text and loss spans of a single render."""

    def __init__(self):
        self.parts, self.length, self.spans = [], 0, []


def _compile_expression(expression: Expression) -> Callable[[dict], object]:
    match expression:
        case Constant(value):
            return lambda _: value
        case Name(name):
            return lambda scope: scope.get(name)
        case Conditional():
            test, then, otherwise = map(_compile_expression, expression)
            return lambda scope: then(scope) if test(scope) else otherwise(scope)
        case Apply(operation, operands):
            function = _OPERATIONS[operation]
            arguments = list(map(_compile_expression, operands))
            return lambda scope: function(*[argument(scope) for argument in arguments])


def _compile_body(
    body: list[Statement], masked: bool
) -> Callable[[dict, _RenderBuffer], None]:
    steps = [_compile_statement(statement, masked) for statement in body]

    def render_body(scope: dict, buffer: _RenderBuffer) -> None:
        for step in steps:
            step(scope, buffer)

    return steps[0] if len(steps) == 1 else render_body


def _compile_statement(
    statement: Statement, masked: bool
) -> Callable[[dict, _RenderBuffer], None]:
    match statement:
        case Output(value):
            return _compile_output(_compile_expression(value))
        case Assign(name, value):
            evaluate = _compile_expression(value)
            return lambda scope, _: scope.update({name: evaluate(scope)})
        case Branch(test, then, otherwise):
            condition, then_fn, else_fn = _compile_expression(test), *(
                _compile_body(b, masked) for b in (then, otherwise)
            )
            return lambda scope, buffer: (
                then_fn(scope, buffer) if condition(scope) else else_fn(scope, buffer)
            )
        case Loop(name, values, body):
            return _compile_loop(
                name, _compile_expression(values), _compile_body(body, masked)
            )
        case Generation(body):
            render_body = _compile_body(body, masked=True)
            return render_body if masked else _compile_generation(render_body)


def _compile_output(evaluate: Callable) -> Callable[[dict, _RenderBuffer], None]:
    def render_output(scope: dict, buffer: _RenderBuffer) -> None:
        text = _to_text(evaluate(scope))
        buffer.parts.append(text)
        buffer.length += len(text)

    return render_output


def _compile_loop(
    name: str, evaluate: Callable, render_body: Callable
) -> Callable[[dict, _RenderBuffer], None]:
    def render_loop(scope: dict, buffer: _RenderBuffer) -> None:
        values = evaluate(scope) or ()
        for index, value in enumerate(values):
            loop = {
                "index0": index,
                "index": index + 1,
                "first": index == 0,
                "last": index == len(values) - 1,
            }
            render_body({**scope, name: value, "loop": loop}, buffer)

    return render_loop


def _compile_generation(render_body: Callable) -> Callable[[dict, _RenderBuffer], None]:
    def render_generation(scope: dict, buffer: _RenderBuffer) -> None:
        start = buffer.length
        render_body(scope, buffer)
        buffer.spans.append((start, buffer.length))

    return render_generation
