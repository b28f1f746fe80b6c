"""Compile chat templates by parsing them, folding constants and converting the tree to Python closures.

Templates are sandboxed: they can access only the values passed in and the functions listed here. They can
index dictionaries and lists, but cannot use Python attributes, arbitrary calls, imports or unbounded loops.
"""

import operator
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from skyledger.llm.template_syntax import (
    Apply,
    Assign,
    Block,
    Constant,
    For,
    Generation,
    If,
    Logic,
    Name,
    Node,
    TemplateError,
    Write,
    parse,
)

MESSAGES = "messages"


def _to_text(value: object) -> str:
    return "" if value is None else str(value)


def _get_item(container: object, key: object) -> object:
    """Return ``container[key]`` for a dict, list or string, or None if there is no such item."""
    if isinstance(container, dict):
        return container.get(key)
    if (
        isinstance(container, (list, str))
        and isinstance(key, int)
        and -len(container) <= key < len(container)
    ):
        return container[key]
    return None


_FUNCTIONS: dict[str, Callable[..., object]] = {
    "+": operator.add,
    "-": operator.sub,
    "%": lambda number, divisor: operator.index(number) % divisor,
    "~": lambda left, right: _to_text(left) + _to_text(right),
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "in": lambda value, container: value in container,
    "not": operator.not_,
    "[]": _get_item,
    "list": lambda *values: list(values),
    "|capitalize": lambda value: _to_text(value).capitalize(),
    "|default": lambda value, fallback="": fallback if value is None else value,
    "|join": lambda values, separator="": _to_text(separator).join(
        map(_to_text, values)
    ),
    "|length": len,
    "|lower": lambda value: _to_text(value).lower(),
    "|replace": lambda value, old, new: _to_text(value).replace(old, new),
    "|trim": lambda value: _to_text(value).strip(),
    "|upper": lambda value: _to_text(value).upper(),
}


@dataclass
class _RenderState:
    """The output rendered so far, and the number of messages before and after the current chunk."""

    before: int
    after: int
    parts: list[str] = field(default_factory=list)
    length: int = 0
    generated: list[tuple[int, int]] = field(default_factory=list)


_Closure = Callable[[dict[str, object], _RenderState], object]


class Template:
    """A compiled template. ``constants`` holds the variables whose values are the same for all conversations.

    ``renders_in_parts`` is true if the template references ``messages`` only in a single top-level loop. Such
    a template can be rendered in chunks of messages, by separate tasks.
    """

    def __init__(
        self, source: str, constants: Mapping[str, object] | None = None
    ) -> None:
        parsed = parse(source)
        if unknown_filters := {
            node.function for node in _walk(parsed) if isinstance(node, Apply)
        } - set(_FUNCTIONS):
            raise TemplateError(f"there is no filter {min(unknown_filters)[1:]!r}")
        rebound_names = {MESSAGES, "loop"} | {
            node.name for node in _walk(parsed) if isinstance(node, (Assign, For))
        }
        self._constants = dict(constants or {})
        self.tree = _fold_constants(
            parsed,
            {
                name: value
                for name, value in self._constants.items()
                if name not in rebound_names
            },
        )

        statements = self.tree.statements
        loop_indices = [
            i
            for i, node in enumerate(statements)
            if isinstance(node, For) and node.items == Name(MESSAGES)
        ]
        reference_count = sum(
            getattr(node, "name", None) == MESSAGES for node in _walk(self.tree)
        )
        self.renders_in_parts = len(loop_indices) == reference_count == 1
        start, stop = (
            (loop_indices[0], loop_indices[0] + 1)
            if self.renders_in_parts
            else (0, len(statements))
        )
        sections = statements[:start], statements[start:stop], statements[stop:]
        self._opening, self._middle, self._closing = (
            _compile_node(Block(section)) for section in sections
        )

    def render(
        self, messages: Sequence[dict[str, object]], before: int = 0, after: int = 0
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered text and the half-open code point ranges written by ``generation`` blocks.

        When rendering a chunk of a conversation, ``before`` and ``after`` count the preceding and following messages.
        """
        if (before or after) and not self.renders_in_parts:
            raise TemplateError("this template needs the whole conversation")
        scope = {**self._constants, MESSAGES: list(messages)}
        state = _RenderState(before, after)
        self._opening(scope, _RenderState(before, after) if before else state)
        self._middle(scope, state)
        if not after:
            self._closing(scope, state)
        return "".join(state.parts), state.generated


def _walk(node: Node) -> Iterator[Node]:
    yield node
    for value in vars(node).values():
        for child in value if isinstance(value, tuple) else (value,):
            if isinstance(child, Node):
                yield from _walk(child)


def _apply(function: str, values: list[object]) -> object:
    try:
        return _FUNCTIONS[function](*values)
    except (TypeError, ZeroDivisionError) as error:
        raise TemplateError(f"cannot apply {function!r}: {error}") from None


def _fold_constants(node: Node, constants: Mapping[str, object]) -> Node:
    """Return the tree with constant expressions evaluated and dead branches removed."""
    match node:
        case Name(name) if name in constants:
            return Constant(constants[name])
        case Apply(function, arguments):
            arguments = tuple(
                _fold_constants(argument, constants) for argument in arguments
            )
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(
                    _apply(function, [argument.value for argument in arguments])
                )
            return Apply(function, arguments)
        case Logic(op, left, right):
            if isinstance(left := _fold_constants(left, constants), Constant):
                return (
                    left
                    if bool(left.value) == (op == "or")
                    else _fold_constants(right, constants)
                )
            return Logic(op, left, _fold_constants(right, constants))
        case If(test, then, otherwise):
            if isinstance(test := _fold_constants(test, constants), Constant):
                return _fold_constants(then if test.value else otherwise, constants)
            return If(
                test,
                _fold_constants(then, constants),
                _fold_constants(otherwise, constants),
            )
        case Write(value):
            return Write(_fold_constants(value, constants))
        case Assign(name, value):
            return Assign(name, _fold_constants(value, constants))
        case For(name, items, body):
            return For(
                name,
                _fold_constants(items, constants),
                _fold_constants(body, constants),
            )
        case Generation(body):
            return Generation(_fold_constants(body, constants))
        case Block(statements):
            return _flatten_block(
                [_fold_constants(statement, constants) for statement in statements]
            )
    return node


def _flatten_block(statements: list[Node]) -> Block:
    """Flatten nested blocks, drop empty writes and merge adjacent constant writes."""
    flattened = []
    for statement in statements:
        for child in (
            statement.statements if isinstance(statement, Block) else (statement,)
        ):
            match flattened[-1:], child:
                case _, Write(Constant("" | None)):
                    pass
                case [Write(Constant(previous))], Write(Constant(value)):
                    flattened[-1] = Write(
                        Constant(_to_text(previous) + _to_text(value))
                    )
                case _:
                    flattened.append(child)
    return Block(tuple(flattened))


def _compile_node(node: Node) -> _Closure:
    """Compile an expression or statement into a closure that runs without traversing the tree again."""
    match node:
        case Constant(value):
            return lambda scope, state: value
        case Name(name):
            return lambda scope, state: scope.get(name)
        case Apply(function, arguments):
            operands = list(map(_compile_node, arguments))
            return lambda scope, state: _apply(
                function, [operand(scope, state) for operand in operands]
            )
        case Logic(op, left, right):
            left_fn, right_fn = _compile_node(left), _compile_node(right)
            if op == "or":
                return lambda scope, state: left_fn(scope, state) or right_fn(
                    scope, state
                )
            return lambda scope, state: left_fn(scope, state) and right_fn(scope, state)
        case If(test, then, otherwise):
            test_fn, left_fn, right_fn = (
                _compile_node(test),
                _compile_node(then),
                _compile_node(otherwise),
            )
            return lambda scope, state: (
                left_fn(scope, state)
                if test_fn(scope, state)
                else right_fn(scope, state)
            )
        case Assign(name, value):
            value_fn = _compile_node(value)
            return lambda scope, state: scope.update({name: value_fn(scope, state)})
        case Write(value):
            return _compile_write(_compile_node(value))
        case For(name, items, body):
            return _compile_loop(
                name,
                _compile_node(items),
                _compile_node(body),
                over_messages=items == Name(MESSAGES),
            )
        case Generation(body):
            return _compile_generation(_compile_node(body))
    return _compile_block(list(map(_compile_node, node.statements)))


def _compile_write(value: _Closure) -> _Closure:
    def write(scope: dict[str, object], state: _RenderState) -> None:
        state.parts.append(text := _to_text(value(scope, state)))
        state.length += len(text)

    return write


def _compile_block(statements: list[_Closure]) -> _Closure:
    def run_block(scope: dict[str, object], state: _RenderState) -> None:
        for statement in statements:
            statement(scope, state)

    return run_block


def _compile_loop(
    name: str, items: _Closure, body: _Closure, over_messages: bool
) -> _Closure:
    """Compile a ``for`` loop. Each iteration has its own scope, so assignments do not carry over to the next."""

    def run_loop(scope: dict[str, object], state: _RenderState) -> None:
        values = items(scope, state) or []
        if not isinstance(values, (list, str, dict)):
            raise TemplateError(f"cannot loop over {values!r}")
        before, after = (state.before, state.after) if over_messages else (0, 0)
        length = before + len(values) + after
        for i, value in enumerate(values, before):
            loop_vars = {
                "index0": i,
                "index": i + 1,
                "first": i == 0,
                "last": i == length - 1,
                "length": length,
            }
            body({**scope, name: value, "loop": loop_vars}, state)

    return run_loop


def _compile_generation(body: _Closure) -> _Closure:
    def run_generation(scope: dict[str, object], state: _RenderState) -> None:
        start = state.length
        span_index = len(state.generated)
        body(scope, state)
        state.generated[span_index:] = [(start, state.length)]

    return run_generation
