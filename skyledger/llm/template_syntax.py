"""Parser for chat templates, which use a small subset of Jinja syntax.

``{{ expression }}`` outputs a value, ``{# ... #}`` is a comment, and a ``-`` just inside a tag strips the
whitespace on that side. Supported statements are ``if``/``elif``/``else``, ``for``, ``set`` and ``generation``,
which marks the text a model is trained to generate. Expressions support literals, lists, names, ``a.b``, ``a[b]``,
filters (``a | trim``), ``+ - % ~``, comparisons, ``in``, ``not``, ``and``, ``or`` and ``a if b else c``.
"""

import ast
import re
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

_STRING = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_CONTENT = rf"""((?:{_STRING}|[^'"])*?)"""
_TAG = re.compile(
    rf"\{{\{{{_TAG_CONTENT}\}}\}}|\{{%{_TAG_CONTENT}%\}}|\{{#(.*?)#\}}", re.DOTALL
)
_TOKEN = re.compile(rf"{_STRING}|\w+|[=!<>]=|\S", re.DOTALL | re.ASCII)
_LITERALS = {"true": True, "false": False, "none": None}
_KEYWORDS = {"if", "else", "and", "or", "not", "in"}


class TemplateError(ValueError):
    """Raised when a template is malformed or uses a feature the sandbox does not support."""


class Node:
    """Base class for syntax tree nodes."""


@dataclass(frozen=True)
class Constant(Node):
    value: object


@dataclass(frozen=True)
class Name(Node):
    name: str


@dataclass(frozen=True)
class Apply(Node):
    """An application of an operator, lookup or filter."""

    function: str
    arguments: tuple[Node, ...]


@dataclass(frozen=True)
class Logic(Node):
    """A short-circuiting ``and`` or ``or`` expression."""

    operator: str
    left: Node
    right: Node


@dataclass(frozen=True)
class If(Node):
    """A conditional expression or statement."""

    test: Node
    then: Node
    otherwise: Node


@dataclass(frozen=True)
class Write(Node):
    value: Node


@dataclass(frozen=True)
class Assign(Node):
    name: str
    value: Node


@dataclass(frozen=True)
class Block(Node):
    statements: tuple[Node, ...] = ()


@dataclass(frozen=True)
class For(Node):
    name: str
    items: Node
    body: Block


@dataclass(frozen=True)
class Generation(Node):
    body: Block


def parse(source: str) -> Block:
    """Parse a template into a syntax tree."""
    try:
        return _parse_block(_tokenize(source))[0]
    except RecursionError:
        raise TemplateError("the template is nested too deeply") from None


class _Tag:
    """Recursive descent parser for the tokens in one tag, from lowest to highest operator precedence."""

    def __init__(self, source: str) -> None:
        self._source = source.strip()
        self._tokens = deque(_TOKEN.findall(source))

    def take(self, *choices: str) -> str | None:
        return (
            self._tokens.popleft()
            if self._tokens and self._tokens[0] in choices
            else None
        )

    def expect(self, *choices: str) -> str:
        if token := self.take(*choices):
            return token
        raise self._expected(" or ".join(map(repr, choices)))

    def name(self) -> str:
        if (
            not self._tokens
            or not self._tokens[0].isidentifier()
            or self._tokens[0] in _KEYWORDS
        ):
            raise self._expected("a name or a value")
        return self._tokens.popleft()

    def end(self) -> None:
        if self._tokens:
            raise self._expected("the end of the tag")

    def last_expression(self) -> Node:
        value = self._expression()
        self.end()
        return value

    def _expected(self, description: str) -> TemplateError:
        return TemplateError(f"expected {description} in {self._source!r}")

    def _expression(self) -> Node:
        value = self._disjunction()
        if not self.take("if"):
            return value
        return If(
            self._disjunction(),
            value,
            self._expression() if self.take("else") else Constant(None),
        )

    def _disjunction(self) -> Node:
        return self._chain(lambda: self._chain(self._negation, "and"), "or")

    def _negation(self) -> Node:
        if self.take("not"):
            return Apply("not", (self._negation(),))
        left = self._sum()
        if self.take("not"):
            return Apply("not", (Apply(self.expect("in"), (left, self._sum())),))
        operator = self.take("==", "!=", "<", "<=", ">", ">=", "in")
        return Apply(operator, (left, self._sum())) if operator else left

    def _sum(self) -> Node:
        return self._chain(
            lambda: self._chain(lambda: self._chain(self._postfix, "%"), "~"), "+", "-"
        )

    def _chain(self, parse_operand: Callable[[], Node], *operators: str) -> Node:
        left = parse_operand()
        while op := self.take(*operators):
            left = (
                Logic(op, left, parse_operand())
                if op in _KEYWORDS
                else Apply(op, (left, parse_operand()))
            )
        return left

    def _postfix(self) -> Node:
        value = self._atom()
        while operator := self.take(".", "[", "|"):
            if operator == ".":
                value = Apply("[]", (value, Constant(self.name())))
            elif operator == "[":
                value = Apply("[]", (value, self._enclosed("]")))
            else:
                value = Apply(
                    f"|{self.name()}",
                    (value, *(self._listed(")") if self.take("(") else ())),
                )
        return value

    def _atom(self) -> Node:
        if self.take("("):
            return self._enclosed(")")
        if self.take("["):
            return Apply("list", self._listed("]"))
        if self.take("-"):
            return Apply("-", (Constant(0), self._postfix()))
        if self._tokens and self._tokens[0][0] in "'\"0123456789":
            try:
                return Constant(
                    ast.literal_eval(self._tokens.popleft().replace("\n", "\\n"))
                )
            except (SyntaxError, ValueError):
                raise self._expected("a number or a string") from None
        name = self.name()
        return (
            Constant(_LITERALS[name.lower()])
            if name.lower() in _LITERALS
            else Name(name)
        )

    def _enclosed(self, closing_token: str) -> Node:
        value = self._expression()
        self.expect(closing_token)
        return value

    def _listed(self, closing_token: str) -> tuple[Node, ...]:
        values = []
        while not self.take(closing_token):
            if values:
                self.expect(",")
            values.append(self._expression())
        return tuple(values)


def _tokenize(source: str) -> Iterator[Write | _Tag]:
    """Yield ``Write`` nodes for literal text and output tags, and an unparsed ``_Tag`` for each statement tag."""

    def parse_text(text: str, strip_start: bool, strip_end: bool) -> Write:
        if unclosed_tag := re.search(r"\{[{%#].{0,30}", text):
            raise TemplateError(f"the tag at {unclosed_tag[0]!r} is never closed")
        text = text.lstrip() if strip_start else text
        return Write(Constant(text.rstrip() if strip_end else text))

    offset, strip_next = 0, False
    for tag_match in _TAG.finditer(source):
        content = tag_match[tag_match.lastindex]
        yield parse_text(
            source[offset : tag_match.start()], strip_next, content.startswith("-")
        )
        offset = tag_match.end()
        strip_next = content.endswith("-")
        tag = _Tag(content.removeprefix("-").removesuffix("-"))
        if tag_match[0].startswith("{{"):
            yield Write(tag.last_expression())
        elif tag_match[0].startswith("{%"):
            yield tag
    yield parse_text(source[offset:], strip_next, False)


def _parse_block(
    tokens: Iterator[Write | _Tag], *end_keywords: str
) -> tuple[Block, str | None, _Tag | None]:
    """Parse statements up to one of ``end_keywords``. Return the block, that keyword and the rest of its tag."""
    statements = []
    for token in tokens:
        if isinstance(token, Write):
            statements.append(token)
        elif end_keyword := token.take(*end_keywords):
            return Block(tuple(statements)), end_keyword, token
        else:
            statements.append(_parse_statement(token, tokens))
    if end_keywords:
        raise TemplateError(f"{end_keywords[-1]!r} is missing")
    return Block(tuple(statements)), None, None


def _parse_body(tokens: Iterator[Write | _Tag], end_keyword: str) -> Block:
    body, _, end_tag = _parse_block(tokens, end_keyword)
    end_tag.end()
    return body


def _parse_statement(tag: _Tag, tokens: Iterator[Write | _Tag]) -> Node:
    keyword = tag.expect("if", "for", "set", "generation")
    if keyword == "if":
        return _parse_if(tag, tokens)
    if keyword == "generation":
        tag.end()
        return Generation(_parse_body(tokens, "endgeneration"))
    name = tag.name()
    tag.expect("in" if keyword == "for" else "=")
    value = tag.last_expression()
    return (
        For(name, value, _parse_body(tokens, "endfor"))
        if keyword == "for"
        else Assign(name, value)
    )


def _parse_if(tag: _Tag, tokens: Iterator[Write | _Tag]) -> If:
    test = tag.last_expression()
    then, end_keyword, end_tag = _parse_block(tokens, "elif", "else", "endif")
    if end_keyword == "elif":
        return If(test, then, Block((_parse_if(end_tag, tokens),)))
    end_tag.end()
    return If(
        test, then, _parse_body(tokens, "endif") if end_keyword == "else" else Block()
    )
