"""A small sandboxed language for chat templates, compiled to Python closures.

A template is text with `{{ expression }}`, `{# comment #}` and the blocks `{% if %}` (with
`{% elif %}` and `{% else %}`), `{% for message in messages %}` and `{% generation %}`, which marks
the text a model is trained to generate. Each block is closed by its `{% end... %}` tag, and a `-`
inside a delimiter strips the adjacent whitespace.

Expressions are a subset of Python's: literals, comparisons, `and`, `or`, `not`, `a if b else c`,
`+`, `-`, `%` and the functions `trim`, `lower`, `upper` and `length`. They can read the constants
passed to the compiler and, in the loop, `message.role`, `message.text`, `loop.index0`, `loop.first`
and `loop.last`. Names are resolved at compile time and nothing is passed to `eval`, so a template
cannot access Python objects, and its cost is bounded by template length times turn length.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple


class TemplateError(ValueError):
    """Raised when a template is malformed or uses something the sandbox does not allow."""


class Turn(NamedTuple):
    """The per-message values available inside a template's loop."""

    role: str
    text: str
    index0: int
    first: bool
    last: bool


@dataclass(frozen=True)
class Constant:
    """A value known at compile time."""

    value: object


@dataclass(frozen=True)
class Field:
    """A field of the current `Turn`."""

    name: str


@dataclass(frozen=True)
class Call:
    """A call to a built-in function or operator."""

    function: Callable
    arguments: tuple["Node", ...]


@dataclass(frozen=True)
class Choice:
    """A conditional that selects between two expressions or two blocks."""

    test: "Node"
    then: "Node"
    otherwise: "Node"


@dataclass(frozen=True)
class Block:
    """A sequence of nodes rendered in order. `kind` is "text", "for" or "generation"."""

    body: tuple["Node", ...]
    kind: str = "text"


Node = Constant | Field | Call | Choice | Block

_TAG = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)
_FUNCTIONS = {"trim": str.strip, "lower": str.lower, "upper": str.upper, "length": len}
_OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    # Integers only: string formatting with `%` could produce arbitrarily large output.
    ast.Mod: lambda left, right: operator.index(left) % right,
    ast.Not: operator.not_,
    ast.USub: operator.neg,
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda item, container: item in container,
    ast.NotIn: lambda item, container: item not in container,
}


def parse(source: str, constants: Mapping[str, str | int | bool]) -> Block:
    """Parse a template into a syntax tree, inlining the values of `constants`."""
    scope = {name: Constant(value) for name, value in constants.items()}
    return _parse_block(_tokenize(source), scope, {"end of template"})[0]


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    """Yield (type, content) tokens; type is "literal text", "an expression" or a block keyword."""
    parts = ["", *_TAG.split(source), ""]
    for prev_tag, text, tag in zip(parts[0::2], parts[1::2], parts[2::2], strict=False):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"a bracket is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        yield "literal text", text.rstrip() if tag[2:3] == "-" else text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "an expression", content
        elif tag.startswith("{%"):
            yield re.match(r"(\w*)\s*(.*)", content, re.DOTALL).groups()
    yield "end of template", ""


def _parse_block(
    tokens: Iterator[tuple[str, str]],
    scope: Mapping[str, Node],
    end_tags: set[str],
    kind: str = "text",
) -> tuple[Block, str, str]:
    """Parse up to one of `end_tags`; return the block and the closing tag's keyword and content."""
    body = []
    while (token := next(tokens))[0] not in end_tags:
        match token:
            case "literal text", text:
                body.append(Constant(text))
            case "an expression", text:
                body.append(_parse_expression(text, scope))
            case "if", test:
                body.append(_parse_if(tokens, scope, test))
            case "generation", "":
                body.append(
                    _parse_block(tokens, scope, {"endgeneration"}, "generation")[0]
                )
            case "for", clause if loop := re.fullmatch(
                r"(\w+)\s+in\s+messages", clause
            ):
                prefixes = {"role": loop[1], "text": loop[1]}
                fields = {
                    f"{prefixes.get(name, 'loop')}.{name}": Field(name)
                    for name in Turn._fields
                }
                body.append(
                    _parse_block(tokens, {**scope, **fields}, {"endfor"}, "for")[0]
                )
            case _:
                raise TemplateError(
                    f"expected {' or '.join(sorted(end_tags))}, not {' '.join(token)}"
                )
    return Block(tuple(body), kind), *token


def _parse_if(
    tokens: Iterator[tuple[str, str]], scope: Mapping[str, Node], test: str
) -> Choice:
    then, keyword, next_test = _parse_block(tokens, scope, {"elif", "else", "endif"})
    if keyword == "elif":
        otherwise = _parse_if(tokens, scope, next_test)
    else:
        otherwise = (
            _parse_block(tokens, scope, {"endif"})[0]
            if keyword == "else"
            else Block(())
        )
    return Choice(_parse_expression(test, scope), then, otherwise)


def _parse_expression(source: str, scope: Mapping[str, Node]) -> Node:
    def build_call(function: Callable, *arguments: ast.expr) -> Call:
        return Call(function, tuple(map(convert, arguments)))

    def convert(tree: ast.expr) -> Node:
        match tree:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name() | ast.Attribute() if ast.unparse(tree) in scope:
                return scope[ast.unparse(tree)]
            case ast.Tuple(items) | ast.List(items):
                return build_call(lambda *values: values, *items)
            case ast.UnaryOp(op, operand) if type(op) in _OPERATORS:
                return build_call(_OPERATORS[type(op)], operand)
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in _OPERATORS
            ):
                return build_call(_OPERATORS[type(op)], left, right)
            case ast.Call(ast.Name(name), [argument], []) if name in _FUNCTIONS:
                return build_call(_FUNCTIONS[name], argument)
            case ast.IfExp(test, then, otherwise):
                return Choice(convert(test), convert(then), convert(otherwise))
            case ast.BoolOp(op, [first, *others]):
                rest = build_call(
                    bool, ast.BoolOp(op, others) if others[1:] else others[0]
                )
                if isinstance(op, ast.And):
                    return Choice(convert(first), rest, Constant(False))
                return Choice(convert(first), Constant(True), rest)
        raise TemplateError(f"a template cannot use {ast.unparse(tree)}")

    try:
        return convert(ast.parse(f"({source}\n)" if source else "", mode="eval").body)
    except (SyntaxError, RecursionError) as error:
        raise TemplateError(f"cannot read the expression {source!r}") from error


def fold(node: Node) -> Node:
    """Fold constant expressions, eliminate dead branches and merge adjacent literals."""
    match node:
        case Call(function, arguments):
            arguments = tuple(map(fold, arguments))
            if all(isinstance(argument, Constant) for argument in arguments):
                return Constant(
                    _apply(function, [argument.value for argument in arguments])
                )
            return Call(function, arguments)
        case Choice(test, then, otherwise):
            test = fold(test)
            if isinstance(test, Constant):
                return fold(then if test.value else otherwise)
            return Choice(test, fold(then), fold(otherwise))
        case Block(body, kind):
            merged: list[Node] = []
            for child in map(fold, body):
                is_text_block = isinstance(child, Block) and child.kind == "text"
                for part in child.body if is_text_block else [child]:
                    if (
                        isinstance(part, Constant)
                        and merged
                        and isinstance(merged[-1], Constant)
                    ):
                        merged[-1] = Constant(f"{merged[-1].value}{part.value}")
                    elif part != Constant(""):
                        merged.append(part)
            return Block(tuple(merged), kind)
    return node


def _apply(function: Callable, values: list) -> object:
    try:
        return function(*values)
    except (TypeError, ArithmeticError) as error:
        raise TemplateError(f"an expression fails: {error}") from error


@dataclass
class Output:
    """The text rendered so far, and the spans of its generation blocks in code points."""

    pieces: list[str] = field(default_factory=list)
    length: int = 0
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        """Append text."""
        self.pieces.append(text)
        self.length += len(text)


_Writer = Callable[[Turn | None, Output], None]


def _compile_evaluator(node: Node) -> Callable[[Turn | None], object]:
    match node:
        case Field(name):
            return operator.attrgetter(name)
        case Call(function, arguments):
            evaluators = list(map(_compile_evaluator, arguments))
            return lambda turn: _apply(
                function, [evaluate(turn) for evaluate in evaluators]
            )
        case Choice():
            test, then, otherwise = map(
                _compile_evaluator, (node.test, node.then, node.otherwise)
            )
            return lambda turn: then(turn) if test(turn) else otherwise(turn)
    return lambda turn: node.value


def _compile_writer(node: Node, in_generation: bool = False) -> _Writer:
    if isinstance(node, Choice):
        test = _compile_evaluator(node.test)
        then = _compile_writer(node.then, in_generation)
        otherwise = _compile_writer(node.otherwise, in_generation)
        return lambda turn, output: (then if test(turn) else otherwise)(turn, output)
    if not isinstance(node, Block):
        evaluate = _compile_evaluator(node)
        return lambda turn, output: output.write(str(evaluate(turn)))
    records_span = node.kind == "generation"
    if node.kind == "for" or (records_span and in_generation):
        raise TemplateError(f"a {node.kind} block cannot be nested like this")
    writers = [
        _compile_writer(child, in_generation or records_span) for child in node.body
    ]

    def write(turn: Turn | None, output: Output) -> None:
        start = output.length
        for write_child in writers:
            write_child(turn, output)
        if records_span:
            output.spans.append((start, output.length))

    return write


def compile_template(
    source: str, constants: Mapping[str, str | int | bool]
) -> Callable[[Iterable[Turn]], Output]:
    """Compile a template with exactly one top-level message loop into a render function.

    Content before the loop is rendered with the first turn, and content after it with the last.
    A conversation can therefore be rendered in chunks that concatenate to the full text.
    """
    nodes = fold(parse(source, constants)).body
    loop_indices = [
        i
        for i, node in enumerate(nodes)
        if isinstance(node, Block) and node.kind == "for"
    ]
    if len(loop_indices) != 1:
        raise TemplateError(
            "a template needs exactly one loop over the messages, at its top level"
        )
    sections = (
        nodes[: loop_indices[0]],
        nodes[loop_indices[0]].body,
        nodes[loop_indices[0] + 1 :],
    )
    write_prefix, write_turn, write_suffix = (
        _compile_writer(Block(section)) for section in sections
    )

    def render(turns: Iterable[Turn]) -> Output:
        output = Output()
        for turn in turns:
            if turn.first:
                write_prefix(None, output)
            write_turn(turn, output)
            if turn.last:
                write_suffix(None, output)
        return output

    return render
