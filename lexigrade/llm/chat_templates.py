"""Chat template compiler: parses source into an AST, folds constants and compiles the result to closures.

A template is text with ``{{ expression }}``, ``{# comments #}`` and the blocks below. A ``-`` inside a delimiter strips
the adjacent whitespace.

* ``{% if %}``, ``{% elif %}``, ``{% else %}``, ``{% endif %}``
* ``{% for message in messages %}`` to ``{% endfor %}``, exactly once and outside any data-dependent condition
* ``{% generation %}`` to ``{% endgeneration %}``, around the text that the loss is computed on

Expressions use Python syntax but are never passed to ``eval``. They are restricted to literals, template settings,
``FIELDS``, ``FUNCTIONS`` and the operators listed here, so they cannot access objects or files, or add loops.
"""

import ast
import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, NamedTuple

FIELDS = {
    "messages.length": lambda ctx: ctx.n_turns,
    "message.role": lambda ctx: ctx.role,
    "message.text": lambda ctx: ctx.text,
    "loop.index0": lambda ctx: ctx.index,
    "loop.index": lambda ctx: ctx.index + 1,
    "loop.first": lambda ctx: ctx.index == 0,
    "loop.last": lambda ctx: ctx.index == ctx.n_turns - 1,
}
FUNCTIONS = {
    "upper": str.upper,
    "lower": str.lower,
    "trim": str.strip,
    "length": len,
    "startswith": str.startswith,
}
OPERATORS = {
    ast.Add: operator.add,
    ast.Sub: operator.sub,
    ast.Mod: lambda dividend, divisor: operator.index(dividend)
    % (operator.index(divisor) or 1),
    ast.Eq: operator.eq,
    ast.NotEq: operator.ne,
    ast.Lt: operator.lt,
    ast.LtE: operator.le,
    ast.Gt: operator.gt,
    ast.GtE: operator.ge,
    ast.In: lambda value, container: value in container,
    ast.NotIn: lambda value, container: value not in container,
    ast.Not: operator.not_,
}

_TAG_PATTERN = re.compile(r"(\{\{.*?\}\}|\{%.*?%\}|\{#.*?#\})", re.DOTALL)


class TemplateError(ValueError):
    """Raised when a template cannot be compiled. A compiled template can render any conversation without error."""


class Constant(NamedTuple):
    value: Any


class Field(NamedTuple):
    name: str


class Call(NamedTuple):
    function: Callable
    arguments: tuple


class Conditional(NamedTuple):
    """A conditional expression."""

    test: tuple
    then: tuple
    otherwise: tuple


class Output(NamedTuple):
    value: tuple


class If(NamedTuple):
    test: tuple
    then: tuple
    otherwise: tuple


class TurnLoop(NamedTuple):
    body: tuple


class Generation(NamedTuple):
    body: tuple


class ControlTokenEscaper:
    """Escapes each control token by inserting a backslash after its first character. Other text is unchanged.

    An already escaped token gets one more backslash, which makes escaping reversible. A token prefix at the very end
    of the text is also escaped, since the text that follows could complete it.
    """

    def __init__(self, controls: Sequence[str]) -> None:
        if any(len(token) < 2 or "\\" in token for token in controls):
            raise TemplateError(
                "a control string has at least two characters, and no backslash"
            )
        suffixes = (
            "".join(rf"\\*+(?:{re.escape(char)}|\Z)" for char in token[1:])
            for token in controls
        )
        pattern = (
            "|".join(
                f"{re.escape(token[0])}(?={suffix})"
                for token, suffix in zip(controls, suffixes)
            )
            or "(?!)"
        )
        self._plain = re.compile(pattern)
        self._broken = re.compile(rf"({pattern})\\")

    def escape(self, text: str) -> str:
        return self._plain.sub(r"\g<0>\\", text)

    def unescape(self, text: str) -> str:
        return self._broken.sub(r"\1", text)


@dataclass
class RenderContext:
    """Rendering state: the current turn, the accumulated output and the loss ``spans`` as code point offsets."""

    n_turns: int = 1
    index: int = 0
    role: str = ""
    text: str = ""
    length: int = 0
    parts: list[str] = field(default_factory=list)
    spans: list[tuple[int, int]] = field(default_factory=list)

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


class ChatTemplate:
    """A compiled template. Constants are written verbatim, and all values from the data are escaped."""

    def __init__(
        self, source: str, controls: Sequence[str] = (), **settings: str | int | bool
    ) -> None:
        self.controls = tuple(controls)
        self.escaping = ControlTokenEscaper(controls)
        self.tree = fold(parse(source), settings)
        loop_indices = [
            i for i, node in enumerate(self.tree) if isinstance(node, TurnLoop)
        ]
        if len(loop_indices) != 1:
            raise TemplateError(
                "a template needs exactly one unconditional loop over the messages"
            )
        self._opening = _compile_statements(
            self.tree[: loop_indices[0]], self.escaping, in_loop=False
        )
        self._turn = _compile_statements(
            self.tree[loop_indices[0]].body, self.escaping, in_loop=True
        )
        self._closing = _compile_statements(
            self.tree[loop_indices[0] + 1 :], self.escaping, in_loop=False
        )

    def render(
        self,
        turns: Sequence[tuple[str, str]],
        start: int = 0,
        n_turns: int | None = None,
    ) -> RenderContext:
        """Render (role, text) pairs: a full conversation, or a slice of its ``n_turns`` from index ``start``."""
        ctx = RenderContext(len(turns) if n_turns is None else n_turns)
        if start == 0:
            self._opening(ctx)
        for ctx.index, (ctx.role, ctx.text) in enumerate(turns, start):
            self._turn(ctx)
        if start + len(turns) == ctx.n_turns:
            self._closing(ctx)
        return ctx


def parse(source: str) -> tuple:
    """Parse template source into a tuple of statement nodes."""
    tokens = _tokenize(source)

    def parse_block(*end_keywords: str) -> tuple[tuple, str, str]:
        """Parse up to one of ``end_keywords`` and return the statements with that tag's keyword and argument."""
        statements = []
        for keyword, argument in tokens:
            if keyword in end_keywords and bool(argument) == (keyword == "elif"):
                return tuple(statements), keyword, argument
            statements.append(parse_statement(keyword, argument))

    def parse_statement(keyword: str, argument: str) -> tuple:
        match keyword, argument.split():
            case "plain text", _:
                return Output(Constant(argument))
            case "an output", _:
                return Output(_parse_expression(argument))
            case "if", _:
                then, end_keyword, next_test = parse_block("elif", "else", "endif")
                if end_keyword == "elif":
                    return If(
                        _parse_expression(argument),
                        then,
                        (parse_statement("if", next_test),),
                    )
                return If(
                    _parse_expression(argument),
                    then,
                    parse_block("endif")[0] if end_keyword == "else" else (),
                )
            case "for", ["message", "in", "messages"]:
                return TurnLoop(parse_block("endfor")[0])
            case "generation", []:
                return Generation(parse_block("endgeneration")[0])
        raise TemplateError(f"unexpected {keyword} {argument}".strip())

    return parse_block("end of template")[0]


def fold(statements: Sequence[tuple], settings: Mapping[str, Any]) -> tuple:
    """Inline settings, fold constant expressions, remove dead branches and merge adjacent constants."""
    folded = []
    for node in (
        simplified
        for statement in statements
        for simplified in _simplify_statement(statement, settings)
    ):
        match folded[-1:], node:
            case _, Output(Constant("")):
                pass
            case [Output(Constant(previous))], Output(Constant(current)):
                folded[-1] = Output(Constant(previous + current))
            case _:
                folded.append(node)
    return tuple(folded)


def _tokenize(source: str) -> Iterator[tuple[str, str]]:
    parts = _TAG_PATTERN.split(source)
    for previous_tag, text, tag in zip(
        ["", *parts[1::2]], parts[::2], [*parts[1::2], ""]
    ):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"unclosed tag in {text!r}")
        text = text.lstrip() if previous_tag[-3:-2] == "-" else text
        yield "plain text", text.rstrip() if tag[2:3] == "-" else text
        content = tag[2:-2].removeprefix("-").removesuffix("-").strip()
        if tag.startswith("{{"):
            yield "an output", content
        elif tag.startswith("{%"):
            yield re.fullmatch(r"(\w*)\s*(.*)", content, re.DOTALL).groups()
    yield "end of template", ""


def _parse_expression(source: str) -> tuple:
    def convert(node: ast.expr) -> tuple:
        match node:
            case ast.Constant(str() | int() as value):
                return Constant(value)
            case ast.Name() | ast.Attribute(ast.Name()):
                return Field(ast.unparse(node))
            case ast.Compare(
                left,
                [ast.In() | ast.NotIn() as op],
                [ast.Tuple(elements) | ast.List(elements)],
            ):
                container = Call(lambda *values: values, tuple(map(convert, elements)))
                return Call(OPERATORS[type(op)], (convert(left), container))
            case ast.Call(ast.Name(name), arguments, []) if name in FUNCTIONS:
                return Call(FUNCTIONS[name], tuple(map(convert, arguments)))
            case ast.UnaryOp(op, operand) if type(op) in OPERATORS:
                return Call(OPERATORS[type(op)], (convert(operand),))
            case ast.BinOp(left, op, right) | ast.Compare(left, [op], [right]) if (
                type(op) in OPERATORS
            ):
                return Call(OPERATORS[type(op)], (convert(left), convert(right)))
            case ast.BoolOp(op, [first, *others]):
                rest = Call(
                    bool,
                    (convert(ast.BoolOp(op, others) if others[1:] else others[0]),),
                )
                branches = (
                    (rest, Constant(False))
                    if isinstance(op, ast.And)
                    else (Constant(True), rest)
                )
                return Conditional(convert(first), *branches)
            case ast.IfExp(test, then, otherwise):
                return Conditional(*map(convert, (test, then, otherwise)))
        raise TemplateError(f"not allowed in a template: {ast.unparse(node)}")

    try:
        return convert(ast.parse(source.replace("\n", " "), mode="eval").body)
    except SyntaxError as error:
        raise TemplateError(f"not an expression: {source}") from error


def _fold_constants(node: tuple, settings: Mapping[str, Any]) -> tuple:
    match node:
        case Field(name) if name in settings:
            return Constant(settings[name])
        case Call(function, arguments):
            call = Call(
                function,
                tuple(_fold_constants(argument, settings) for argument in arguments),
            )
            value = _evaluate_on_empty_turn(call)
            return (
                Constant(value)
                if all(isinstance(argument, Constant) for argument in call.arguments)
                else call
            )
        case Conditional():
            test, then, otherwise = (_fold_constants(child, settings) for child in node)
            return (
                (then if test.value else otherwise)
                if isinstance(test, Constant)
                else Conditional(test, then, otherwise)
            )
    return node


def _evaluate_on_empty_turn(node: tuple) -> Any:
    """Evaluate an expression on an empty turn. Types never depend on the data, so this catches every type error."""
    match node:
        case Constant(value):
            return value
        case Field(name) if name in FIELDS:
            return FIELDS[name](RenderContext())
        case Call(function, arguments):
            try:
                return function(*map(_evaluate_on_empty_turn, arguments))
            except TypeError as error:
                raise TemplateError(str(error)) from error
        case Conditional():
            _, then, otherwise = map(_evaluate_on_empty_turn, node)
            if type(then) is not type(otherwise):
                raise TemplateError(
                    "both outcomes of a condition must have the same type"
                )
            return then
    raise TemplateError(f"unknown name {node.name}")


def _simplify_statement(node: tuple, settings: Mapping[str, Any]) -> tuple:
    match node:
        case TurnLoop(body) | Generation(body):
            return (type(node)(fold(body, settings)),)
        case If(test, then, otherwise):
            test = _fold_constants(test, settings)
            then = fold(then, settings)
            otherwise = fold(otherwise, settings)
            test_value = _evaluate_on_empty_turn(test)
            return (
                (then if test_value else otherwise)
                if isinstance(test, Constant)
                else (If(test, then, otherwise),)
            )
    # Split concatenations and conditionals so that their constant parts are not escaped along with the data.
    match value := _fold_constants(node.value, settings), _evaluate_on_empty_turn(
        value
    ):
        case Constant(), constant:
            return (Output(Constant(str(constant))),)
        case Call(operator.add, operands), str():
            return fold([*map(Output, operands)], settings)
        case Conditional(test, then, otherwise), _:
            return _simplify_statement(
                If(test, (Output(then),), (Output(otherwise),)), settings
            )
    return (Output(value),)


def _compile_expression(node: tuple, in_loop: bool) -> Callable[[RenderContext], Any]:
    match node:
        case Constant(value):
            return lambda ctx: value
        case Field(name) if in_loop or name.startswith("messages."):
            return FIELDS[name]
        case Call(function, arguments):
            evaluators = [
                _compile_expression(argument, in_loop) for argument in arguments
            ]
            return lambda ctx: function(*[evaluate(ctx) for evaluate in evaluators])
        case Conditional():
            test, then, otherwise = (
                _compile_expression(child, in_loop) for child in node
            )
            return lambda ctx: then(ctx) if test(ctx) else otherwise(ctx)
    raise TemplateError(f"{node.name} is known only inside the loop")


def _compile_statements(
    statements: tuple,
    escaper: ControlTokenEscaper,
    in_loop: bool,
    marking: bool = False,
) -> Callable[[RenderContext], None]:
    def compile_statement(node: tuple) -> Callable[[RenderContext], None]:
        match node:
            case Output(Constant(text)):
                return lambda ctx: ctx.write(text)
            case Output(value):
                evaluate = _compile_expression(value, in_loop)
                return lambda ctx: ctx.write(escaper.escape(str(evaluate(ctx))))
            case If(test, then, otherwise):
                predicate = _compile_expression(test, in_loop)
                write_then, write_otherwise = (
                    _compile_statements(body, escaper, in_loop, marking)
                    for body in (then, otherwise)
                )
                return lambda ctx: (
                    write_then(ctx) if predicate(ctx) else write_otherwise(ctx)
                )
            case Generation(body) if not marking:
                write_body = _compile_statements(body, escaper, in_loop, marking=True)

                def write_with_loss_span(ctx: RenderContext) -> None:
                    start = ctx.length
                    write_body(ctx)
                    ctx.spans.append((start, ctx.length))

                return write_with_loss_span
        raise TemplateError("loops and generation blocks cannot be nested")

    writers = [compile_statement(node) for node in statements]

    def write_all(ctx: RenderContext) -> None:
        for write in writers:
            write(ctx)

    return write_all
