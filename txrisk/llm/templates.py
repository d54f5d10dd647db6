"""Chat template compiler: parses source to an AST, folds constants and builds Python closures.

The template language is a small Jinja-like dialect::

    {{ expression }}    {# comment #}    {% set name = expression %}
    {% if a %} ... {% elif b %} ... {% else %} ... {% endif %}
    {% for item in items %} ... {% endfor %}
    {% generation %} ... {% endgeneration %}

A ``generation`` block marks text that a model is trained to produce. ``set`` is scoped to the rest
of its block. Loops expose ``loop.index``, ``index0``, ``first``, ``last`` and ``length``. A ``-``
inside a delimiter strips the whitespace outside it. Expressions support strings, integers,
``true``, ``false``, ``none``, lists, ``a.b`` and ``a[b]``, ``+ - % ~``, comparisons, ``in``,
``and``, ``or``, ``not``, ``a if b else c`` and filters (``a | name(b)``).

Templates are sandboxed by construction: source is never evaluated as Python, ``a.b`` reads
dictionary keys and never attributes, only registered filters can be called, and templates cannot
recurse.
"""

import operator
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any


class TemplateError(ValueError):
    """Raised when a template is malformed or cannot be evaluated against its data."""


@dataclass(frozen=True)
class Node:
    """An AST node, used for both expressions and statements.

    ========== ============ ==========================
    kind       value        children
    ========== ============ ==========================
    constant   the value
    name       the name
    call       the function arguments
    and, or                 two operands
    if                      condition, then, else
    emit                    expression
    block                   statements
    set, for   the name     expression, body
    generation              body
    ========== ============ ==========================
    """

    kind: str
    value: Any = None
    children: tuple["Node", ...] = ()


@dataclass
class Rendering:
    """Rendered ``text`` and the code point ranges ``[start, end)`` of its ``generation`` blocks."""

    generated: list[tuple[int, int]] = field(default_factory=list)
    parts: list[str] = field(default_factory=list)
    size: int = 0
    silent: bool = False

    @property
    def text(self) -> str:
        """The full rendered output."""
        return "".join(self.parts)


@dataclass(frozen=True)
class ListSlice:
    """A slice for chunked rendering: the ``items`` at offset ``start`` in a list of ``length``."""

    items: Sequence
    start: int
    length: int


def _get_item(container, key):
    if not isinstance(container, dict | list | str):
        raise TypeError(f"{container!r} has no item {key!r}")
    return container[key]


def _as_text(value) -> str:
    if not isinstance(value, str | int | None):
        raise TypeError("only strings and numbers can be written")
    return "" if value is None else str(value)


FILTERS = {
    "trim": str.strip,
    "lower": str.lower,
    "upper": str.upper,
    "capitalize": str.capitalize,
    "replace": str.replace,
    "length": len,
    "join": lambda items, separator="": str.join(separator, items),
    "default": lambda value, fallback: fallback if value is None else value,
}

# Maps each binary operator to its (precedence, function).
_OPERATORS = {
    "or": (1, None),
    "and": (2, None),
    "==": (4, operator.eq),
    "!=": (4, operator.ne),
    "<": (4, operator.lt),
    "<=": (4, operator.le),
    ">": (4, operator.gt),
    ">=": (4, operator.ge),
    "in": (4, lambda item, items: item in items),
    "not in": (4, lambda item, items: item not in items),
    "+": (5, operator.add),
    "-": (5, operator.sub),
    "~": (6, lambda left, right: _as_text(left) + _as_text(right)),
    "%": (7, lambda left, right: operator.index(left) % right),
}
_NOT_BINDING, _SIGN_BINDING = 3, 8
_KEYWORD_LITERALS = {"true": True, "false": False, "none": None}
_ESCAPES = {"n": "\n", "t": "\t", "r": "\r"}

_STRING_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
_TAG_PATTERN = re.compile(
    rf"""(\{{\{{(?:{_STRING_PATTERN}|[^'"])*?\}}\}}|\{{%(?:{_STRING_PATTERN}|[^'"])*?%\}}|\{{\#.*?\#\}})""",
    re.S,
)
_TOKEN_PATTERN = re.compile(rf"{_STRING_PATTERN}|not in\b|\w+|[=!<>]=|\S", re.S)
_EVALUATION_ERRORS = (LookupError, TypeError, ArithmeticError)


def parse(source: str, filters: Mapping[str, Callable] = FILTERS) -> Node:
    """Parse template source into an AST."""
    return _Parser(source, filters).block(until=())


def fold_constants(node: Node, constants: Mapping[str, Any]) -> Node:
    """Evaluate nodes that depend only on ``constants``, prune dead branches and merge literal text."""
    if node.kind == "name" and node.value in constants:
        return Node("constant", constants[node.value])
    if not node.children:
        return Node("constant", node.value()) if node.kind == "call" else node

    first = fold_constants(node.children[0], constants)
    rest = node.children[1:]
    if first.kind == "constant":
        match node.kind:
            case "if":
                return fold_constants(rest[0] if first.value else rest[1], constants)
            case "and" | "or":
                short_circuits = bool(first.value) == (node.kind == "or")
                return first if short_circuits else fold_constants(rest[0], constants)
            case "set":
                return fold_constants(rest[0], {**constants, node.value: first.value})
    unshadowed = {
        name: value
        for name, value in constants.items()
        if name not in _bound_names(node)
    }
    children = (first, *(fold_constants(child, unshadowed) for child in rest))

    if node.kind == "block":
        return _merge_statements(children)
    if node.kind == "call" and all(child.kind == "constant" for child in children):
        return Node("constant", node.value(*(child.value for child in children)))
    return Node(node.kind, node.value, children)


class Template:
    """A compiled template. ``constants`` maps names to values known at compile time."""

    def __init__(
        self,
        source: str,
        constants: Mapping[str, Any] | None = None,
        filters: Mapping[str, Callable] | None = None,
    ):
        try:
            self.tree = fold_constants(
                parse(source, {**FILTERS, **(filters or {})}), constants or {}
            )
        except _EVALUATION_ERRORS as error:
            raise TemplateError(f"A constant expression fails: {error!r}") from error
        self._run = _compile_node(self.tree)

    def render(self, **variables) -> Rendering:
        """Render the template with strings, numbers, None, and lists or dictionaries of those.

        One list that satisfies ``renders_in_parts`` may be passed as a ``ListSlice``. Output before
        its loop is then emitted only for the first slice, and output after it only for the last.
        """
        list_slices = (
            value for value in variables.values() if isinstance(value, ListSlice)
        )
        out = Rendering(silent=any(list_slice.start for list_slice in list_slices))
        try:
            self._run(variables, out)
        except _EVALUATION_ERRORS as error:
            raise TemplateError(f"Rendering fails: {error!r}") from error
        return out

    def free_names(self) -> list[str]:
        """Return the free variables required by ``render``, with one entry per reference."""
        return list(_free_names(self.tree))

    def renders_in_parts(self, name: str) -> bool:
        """Return whether list ``name`` is only used by a single loop that runs exactly once."""

        def has_unconditional_loop(node: Node) -> bool:
            if node.kind in ("block", "set"):
                return node.value != name and any(
                    map(has_unconditional_loop, node.children)
                )
            return node.kind == "for" and node.children[0] == Node("name", name)

        return self.free_names().count(name) == 1 and has_unconditional_loop(self.tree)


def _tokenize(source: str) -> Iterator[str | Node]:
    """Yield literal text as nodes, and tag delimiters and contents as string tokens."""
    parts = ["", *_TAG_PATTERN.split(source), ""]
    for prev_tag, text, tag in zip(parts[::2], parts[1::2], parts[2::2]):
        if re.search(r"\{[{%#]", text):
            raise TemplateError(f"A tag is not closed in {text!r}")
        text = text.lstrip() if prev_tag[-3:-2] == "-" else text
        if text := text.rstrip() if tag[2:3] == "-" else text:
            yield _make_text_node(text)
        if tag and not tag.startswith("{#"):
            tag_body = tag[2:-2].removeprefix("-").removesuffix("-")
            yield from (tag[:2], *_TOKEN_PATTERN.findall(tag_body), tag[-2:])


class _Parser:
    """A recursive descent parser that uses precedence climbing for expressions."""

    def __init__(self, source: str, filters: Mapping[str, Callable]):
        self.tokens = [*_tokenize(source), "", ""]
        self.at = 0
        self.filters = filters

    def block(self, until: tuple[str, ...]) -> Node:
        """Parse statements up to a tag in ``until``, or to the end of input if ``until`` is empty."""
        statements = []
        while (token := self._peek()) and not (
            token == "{%" and self._peek(1) in until
        ):
            statements.append(self._statement(until))
        if until and not token:
            raise TemplateError(f"The template ends before {{% {until[-1]} %}}")
        return Node("block", children=tuple(statements))

    def _statement(self, until: tuple[str, ...]) -> Node:
        if isinstance(self._peek(), Node):
            return self._next()
        if self._accept("{{"):
            return Node("emit", children=(self._expression_before("}}"),))
        if self._accept("{%", "if"):
            return self._branches()
        if self._accept("{%", "set"):
            name = self._name_before("=")
            return Node("set", name, (self._expression_before("%}"), self.block(until)))
        if self._accept("{%", "for"):
            name = self._name_before("in")
            return Node(
                "for", name, (self._expression_before("%}"), self._body("endfor"))
            )
        if self._accept("{%", "generation", "%}"):
            return Node("generation", children=(self._body("endgeneration"),))
        raise TemplateError(f"Unexpected tag {self._peek(1)!r}")

    def _branches(self) -> Node:
        condition = self._expression_before("%}")
        then_branch = self.block(("elif", "else", "endif"))
        if self._accept("{%", "elif"):
            return Node("if", children=(condition, then_branch, self._branches()))
        self._accept("{%", "else", "%}")
        return Node("if", children=(condition, then_branch, self._body("endif")))

    def _body(self, end_tag: str) -> Node:
        body = self.block((end_tag,))
        self._expect("{%", end_tag, "%}")
        return body

    def _expression_before(self, *terminators: str) -> Node:
        value = self._operation(0)
        if self._accept("if"):
            condition = self._operation(0)
            self._expect("else")
            value = Node("if", children=(condition, value, self._expression_before()))
        self._expect(*terminators)
        return value

    def _operation(self, parent_precedence: int) -> Node:
        if self._accept("not"):
            left = Node("call", operator.not_, (self._operation(_NOT_BINDING),))
        elif self._accept("-"):
            left = Node("call", operator.neg, (self._operation(_SIGN_BINDING),))
        else:
            left = self._with_suffixes(self._atom())
        while _OPERATORS.get(self._peek(), (0,))[0] > parent_precedence:
            symbol = self._next()
            precedence, func = _OPERATORS[symbol]
            left = Node(
                "call" if func else symbol, func, (left, self._operation(precedence))
            )
        return left

    def _atom(self) -> Node:
        if self._accept("("):
            return self._expression_before(")")
        if self._accept("["):
            return Node("call", lambda *items: list(items), self._items_before("]"))
        token = self._peek()
        if token.startswith(("'", '"')):
            body = self._next()[1:-1]
            return Node(
                "constant", re.sub(r"\\(.)", lambda m: _ESCAPES.get(m[1], m[1]), body)
            )
        if token.isdecimal():
            return Node("constant", int(self._next()))
        name = self._name_before()
        return (
            Node("constant", _KEYWORD_LITERALS[name])
            if name in _KEYWORD_LITERALS
            else Node("name", name)
        )

    def _with_suffixes(self, value: Node) -> Node:
        while True:
            if self._accept("."):
                value = Node(
                    "call", _get_item, (value, Node("constant", self._name_before()))
                )
            elif self._accept("["):
                value = Node("call", _get_item, (value, self._expression_before("]")))
            elif self._accept("|"):
                if (name := self._name_before()) not in self.filters:
                    raise TemplateError(f"There is no filter {name!r}")
                arguments = self._items_before(")") if self._accept("(") else ()
                value = Node("call", self.filters[name], (value, *arguments))
            else:
                return value

    def _items_before(self, terminator: str) -> tuple[Node, ...]:
        items = []
        while not self._accept(terminator):
            if items:
                self._expect(",")
            items.append(self._expression_before())
        return tuple(items)

    def _name_before(self, *terminators: str) -> str:
        if not (name := self._next()).isidentifier():
            raise TemplateError(f"Expected a name, found {name!r}")
        self._expect(*terminators)
        return name

    def _peek(self, offset: int = 0):
        return self.tokens[self.at + offset]

    def _next(self):
        self.at += 1
        return self.tokens[self.at - 1]

    def _accept(self, *tokens: str) -> bool:
        matched = tuple(self.tokens[self.at : self.at + len(tokens)]) == tokens
        self.at += len(tokens) * matched
        return matched

    def _expect(self, *tokens: str) -> None:
        if not self._accept(*tokens):
            raise TemplateError(
                f"Expected {' '.join(tokens)!r}, found {self._peek()!r}"
            )


def _make_text_node(text: str) -> Node:
    return Node("emit", children=(Node("constant", text),))


def _merge_statements(statements: Sequence[Node]) -> Node:
    """Flatten statements into a single block, merging adjacent literal text."""
    merged, text = [], ""
    for statement in statements:
        for node in statement.children if statement.kind == "block" else (statement,):
            if node.kind == "emit" and node.children[0].kind == "constant":
                text += _as_text(node.children[0].value)
            else:
                merged += [_make_text_node(text), node] if text else [node]
                text = ""
    return Node(
        "block", children=(*merged, _make_text_node(text)) if text else tuple(merged)
    )


def _bound_names(node: Node) -> tuple[str, ...]:
    """Return the names that ``node`` binds in every child except the first."""
    return {"set": (node.value,), "for": (node.value, "loop")}.get(node.kind, ())


def _free_names(node: Node) -> Iterator[str]:
    if node.kind == "name":
        yield node.value
    for index, child in enumerate(node.children):
        bound = _bound_names(node) if index else ()
        yield from (name for name in _free_names(child) if name not in bound)


def _compile_node(node: Node) -> Callable[[dict, Rendering], Any]:
    """Compile ``node`` to a closure that takes a scope. Statements write to a ``Rendering``."""
    value = node.value
    compiled_children = [_compile_node(child) for child in node.children]
    first, second, third = [*compiled_children, None, None, None][:3]

    def emit(scope: dict, out: Rendering) -> None:
        if not out.silent:
            out.parts.append(text := _as_text(first(scope, out)))
            out.size += len(text)

    def render_block(scope: dict, out: Rendering) -> None:
        for statement in compiled_children:
            statement(scope, out)

    def render_loop(scope: dict, out: Rendering) -> None:
        items = first(scope, out)
        if isinstance(items, ListSlice):
            out.silent = False
            render_items(items, scope, out)
            out.silent = items.start + len(items.items) < items.length
        else:
            render_items(ListSlice(items, 0, len(items)), scope, out)

    def render_items(list_slice: ListSlice, scope: dict, out: Rendering) -> None:
        for index, item in enumerate(list_slice.items, list_slice.start):
            loop_context = {
                "index0": index,
                "index": index + 1,
                "length": list_slice.length,
            }
            loop_context |= {
                "first": index == 0,
                "last": index + 1 == list_slice.length,
            }
            second(scope | {value: item, "loop": loop_context}, out)

    def render_generation(scope: dict, out: Rendering) -> None:
        start = out.size
        num_prior_spans = len(out.generated)
        first(scope, out)
        if out.size > start:
            out.generated[num_prior_spans:] = [(start, out.size)]

    return {
        "constant": lambda scope, out: value,
        "name": lambda scope, out: scope[value],
        "call": lambda scope, out: value(
            *[argument(scope, out) for argument in compiled_children]
        ),
        "and": lambda scope, out: first(scope, out) and second(scope, out),
        "or": lambda scope, out: first(scope, out) or second(scope, out),
        "if": lambda scope, out: (second if first(scope, out) else third)(scope, out),
        "set": lambda scope, out: second(scope | {value: first(scope, out)}, out),
        "emit": emit,
        "block": render_block,
        "for": render_loop,
        "generation": render_generation,
    }[node.kind]
