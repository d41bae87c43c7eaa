"""Parse source code and configuration assignments that appear anywhere in a text.

A single lenient lexer handles ``name = value`` (also with ``:=``, ``=>`` or a type annotation),
JSON, YAML, TOML, INI, shell and dotenv lines, subscripts, XML attributes and XML elements. A value
is a single term or a concatenation, and a term is a quoted string, a bare word, or a previously
assigned name. A value can span multiple lines: in parentheses, after a backslash or a plus sign,
in triple quotes or backticks, or as a YAML block scalar.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

_TOKEN_PATTERN = re.compile(
    r"""
      <(?P<tag>[A-Za-z_][\w.-]*+)>(?P<element>[^<\n]++)(?=</)
    | (?<![\w\\])[bfruBFRU]{0,2}(?:"(?P<double>(?:[^"\\\n]|\\.)*+)"
                                 | '(?P<single>(?:[^'\\\n]|\\.)*+)'
                                 | `(?P<back>[^`\n]*+)`)
    | \$\{?(?P<variable>[A-Za-z_]\w*+)\}?
    | (?P<other>[=!<>]=++|::|://)
    | (?P<assign>:=|=>|=|:)
    | (?P<bare>[\w/][\w/.+@#$%^*!~-]*+(?:={1,2}(?=[,;]|[^\S\n]*+$))?)
    | (?P<plus>[+.]|\|\|)
    | (?P<call>[(\[])
    | (?P<splice>\\\r?\n)
    | (?P<newline>\n\s*+)
    | [^\s\]]
    """,
    re.VERBOSE | re.MULTILINE,
)
# Matches a string that can span lines. In plain double quotes, only a PEM key qualifies.
_MULTILINE_STRING_PATTERN = re.compile(
    r' *+[bfruBFRU]{0,2}("{3}|\'{3}|`|"(?=-----BEGIN))(?P<content>.*?)\1', re.DOTALL
)
_YAML_BLOCK_HEADER_PATTERN = re.compile(r" ++[|>][-+]? *+\r?\n")
_INDENTED_BLOCK_PATTERN = re.compile(
    r"( *+).*+\n\1 ++(?P<content>[^\r\n]++(?:\r?\n\1 [^\r\n]*+)*+)"
)
_STRING_START_PATTERN = re.compile(r"""(?P<plus>\+ *+)?[bfruBFRU]{0,2}["'`]""")
_QUOTED_KINDS = ("double", "single", "back")
_TERM_KINDS = (*_QUOTED_KINDS, "bare", "variable")
_DELIMITED_KINDS = (*_QUOTED_KINDS, "element", "long")
_INTERPOLATION_PATTERN = re.compile(r"(?:\$\{?|\{)([A-Za-z_]\w*)\}?")
_ASSIGNMENT_HINT_PATTERN = re.compile("[=:<]")


class Assignment(NamedTuple):
    """An assigned name, its literal spans, and the indices of earlier assignments it references."""

    name: str
    literals: list[tuple[int, int]]
    uses: list[int]
    quoted: bool


class _Token(NamedTuple):
    kind: str | None
    start: int
    end: int


def parse_assignments(text: str) -> list[Assignment]:
    """Parse assignments in source order, resolving each reference to its latest assignment."""
    assignments: list[Assignment] = []
    index_by_name: dict[str, int] = {}
    for name, terms in _iter_statements(text):
        literals, references = [], []
        for kind, start, end in terms:
            if kind in ("bare", "variable") and text[start:end] in index_by_name:
                references.append(index_by_name[text[start:end]])
            # A bare word in a concatenation is a variable defined elsewhere, not a literal.
            elif kind in _DELIMITED_KINDS or (kind == "bare" and len(terms) == 1):
                for interpolation in _INTERPOLATION_PATTERN.finditer(text, start, end):
                    if interpolation[1] in index_by_name:
                        references.append(index_by_name[interpolation[1]])
                        literals.append((start, interpolation.start()))
                        start = interpolation.end()
                literals.append((start, end))
        quoted = any(term.kind in _DELIMITED_KINDS for term in terms)
        quoted = quoted or any(assignments[index].quoted for index in references)
        index_by_name[name] = len(assignments)
        literals = [(start, end) for start, end in literals if start < end]
        assignments.append(Assignment(name, literals, references, quoted))
    return assignments


def _iter_statements(text: str) -> Iterator[tuple[str, list[_Token]]]:
    for tokens in _iter_logical_lines(text):
        kinds = [token.kind for token in tokens] + [None] * 3
        pos = 0
        while pos < len(tokens):
            if kinds[pos] not in _TERM_KINDS or kinds[pos + 1] != "assign":
                pos += 1
                continue
            name = text[tokens[pos].start : tokens[pos].end]
            operators = [
                text[token.start : token.end] for token in tokens[pos + 1 : pos + 4 : 2]
            ]
            is_typed = operators == [":", "="] and _is_type_name(
                text[slice(*tokens[pos + 2][1:])]
            )
            pos += 4 if is_typed else 2
            terms = []
            while kinds[pos] in _TERM_KINDS + _DELIMITED_KINDS and kinds[
                pos + 1
            ] not in ("call", "assign"):
                terms.append(tokens[pos])
                if kinds[pos + 1] == "plus":
                    pos += 2
                elif kinds[pos] in _QUOTED_KINDS and kinds[pos + 1] in _QUOTED_KINDS:
                    pos += 1
                else:
                    break
            yield name, terms


def _is_type_name(word: str) -> bool:
    return word.lower() in ("str", "string", "bytes", "text", "any", "final")


def _iter_logical_lines(text: str) -> Iterator[list[_Token]]:
    """Yield the tokens of each line that may contain an assignment, with its continuation lines."""
    end = 0
    while hint := _ASSIGNMENT_HINT_PATTERN.search(text, end):
        tokens, end = _tokenize_logical_line(
            text, max(end, text.rfind("\n", end, hint.start()) + 1)
        )
        yield tokens


def _tokenize_logical_line(text: str, start: int) -> tuple[list[_Token], int]:
    """Return the tokens of a logical line and the offset at which to resume scanning.

    Scanning resumes inside a multiline literal, since it may itself contain a script or config.
    """
    tokens = []
    prev_kind = None
    in_parentheses = False
    for match in _TOKEN_PATTERN.finditer(text, start):
        kind = match.lastgroup
        if kind == "newline":
            next_string = _STRING_START_PATTERN.match(text, match.end())
            is_continuation = next_string and (
                next_string["plus"] or in_parentheses or prev_kind == "assign"
            )
            if not is_continuation and prev_kind != "plus":
                return tokens, match.end()
        elif match[0] == "(" and prev_kind == "assign":
            in_parentheses = True
        elif kind != "splice":
            tokens += _tokens_from_match(match)
            prev_kind = kind
            in_parentheses = in_parentheses and match[0] != ")"
            if kind == "assign" and (
                literal := _match_multiline_literal(text, match.end())
            ):
                return [
                    *tokens,
                    _Token("long", *literal.span("content")),
                ], literal.start("content")
    return tokens, len(text)


def _match_multiline_literal(text: str, pos: int) -> re.Match | None:
    """Match a YAML block scalar or multiline string following an assignment operator."""
    if _YAML_BLOCK_HEADER_PATTERN.match(text, pos):
        return _INDENTED_BLOCK_PATTERN.match(text, text.rfind("\n", 0, pos) + 1)
    string_match = _MULTILINE_STRING_PATTERN.match(text, pos)
    return string_match if string_match and "\n" in string_match["content"] else None


def _tokens_from_match(match: re.Match) -> Iterator[_Token]:
    if match["tag"]:
        yield _Token("bare", *match.span("tag"))
        yield _Token("assign", match.end("tag"), match.start("element"))
    yield _Token(match.lastgroup, *match.span(match.lastgroup or 0))
