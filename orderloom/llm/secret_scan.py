"""Detect and redact credentials in a single pass with no shuffle.

A literal is scored by the variable names its value propagates to, so ``k = "..."`` is a finding if
a later line has ``password = k``. Matches of three fixed patterns are reported regardless of score.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column

from orderloom.llm.assignments import Assignment, parse_assignments
from orderloom.llm.columns import map_texts

FINDING_KINDS = ("assign", "access", "hex", "literal", "propagated")

# Finding kind -> (pattern, minimum secret length). The last capture group is the secret value.
_SECRET_PATTERNS = {
    "assign": (
        re.compile(
            r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            re.ASCII | re.IGNORECASE,
        ),
        8,
    ),
    "access": (re.compile("(AKIA[A-Z0-9]{12,})"), 16),
    "hex": (re.compile("([0-9a-f]{32,})"), 32),
}
# Confidence that a name with one of these suffixes holds a secret. The first match is used.
_NAME_SUFFIX_WEIGHTS = (
    (0.0, "public ?key|primary ?key|foreign ?key|(?:sort|cache|partition) ?key"),
    (0.0, "(?:page|next|pad|eos|bos|unk|sep|cls|mask) ?token"),
    (1.0, "password|passwd|passphrase|secret|token|credentials?"),
    (1.0, "(?:api|access|secret|private|signing|encryption|master|account|auth) ?key"),
    (0.8, r"\b(?:pwd|pass|auth|authorization|dsn|connection string)"),
    (0.6, r"\b(?:key|salt)"),
)
_SENSITIVE_NAME_PATTERNS = [
    (weight, re.compile(f"(?:{suffixes})$"))
    for weight, suffixes in _NAME_SUFFIX_WEIGHTS
]
_NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Placeholder values that are not real secrets.
_PLACEHOLDER_PATTERN = re.compile(
    r"[<{$%].*[>}]|\$\w+|(?:your|example|dummy|sample|insert)[ _-].*|change[ _-]?me|placeholder"
    r"|password|\[?redacted\]?|undefined|(?:self|this|os|env|process|config|settings)\.[\w.]+",
    re.IGNORECASE,
)
_LEAST_LENGTH, _TELLING_VARIETY = 6, 10


class Finding(NamedTuple):
    """A detected span in code points, end exclusive. The secret value begins at ``value_start``."""

    kind: str
    start: int
    end: int
    value_start: int
    name: str | None
    score: float


_FINDING_TYPE = pa.struct(
    zip(Finding._fields, [pa.string(), *[pa.int64()] * 3, pa.string(), pa.float64()])
)


def scan_secrets(text: Column | str, min_score: float = 0.5) -> Column:
    """Scan the full text and return an array of its ``findings``, empty for null or empty text."""
    return map_texts(
        lambda content: findings(content.decode(), min_score),
        pa.list_(_FINDING_TYPE),
        text,
    )


def redact_secrets(
    text: Column | str, marker: str = "[REDACTED]", min_score: float = 0.5
) -> Column:
    """Replace each secret value with ``marker``. Null text becomes an empty string.

    Overlapping findings share one marker. Variable names and all other text are unchanged.
    """

    def redact(content: bytes) -> str:
        decoded, parts, cursor = content.decode(), [], 0
        for start, end in sorted(
            (finding.value_start, finding.end)
            for finding in findings(decoded, min_score)
        ):
            if start >= cursor:
                parts += decoded[cursor:start], marker
            cursor = max(cursor, end)
        return "".join([*parts, decoded[cursor:]])

    return map_texts(redact, pa.string(), text)


def findings(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return all findings in a text, sorted by start offset and then in ``FINDING_KINDS`` order.

    ``assign``, ``access`` and ``hex`` are the leftmost matches of the fixed patterns, with score 1.
    A ``literal`` is assigned directly to a sensitive ``name``; a ``propagated`` literal reaches it
    through other constants. Both are reported only if they score at least ``min_score``.
    """
    pattern_findings = (
        Finding(kind, *match.span(), match.start(1), None, 1.0)
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    )
    literal_findings = (
        finding
        for finding in _score_literals(text)
        if finding.score >= min_score and finding.score
    )
    return sorted(
        [*pattern_findings, *literal_findings],
        key=lambda finding: (finding.start, FINDING_KINDS.index(finding.kind)),
    )


def _score_literals(text: str) -> Iterator[Finding]:
    """Yield a finding per literal, with the highest score of any assignment it propagates to."""
    assignments = parse_assignments(text)
    best_scores = [
        (_score_name_sensitivity(assignment.name) * likelihood, index)
        for index, (assignment, likelihood) in enumerate(
            zip(assignments, _score_assigned_values(text, assignments))
        )
    ]
    for index in reversed(range(len(assignments))):
        score, target = best_scores[index]
        for dependency in assignments[index].uses:
            if score > best_scores[dependency][0]:
                best_scores[dependency] = score, target
        kind = "literal" if target == index else "propagated"
        for start, end in assignments[index].literals:
            yield Finding(kind, start, end, start, assignments[target].name, score)


def _score_name_sensitivity(name: str) -> float:
    words = " ".join(_NAME_WORD_PATTERN.findall(name)).lower()
    return next(
        (
            weight
            for weight, pattern in _SENSITIVE_NAME_PATTERNS
            if pattern.search(words)
        ),
        0.0,
    )


def _score_assigned_values(text: str, assignments: list[Assignment]) -> Iterator[float]:
    """Score how likely each assigned value is to be a secret, after constant propagation.

    Only a value's length and distinct characters are tracked, each capped at its scoring threshold,
    so repeated ``a = a + a`` assignments cannot exhaust memory.
    """
    lengths, charsets = [], []
    for assignment in assignments:
        literals = (text[start:end] for start, end in assignment.literals)
        literal_text = "".join(
            literal
            for literal in literals
            if not _PLACEHOLDER_PATTERN.fullmatch(literal)
        )
        length = len(literal_text) + sum(
            lengths[dependency] for dependency in assignment.uses
        )
        charset = set(literal_text).union(
            *(charsets[dependency] for dependency in assignment.uses)
        )
        lengths.append(min(length, _LEAST_LENGTH))
        charsets.append(
            sorted(charset, key=lambda char: not char.isdigit())[:_TELLING_VARIETY]
        )
        # An unquoted value with no digits is more likely prose or a variable defined elsewhere.
        is_constant = assignment.quoted or any(map(str.isdigit, charset))
        yield min(1.0, len(charset) / _TELLING_VARIETY) * (
            is_constant and length >= _LEAST_LENGTH
        )
