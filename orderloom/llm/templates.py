"""Compile templates in SPDX-style markup to word-level nondeterministic finite automata (NFAs).

Text outside the markup is mandatory and must match word for word. ASCII case, punctuation and
line breaks are ignored.

``<<beginOptional>>`` ... ``<<endOptional>>``
    An optional region, matched in full or omitted. Optional regions can be nested.
``<<var;name="...";original="...";match="...">>``
    A replaceable region. If ``match`` lists pipe-separated phrases, one of them must match.
    Otherwise it is a wildcard, limited to the number of words that fit in ``.{min,max}``
    characters, or to ``MAX_WILDCARD_WORDS`` if no length is given.
"""

import re
from collections import defaultdict
from collections.abc import Sequence
from string import ascii_letters, digits

MAX_WILDCARD_WORDS = 30

# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    (
        byte
        if byte > 127
        else ord(chr(byte).lower()) if chr(byte) in ascii_letters + digits else 32
    )
    for byte in range(256)
)
_TAG_PATTERN = re.compile(r"<<(.*?)>>", re.DOTALL)
_MATCH_ATTRIBUTE_PATTERN = re.compile(r';\s*match="(.*?)"\s*(?:;|$)', re.DOTALL)


def split_words(text: bytes) -> list[bytes]:
    """Split UTF-8 text into words of lowercased ASCII letters, digits and non-ASCII characters."""
    return text.translate(_NORMALIZATION_TABLE).split()


class TemplateAutomaton:
    """NFA for one template. It starts at state 0, and every transition leads to a higher state."""

    def __init__(self, template: str):
        self.mandatory: set[bytes] = set()
        # Steps consume one word (None is a wildcard). Skips are epsilon transitions.
        self._steps: dict[int, list[tuple[bytes | None, int]]] = defaultdict(list)
        self._skips: dict[int, list[int]] = defaultdict(list)
        self._last = 0
        optional_starts = []
        for index, part in enumerate(_TAG_PATTERN.split(template)):
            if index % 2 == 0:
                words = self._add_wording(part)
                self.mandatory.update(() if optional_starts else words)
            elif part.startswith("beginOptional"):
                optional_starts.append(self._last)
            elif part == "endOptional" and optional_starts:
                self._join([optional_starts.pop(), self._last])
            elif part.startswith("var"):
                self._add_replaceable(
                    match[1]
                    if (match := _MATCH_ATTRIBUTE_PATTERN.search(part))
                    else ".*"
                )
            else:
                raise ValueError(f"Unexpected markup <<{part}>>")
        if optional_starts or not self.mandatory:
            raise ValueError(
                "A template must close its optional regions and have mandatory words"
            )
        self._opening = {
            word for state in self._closed({0: 0}) for word, _ in self._steps[state]
        }

    def matches(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the (start, end) word span of every match not contained in a longer one.

        All start positions are tracked in a single pass. Paths that reach the same state are
        equivalent from then on, so only the earliest start is kept, which gives linear run time.
        """
        spans: list[tuple[int, int]] = []
        active: dict[int, int] = {}
        starts_with_wildcard = None in self._opening
        for position, word in enumerate(words):
            if starts_with_wildcard or word in self._opening:
                active = self._closed({0: position}) | active
            elif not active:
                continue
            next_states: dict[int, int] = {}
            for state, start in active.items():
                for expected, target in self._steps[state]:
                    if expected is None or expected == word:
                        next_states[target] = min(start, next_states.get(target, start))
            active = self._closed(next_states)
            if (start := active.get(self._last)) is not None:
                while spans and spans[-1][0] >= start:
                    spans.pop()
                spans.append((start, position + 1))
        return spans

    def _closed(self, starts: dict[int, int]) -> dict[int, int]:
        """Expand ``starts`` in place to its epsilon closure, keeping each state's earliest start."""
        pending = list(starts)
        while pending:
            state = pending.pop()
            for target in self._skips[state]:
                if target not in starts or starts[state] < starts[target]:
                    starts[target] = starts[state]
                    pending.append(target)
        return starts

    def _add_step(self, word: bytes | None) -> int:
        self._steps[self._last].append((word, self._last + 1))
        self._last += 1
        return self._last

    def _join(self, states: Sequence[int]) -> None:
        self._last += 1
        for state in states:
            self._skips[state].append(self._last)

    def _add_wording(self, text: str) -> list[bytes]:
        words = split_words(text.encode())
        for word in words:
            self._add_step(word)
        return words

    def _add_replaceable(self, pattern: str) -> None:
        entry_state, end_states = self._last, []
        if re.fullmatch(r"[\w |-]*", pattern):
            for phrase in pattern.split("|"):
                self._join([entry_state])
                self._add_wording(phrase)
                end_states.append(self._last)
        else:
            bounds = re.fullmatch(r"\.\{(\d+),(\d+)\}", pattern)
            max_words = (int(bounds[2]) + 1) // 2 if bounds else MAX_WILDCARD_WORDS
            allows_empty = bounds[1] == "0" if bounds else pattern != ".+"
            end_states = [entry_state] * allows_empty + [
                self._add_step(None) for _ in range(max_words)
            ]
        self._join(end_states)
