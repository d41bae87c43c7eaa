"""Template-based licence detection in documents. Runs in a single pass with no shuffle."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column

from orderloom.llm.columns import map_texts
from orderloom.llm.license_texts import LICENSE_NOTICES, LICENSE_PHRASES
from orderloom.llm.templates import TemplateAutomaton, split_words

_MATCH_TYPE = pa.struct(
    {
        "label": pa.string(),
        "template": pa.int32(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)
_SCAN_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE), "coverage": pa.float64()}
)


def scan_licenses(
    text: Column | str,
    templates: Sequence[tuple[str, str]] = LICENSE_PHRASES + LICENSE_NOTICES,
) -> Column:
    """Return a text's ``n_words``, licence ``matches`` and ``coverage`` (matched word fraction).

    ``templates`` are (label, markup) pairs; see ``orderloom.llm.templates``. Each match has a
    ``label``, a ``template`` index, and zero-based ``start`` and exclusive ``end`` word offsets.
    Matches are sorted by start and template, and matches from different templates may overlap.
    Texts are never truncated. A null or empty text has no words, no matches and coverage 0.
    """
    automata = [(label, TemplateAutomaton(markup)) for label, markup in templates]

    def scan_text(content: bytes) -> tuple:
        words = split_words(content)
        distinct_words = set(words)
        matches = [
            (label, template_index, start, end)
            for template_index, (label, automaton) in enumerate(automata)
            if automaton.mandatory <= distinct_words
            for start, end in automaton.matches(words)
        ]
        matches.sort(key=lambda match: match[2])
        covered_positions = {
            pos for *_, start, end in matches for pos in range(start, end)
        }
        return len(words), matches, len(covered_positions) / max(1, len(words))

    return map_texts(scan_text, _SCAN_RESULT_TYPE, text)
