"""Tests that license templates match exactly what their markup allows. All notices are synthetic."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.jobs import LICENSE_PHRASES_SQL, report_licenses
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.templates import TemplateAutomaton
from tests.llm.corpus import apply_to_texts, run_duckdb_query, make_edge_case_rows

# Pairs of template markup and the equivalent regex, assuming single-letter words.
WORD = st.sampled_from([(" a ", "a"), (" B, ", "b")])
REGIONS = st.lists(
    st.recursive(
        WORD
        | st.just(('<<var;name="x";match=".{0,3}">>', ".{0,2}"))
        | st.just(('<<var;name="x";match=".{1,5}">>', ".{1,3}"))
        | st.just(('<<var;name="x";original="c";match="c|a b">>', "(?:c|ab)")),
        lambda inner: st.lists(inner, min_size=1, max_size=2).map(
            lambda parts: (
                f"<<beginOptional>>{''.join(markup for markup, _ in parts)}<<endOptional>>",
                f"(?:{''.join(pattern for _, pattern in parts)})?",
            )
        ),
        max_leaves=3,
    ),
    max_size=3,
)

NOTICES = {
    "Released UNDER the\nMIT-License.": {"mit"},
    "under the mit licenses; thunder the mit license; under the mit licenseé": set(),
    'Licensed under the Apache Licence, Version 2.0 (the "License")': {"apache-2"},
    "// GNU General Public License as published by\n// the Free Software Foundation; either"
    " version 2 of the License": {"gpl-2"},
    "GNU General Public License as published by somebody else, version 3": set(),
    "the GNU Lesser General Public Licence v2.1": {"lgpl-2.1"},
    "Mozilla Public License, v. 2.0 or CC BY-SA 4.0": {"mpl-2", "cc-by-sa"},
    "Copyright 2031 Nobody. Permission is hereby granted, free of charge, to any person obtaining a"
    " copy of these fonts, to deal in the Materials without restriction": {"mit"},
    "Permission is hereby granted, for a fee, to any person obtaining a copy of these fonts, to"
    " deal in the Materials without restriction": set(),
}


@settings(deadline=None, max_examples=300)
@given(REGIONS, WORD, REGIONS, st.text("abc", max_size=12))
def test_automaton_matches_equivalent_regex(prefix, word, suffix, text):
    markup, pattern = map("".join, zip(*prefix, word, *suffix))
    offsets = range(len(text) + 1)
    spans = [
        (a, b) for a in offsets for b in offsets if re.fullmatch(pattern, text[a:b])
    ]
    maximal_spans = [
        (a, b) for a, b in spans if sum(c <= a and b <= d for c, d in spans) == 1
    ]
    assert (
        TemplateAutomaton(markup).matches([letter.encode() for letter in text])
        == maximal_spans
    )


@pytest.mark.parametrize(
    "markup", ["", "a <<beginOptional>> b", "a <<endOptional>>", "a <<what>>"]
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        TemplateAutomaton(markup)


def test_detects_licenses_in_notices(spark):
    scans = apply_to_texts(spark, scan_licenses, list(NOTICES))
    assert [{match.label for match in scan.matches} for scan in scans] == list(
        NOTICES.values()
    )


def test_handles_edge_case_texts(spark):
    texts = [text for _, text in make_edge_case_rows()]
    *unlicensed_scans, long_scan = apply_to_texts(
        spark, scan_licenses, [*texts, texts[5] + " cc by nc" * 2]
    )
    assert [tuple(scan) for scan in unlicensed_scans[:3]] == [(0, [], 0.0)] * 3
    assert not any(scan.matches for scan in unlicensed_scans)
    assert [match.start for match in long_scan.matches] == [
        long_scan.n_words - 6,
        long_scan.n_words - 3,
    ]
    assert long_scan.coverage == 6 / long_scan.n_words
    assert apply_to_texts(spark, scan_licenses, []) == []


def test_sample_corpus_matches_reference_sql(spark, sample_dir):
    rows = report_licenses(spark, sample_dir).collect()
    assert sorted(row[:6] for row in rows) == sorted(
        run_duckdb_query(sample_dir, LICENSE_PHRASES_SQL)
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")} for row in rows
    )
    assert {"gpl-3", "all-rights-reserved"} <= {row.labels for row in rows}
