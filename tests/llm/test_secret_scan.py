"""Tests for detecting secrets assigned to sensitive names. All credentials here are fake."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm.jobs import report_secrets
from orderloom.llm.secret_scan import findings, redact_secrets, scan_secrets
from tests.llm.corpus import apply_to_texts, run_duckdb_query, make_edge_case_rows

FAKE_SECRET = "Zq7!madeUp#4"
ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 8),
    ("access", "()(AKIA[A-Z0-9]+)", 16),
    ("hex", "()([0-9a-f]+)", 32),
]


def reference_secret_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text)
        if len(match[2]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def get_named_findings(text):
    return [
        (match.kind, text[match.start : match.end], match.name)
        for match in findings(text)
        if match.name
    ]


@pytest.mark.parametrize(
    ("text", "name"),
    [
        (f'db_password = "{FAKE_SECRET}"', "db_password"),
        (f"  signingKey := `{FAKE_SECRET}` // é", "signingKey"),
        (
            f'🛏 {{"user": "somebody else", "clientSecret": "{FAKE_SECRET}"}}',
            "clientSecret",
        ),
        (f"auth:\n  pwd: {FAKE_SECRET}\n", "pwd"),
        (f"export API_TOKEN={FAKE_SECRET}", "API_TOKEN"),
        (f"passphrase: str = r'{FAKE_SECRET}'", "passphrase"),
        (f"$settings['db.pass'] = '{FAKE_SECRET}';", "db.pass"),
        (f"array('secret' => '{FAKE_SECRET}')", "secret"),
        (f"connect(host='localhost', password='{FAKE_SECRET}')", "password"),
        (f'<login user="it\'s me" password="{FAKE_SECRET}"/>', "password"),
        (f"<db><Password>{FAKE_SECRET}</Password></db>", "Password"),
    ],
)
def test_detects_literals_across_syntaxes(text, name):
    assert get_named_findings(text) == [("literal", FAKE_SECRET, name)]


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        (f'a = "{FAKE_SECRET}"\nb = a\npassword = b', [FAKE_SECRET]),
        (
            'head = "Zq7!m"; tail = "aUp#4"; password = head + "de" + tail',
            ["Zq7!m", "aUp#4"],
        ),
        (f'X={FAKE_SECRET}\npassword="${{X}}"', [FAKE_SECRET]),
        (f"$x = '{FAKE_SECRET}';\n$password = $x;", [FAKE_SECRET]),
        (
            f'a = "overwritten-1"\na = "{FAKE_SECRET}"\npassword = a\na = "too-late-12345"',
            [FAKE_SECRET],
        ),
    ],
)
def test_propagates_constants_to_sensitive_names(text, parts):
    propagated = [
        match for match in get_named_findings(text) if match[0] == "propagated"
    ]
    assert propagated == [("propagated", part, "password") for part in parts]


@pytest.mark.parametrize(
    "text",
    [
        f'greeting = "{FAKE_SECRET}"',
        f'password_hint = "{FAKE_SECRET}"',
        f'public_key = "{FAKE_SECRET}"',
        f'if password == "{FAKE_SECRET}":',
        'password = os.environ["DB_PASSWORD_2"]',
        "token = make_token2(user)",
        'api_key = "<your key here>"',
        'password = "${FROM_ELSEWHERE}"',
        'password = "********"',
        "There is one secret: everything depends on the weather.",
    ],
)
def test_ignores_harmless_assignments(text):
    assert get_named_findings(text) == []


@pytest.mark.parametrize(
    ("text", "parts"),
    [
        (
            f'secret = """{FAKE_SECRET}\nmore"""\nother = "a harmless value"',
            [f"{FAKE_SECRET}\nmore"],
        ),
        (f'secret = """{FAKE_SECRET}"""', [FAKE_SECRET]),
        (f"const secret = `{FAKE_SECRET}\nmore`;", [f"{FAKE_SECRET}\nmore"]),
        (
            f'secret="-----BEGIN MADE UP-----\n{FAKE_SECRET}"',
            [f"-----BEGIN MADE UP-----\n{FAKE_SECRET}"],
        ),
        (
            f"db:\n  secret: |\n    {FAKE_SECRET}\n    more\n  host: here",
            [f"{FAKE_SECRET}\n    more"],
        ),
        (f"secret: >-\r\n  {FAKE_SECRET}\r\nhost: here", [FAKE_SECRET]),
        (f"  secret: |\n  host: {FAKE_SECRET}", []),
        (
            f'secret = (\n    "{FAKE_SECRET}"\n    "more"\n)\n"a docstring"',
            [FAKE_SECRET, "more"],
        ),
        (f'secret = "{FAKE_SECRET}" \\\n    "more"', [FAKE_SECRET, "more"]),
        (
            f'String secret =\n    "{FAKE_SECRET}" +\n    "more"\n    + "last";',
            [FAKE_SECRET, "more", "last"],
        ),
        (f'secret = "{FAKE_SECRET}"\n"a docstring"', [FAKE_SECRET]),
        (f"script: |\n  export secret={FAKE_SECRET}\n  run", [FAKE_SECRET]),
        (f'config = """\nsecret: {FAKE_SECRET}\n"""', [FAKE_SECRET]),
        (f'unclosed = """\nsecret = "{FAKE_SECRET}"', [FAKE_SECRET]),
    ],
)
def test_detects_multiline_values(text, parts):
    assert get_named_findings(text) == [("literal", part, "secret") for part in parts]


def test_literal_span_excludes_adjacent_words():
    for text in (
        f'Set secret = "{FAKE_SECRET}". Then restart.',
        f'secret = imported + "{FAKE_SECRET}"',
    ):
        assert get_named_findings(text) == [("literal", FAKE_SECRET, "secret")]


TEXT_FRAGMENTS = [
    "toKen",
    "toKen",
    "api_key",
    "AKIA",
    "=",
    ":",
    " ",
    "'",
    '"',
    "\n",
    "<a>",
    "</",
    "+",
    "$",
]
TEXT_FRAGMENTS += ['"""', "`", ": |\n ", "(", ")"]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "0123456789abcdef", "ABC123", "é", "\\"])
    ).map("".join)
)
def test_pattern_findings_match_reference_regexes(text):
    matches = findings(text)
    spans = [
        f"{match.kind}:{match.start}:{match.end}" for match in matches if not match.name
    ]
    assert spans == reference_secret_spans(text)
    assert all(
        0 <= match.start <= match.value_start < match.end <= len(text)
        for match in matches
    )


def test_scan_does_not_hang_on_exponential_expansion_or_long_input():
    doubling_text = f'a = "{FAKE_SECRET}"\n' + "a = a + a\n" * 5000 + "secret = a"
    assert get_named_findings(doubling_text) == [("propagated", FAKE_SECRET, "secret")]
    for fragment in (
        "a=",
        "a= ",
        '\\"=',
        "<a>",
        "x + ",
        " a: |\n",
        'a = """\n',
        "(\n",
        "+\n",
    ):
        assert get_named_findings("v = " + fragment * 50_000) == []


def test_scans_and_redacts_edge_case_texts_without_truncation(spark):
    clean_texts = [text for _, text in make_edge_case_rows()]
    secret_text = f'{clean_texts[5]} é token = "{"0123456789" * 4}" and AKIA{"X" * 16}.'
    *clean_findings, secret_findings = apply_to_texts(
        spark, scan_secrets, [*clean_texts, secret_text]
    )
    assert clean_findings == [[]] * len(clean_texts)
    assert [match.kind for match in secret_findings] == [
        "assign",
        "hex",
        "literal",
        "access",
    ]
    *unchanged, redacted = apply_to_texts(
        spark, redact_secrets, [*clean_texts, secret_text]
    )
    assert unchanged == [text or "" for text in clean_texts]
    assert redacted == f'{clean_texts[5]} é token = "[REDACTED]" and [REDACTED].'
    assert findings(redacted) == [] == apply_to_texts(spark, scan_secrets, [])


def test_sample_corpus_report_matches_reference(spark, sample_dir):
    texts = dict(run_duckdb_query(sample_dir, "SELECT doc_id, text FROM documents"))
    for row in report_secrets(spark, sample_dir).collect():
        spans = reference_secret_spans(texts.pop(row.doc_id))
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:4]) == [
            sum(kind in span for span in spans) for kind, *_ in SECRET_PATTERNS
        ]
        assert set(spans) <= set(row.spans.split(","))
    assert not texts
