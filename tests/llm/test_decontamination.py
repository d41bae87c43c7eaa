"""Tests that spaced seeds find exactly the same windows as a brute-force search of all alignments."""

import random
from itertools import combinations

import pytest
import regex

from orderloom.llm.decontamination import (
    SpacedSeeds,
    detect_contamination,
    drop_contaminated,
    find_overlaps,
)
from orderloom.llm.jobs import report_contamination
from tests.llm.corpus import corpus, run_duckdb_query, make_edge_case_rows, words

BENCHMARK_ITEM = (
    "Which of these made-up rivers flows north past the old mill in early spring?"
)


def benchmark(spark, rows):
    return corpus(spark, rows).withColumnRenamed("doc_id", "item_id")


def brute_force_matches(docs, items, seeds):
    def tokenize(rows):
        return [
            (key, regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower()))
            for key, text in rows
        ]

    matches = {}
    for item_id, item in tokenize(items):
        width = min(seeds.window, len(item))
        max_mismatches = seeds.tolerance(width)
        for doc_id, doc in tokenize(docs):
            for doc_pos in range(len(doc) - width + 1):
                for item_pos in range(len(item) - width + 1):
                    mismatches = sum(
                        a != b
                        for a, b in zip(doc[doc_pos : doc_pos + width], item[item_pos:])
                    )
                    if mismatches <= max_mismatches:
                        matches.setdefault((doc_id, doc_pos, width), []).append(
                            (item_id, mismatches)
                        )
    return sorted((*key, *map(min, zip(*hits))) for key, hits in matches.items())


@pytest.mark.parametrize("screen_bits", [21, 1])
def test_overlaps_match_brute_force(spark, screen_bits):
    rng = random.Random(4)
    seeds = SpacedSeeds(screen_bits=screen_bits)
    items = [words(rng, length) for length in (13, 30, 8, 11, 7, 1)] + [list("aab" * 6)]
    texts = [
        [
            "other" if pos in replaced_positions else word
            for pos, word in enumerate(items[0])
        ]
        for count in range(4)
        for replaced_positions in combinations(range(13), count)
    ]
    for item in items * 10:
        passage = [word.upper() if rng.random() < 0.9 else "other" for word in item]
        prefix, suffix = (words(rng, rng.randrange(4)) for _ in range(2))
        texts.append(prefix + passage + suffix)
    texts += [rng.choices("ab", k=200), items[1][:12], items[1][18:]]
    doc_rows = [(doc_id, ", ".join(text)) for doc_id, text in enumerate(texts)]
    item_rows = [
        (item_id, " ".join(item)) for item_id, item in enumerate(items + items[:2])
    ]
    overlaps = find_overlaps(
        corpus(spark, doc_rows), benchmark(spark, item_rows), seeds
    )
    assert sorted(map(tuple, overlaps.collect())) == brute_force_matches(
        doc_rows, item_rows, seeds
    )


def test_rejects_masks_that_could_miss_a_match():
    with pytest.raises(ValueError):
        SpacedSeeds(masks=("111111",))


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    leaked_rows = [
        (20, f"{rows[5][1]} {BENCHMARK_ITEM}"),
        (21, BENCHMARK_ITEM),
        (21, BENCHMARK_ITEM),
        (None, BENCHMARK_ITEM),
    ]
    docs = corpus(spark, rows + leaked_rows)
    items = benchmark(
        spark,
        [
            (None, BENCHMARK_ITEM),
            (None, BENCHMARK_ITEM),
            (1, None),
            (2, ""),
            (3, "Word"),
        ],
    )
    report = detect_contamination(docs, items).collect()
    assert len(report) == len(rows + leaked_rows)
    assert all(row.contaminated == (row.doc_id in (20, 21, None)) for row in report)
    clean_df = drop_contaminated(docs, items)
    assert clean_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in clean_df.collect()) == sorted(
        doc_id for doc_id, _ in rows if doc_id
    )


def test_handles_empty_tables(spark):
    rows, no_rows = [(1, BENCHMARK_ITEM)], []
    assert (
        detect_contamination(corpus(spark, no_rows), benchmark(spark, rows)).collect()
        == []
    )
    (row,) = detect_contamination(
        corpus(spark, rows), benchmark(spark, no_rows)
    ).collect()
    assert tuple(row) == (1, False, 0, None, None, None, None)


def test_sample_corpus_matches_reference_sql_without_python_udfs(
    spark, sample_dir, capsys
):
    report = report_contamination(spark, sample_dir)
    report.explain()
    assert not regex.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
    reference_sql = "SELECT DISTINCT doc_id FROM documents d JOIN benchmark b ON contains(d.text, b.text)"
    contaminated_ids = {(row.doc_id,) for row in report.collect() if row.contaminated}
    assert contaminated_ids == set(run_duckdb_query(sample_dir, reference_sql)) != set()


def test_codegen_methods_stay_under_jit_size_limit(spark, sample_dir, capsys):
    report = report_contamination(spark, sample_dir)
    report.collect()
    report.explain("codegen")
    method_sizes = regex.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000
