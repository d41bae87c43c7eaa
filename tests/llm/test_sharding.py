"""Tests that shards are balanced and linked documents are co-located when capacity allows."""

import random
import zlib
from collections import Counter, defaultdict

from orderloom.llm.jobs import shard_documents
from orderloom.llm.sharding import assign_shards, approve_moves
from tests.llm.corpus import run_duckdb_query


def sharded(spark, sizes, links, num_shards, **options):
    docs_df = spark.createDataFrame(sizes, "doc_id long, size long")
    docs_df = docs_df.selectExpr(
        "*", *(f"'extra' AS {name}" for name in "row lot target shard".split())
    )
    sharded_df = assign_shards(
        docs_df, spark.createDataFrame(links, "a long, b long"), num_shards, **options
    )
    return sharded_df.collect()


def get_shard_sizes(rows):
    """Return each shard's total size, asserting that its slots are contiguous from zero."""
    slots, shard_sizes = defaultdict(list), Counter()
    for row in rows:
        slots[row.shard].append(row.slot)
        shard_sizes[row.shard] += row.size or 0
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots.values()
    )
    return list(shard_sizes.values())


def test_colocates_communities_within_capacity(spark):
    rng = random.Random(5)
    links = [
        (n, n // 10 * 10 + rng.randrange(10)) for n in range(400) for _ in range(4)
    ]
    rows = sharded(
        spark, [(n, 1) for n in range(400)], links, 4, slack=0.05, max_passes=4
    )
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert sum(shard_by_doc[a] != shard_by_doc[b] for a, b in links) < 0.1 * len(links)
    assert max(get_shard_sizes(rows)) <= 105


def test_splits_only_oversized_groups(spark):
    links = [(n, 0) for n in range(1000)] + [(n, n + 1) for n in range(1000, 1400, 2)]
    rows = sharded(spark, [(n, 10) for n in range(3000)], links, 8)
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    assert all(shard_by_doc[n] == shard_by_doc[n + 1] for n in range(1000, 1400, 2))
    assert max(Counter(shard_by_doc[n] for n in range(1000)).values()) > 300
    assert (
        3700 <= min(get_shard_sizes(rows)) <= max(get_shard_sizes(rows)) <= 3750 * 1.01
    )


def test_full_shards_allow_swaps_without_exceeding_capacity():
    def make_move(move_id, shard, target, size, gain):
        return {
            "lot": move_id,
            "shard": shard,
            "target": target,
            "size": size,
            "gain": gain,
        }

    cycle = [
        make_move(0, 0, 1, 5, 9),
        make_move(1, 1, 2, 5, 9),
        make_move(2, 2, 0, 5, 9),
    ]
    assert approve_moves([*cycle, make_move(3, 0, 1, 5, 1)], [10, 10, 10], 10) == (
        {0, 1, 2},
        [10, 10, 10],
    )
    assert approve_moves(cycle[:2], [10, 10, 10], 10) == (set(), [10, 10, 10])


def test_handles_edge_case_rows(spark):
    sizes = [
        (1, 5),
        (1, 5),
        (2, None),
        (3, 0),
        (None, 7),
        (None, None),
        (4, 10**15),
        (5, 5),
    ]
    links = [(1, 1), (1, None), (2, 99), (3, 5), (5, 3), (3, 5), (None, None)]
    rows = sharded(spark, sizes, links, 3)
    assert Counter((row.doc_id, row.size) for row in rows) == Counter(sizes)
    assert len({(row.doc_id, row.shard) for row in rows}) == 6
    assert len({row.shard for row in rows if row.doc_id in (3, 5)}) == 1
    assert get_shard_sizes(rows) and {row.target for row in rows} == {"extra"}


def test_empty_corpus_returns_no_rows(spark):
    assert sharded(spark, [], [], 4) == []


def test_sample_corpus_is_balanced_with_duplicates_colocated(spark, sample_dir):
    rows = shard_documents(spark, sample_dir).collect()
    texts = dict(
        run_duckdb_query(sample_dir, "SELECT doc_id, encode(text) FROM documents")
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    shard_sizes = get_shard_sizes(rows)
    assert len(shard_sizes) == 16 and max(shard_sizes) < 1.01 * min(shard_sizes)
