"""Tests that each sequence is written once at its assigned slot and reads can resume at any slot."""

import zlib

import numpy as np
import pytest
from pyspark.errors import PythonException

from orderloom.llm.packing import PackingConfig, pack_sequences
from orderloom.llm.training_order import permute, read_shards, write_shards
from tests.llm.corpus import corpus, make_edge_case_rows


@pytest.mark.parametrize("count", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_each_position_maps_to_a_unique_slot(count):
    assert sorted(permute(np.arange(count), count, "key")) == list(range(count))


def test_permutation_is_pseudorandom_and_deterministic_per_key():
    positions = np.arange(20_000)
    slots = permute(positions, len(positions), "one")
    assert (permute(positions[700:900], len(positions), "one") == slots[700:900]).all()
    for other in (
        positions,
        np.roll(slots, 1),
        permute(positions, len(positions), "two"),
    ):
        assert abs(np.corrcoef(slots, other)[0, 1]) < 0.03


def test_positions_beyond_32_bits_stay_in_range():
    count = 3 * 10**12
    slots = permute(np.arange(count - 1000, count), count, "key")
    assert len(set(slots)) == 1000 and 0 <= slots.min() and slots.max() < count
    with pytest.raises(ValueError):
        permute(np.array([count]), count, "key")


@pytest.fixture(scope="module")
def sequences(spark):
    return pack_sequences(
        corpus(spark, make_edge_case_rows(100)),
        PackingConfig(window=32, run_bytes=3000),
    )


def test_round_trip_from_any_slot(sequences, tmp_path):
    index = write_shards(
        sequences, str(tmp_path), "key", window=32, per_shard=50, waves=2
    )
    index = index.orderBy("slot").collect()
    tokens = {row.position: bytes(row.token_ids) for row in sequences.collect()}
    slots = permute(np.arange(len(tokens)), len(tokens), "key")
    expected = [tokens[position] for position in slots.argsort()]
    # Simulate a partial file left by a task attempt on a lost executor.
    (tmp_path / "shards" / "00000001-lost.bin").write_bytes(b"half")
    for start_slot in (0, 49, 50, 77, len(tokens) - 1, len(tokens), len(tokens) + 500):
        assert [
            ids.tobytes() for ids in read_shards(str(tmp_path), start_slot)
        ] == expected[start_slot:]
    for slot, (row, record) in enumerate(zip(index, expected, strict=True)):
        assert (row.slot, row.shard, row.record_crc32) == (
            slot,
            slot // 50,
            zlib.crc32(record),
        )
        assert (tmp_path / row.file).read_bytes()[row.byte_offset :][:64] == record
    with pytest.raises(FileExistsError):
        write_shards(sequences, str(tmp_path), "key", window=32)


def test_record_size_mismatch_leaves_output_uncommitted(sequences, tmp_path):
    with pytest.raises(PythonException, match="must have 4096 bytes"):
        write_shards(sequences, str(tmp_path), "key")
    assert not (tmp_path / "layout.json").exists()


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert (
        write_shards(pack_sequences(corpus(spark, [])), str(tmp_path), "key").collect()
        == []
    )
    assert list(read_shards(str(tmp_path))) == []
