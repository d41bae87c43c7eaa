"""Write token sequences to binary shards in shuffled training order.

A keyed permutation assigns each sequence a global *slot*. Each shard holds a range of slots at a
fixed stride, so a trainer reads the files sequentially and needs only a slot number to resume.

The output directory contains ``shards/*.bin``, the Parquet tables ``index`` (one row per sequence)
and ``files`` (one row per shard), and ``layout.json``, which is written last as a success marker.
"""

import hashlib
import json
import zlib
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from operator import itemgetter
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.llm.hashing import mix64
from orderloom.llm.runs import repartition_by_fixed_ranges
from orderloom.llm.tables import freeing_shuffles
from orderloom.sources.files import HadoopDirectory

_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class ShardLayout:
    """On-disk layout: slot ``s`` is record ``s % per_shard`` of shard ``s // per_shard``."""

    sequences: int
    per_shard: int
    window: int
    id_type: str

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.window * np.dtype(self.id_type).itemsize

    @property
    def shards(self) -> int:
        """The number of shards. Only the last may be partially filled."""
        return -(-self.sequences // self.per_shard)


def permute(positions: np.ndarray, count: int, key: str) -> np.ndarray:
    """Map positions to slots using a keyed permutation of ``range(count)``.

    A Feistel network permutes a power-of-two domain of at most four times ``count``. Out-of-range
    values are permuted again until they are in range (cycle walking), which keeps it bijective.
    """
    if len(positions) and not 0 <= positions.min() <= positions.max() < count:
        raise ValueError(f"Positions must number the {count} sequences from 0")
    half_bits = max(1, ((count - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * _FEISTEL_ROUNDS), "<u8"
    )
    slots = positions.astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        left = slots[pending] >> half_bits
        right = slots[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        slots[pending] = left << half_bits | right
        pending = pending[slots[pending] >= count]
    return slots.astype(np.int64)


def write_shards(
    sequences: DataFrame,
    out_dir: str,
    key: str,
    *,
    window: int = 2048,
    id_type: str = "<u2",
    per_shard: int = 4096,
    waves: int = 4,
) -> DataFrame:
    """Write ``pack_sequences`` output to a new directory in training order and return its index.

    The index has ``slot``, ``shard``, ``byte_offset``, ``file``, ``record_crc32`` and the
    sequence's ``position``, ``sequence_id``, ``n_tokens`` and ``doc_ids``. ``key`` seeds the
    order. Shards are written in ``waves`` passes: each rereads the sequences and shuffles only its
    own shard range, which reduces peak shuffle storage. Executors write through ``pyarrow.fs``.

    Each task attempt writes uniquely named files and only those of the committed attempt are
    indexed, so retries after executor loss are safe. Empty input produces an empty index and no
    shards. A null or wrongly sized ``token_ids``, or a non-empty directory, raises an error.
    """
    spark = sequences.sparkSession
    directory = HadoopDirectory(spark, out_dir)
    if directory.names():
        raise FileExistsError(f"{out_dir} is not empty")
    layout = ShardLayout(sequences.count(), per_shard, window, id_type)

    @F.arrow_udf("long")
    def compute_slots(positions: pa.Array) -> pa.Array:
        return pa.array(permute(positions.to_numpy(), layout.sequences, key))

    # Mark the UDF as nondeterministic so the per-wave filter does not evaluate it a second time.
    slot = compute_slots.asNondeterministic()("position").alias("slot")
    assigned = sequences.select(
        slot, "position", "sequence_id", "n_tokens", "doc_ids", "token_ids"
    )
    assigned = assigned.withColumns(
        {
            "shard": F.expr(f"slot div {per_shard}"),
            "byte_offset": F.col("slot") % per_shard * layout.stride,
        }
    )
    num_shards = max(1, layout.shards)
    for start, end in pairwise(
        sorted({num_shards * wave // waves for wave in range(waves + 1)})
    ):
        wave_df = assigned.filter(F.col("shard").between(start, end - 1))
        sorted_df = repartition_by_fixed_ranges(
            wave_df, F.col("shard") - start, end - start
        ).sortWithinPartitions("slot")
        with freeing_shuffles(spark):
            wave_index = _write_shard_files(sorted_df, directory.uri, layout.stride)
            wave_index.write.parquet(f"{directory.uri}/index", mode="append")
    index = spark.read.parquet(f"{directory.uri}/index")
    index.select("shard", "file").distinct().write.parquet(f"{directory.uri}/files")
    directory.create_text("layout.json", json.dumps(asdict(layout)))
    return index


def read_shards(out_dir: str, first_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield padded sequences in training order from ``first_slot``. No Spark session is needed."""
    file_system, root = FileSystem.from_uri(out_dir)
    with file_system.open_input_stream(f"{root}/layout.json") as stream:
        layout = ShardLayout(**json.loads(stream.read()))
    manifest = pq.read_table(f"{root}/files", filesystem=file_system).sort_by("shard")
    first_shard, records_to_skip = divmod(first_slot, layout.per_shard)
    for name in manifest["file"].to_pylist()[first_shard:]:
        with file_system.open_input_file(f"{root}/{name}") as shard:
            shard.seek(min(records_to_skip * layout.stride, shard.size()))
            while record := shard.read(layout.stride):
                yield np.frombuffer(record, layout.id_type)
        records_to_skip = 0


def _write_shard_files(sorted_df: DataFrame, uri: str, stride: int) -> DataFrame:
    """Stream each task's records to shard files and return index rows without ``token_ids``."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        file_system.create_dir(f"{root}/shards")
        for shard, parts in groupby(_split_by_shard(batches), itemgetter(0)):
            name = f"shards/{shard:08d}-{uuid4().hex}.bin"
            with file_system.open_output_stream(f"{root}/{name}") as stream:
                for _, part in parts:
                    records = part["token_ids"].to_pylist()
                    if any(
                        record is None or len(record) != stride for record in records
                    ):
                        raise ValueError(f"Every token_ids must have {stride} bytes")
                    stream.write(b"".join(records))
                    checksums = pa.array(map(zlib.crc32, records), pa.int64())
                    part = part.append_column("file", pa.repeat(name, len(part)))
                    yield part.drop_columns("token_ids").append_column(
                        "record_crc32", checksums
                    )

    passthrough_schema = StructType(list(sorted_df.drop("token_ids").schema))
    return sorted_df.mapInArrow(
        write_partition,
        passthrough_schema.add("file", "string").add("record_crc32", "long"),
    )


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shard_ranges = np.unique(
            batch["shard"].to_numpy(), return_index=True, return_counts=True
        )
        for shard, start, count in zip(*shard_ranges):
            yield int(shard), batch.slice(start, count)
