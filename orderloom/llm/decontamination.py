"""Detect benchmark passages in a corpus using spaced seeds, tolerating a few word substitutions.

A mask such as ``11010111`` hashes the words at its 1 positions and skips those at its 0 positions.
The masks are chosen so that at least one avoids all substitutions, wherever they occur in a window.
Joining corpus hashes to benchmark hashes therefore has no false negatives, and comparing the words
around each candidate match removes false positives. Everything runs in the JVM, and only candidate
matches are shuffled.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.columns import select_id_and_text, sanitize_text
from orderloom.llm.tables import checkpoint_table
from orderloom.operators.joins import lookup, clear_partitioning

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap detection settings. Words are lowercased runs of letters and digits.

    A benchmark item shorter than the window must match in full, with at most as many substitutions
    as the masks are guaranteed to tolerate at that length. An item shorter than every mask is too
    short to indicate leakage and never matches.

    Attributes:
        window: Number of consecutive words of an item that a document must match.
        substitutions: Maximum number of substituted words per window.
        masks: Seed masks, validated to detect every matching window.
        screen_bits: Sets the size of the broadcast Bloom filter of benchmark hashes used to
            prefilter corpus hashes. The filter has at most ``2 ** screen_bits`` rows of 16 bytes,
            regardless of benchmark size.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11110011", "11010111")
    screen_bits: int = 21

    def __post_init__(self):
        if not 1 <= self.window <= 31 or not 1 <= self.screen_bits <= 26:
            raise ValueError("Need 1 <= window <= 31 and 1 <= screen_bits <= 26")
        if self.tolerance(self.window) < self.substitutions:
            raise ValueError(
                f"These masks miss windows with {self.substitutions} substitutions"
            )

    def tolerance(self, length: int) -> int:
        """Return how many substitutions are always tolerated at this length; -1 if no mask fits."""
        placements = [
            {start + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for start in range(length - len(mask) + 1)
        ]
        for count in range(min(self.substitutions, length) + 1):
            for substituted in combinations(range(length), count):
                if not any(
                    placement.isdisjoint(substituted) for placement in placements
                ):
                    return count - 1
        return self.substitutions

    @property
    def reach(self) -> int:
        """Maximum number of words that can precede a seed within a window."""
        return self.window - min(map(len, self.masks))


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Find all document windows that match a window in the benchmark (``item_id``, ``text``).

    Returns ``doc_id``, ``first_word`` (zero-based), ``words``, and the minimum ``item_id`` and
    ``substitutions`` across matching items. Texts are searched in full, regardless of length. Null
    and empty texts on either side produce no windows, and duplicate rows produce no extra ones.
    """
    index = checkpoint_table(
        _build_benchmark_index(benchmark, seeds), "benchmark-seeds"
    )
    probes = _prefilter_probes(
        _explode_seeds(select_id_and_text(docs), "doc_id", seeds),
        index,
        seeds.screen_bits,
    )
    # If codegen fused the per-word loop with the comparison below, it would be too large to JIT.
    candidates = clear_partitioning(
        probes.select("seed", "doc_id", "at", _seed_context(seeds))
    )
    seed_matches = lookup(candidates, index, "seed", "inner")

    def build_bitmask(predicate: str) -> Column:
        positions = range(seeds.reach + seeds.window)
        return F.expr(
            " + ".join(
                f"if({predicate.format(pos)}, {1 << pos}L, 0L)" for pos in positions
            )
        )

    def count_window_bits(bitmask_col: str) -> Column:
        return F.expr(
            f"bit_count(shiftright({bitmask_col}, shift) & (shiftleft(1L, words) - 1))"
        )

    with_bitmasks = seed_matches.withColumns(
        {
            "differing": build_bitmask("around[{0}] != item_around[{0}]"),
            "outside": build_bitmask("around[{0}] IS NULL OR item_around[{0}] IS NULL"),
        }
    )
    windows = with_bitmasks.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(seeds.reach)))
    )
    first_word = (
        (F.col("at") - seeds.reach + F.col("shift")).cast("long").alias("first_word")
    )
    return (
        windows.withColumn("substitutions", count_window_bits("differing"))
        .filter(
            (count_window_bits("outside") == 0)
            & (F.col("substitutions") <= F.col("allowed"))
        )
        .groupBy("doc_id", first_word, "words")
        .agg(*(F.min(name).alias(name) for name in ("item_id", "substitutions")))
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag and the match count ``n_windows`` for each row.

    Also returns the minimum ``item_id``, ``substitutions`` and ``first_word`` and the maximum
    ``end_word`` (exclusive) across matching windows, all null for a clean document. Rows with the
    same id, including null, are treated as one document.
    """
    overlaps_by_doc = find_overlaps(docs, benchmark, seeds).groupBy(
        F.col("doc_id").alias("found_id")
    )
    summary = overlaps_by_doc.agg(
        F.count("*").alias("n_windows"),
        *(
            F.min(name).alias(name)
            for name in ("item_id", "substitutions", "first_word")
        ),
        F.max(F.col("first_word") + F.col("words")).alias("end_word"),
    )
    ids = docs.select("doc_id")
    return ids.join(
        clear_partitioning(summary), F.expr("doc_id <=> found_id"), "left"
    ).select(
        "doc_id",
        F.isnotnull("n_windows").alias("contaminated"),
        F.coalesce("n_windows", F.lit(0)).alias("n_windows"),
        *summary.columns[2:],
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Drop the documents that ``detect_contamination`` would flag, preserving all columns."""
    matched_ids = find_overlaps(docs, benchmark, seeds).select("doc_id").distinct()
    contaminated_ids = checkpoint_table(matched_ids, "contaminated")
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )


def _explode_seeds(texts: DataFrame, id_col: str, seeds: SpacedSeeds) -> DataFrame:
    """Tokenize each text and emit one ``seed`` row per mask and position (``at``) in ``tokens``."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias(
        "tokens"
    )
    last_pos = F.greatest(F.size("tokens") - min(map(len, seeds.masks)), F.lit(0))
    hashes = (
        F.xxhash64(F.lit(mask_index), *map(_word_at, _get_mask_offsets(mask)))
        for mask_index, mask in enumerate(seeds.masks)
    )
    positions = texts.select(id_col, tokens).withColumn(
        "at", F.explode(F.sequence(F.lit(0), last_pos))
    )
    return positions.withColumn("seed", F.explode(F.array(*hashes)))


def _seed_context(seeds: SpacedSeeds, output_col: str = "around") -> Column:
    """Return the words covered by all windows around a seed, null-padded at the text boundaries."""
    return F.array(*map(_word_at, range(-seeds.reach, seeds.window))).alias(output_col)


def _word_at(offset: int) -> Column:
    return F.get("tokens", F.col("at") + offset)


def _build_benchmark_index(benchmark: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Index benchmark seeds, deduplicated by context so shared prompts do not fan out the join."""
    item_seeds = _explode_seeds(
        benchmark.select("item_id", sanitize_text("text").alias("text")),
        "item_id",
        seeds,
    )
    window_size = F.least(F.size("tokens"), F.lit(seeds.window)).alias("words")
    tolerances = F.lit([seeds.tolerance(length) for length in range(seeds.window + 1)])
    return (
        item_seeds.groupBy("seed", _seed_context(seeds, "item_around"), window_size)
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("allowed", tolerances[F.col("words")])
        .filter("allowed >= 0")
    )


def _prefilter_probes(
    probes: DataFrame, index: DataFrame, block_id_bits: int
) -> DataFrame:
    """Prefilter probes with a blocked Bloom filter of the index (three bits per seed)."""
    block_id = F.shiftrightunsigned("seed", 64 - block_id_bits)
    hash_bits = (
        F.expr(f"shiftleft(1L, int(shiftright(seed, {6 * i}) & 63))") for i in range(3)
    )
    bitmask = reduce(lambda left, right: left.bitwiseOR(right), hash_bits)
    bloom_filter = index.groupBy(block_id.alias("cell")).agg(
        F.bit_or(bitmask).alias("marked")
    )
    might_contain = (block_id == F.col("cell")) & (
        F.col("marked").bitwiseAND(bitmask) == bitmask
    )
    return probes.join(F.broadcast(bloom_filter), might_contain, "left_semi")
