"""Jobs that run the operators on a corpus directory with production parameters.

The directory contains the tables ``documents`` (``doc_id``, ``text``, ``lang``), ``labels``
(``doc_id``, ``quality``) and ``benchmark`` (``item_id``, ``text``). The ``_SQL`` constants are
DuckDB reference queries that tests use to verify parts of the results.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.columns import held_out, select_id_and_text
from orderloom.llm.decontamination import detect_contamination
from orderloom.llm.fingerprints import fingerprint
from orderloom.llm.language import fit_language_model, identify_language
from orderloom.llm.license_texts import LICENSE_PHRASES
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.minhash import MinHash
from orderloom.llm.near_duplicates import find_near_duplicate_groups
from orderloom.llm.packing import pack_pieces, pack_sequences
from orderloom.llm.quality import fit_quality_model, quality_score
from orderloom.llm.secret_scan import scan_secrets
from orderloom.llm.sharding import assign_shards, build_group_edges
from orderloom.llm.tables import (
    read_table,
    checkpoint_table,
    read_partitioned_documents,
)
from orderloom.llm.training_order import write_shards
from orderloom.sources.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.7

SHINGLE_COMPONENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS size
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 85 * (x.size + y.size - common)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY 1, 2
"""

LICENSE_PHRASES_SQL = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM worded),
ahead AS (
    SELECT doc_id, place, string_agg(word || ' ', '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS next_words
    FROM placed),
phrases(phrase, label) AS (VALUES
    ('under the mit license ', 'mit'), ('apache license version 2 ', 'apache-2'),
    ('cc by nc ', 'cc-by-nc')),
found AS (SELECT doc_id, place, label FROM ahead JOIN phrases ON starts_with(next_words, phrase))
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM worded LEFT JOIN found USING (doc_id) GROUP BY 1, 2
"""


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    return with_checksums(pack_pieces(read_table(spark, data_dir, "documents"))).drop(
        "token_ids"
    )


def with_checksums(pieces_df: DataFrame) -> DataFrame:
    """Add an ``ids_crc32`` checksum column for verifying the token ids of packed pieces."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces_df.select(*pieces_df.columns[:3], checksum, *pieces_df.columns[3:])


def write_training_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    key: str = "epoch-0",
) -> DataFrame:
    """Pack documents, write them as shuffled binary shards and return one row per sequence."""
    sequences_df = pack_sequences(read_table(spark, data_dir, "documents"))
    return write_shards(
        sequences_df, out_dir or new_scratch_path(spark, "training"), key
    ).drop("file")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents by linking pairs with Jaccard similarity >= 0.85 on three-word shingles."""
    minhash = MinHash(shingle_words=3, threshold=0.85)
    return find_near_duplicate_groups(
        read_partitioned_documents(spark, data_dir), minhash
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report licence matches per document. The base columns cover only ``LICENSE_PHRASES``."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    docs_df = read_table(spark, data_dir, "documents")
    phrase_matches = F.filter(
        "scan.matches", lambda match: match["template"] < len(LICENSE_PHRASES)
    )
    return docs_df.select("doc_id", scan_licenses("text").alias("scan")).select(
        "doc_id",
        "scan.n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(F.col("scan.matches")).alias("labels"),
        F.col("scan.coverage").alias("score"),
    )


def report_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document as ``kind:start:end``. Base columns cover only fixed patterns."""
    base_kinds = "assign", "access", "hex"

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda match: match["kind"].isin(*kinds))

    def format_spans(matches: Column) -> Column:
        spans = F.transform(
            matches, lambda match: F.concat_ws(":", match.kind, match.start, match.end)
        )
        return F.array_join(spans, ",")

    docs_df = read_partitioned_documents(spark, data_dir)
    return docs_df.select("doc_id", scan_secrets("text").alias("found")).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("found")).alias("spans"),
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the piecewise hash of each document."""
    docs_df = read_table(spark, data_dir, "documents")
    return docs_df.select("doc_id", fingerprint("text").alias("fingerprint"))


def report_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that share a word 13-gram with a benchmark item, allowing 2 substitutions."""
    benchmark_df = read_table(spark, data_dir, "benchmark")
    return detect_contamination(
        read_partitioned_documents(spark, data_dir), benchmark_df
    )


def shard_documents(
    spark: SparkSession, data_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating exact duplicates.

    ``law`` names the balancing metric. Adding a shard requires a full reassignment, so
    ``grown_shard`` is null.
    """
    metadata_df = select_id_and_text(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        (F.octet_length("text").cast("long") + 1).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.unhex(F.sha2("text", 256)).alias("digest"),
    )
    docs_df = checkpoint_table(metadata_df, "measured")
    assignments_df = assign_shards(
        docs_df.drop("digest"), build_group_edges(docs_df, F.col("digest")), shards
    )
    return assignments_df.withColumn("grown_shard", F.lit(None).cast("int"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    docs_df = read_partitioned_documents(spark, data_dir)
    prediction = identify_language(
        "text", fit_language_model(docs_df.filter(~held_out()))
    )
    predictions_df = docs_df.select(
        "doc_id", held_out().alias("held_out"), prediction.alias("guess")
    )
    return predictions_df.selectExpr(
        "doc_id", "held_out", "guess.lang AS lang_pred", "guess.score"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, excluding the ``held_out`` labels from training."""
    docs_df = read_partitioned_documents(spark, data_dir)
    model = fit_quality_model(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out())
    )
    score = quality_score("text", model).alias("score")
    scored_df = docs_df.select("doc_id", held_out().alias("held_out"), score)
    return scored_df.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )
