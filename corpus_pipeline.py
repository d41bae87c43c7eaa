"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a Spark session, the output of the previous stage, and the corpus directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.columns import held_out
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.jobs import QUALITY_THRESHOLD, with_checksums
from orderloom.llm.minhash import MinHash
from orderloom.llm.near_duplicates import drop_near_duplicates
from orderloom.llm.packing import pack_pieces
from orderloom.llm.quality import fit_quality_model, quality_score
from orderloom.llm.secret_scan import redact_secrets
from orderloom.llm.tables import (
    configure_session,
    read_table,
    checkpoint_table,
    read_partitioned_documents,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality documents using a classifier trained on the ``labels`` table.

    Null text is scored as empty text, and duplicate rows get the same score. If there are no
    usable labels to train on, all documents are kept.
    """
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out())
    )
    return (
        docs.filter(quality_score("text", model) >= QUALITY_THRESHOLD)
        if model.examples
        else docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the lowest id in each cluster.

    Documents are linked at 80% similarity of their five-word shingles. Documents with no words or
    a null id are kept. Duplicate rows are reduced to one.
    """
    configure_session(spark)
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    Null and empty texts are kept. Rows with the same id are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for modified texts.

    No rows are dropped. Rows without secrets, including those with null text, are unchanged.
    """
    configure_session(spark)
    redacted = redact_secrets("text")
    updates = {"text": redacted, "n_chars": F.length(redacted)}
    return docs.withColumns(
        {
            name: F.when(redacted != F.col("text"), value).otherwise(F.col(name))
            for name, value in updates.items()
            if name in docs.columns
        }
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, as pieces with token ids; see ``pack_pieces``."""
    configure_session(spark)
    return with_checksums(pack_pieces(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each result to shared storage."""
    docs = read_partitioned_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, sf_dir), name)
    return docs
