"""Helpers for building small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa

_SYLLABLES = "ka lo mi ne ru sa ti vo ze bé gü".split()

# Extra columns whose names collide with the operators' internal columns.
CONFLICTING_COLUMN_NAMES = (
    "run row place size bucket seed tokens digest count language".split()
)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(rng: random.Random, num_sentences: int) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(2, 12))).capitalize()
        for _ in range(num_sentences)
    )
    return "".join(
        sentence + rng.choice([". ", ". ", ".\n", "? "]) for sentence in sentences
    ).strip()


def make_edge_case_rows(long_text_sentences: int = 3000) -> list[tuple]:
    """Build rows covering nulls, empty, unusual and long texts, and duplicate texts, rows and IDs."""
    rng = random.Random(0)
    duplicate_text = generate_text(rng, 5)
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\r\x0b\x0c "),
        (4, "Word"),
        (5, "🛏 İstanbul ΣΟΦΟΣ é  nbsp　漢字。 \x00 it's ~ <|endoftext|> 3.14"),
        (6, generate_text(rng, long_text_sentences)),
        (7, "x" * 20_000),
        (8, duplicate_text),
        (8, duplicate_text),
        (9, duplicate_text),
        (10, generate_text(rng, 2)),
        (10, generate_text(rng, 2)),
        (None, generate_text(rng, 2)),
        (None, None),
        (-(2**63), "The lowest id."),
        (2**63 - 1, "The highest id."),
    ]


def corpus(spark, rows):
    """Create a DataFrame from (doc_id, text) rows, adding extra columns with conflicting names."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], pa.int64()),
        "text": pa.array([row[1] for row in rows], pa.string()),
        **{
            name: pa.array(["extra"] * len(rows), pa.string())
            for name in CONFLICTING_COLUMN_NAMES
        },
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def apply_to_texts(spark, column_fn, texts):
    """Apply a column function to the texts and return the results in input order."""
    docs = corpus(spark, list(enumerate(texts)))
    results_by_id = dict(docs.select("doc_id", column_fn("text")).collect())
    return [results_by_id[doc_id] for doc_id in range(len(texts))]


def run_duckdb_query(data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "labels", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(query).fetchall()
