"""Fuzzy-match codes to stored codes at edit distance 1, without pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.joins import lookup

# Signature kinds. A positive kind denotes a substitution at that 1-based position.
_STORED_IS_LONGER, _STORED_IS_SHORTER = -1, -2


def find_one_edit_neighbours(codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the neighbour count and smallest neighbour of each ``item_key`` not in the catalog.

    Two distinct codes are one insertion, deletion or substitution apart if and only if they share
    a signature, in which case they share exactly one. The catalog is pre-aggregated by signature,
    so the cost of the join does not grow with the number of neighbours.
    """
    max_length = codes.agg(F.max(F.length("item_key"))).scalar()
    catalog_signatures = (
        catalog.filter(F.length("item_key") <= max_length + 1)
        .select(
            "item_key",
            "item_id",
            _edit_signatures(_STORED_IS_LONGER, _STORED_IS_SHORTER),
        )
        .groupBy("kind", "rest")
        .agg(
            F.count("*").alias("count"),
            F.min(F.struct("item_key", "item_id")).alias("smallest"),
        )
    )
    query_signatures = codes.select(
        "item_key", _edit_signatures(_STORED_IS_SHORTER, _STORED_IS_LONGER)
    )
    return (
        lookup(query_signatures, catalog_signatures, ["kind", "rest"], "inner")
        .groupBy("item_key")
        .agg(F.sum("count").alias("candidates"), F.min("smallest").alias("smallest"))
    )


def _edit_signatures(deletion_kind: int, full_code_kind: int) -> Column:
    """Generate the (kind, rest) signatures of ``item_key``."""

    def build_signature(kind: Column, variant: Column) -> Column:
        return F.struct(kind.alias("kind"), variant.alias("rest"))

    code = F.col("item_key")
    placeholders = F.array_repeat(F.lit(0), F.length(code))
    deletions = F.transform(
        placeholders, lambda _, index: F.overlay(code, F.lit(""), index + 1, 1)
    )
    return F.inline(
        F.concat(
            F.transform(
                deletions, lambda variant, index: build_signature(index + 1, variant)
            ),
            F.transform(
                F.array_distinct(deletions),
                lambda variant: build_signature(F.lit(deletion_kind), variant),
            ),
            F.array(build_signature(F.lit(full_code_kind), code)),
        )
    )
