"""Near-duplicate detection using b-bit MinHash LSH, with edges verified on the full shingle sets.

Texts that share an LSH bucket are candidates, but a skewed bucket may hold a third of the corpus,
so its pairs are never enumerated. Only connectivity matters, which needs far fewer comparisons:

1. Deduplicate identical texts.
2. Compare each bucket's members with its minimum id. This resolves nearly all buckets.
3. In buckets that still span several components, keep a text only if enough of its shingles occur
   in other components. This exact bound prunes pages that merely share a template.
4. Compare each text outside its bucket's largest component with progressively more members, until
   it has merged with them or been compared with all of them. Comparisons are not capped.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.columns import select_id_and_text
from orderloom.llm.components import connected_components
from orderloom.llm.minhash import MinHash
from orderloom.llm.tables import checkpoint_table
from orderloom.operators.joins import anti_join, lookup, semi_join

_FIRST_PARTNERS, _PARTNER_GROWTH = 128, 16
_SHINGLE_CLASSES = 64


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the minimum id in the connected component, and that document is kept.
    Texts are never truncated. Rows with a null id, or a text that is null or has no words, match
    nothing and are kept. Rows that share an id are one document, matched on any of its texts.
    """
    texts = select_id_and_text(docs)
    sketched = texts.select("doc_id", minhash.sketch("text").alias("sketch"))
    sketches = checkpoint_table(sketched.select("doc_id", "sketch.*"), "sketches")
    grouped = _with_component_id(
        sketches.select("doc_id", "n_shingles"),
        _find_components(texts, sketches, minhash),
    )
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Drop near duplicates, preserving all columns. Duplicate ids keep the text that sorts first."""
    duplicates = find_near_duplicate_groups(docs, minhash).filter("NOT kept")
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    # Rows with a null id are partitioned by text hash, so only identical texts are deduplicated.
    doc_window = Window.partitionBy(
        "doc_id", F.when(F.isnull("doc_id"), F.md5("row.text"))
    )
    row_number = F.row_number().over(doc_window.orderBy("row.text"))
    ranked = anti_join(rows, duplicates, "doc_id").withColumn("place", row_number)
    return ranked.filter("place = 1").select("row.*")


def _find_components(
    texts: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    sketch_aggs = (
        F.first(name).alias(name) for name in ("n_shingles", "signature", "buckets")
    )
    unique_sketches = valid_sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), *sketch_aggs
    )
    unique_sketches = checkpoint_table(unique_sketches, "texts")
    canonical_ids = unique_sketches.select("digest", F.col("doc_id").alias("original"))
    exact_edges = lookup(valid_sketches, canonical_ids, "digest").select(
        "doc_id", "original"
    )

    members = checkpoint_table(_find_shared_buckets(unique_sketches), "members")
    candidates = semi_join(texts, members, "doc_id").distinct()
    sets = checkpoint_table(
        candidates.select("doc_id", minhash.shingles("text").alias("shingles")), "sets"
    )
    signatures = unique_sketches.select("doc_id", "signature")
    other_members = members.filter("doc_id != lowest")
    signature_pairs = _join_pair_values(
        other_members.select("doc_id", "lowest"), signatures
    )
    candidate_pairs = signature_pairs.filter(
        minhash.estimate(F.col("of_a"), F.col("of_b")) >= minhash.least_estimate
    )
    edges = exact_edges.union(
        _confirmed(candidate_pairs.select("a", "b"), sets, minhash)
    )
    return _merge_components(
        other_members.drop("lowest"),
        connected_components(edges),
        signatures,
        sets,
        minhash,
    )


def _find_shared_buckets(unique_sketches: DataFrame) -> DataFrame:
    """Return the members of multi-member buckets, with each bucket's minimum id as ``lowest``."""
    members = unique_sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_stats = members.groupBy("bucket").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("n")
    )
    return lookup(members, bucket_stats.filter("n > 1").drop("n"), "bucket", "inner")


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join distinct pairs (``a``, ``b``) to an (id, value) table, adding ``of_a`` and ``of_b``."""
    joined = pairs.toDF("a", "b").distinct()
    for side in ("a", "b"):
        joined = lookup(joined, values.toDF(side, f"of_{side}"), side, "inner")
    return joined


def _confirmed(pairs: DataFrame, sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""
    intersection_size = F.size(F.array_intersect("of_a", "of_b"))
    is_match = minhash.reaches_threshold(
        intersection_size, F.size("of_a"), F.size("of_b")
    )
    return _join_pair_values(pairs, sets).filter(is_match).select("a", "b")


def _merge_components(
    members: DataFrame,
    components: DataFrame,
    signatures: DataFrame,
    sets: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Merge components that are connected by matching ``members`` of the same bucket."""
    unresolved = checkpoint_table(
        _filter_cross_component_keys(_with_component_id(members, components), "bucket"),
        "open",
    )
    if unresolved.isEmpty():
        return components
    overlap_bounds = checkpoint_table(
        _compute_overlap_bounds(unresolved, sets, minhash).join(signatures, "doc_id"),
        "reach",
    )
    members = lookup(
        unresolved.select("doc_id", "bucket"), overlap_bounds, "doc_id", "inner"
    )
    group_size = _FIRST_PARTNERS
    while True:
        grouped_members = checkpoint_table(
            _split_buckets(
                _with_component_id(members, components), group_size, minhash
            ),
            "dealt",
        )
        if grouped_members.isEmpty():
            return components
        edges = _confirmed(
            _find_candidate_pairs(grouped_members, minhash), sets, minhash
        )
        components = connected_components(components.union(edges))
        members = grouped_members.filter("groups > 1").select(members.columns)
        if members.isEmpty():
            return components
        group_size *= _PARTNER_GROWTH


def _with_component_id(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(rows, components, "doc_id")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _filter_cross_component_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key occurs in more than one component."""
    spans_components = (F.min("component_id") != F.max("component_id")).alias("mixed")
    return lookup(
        rows, rows.groupBy(key).agg(spans_components).filter("mixed"), key, "left_semi"
    )


def _compute_overlap_bounds(
    unresolved: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the ``size`` and overlap bounds of each shingle set that could still gain an edge.

    ``foreign`` counts shingles that also occur in another component, an upper bound on any new
    edge's overlap. This also holds per hash class, so the counts in ``profile`` give a tight bound.
    """
    doc_components = unresolved.select("doc_id", "component_id").distinct()
    shingles = sets.join(doc_components, "doc_id").withColumn(
        "size", F.size("shingles")
    )
    shingles = shingles.withColumn("shingle", F.explode("shingles")).drop("shingles")
    class_ids = F.sequence(F.lit(0), F.lit(_SHINGLE_CLASSES - 1))
    class_counts = F.transform(
        class_ids, lambda class_id: F.coalesce(F.col("counts")[class_id], F.lit(0))
    )
    return (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("doc_id", F.pmod("shingle", F.lit(_SHINGLE_CLASSES)).alias("class"))
        .agg(F.min("size").alias("size"), F.count("*").cast("int").alias("count"))
        .groupBy("doc_id")
        .agg(
            F.min("size").alias("size"),
            F.sum("count").alias("foreign"),
            F.map_from_entries(F.collect_list(F.struct("class", "count"))).alias(
                "counts"
            ),
        )
        .filter(
            minhash.reaches_threshold(F.col("foreign"), F.col("size"), F.col("foreign"))
        )
        .select("doc_id", "size", "foreign", class_counts.alias("profile"))
    )


def _split_buckets(members: DataFrame, group_size: int, minhash: MinHash) -> DataFrame:
    """Hash-partition each multi-component bucket into ``groups`` of about ``group_size`` members.

    Any pair that could merge two components has a member ``outside`` the largest component.
    """
    component_stats = members.groupBy("bucket", "component_id").agg(
        F.count("*").alias("members"), F.min("size").alias("size")
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.count("*").alias("components"),
        F.max(F.struct("members", "component_id"))["component_id"].alias("largest"),
        F.ceil(F.sum("members") / group_size).alias("groups"),
        F.min("size").alias("least_size"),
    )
    # A text is in one bucket per band, so each window partition is small.
    unsplit_buckets = F.expr(
        "collect_list(if(groups = 1, bucket, NULL)) OVER (PARTITION BY doc_id)"
    )
    return (
        lookup(members, bucket_stats.filter("components > 1"), "bucket", "inner")
        .filter(
            minhash.reaches_threshold(
                F.col("foreign"), F.col("size"), F.col("least_size")
            )
        )
        .select(
            *members.columns,
            "groups",
            F.pmod(F.xxhash64("doc_id", "bucket", "groups"), F.col("groups")).alias(
                "group"
            ),
            F.expr("component_id != largest AS outside"),
            unsplit_buckets.alias("whole_buckets"),
        )
    )


def _find_candidate_pairs(grouped_members: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the cross-component pairs in each group that are candidates for exact verification.

    A split bucket is regrouped in the next iteration, so only its most similar pairs are returned.
    An unsplit bucket returns all candidates, except those covered by an earlier unsplit bucket.
    """

    def can_reach_threshold(max_overlap: Column) -> Column:
        return minhash.reaches_threshold(
            max_overlap, F.col("size"), F.col("other.size")
        )

    outside_members = grouped_members.filter("outside").select(
        "bucket", "group", F.struct("*").alias("other")
    )
    is_split = F.col("groups") > 1
    first_shared_bucket = F.array_min(
        F.array_intersect("whole_buckets", "other.whole_buckets")
    )
    class_bounds = F.zip_with(
        "profile", "other.profile", lambda left, right: F.least(left, right)
    )
    min_similarity = F.when(is_split, minhash.threshold).otherwise(
        minhash.least_estimate
    )
    # Evaluate the cheaper predicates first.
    is_candidate = (
        F.expr(
            "component_id != other.component_id AND (NOT outside OR doc_id > other.doc_id)"
        )
        & can_reach_threshold(F.least("foreign", "other.foreign"))
        & (is_split | (F.col("bucket") == first_shared_bucket))
        & can_reach_threshold(
            F.aggregate(class_bounds, F.lit(0), lambda acc, x: acc + x)
        )
        & (
            minhash.estimate(F.col("signature"), F.col("other.signature"))
            >= min_similarity
        )
    )
    pairs = lookup(
        grouped_members, outside_members, ["bucket", "group"], "inner"
    ).filter(is_candidate)
    return pairs.select("doc_id", F.col("other.doc_id").alias("other_id"))
