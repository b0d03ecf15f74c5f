"""Cluster near-duplicates with one-permutation MinHash, LSH banding and star graphs of candidate edges.

1. Documents with identical shingle sets are deduplicated to one representative, the one with the smallest id.
2. Representatives are hashed into one bucket per band. Each is paired with the hub of its buckets, so a group
   of any size needs only one pair per member.
3. Two members can be similar to each other but not to the hub. So if a bucket still spans several components,
   each member outside the largest is paired with a limited number of neighbors. Members that reach the limit
   are retried with a higher one until none reaches it, so no edge within a bucket is missed.

Every edge is verified on the full shingle sets. Step 3 compares the bitmaps of members outside the largest
component with those of the bucket's other members, which is the only cost that can be superlinear in corpus size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    first,
    row_number,
    when,
    xxhash64,
)

from tidegate.envelope import field
from tidegate.llm.columns import (
    make_batch_udf,
    broadcast_if_small,
    select_id_and_text,
    join_skewed_aggregates,
    pack_columns,
    text_of,
    unpack_columns,
    with_struct_fields,
)
from tidegate.llm.components import connected_components, with_component
from tidegate.llm.minhash import PROFILE_SCHEMA, SKETCH_SCHEMA, MinHash
from tidegate.llm.stars import (
    assign_bucket_hubs,
    find_mixed_bucket_members,
    find_cross_component_candidates,
)
from tidegate.storage import materialize

FIRST_RAYS = 4
NEIGHBOR_GROWTH_FACTOR = 32


def find_near_duplicate_groups(
    documents: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    ``component_id`` is the smallest id in the document's connected component of near-duplicates, and the document
    with that id is marked ``kept``. A text that is null or has no words has no shingles and no edges. A row with a
    null id has no edges either: its component is null and it is kept. Rows that share an id are treated as one
    document and each get a result. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_id_and_text(documents, id_column, text_column)
    sketch = make_batch_udf(documents.sparkSession, method.sketch, SKETCH_SCHEMA)
    is_matchable = expr("size > 0 AND id IS NOT NULL")
    sketches = materialize(
        with_struct_fields(texts, sketch("text"))
        .drop("text")
        .withColumn("digest", when(is_matchable, col("digest")))
    )
    representatives = materialize(
        sketches.filter(is_matchable)
        .groupBy("digest", "size")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("buckets").alias("buckets"),
        )
    )
    components = _cluster_distinct_documents(representatives, texts, method)
    components_by_digest = with_component(
        representatives.select("id", "digest"), components
    ).drop("id")
    component = coalesce("component", "id")
    return sketches.join(components_by_digest, "digest", "left").select(
        col("id").alias(id_column),
        col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(col("id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    method: MinHash = MinHash(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``find_near_duplicate_groups`` keeps, with all columns and one row per non-null id."""
    groups = find_near_duplicate_groups(
        select_id_and_text(documents, id_column, text_column), method, id_column="id"
    )
    affected_ids = materialize(
        groups.filter("id IS NOT NULL")
        .groupBy("id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter("NOT kept OR rows > 1")
    )
    rows = pack_columns(
        documents,
        field(id_column).cast("long").alias("id"),
        xxhash64(text_of(text_column)).alias("order"),
    )
    deduplicated = (
        rows.join(broadcast_if_small(affected_ids.filter("kept")), "id", "semi")
        .withColumn(
            "copy", row_number().over(Window.partitionBy("id").orderBy("order"))
        )
        .filter("copy = 1")
    )
    return unpack_columns(
        rows.join(broadcast_if_small(affected_ids), "id", "anti")
    ).union(unpack_columns(deduplicated))


def _cluster_distinct_documents(
    representatives: DataFrame, texts: DataFrame, method: MinHash
) -> DataFrame:
    spark = texts.sparkSession
    profile = make_batch_udf(spark, method.profile, PROFILE_SCHEMA)
    are_similar = make_batch_udf(spark, method.are_similar, "BOOLEAN")
    candidates = materialize(assign_bucket_hubs(representatives))
    candidate_texts = texts.join(
        broadcast_if_small(candidates.select("id")), "id", "semi"
    )
    profiles = materialize(
        with_struct_fields(candidate_texts.distinct(), profile("text"))
    )

    def verify_pairs(pairs: DataFrame, text_lookup: DataFrame) -> DataFrame:
        for endpoint in ("centre", "partner"):
            pairs = pairs.join(
                text_lookup.selectExpr(f"id AS {endpoint}", f"text AS {endpoint}_text"),
                endpoint,
            )
        return materialize(
            pairs.filter(are_similar("centre_text", "partner_text")).select(
                "centre", "partner"
            )
        )

    components = connected_components(
        verify_pairs(candidates.selectExpr("id AS centre", "hub AS partner"), profiles)
    )
    bucket_members = find_mixed_bucket_members(
        with_component(candidates, components)
    ).withColumn("is_centre", col("outsider"))
    max_neighbors = FIRST_RAYS
    while True:
        bucket_members = materialize(bucket_members)
        member_profiles = with_component(
            bucket_members.join(profiles.drop("text"), "id"), components
        )
        candidate_pairs = materialize(
            find_cross_component_candidates(member_profiles, method, max_neighbors)
        )
        # Few candidates appear in these pairs, so semi-join first to avoid shuffling the other texts.
        paired_ids = broadcast_if_small(
            candidate_pairs.selectExpr("explode(array(centre, partner)) AS id")
        )
        edges = verify_pairs(candidate_pairs, profiles.join(paired_ids, "id", "semi"))
        if not edges.isEmpty():
            components = connected_components(components.union(edges))
        saturated_centres = candidate_pairs.filter(
            col("ray") == max_neighbors
        ).selectExpr("centre AS id", "true AS is_full")
        if saturated_centres.isEmpty():
            return components
        bucket_members = _select_saturated_bucket_members(
            bucket_members, saturated_centres
        )
        max_neighbors = max_neighbors * NEIGHBOR_GROWTH_FACTOR


def _select_saturated_bucket_members(
    bucket_members: DataFrame, saturated_centres: DataFrame
) -> DataFrame:
    """Return the members of buckets where a centre hit the neighbor limit. Only those centres keep ``is_centre``."""
    flagged_members = bucket_members.join(saturated_centres, "id", "left").withColumn(
        "is_centre", expr("is_centre AND is_full <=> true")
    )
    buckets = flagged_members.filter("is_centre").select("bucket").distinct()
    return join_skewed_aggregates(
        flagged_members.drop("is_full"), buckets, "bucket", "semi"
    )
