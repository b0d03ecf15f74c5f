"""Generate candidate edges as star graphs within MinHash buckets, with a bounded number per document."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    mode,
    nullif,
    pmod,
    row_number,
    struct,
    transform,
    when,
    xxhash64,
)

from tidegate.llm.arrays import (
    as_numpy,
    flatten_list_array,
    run_start_mask,
    rebatch_by_key,
)
from tidegate.llm.columns import join_skewed_aggregates
from tidegate.llm.minhash import MinHash

# Buckets are split into slices of at most about 1,000 documents or 8 million shingles.
SLICE_WEIGHT = 1 << 23
DOCUMENT_WEIGHT = 1 << 13


def assign_bucket_hubs(unique_documents: DataFrame) -> DataFrame:
    """Return ``id``, ``size``, shared ``buckets`` and a ``hub`` for each document that shares a bucket with another.

    A bucket's hub is its lowest-id document with exact duplicates, as the most likely source of the others,
    falling back to its lowest id. A document's ``hub`` is the most frequent hub of its buckets, excluding itself.
    """
    members = unique_documents.select(
        "id", "size", "copies", explode("buckets").alias("bucket")
    )
    hub = coalesce(F.min(when(col("copies") > 1, col("id"))), F.min("id"))
    hubs = (
        members.groupBy("bucket")
        .agg(hub.alias("hub"), count("*").alias("members"))
        .filter("members > 1")
    )
    return (
        join_skewed_aggregates(members, hubs, "bucket")
        .groupBy("id", "size")
        .agg(
            collect_list("bucket").alias("buckets"),
            mode(nullif("hub", "id"), True).alias("hub"),
        )
    )


def find_mixed_bucket_members(documents: DataFrame) -> DataFrame:
    """Return one row per member of each bucket that spans multiple connected components.

    An ``outsider`` is a member outside the bucket's largest component, so every missing edge has an outsider as
    an endpoint. ``slices`` and ``outsider_slices`` are the slice counts for all members and for the outsiders.
    """
    weight = (col("size") + DOCUMENT_WEIGHT).alias("weight")
    members = documents.select(
        "id", "component", weight, explode("buckets").alias("bucket")
    )
    mixed_buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct("weight", "component")).alias("largest"),
            F.sum("weight").alias("total"),
        )
        .filter("total > largest.weight")
    )
    return join_skewed_aggregates(members, mixed_buckets, "bucket").selectExpr(
        "bucket",
        "id",
        "component != largest.component AS outsider",
        f"ceil(total / {SLICE_WEIGHT}) AS slices",
        f"ceil((total - largest.weight) / {SLICE_WEIGHT}) AS outsider_slices",
    )


def find_cross_component_candidates(
    members: DataFrame, method: MinHash, max_candidates: int
) -> DataFrame:
    """For each ``is_centre`` member, find the nearest ``max_candidates`` same-bucket candidates in other components.

    ``members`` must also include each document's ``component`` and profile. Returns ``centre``, ``partner`` and
    the 1-based rank ``ray``. If a centre has fewer than ``max_candidates`` rows, its candidate list is exhaustive.
    Tasks process tiles that pair one slice of centres with one slice of members, never an entire large bucket.
    """
    tiles = members.select(
        "id", "component", "outsider", "size", "parity", inline(_places())
    )
    distance_window = Window.partitionBy("centre").orderBy("distance", "partner")
    return (
        tiles.repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(
            _CandidateBuilder(method, max_candidates).build,
            "centre BIGINT, partner BIGINT, distance BIGINT",
        )
        .groupBy("centre", "partner")
        .agg(F.max("distance").alias("distance"))
        .select("centre", "partner", row_number().over(distance_window).alias("ray"))
        .filter(col("ray") <= max_candidates)
    )


def _places() -> Column:
    """Assign each member to one column of tiles in its bucket's grid, and also to one row if it is a centre."""

    def make_tile(row: Column, column: Column, is_centre: bool) -> Column:
        return struct(
            xxhash64("bucket", row, column).alias("tile"),
            lit(is_centre).alias("is_centre"),
        )

    grid_row, grid_column = (
        pmod(xxhash64("id"), count_column)
        for count_column in ("outsider_slices", "slices")
    )
    member_tiles = transform(
        expr("sequence(0, outsider_slices - 1)"),
        lambda row: make_tile(row, grid_column, False),
    )
    centre_tiles = transform(
        expr("sequence(0, slices - 1)"),
        lambda column: make_tile(grid_row, column, True),
    )
    return when(col("is_centre"), concat(member_tiles, centre_tiles)).otherwise(
        member_tiles
    )


@dataclass(frozen=True)
class _CandidateBuilder:
    method: MinHash
    rays: int

    def build(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            columns = [
                as_numpy(batch[name])
                for name in ("id", "component", "size", "outsider", "is_centre")
            ]
            bits, offsets = flatten_list_array(batch["parity"])
            parities = np.split(bits.view(np.uint64), offsets[1:-1])
            edges = []
            for start, stop in pairwise(
                [*np.flatnonzero(run_start_mask(as_numpy(batch["tile"]))), len(batch)]
            ):
                edges += self._stars_of_tile(
                    parities[start:stop], *[column[start:stop] for column in columns]
                )
            if edges:
                yield pa.record_batch(
                    list(np.concatenate(edges, axis=1)),
                    ["centre", "partner", "distance"],
                )

    def _stars_of_tile(
        self,
        parities: list[np.ndarray],
        ids: np.ndarray,
        components: np.ndarray,
        sizes: np.ndarray,
        is_outsider: np.ndarray,
        is_centre: np.ndarray,
    ) -> Iterator[np.ndarray]:
        widths = np.array([len(parity) for parity in parities])
        folded_by_width: dict[int, np.ndarray] = {}
        for centre in np.flatnonzero(is_centre):
            # Compare each pair of outsiders only once, with the larger id as the centre.
            is_eligible = (
                ~is_centre
                & (components != components[centre])
                & (~is_outsider | (ids < ids[centre]))
            )
            candidates = np.flatnonzero(
                is_eligible
                & self.method.allows(abs(sizes - sizes[centre]), sizes + sizes[centre])
            )
            if not len(candidates):
                continue
            width = min(widths[centre], widths[candidates].min())
            if width not in folded_by_width:
                folded_by_width[width] = _fold(parities, width)
            distances = np.bitwise_count(
                folded_by_width[width][candidates] ^ folded_by_width[width][centre]
            ).sum(axis=1, dtype=np.int64)
            in_range = np.flatnonzero(
                self.method.allows(distances, sizes[candidates] + sizes[centre])
            )
            if len(in_range):
                nearest = in_range[
                    np.lexsort((ids[candidates[in_range]], distances[in_range]))[
                        : self.rays
                    ]
                ]
                yield np.stack(
                    [
                        np.full(len(nearest), ids[centre]),
                        ids[candidates[nearest]],
                        distances[nearest],
                    ]
                )


def _fold(parities: list[np.ndarray], width: int) -> np.ndarray:
    """XOR-fold the parity bitmaps into rows of a common width. Narrower bitmaps produce all-zero rows."""
    rows = np.zeros((len(parities), width), np.uint64)
    for row, parity in zip(rows, parities):
        if len(parity) >= width:
            np.bitwise_xor.reduce(parity.reshape(-1, width), out=row)
    return rows
