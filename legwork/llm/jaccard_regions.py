"""Partition shingle sets into overlapping, size-bounded regions so every similar pair shares one.

Unrelated documents are all at a Jaccard distance of almost 1 from each other. With random pivots,
every document would therefore lie on a partition boundary and be replicated to every region.
Instead, the initial regions are keyed by shingle: a shingle's pivot is the minimum `doc_id`
containing it, and a set's home region is that of its rarest shingle's pivot. Documents within a
region are related, so distances are informative and the region can be split recursively by distance
to pivots.

Sets are rows of `doc_id`, `size` and `shingles`. Only ids are partitioned; the sets are joined back
as needed.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from legwork.llm.frames import filter_by_ids
from legwork.llm.jaccard_space import (
    NUM_PIVOTS,
    MAX_SPLIT_RATIO,
    compute_overlaps,
    meets_threshold,
    voronoi_cells,
)
from legwork.operators.sets import union_all
from legwork.sources.frames import materialize

# Minimum weight per set, so that capacity bounds a region's set count as well as its total size.
_MIN_WEIGHT = 2048
_MEMBER_COLUMNS = ["region", "doc_id", "size", "typical", "reach", "weight"]


def max_missing_shingles(size_col: str, threshold: Fraction) -> Column:
    """Return how many of a set's shingles another set can lack while still meeting `threshold`."""
    max_distance = 1 - threshold
    return expr(
        f"{size_col} * {max_distance.numerator}L div {max_distance.denominator}L"
    )


def sets_from_arrow(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [shingles.values.to_numpy().view(np.uint64) for shingles in column]


def assign_initial_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each set to its home region and to the other regions within the distance threshold.

    This is prefix filtering: dropping a set's k rarest shingles moves it a distance of exactly
    k / size, into the region of the next rarest. The intersection of two linked sets is within the
    distance threshold of both, so both are assigned to its home region. Boilerplate shingles are
    dropped last, so they do not group unrelated documents.

    A member's `reach` is the size of the largest set it could still match using the shingles that
    remain at that region.
    """
    postings_df = sets.select("doc_id", "size", explode("shingles").alias("shingle"))
    shared_shingles_df = materialize(
        postings_df.groupBy("shingle")
        .agg(count("*").alias("holders"), F.min("doc_id").alias("region"))
        .filter("holders > 1")
    ).rows
    doc_window = Window.partitionBy("doc_id")
    n_remaining = F.sum("count").over(
        doc_window.orderBy(desc("holders"), desc("region"))
    )
    mean_doc_freq = F.sum(col("count") * col("holders")).over(doc_window) / col("size")
    numerator = threshold.numerator
    denominator = threshold.denominator
    max_match_size = expr(
        f"max(size - dropped) * {numerator + denominator}L div {numerator}L - size"
    )
    return (
        postings_df.join(shared_shingles_df, "shingle")
        .groupBy("doc_id", "size", "holders", "region")
        .count()
        .withColumns({"dropped": col("size") - n_remaining, "typical": mean_doc_freq})
        .filter(col("dropped") <= max_missing_shingles("size", threshold))
        .groupBy("region", "doc_id", "size", "typical")
        .agg(
            max_match_size.alias("reach"),
            greatest("size", lit(_MIN_WEIGHT)).alias("weight"),
        )
    )


def split_oversized_regions(
    members: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
    capacity: int,
    every_link: bool,
) -> tuple[DataFrame, list[DataFrame]]:
    """Split regions to about `capacity` shingles each, returning them with any links found.

    A dense cluster of near-duplicates is narrower than the overlap between cells, so pivots cannot
    split it. It is divided into blocks instead, and each pair of blocks that could contain a link
    becomes a region. Unless `every_link` is set, members linked to the cluster's centre (its most
    representative member) are marked `settled`: they are known to be connected, so they are not
    compared with each other.
    """
    leaf_dfs, link_dfs = [], []
    while True:
        members = materialize(members).rows
        region_loads = materialize(
            members.groupBy("region")
            .agg(F.sum("weight").alias("load"), count("*").alias("members"))
            .filter("members > 1")
            .select("region", "load", ceil(col("load") / capacity).alias("blocks")),
            large=count_if(col("blocks") > 1),
        )
        leaf_dfs.append(
            members.join(region_loads.rows.filter("blocks = 1"), "region", "semi")
        )
        if not region_loads.metrics["large"]:
            return union_all(df.select("region", "doc_id") for df in leaf_dfs), link_dfs
        oversized_regions_df = region_loads.rows.filter("blocks > 1")
        members_to_split_df = members.join(oversized_regions_df, "region")
        sets = materialize(
            filter_by_ids(sets, members_to_split_df, "semi").drop("size")
        ).rows
        assigned_df = materialize(
            _assign_cells(members_to_split_df, sets, threshold)
        ).rows
        cell_members_df = assigned_df.withColumn("cell", explode("cells"))
        splittable_df = materialize(
            cell_members_df.groupBy("region", "cell")
            .agg(F.pow(F.sum("weight"), 2).alias("work"))
            .groupBy("region")
            .agg(F.sum("work").alias("work"))
            .join(oversized_regions_df, "region")
            .filter(col("work") <= MAX_SPLIT_RATIO * F.pow("load", 2))
            .select("region")
        ).rows
        clusters_df = assigned_df.join(splittable_df, "region", "anti")
        is_connected = lit(False) if every_link else col("centre").isNotNull()
        link_dfs.append(
            clusters_df.filter(is_connected).selectExpr(
                "centre AS left", "doc_id AS right"
            )
        )
        leaf_dfs.append(
            _assign_block_pairs(
                clusters_df.withColumn("settled", is_connected), capacity
            )
        )
        subregions_df = cell_members_df.join(splittable_df, "region", "semi")
        members = subregions_df.withColumn("region", xxhash64("region", "cell")).select(
            _MEMBER_COLUMNS
        )


def _assign_cells(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Add each member's Voronoi `cells`, and the region's `centre` if the two are linked."""
    # Replicate the pivots to each block so that no task has to process an entire large region.
    member_hash = xxhash64("doc_id", "region")
    centres_df = members.groupBy(
        "region", "blocks", lit(-1).cast("long").alias("slot")
    ).agg(max_by("doc_id", struct("typical", "weight", "doc_id")).alias("doc_id"))
    sampled_df = members.groupBy(
        "region", "blocks", pmod(member_hash, lit(NUM_PIVOTS)).alias("slot")
    ).agg(min_by("doc_id", member_hash).alias("doc_id"))
    pivots_df = materialize(
        centres_df.unionByName(sampled_df).join(sets, "doc_id")
    ).rows
    pivots_df = pivots_df.withColumn(
        "block", explode(sequence(lit(0), col("blocks") - 1))
    )
    blocks_df = members.join(sets, "doc_id").withColumn(
        "block", pmod(member_hash, "blocks")
    )

    def assign_block_cells(block: pa.Table, pivots: pa.Table) -> pa.Table:
        cells, centre_ids = [], []
        if block.num_rows:
            pivots = pivots.sort_by("slot")
            member_sets = sets_from_arrow(block["shingles"])
            pivot_sets = sets_from_arrow(pivots["shingles"])
            cells = [
                np.flatnonzero(row)
                for row in voronoi_cells(member_sets, pivot_sets, threshold)
            ]
            is_linked = meets_threshold(
                *compute_overlaps(member_sets, pivot_sets[0]), threshold
            )
            centre_ids = np.where(is_linked, pivots["doc_id"][0].as_py(), None)
        return (
            block.select(_MEMBER_COLUMNS)
            .append_column("cells", pa.array(cells, pa.list_(pa.int64())))
            .append_column("centre", pa.array(centre_ids, pa.int64()))
        )

    schema = f"{members.select(_MEMBER_COLUMNS).schema.toDDL()}, cells array<long>, centre long"
    cogrouped = blocks_df.groupBy("region", "block").cogroup(
        pivots_df.groupBy("region", "block")
    )
    return cogrouped.applyInArrow(assign_block_cells, schema)


def _assign_block_pairs(members: DataFrame, capacity: int) -> DataFrame:
    """Split dense clusters into blocks by set size and assign members to candidate block pairs.

    A member is paired only with blocks that pass its `reach` size filter. Near-duplicates with too
    many unique edits pass for no block, so they are never compared.
    """
    group_keys = ["region", "settled", "size"]
    cumulative_load = F.sum("load").over(
        Window.partitionBy("region", "settled").orderBy("size")
    )
    loads_df = (
        members.groupBy(group_keys)
        .agg(F.sum("weight").alias("load"))
        .withColumn("up_to", cumulative_load)
    )
    offset = col("up_to") - 1 - pmod(xxhash64("doc_id"), "load")
    block_key = struct("settled", floor(offset / capacity).alias("number"))
    with_loads_df = members.join(materialize(loads_df).rows, group_keys)
    block_members_df = materialize(with_loads_df.withColumn("block", block_key)).rows
    bounds_df = materialize(
        block_members_df.groupBy("region", "block").agg(F.min("size"), F.max("reach"))
    ).rows
    size_filter = "size <= other_reach AND other_size <= reach"
    block_pairs_df = (
        bounds_df.toDF("region", "block", "size", "reach")
        .join(bounds_df.toDF("region", "other", "other_size", "other_reach"), "region")
        .filter(f"{size_filter} AND NOT (block.settled AND other.settled)")
        .drop("size", "reach")
    )
    region_expr = (
        "xxhash64(region, least(block, other), greatest(block, other)) AS region"
    )
    replicated_df = block_members_df.join(block_pairs_df, ["region", "block"]).filter(
        size_filter
    )
    return replicated_df.selectExpr(region_expr, "doc_id")
