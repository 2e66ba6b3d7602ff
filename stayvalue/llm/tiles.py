"""Tiled pairwise comparison within groups of any size, and connected components of the resulting edges.

A group has hosts, which are compared with every other member, and guests, which are compared only with hosts.
Both are hash-partitioned into blocks, and a tile of bounded size pairs a host block with one other block. A task
compares a tile in memory and emits at most one edge per member, so pairs are never materialised as rows.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayvalue.distributed.groups import salted_join
from stayvalue.sources.folders import materialize

# Broadcast the block counts for up to this many groups. Above that, use a salted join.
BROADCAST_GROUPS = 100_000


def _with_block_counts(
    members: DataFrame, group_keys: list[str], member_col: str, block_fraction: Column
) -> DataFrame:
    """Add each group's block counts, ``hosts`` and ``guests``. Most groups have one of each, so the lookup omits those."""

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, block_fraction).otherwise(0).cast("decimal(18, 9)"))
        ).cast("long")

    is_guest = F.col("guest")
    block_counts = members.groupBy(*group_keys).agg(
        count_blocks(~is_guest).alias("hosts"),
        F.greatest(count_blocks(is_guest), F.lit(1)).alias("guests"),
    )
    non_default_counts = materialize(
        block_counts.filter("hosts <> 1 OR guests <> 1"), "blocks"
    )
    if non_default_counts.count() <= BROADCAST_GROUPS:
        members_with_counts = members.join(
            F.broadcast(non_default_counts), group_keys, "left"
        )
    else:
        members_with_counts = salted_join(
            members, non_default_counts, group_keys, [member_col], "left"
        )
    return members_with_counts.fillna(1, ["hosts", "guests"])


def assign_tiles(
    members: DataFrame, group_keys: list[str], member_col: str, block_fraction: Column
) -> DataFrame:
    """Replicate each row of ``members``, which must have a ``guest`` flag, to its tiles.

    ``block_fraction`` is the fraction of a block that a row occupies. Output rows get a ``tile`` and two flags:
    ``left`` marks the tile's host block, and ``inner`` the one tile in which that block is also compared with itself.
    Every pair that includes a host is thus compared exactly once: left against non-left, or both left and inner.
    """
    members_with_counts = _with_block_counts(
        members, group_keys, member_col, block_fraction
    )
    replicated = members_with_counts.filter("hosts > 0").selectExpr(
        "*",
        f"IF(guest, hosts + pmod(hash({member_col}), guests), pmod(hash({member_col}), hosts)) AS block",
        "explode(sequence(0, IF(guest, hosts, hosts + guests) - 1)) AS partner",
    )
    return replicated.filter("block <> partner").selectExpr(
        f"struct({', '.join(group_keys)}, least(block, partner) AS low, greatest(block, partner) AS high) AS tile",
        "block < partner AS left",
        "partner = hosts AS inner",
        *(name for name in members.columns if name not in group_keys),
    )


def label_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label each node of a tile with the smallest index in its connected component, given the edges ``src``-``dst``."""
    root = np.arange(num_nodes)
    while len(src):
        edge_roots = root[src], root[dst]
        roots_differ = edge_roots[0] != edge_roots[1]
        src = np.minimum(*edge_roots)[roots_differ]
        dst = np.maximum(*edge_roots)[roots_differ]
        np.minimum.at(root, dst, src)
        while not np.array_equal(root, root[root]):
            root = root[root]
    return root


def with_components(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Add ``component_id`` and ``kept``, which is true for the smallest id in each component and for null ids."""
    return (
        df.join(components.toDF(id_col, "component_id"), id_col, "left")
        .withColumn("component_id", F.coalesce("component_id", id_col))
        .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id")))
    )
