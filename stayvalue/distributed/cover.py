"""Minimal set cover: a cover with no redundant sets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayvalue.sources.folders import materialize, release, replace_materialized


def find_minimal_set_cover(
    membership_df: DataFrame, group_col: str, item_col: str
) -> DataFrame:
    """Select groups that cover every item, such that each group covers at least one item no other does.

    ``membership_df`` holds distinct (``group_col``, ``item_col``) pairs. In each iteration, every uncovered
    item votes for its largest group, and groups without votes are dropped. A group that is then the only
    candidate for some item is selected, and its items are marked covered. The lowest-priority group gets
    a vote only if it is some item's sole candidate, so every iteration makes progress.
    """
    membership_df = membership_df.select(group_col, item_col)
    selected_df = membership_df.select(group_col).limit(0)
    while not membership_df.isEmpty():
        with_size_df = membership_df.join(
            membership_df.groupBy(group_col).agg(F.count("*").alias("_size")), group_col
        )
        # Order similar sizes by hash; otherwise a chain of gradually shrinking groups resolves one per iteration.
        priority = F.struct(
            F.floor(F.log2("_size") * 4), F.xxhash64(group_col), group_col
        )
        candidates_df = (
            with_size_df.groupBy(item_col)
            .agg(F.max(priority)[group_col].alias(group_col))
            .select(group_col)
            .distinct()
        )
        remaining_df = replace_materialized(
            membership_df, membership_df.join(candidates_df, group_col), "cover"
        )
        single_group_items_df = (
            remaining_df.groupBy(item_col)
            .agg(F.count("*").alias("_groups"), F.min(group_col).alias(group_col))
            .filter("_groups = 1")
        )
        required_groups_df = materialize(
            single_group_items_df.select(group_col).distinct(), "chosen"
        )
        covered_items_df = remaining_df.join(required_groups_df, group_col).select(
            item_col
        )
        selected_df = selected_df.unionByName(required_groups_df)
        membership_df = replace_materialized(
            remaining_df,
            remaining_df.join(covered_items_df, item_col, "left_anti"),
            "cover",
        )
    release(membership_df)
    return selected_df
