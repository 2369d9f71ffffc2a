"""Linear-time detection of pairwise similar sets (cliques) within a candidate group.

Jaccard distance satisfies the triangle inequality. Sets within half the maximum distance of a
centroid are therefore pairwise similar and need not be compared. The centroid of a group of
near-duplicates approximates their source text: the shingles found in a majority of members.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.joins import lookup_join
from assaylake.sources.scratch import stage


def find_clique_members(groups_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each group's rows whose pairwise similarity is guaranteed to meet ``threshold``.

    ``groups_df`` must be materialized, with a group key ``crowd`` and an array of distinct
    ``shingles`` per row. A centroid is at most twice the size of its group's average set.
    """
    group_sizes = stage(groups_df.groupBy("crowd").agg(F.count("*").alias("members")))
    shingles_df = groups_df.select("crowd", F.explode("shingles").alias("shingle"))
    counts_df = lookup_join(
        shingles_df.groupBy("crowd", "shingle").count(), group_sizes, ["crowd"]
    )
    majority_shingles = counts_df.where(2 * F.col("count") > F.col("members")).groupBy(
        "crowd"
    )
    centroids = stage(majority_shingles.agg(F.collect_list("shingle").alias("centre")))

    centroid_threshold = (1 + threshold) / 2
    overlap = F.size(F.array_intersect("shingles", "centre")).cast("bigint")
    union_size = F.size("shingles") + F.size("centre") - overlap
    is_near_centroid = (
        overlap * centroid_threshold.denominator
        >= union_size * centroid_threshold.numerator
    )
    return (
        lookup_join(groups_df, centroids, ["crowd"])
        .where(is_near_centroid)
        .select(groups_df.columns)
    )
