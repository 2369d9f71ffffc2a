"""Transaction version history with validity intervals (SCD Type 2)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaylake.operators.cleaning import clean
from assaylake.operators.ordered import OrderedGroups
from assaylake.plans.upsert import VERSION_ORDER, to_initial_versions

TRACKED_COLUMNS = (
    "receiving_address",
    "transaction_type",
    "location_region",
    "amount",
    "risk_score",
)


def build_version_history(raw_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build numbered versions from each transaction's latest delivery and its changes.

    Changes that leave the cleaned tracked columns unchanged are dropped, which also removes
    duplicates. ``valid_from`` is null for the delivered row, and ``valid_to`` is null for the
    current version. All steps share one sort order, so rows are shuffled and sorted only once.
    """
    sort_columns = [*VERSION_ORDER, "arrived_at"]
    columns = ["txn_id", *sort_columns, *TRACKED_COLUMNS]
    records_df = clean(
        to_initial_versions(raw_df).select(columns).union(changes_df.select(columns))
    )
    next_row = F.col("following")
    is_superseded_delivery = next_row.isNotNull() & next_row["change_id"].isNull()
    versions = (
        OrderedGroups.of(
            records_df,
            ["txn_id"],
            [F.asc_nulls_first(column) for column in sort_columns],
        )
        .annotate(carry=["change_id"])
        .where(~is_superseded_delivery)
        .annotate(carry=TRACKED_COLUMNS)
        .where(~F.col("previous").eqNullSafe(F.struct(*TRACKED_COLUMNS)))
        .annotate(carry=["changed_at"])
    )
    return versions.frame.select(
        "txn_id",
        F.col("position").cast("int").alias("version_no"),
        "change_id",
        F.col("changed_at").alias("valid_from"),
        F.col("following.changed_at").alias("valid_to"),
        *TRACKED_COLUMNS,
    )
