"""Pre-load screening that excludes duplicate files and malformed lines."""

from pyspark.sql import functions as F

from assaylake.quality.file_checks import resent_files, split_by_field_count
from assaylake.sources.deliveries import Deliveries
from assaylake.sources.lake import Lake
from assaylake.sources.tables import write_table

RESENT_FILES = "screened/resent_files"
MALFORMED_LINES = "screened/malformed_lines"


def screen_deliveries(deliveries: Deliveries, lake: Lake) -> Deliveries:
    """Filter out duplicate files and malformed lines, recording both in audit tables."""
    duplicates = (
        resent_files(deliveries.lines).where(F.col("is_resent")).drop("is_resent")
    )
    return quarantine_malformed_lines(
        deliveries.without(write_table(duplicates, lake.table(RESENT_FILES))), lake
    )


def quarantine_malformed_lines(deliveries: Deliveries, lake: Lake) -> Deliveries:
    """Return the lines whose field count matches their header, and quarantine the rest."""
    lines = split_by_field_count(deliveries)
    write_table(lines.malformed, lake.table(MALFORMED_LINES))
    return Deliveries(lines.well_formed, deliveries.headers)
