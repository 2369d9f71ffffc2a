"""Checks on delivered CSV files: column types, schema drift, malformed lines and duplicates."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from assaylake.functions.text import field_count, split_fields, type_name, type_width
from assaylake.operators.joins import lookup_join
from assaylake.sources.deliveries import (
    EXPECTED_COLUMNS,
    Deliveries,
    extract_file_headers,
)
from assaylake.sources.scratch import materialize, stage

# Columns required to build the Gold tables.
REQUIRED_COLUMNS = (
    "location_region",
    "risk_score",
    "transaction_type",
    "receiving_address",
    "amount",
)
# Sums of parts this narrow cannot overflow for files under a trillion lines.
_DIGEST_PARTS = 8
_BITS_PER_PART = 24


class FieldCountSplit(NamedTuple):
    """Data lines that match their header's field count, and those that would misalign columns."""

    well_formed: DataFrame
    malformed: DataFrame


def infer_column_types(deliveries: Deliveries) -> DataFrame:
    """Infer the narrowest type that fits all values, per file and header position."""
    cells = F.posexplode(split_fields(F.col("line"))).alias("place", "value")
    non_empty = (
        deliveries.with_header()
        .where("is_data")
        .select("file_id", cells)
        .where("value != ''")
    )
    column_stats = non_empty.groupBy("file_id", "place").agg(
        F.count("*").alias("non_null"), F.max(type_width(F.col("value"))).alias("width")
    )
    positions = F.posexplode("names").alias("place", "column_name")
    return (
        deliveries.headers.frame.select("file_id", positions)
        .join(column_stats, ["file_id", "place"], "left")
        .select(
            "file_id",
            (F.col("place") + 1).alias("column_no"),
            "column_name",
            F.coalesce("non_null", F.lit(0)).alias("non_null"),
            type_name(F.col("width")).alias("inferred_type"),
        )
    )


def detect_schema_drift(
    lines: DataFrame,
    expected_cols: Sequence[str] = EXPECTED_COLUMNS,
    required_cols: Sequence[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Report missing, extra and reordered columns in each file's header."""

    def format_names(names: Column) -> Column:
        return F.array_join(F.sort_array(names), ",")

    actual = F.array_compact("names")
    expected = F.lit(list(expected_cols))
    return extract_file_headers(lines).select(
        "file_id",
        format_names(F.array_except(expected, actual)).alias("missing_columns"),
        format_names(F.array_except(actual, expected)).alias("extra_columns"),
        (
            F.array_intersect(actual, expected) != F.array_intersect(expected, actual)
        ).alias("reordered"),
        (F.size(F.array_except(F.lit(list(required_cols)), actual)) == 0).alias(
            "has_required"
        ),
        "data_lines",
    )


def split_by_field_count(deliveries: Deliveries) -> FieldCountSplit:
    """Split data lines by whether their field count matches their header's."""
    lines = deliveries.with_header(expected_fields=F.size("names")).where("is_data")
    lines = lines.withColumn("found_fields", field_count(F.col("line")))
    expected = F.col("expected_fields")
    actual = F.col("found_fields")
    problem = (
        F.when(actual < expected, "too_few").otherwise("too_many").alias("problem")
    )
    is_valid = actual == expected
    return FieldCountSplit(
        lines.where(is_valid).select("file_id", "line_no", "line"),
        lines.where(~is_valid).select(
            "file_id", "line_no", expected, actual, problem, "line"
        ),
    )


def resent_files(lines: DataFrame) -> DataFrame:
    """Map each file to the first file with the same header and the same data lines in any order.

    A file's fingerprint is the exact sum of 192 bits derived from each line's SHA-256. The sum is
    order-independent but sensitive to repeated lines. It also allows partial aggregation, so no
    text is shuffled and no file has to fit in one task.
    """
    hashed = lines.withColumn("digest", F.sha2("line", 256))
    parts = (F.xxhash64(F.lit(seed), "digest") for seed in range(_DIGEST_PARTS))
    sums = (
        F.sum(F.shiftright(part, 64 - _BITS_PER_PART)).cast("string") for part in parts
    )
    fingerprint = F.concat_ws(":", F.sha2("header", 256), "line_sums").alias(
        "fingerprint"
    )
    per_file = extract_file_headers(hashed, F.array(*sums).alias("line_sums"))
    fingerprints = materialize(per_file.select("file_id", "data_lines", fingerprint))
    originals = stage(
        fingerprints.groupBy("fingerprint").agg(
            F.min("file_id").alias("original_file_id")
        )
    )
    return lookup_join(fingerprints, originals, ["fingerprint"]).select(
        "file_id",
        "data_lines",
        "original_file_id",
        (F.col("original_file_id") != F.col("file_id")).alias("is_resent"),
    )


def find_overlapping_files(deliveries: Deliveries) -> DataFrame:
    """Count each file's previously delivered lines and find the file that most of them came from.

    This detects partial duplicates that ``resent_files`` misses: files resent truncated,
    extended or merged with others. Each line is attributed to the first file that contained it,
    so there are no pairwise file comparisons and only digests are shuffled.
    """
    digest = F.unhex(F.sha2("line", 256)).alias("digest")
    data_lines = deliveries.with_header().where("is_data")
    counts = materialize(data_lines.groupBy(digest, "file_id").count())
    first_file = F.min("file_id").alias("source_file_id")
    per_digest = counts.groupBy("digest").agg(first_file, F.count("*").alias("files"))
    shared_digests = stage(per_digest.where(F.col("files") > 1).drop("files"))
    source_id = F.col("source_file_id")
    source_lines = F.col("source_lines")
    per_source = (
        lookup_join(counts, shared_digests, ["digest"])
        .where(source_id != F.col("file_id"))
        .groupBy("file_id", source_id)
        .agg(F.sum("count").alias("source_lines"))
    )
    per_file = per_source.groupBy("file_id").agg(
        F.sum(source_lines).alias("known_lines"),
        F.min_by(source_id, F.struct(-source_lines, source_id)).alias("source_file_id"),
        F.max(source_lines).alias("source_lines"),
    )
    files = deliveries.headers.frame.select("file_id", "data_lines")
    return files.join(per_file, "file_id", "left").fillna(
        0, ["known_lines", "source_lines"]
    )
