"""Read delivered CSV files, parsing each file according to its own header.

Spark's CSV reader applies one column order to a whole folder and provides no line numbers, but the
source reorders, adds and drops columns between files. To handle this schema drift, files are read
as numbered lines (``file_id``, ``line_no``, ``line``) and each line is joined to its file's header.
Large files are still split across tasks.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from assaylake.functions.numbers import parse_long
from assaylake.functions.text import (
    is_blank,
    named,
    null_if_empty,
    split_fields,
    type_width,
)
from assaylake.operators.joins import lookup_join
from assaylake.sources.files import require_nonempty_input
from assaylake.sources.scratch import Staged, materialize, stage

# Columns of the standard export, in order.
EXPECTED_COLUMNS = (
    "txn_id",
    "timestamp",
    "sending_address",
    "receiving_address",
    "amount",
    "transaction_type",
    "location_region",
    "ip_prefix",
    "risk_score",
    "channel",
    "session_seconds",
)
INTEGER_COLUMNS = ("txn_id", "timestamp")
# Map column for fields that have no dedicated column.
OTHER_FIELDS = "other_fields"
# Columns added by the jobs; a source field with a conflicting name gets a suffix.
ADDED_COLUMNS = (
    "file_id",
    "line_no",
    "data_transacao",
    "hora_transacao",
    "reasons",
    OTHER_FIELDS,
)

# Column metadata key that stores the original header name.
_HEADER = "header"
_TYPE_BY_WIDTH = {1: "int", 2: "bigint", 3: "double"}


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, folder or glob as numbered lines; ``file_id`` is the file path."""
    return with_line_numbers(
        with_file_metadata(spark.read.text(require_nonempty_input(spark, path)))
    )


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Add the file path and split offset to lines from a batch or streaming text source."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file_id"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line"),
    )


def with_line_numbers(text_df: DataFrame) -> DataFrame:
    """Add per-file line numbers to the output of ``with_file_metadata`` without sorting the lines.

    A task reads its split in order, so the line number is the position within the split plus the
    line counts of the file's preceding splits.
    """
    lines = materialize(text_df.withColumn("serial", F.monotonically_increasing_id()))
    keys = ["file_id", "split_start"]
    splits = lines.groupBy(*keys).agg(
        F.count("*").alias("length"), F.max("serial").alias("last")
    )
    last_line_no = F.sum("length").over(
        Window.partitionBy("file_id").orderBy("split_start")
    )
    offsets = stage(splits.select(*keys, (last_line_no - F.col("last")).alias("shift")))
    line_no = (F.col("serial") + F.col("shift")).alias("line_no")
    return lookup_join(lines, offsets, keys).select("file_id", line_no, "line")


def extract_file_headers(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per file that has a header, defined as its first non-blank line.

    Columns: ``header_line_no``, ``header``, its field ``names``, the number of ``data_lines``
    and any extra ``aggregates``, computed over both the header and the data lines.
    """
    return (
        lines.where(~is_blank(F.col("line")))
        .groupBy("file_id")
        .agg(
            F.min("line_no").alias("header_line_no"),
            F.min_by("line", "line_no").alias("header"),
            (F.count("*") - 1).alias("data_lines"),
            *aggregates,
        )
        .withColumn("names", F.transform(split_fields(F.col("header")), null_if_empty))
    )


class ParsedLines(NamedTuple):
    """Header and data lines, with expressions for the requested fields keyed by header name.

    ``rows`` has ``file_id``, ``line_no`` and ``is_data``. Values are null on header lines, which
    are retained so that files with no data rows still appear in reports.
    """

    rows: DataFrame
    value: dict[str, Column]
    in_header: dict[str, Column]


@dataclass(frozen=True)
class Deliveries:
    """Numbered CSV lines and their per-file headers. Create an instance with ``of``."""

    lines: DataFrame
    headers: Staged

    @classmethod
    def of(cls, lines: DataFrame) -> "Deliveries":
        """Create an instance by extracting every file's header in one pass over the lines."""
        extra_names = F.array_except(
            F.array_compact("names"), F.lit(list(EXPECTED_COLUMNS))
        )
        extra_indexes = F.map_from_arrays(
            extra_names, F.transform(extra_names, _header_index)
        )
        headers = (
            extract_file_headers(lines)
            .drop("header")
            .withColumn("extra_places", extra_indexes)
        )
        return cls(lines, stage(headers))

    def without(self, excluded_files: DataFrame) -> "Deliveries":
        """Return a copy without the files whose ``file_id`` is in ``excluded_files``."""
        remaining_headers = self.headers.frame.join(
            excluded_files, "file_id", "left_anti"
        )
        return Deliveries(self.lines, stage(remaining_headers))

    def header_names(self) -> DataFrame:
        """Return each distinct header ``column_name`` with ``file_count`` and ``line_count``."""
        names = F.explode(F.array_distinct(F.array_compact("names"))).alias(
            "column_name"
        )
        return (
            self.headers.frame.select(names, "data_lines")
            .groupBy("column_name")
            .agg(
                F.count("*").alias("file_count"),
                F.sum("data_lines").alias("line_count"),
            )
        )

    def with_header(self, *columns: str, **numbers: Column) -> DataFrame:
        """Join the non-blank lines to the requested header columns and add ``is_data``.

        Only the requested columns are selected, so the header lookup stays small enough to
        broadcast even with very many files, which avoids shuffling the lines.
        """
        header_lookup = self.headers.select(
            "file_id", "header_line_no", *columns, **numbers
        )
        lines = lookup_join(
            self.lines.where(~is_blank(F.col("line"))), header_lookup, ["file_id"]
        )
        return lines.withColumn("is_data", F.col("line_no") > F.col("header_line_no"))

    def parse(self, names: Sequence[str], *header_columns: str) -> ParsedLines:
        """Split the lines and extract the named fields, using the first match in each header."""
        index_cols = {name: f"place_{i}" for i, name in enumerate(dict.fromkeys(names))}
        index_exprs = {col: _header_index(name) for name, col in index_cols.items()}
        fields = F.when(F.col("is_data"), split_fields(F.col("line")))
        return ParsedLines(
            self.with_header(*header_columns, **index_exprs).withColumn(
                "fields", fields
            ),
            value={
                name: null_if_empty(F.get("fields", col))
                for name, col in index_cols.items()
            },
            in_header={name: F.col(col) >= 0 for name, col in index_cols.items()},
        )

    def table(
        self, columns: Sequence[str] = EXPECTED_COLUMNS, keep_others: bool = False
    ) -> DataFrame:
        """Return the raw table: one row per data line, with nulls where a file lacks a column.

        Only ``txn_id`` and ``timestamp`` are cast, so a prefix such as ``10.10`` keeps its zero.
        With ``keep_others``, unexpected fields not in ``columns`` are stored in ``other_fields``.
        """
        parsed = (
            self.parse(columns, "extra_places") if keep_others else self.parse(columns)
        )
        select_exprs = [
            (parse_long(value) if name in INTEGER_COLUMNS else value).alias(name)
            for name, value in parsed.value.items()
        ]
        if keep_others:
            indexes = F.map_filter("extra_places", lambda name, _: ~name.isin(*columns))
            extras = F.transform_values(
                indexes, lambda _, i: null_if_empty(F.get("fields", i))
            )
            select_exprs.append(extras.alias(OTHER_FIELDS))
        return parsed.rows.where("is_data").select("file_id", "line_no", *select_exprs)

    def text_table(self, declared_columns: Sequence[str] = ()) -> DataFrame:
        """Return the raw table as strings, with all header columns plus ``declared_columns``.

        Spark column names are case-insensitive. A name that collides with another, or with a
        column added by the jobs, gets a suffix such as ``_2``; see ``map_headers_to_columns``.
        """
        header_counts = self.header_names().collect()
        header_counts.sort(key=lambda row: (-row.file_count, row.column_name))
        names = dict.fromkeys(
            [*declared_columns, *(row.column_name for row in header_counts)]
        )
        parsed = self.parse(
            [*(name for name in EXPECTED_COLUMNS if name in names), *names]
        )
        used_names = {name.casefold() for name in (*EXPECTED_COLUMNS, *ADDED_COLUMNS)}
        select_exprs = []
        for name, value in parsed.value.items():
            column, suffixes = name, count(2)
            while column.casefold() in used_names and name not in EXPECTED_COLUMNS:
                column = f"{name}_{next(suffixes)}"
            used_names.add(column.casefold())
            select_exprs.append(value.alias(column, metadata={_HEADER: name}))
        return parsed.rows.where("is_data").select("file_id", "line_no", *select_exprs)


def map_headers_to_columns(df: DataFrame) -> dict[str, str]:
    """Map header names to column names for a ``text_table`` or a DataFrame derived from one."""
    return {f.metadata[_HEADER]: f.name for f in df.schema if _HEADER in f.metadata}


def cast_integer_columns(df: DataFrame) -> DataFrame:
    """Cast ``txn_id`` and ``timestamp`` to long if present; unparseable values become null."""
    names = [name for name in INTEGER_COLUMNS if name in df.columns]
    return df.withColumns({name: parse_long(F.col(name)) for name in names})


def with_inferred_types(df: DataFrame, keep: Collection[str]) -> DataFrame:
    """Cast a ``text_table``'s columns, except ``keep``, to the narrowest type that fits all values.

    Inference takes one pass over the data, and the casts never introduce nulls.
    """
    header_to_column = map_headers_to_columns(df)
    columns = {
        name: column for name, column in header_to_column.items() if name not in keep
    }
    if not columns:
        return df
    widths = df.agg(
        *(F.max(type_width(named(column))) for column in columns.values())
    ).first()
    cast_exprs = {
        column: named(column)
        .cast(_TYPE_BY_WIDTH[width])
        .alias(column, metadata={_HEADER: name})
        for (name, column), width in zip(columns.items(), widths, strict=True)
        if width in _TYPE_BY_WIDTH
    }
    return df.select(*(cast_exprs.get(column, named(column)) for column in df.columns))


def _header_index(name: Column | str) -> Column:
    """Return the 0-based index of the first match in the header's ``names``, or -1 if absent."""
    return (F.array_position("names", name) - 1).cast("int")
