"""Rule suites defined in JSON, so that rules can be updated without a code change.

A suite looks like ``{"expectations": [{"expectation_type": ..., "kwargs": {"column": ...}}]}``.
Basic suites, parsed here, have five rule types and allow no violations; see ``extended`` for more.
"""

from functools import partial
from importlib import resources
from pathlib import PurePosixPath

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from assaylake.quality.extended import parse_extended_suite
from assaylake.quality.rules import BASIC_TYPES, Rule, RuleType, Suite
from assaylake.sources import files
from assaylake.sources.tables import SUITE_SCHEMA, literal_table, read_table

DEFAULT_SUITE = "baseline"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ENTRY_SCHEMA = (
    "expectation_type string, "
    "kwargs struct<column string, value_set array<string>, regex string, type_list array<string>>"
)
_ARGUMENT_BY_RULE_TYPE = {
    RuleType.IN_SET: "value_set",
    RuleType.MATCHES: "regex",
    RuleType.HAS_TYPE: "type_list",
}


def build_rule_catalog(suites_df: DataFrame) -> DataFrame:
    """Return one row per rule of each suite (``suite_name``, ``body``), with its parse status.

    ``status`` is 'ok', 'unknown_type' or 'missing_argument'. A body that is not a JSON object
    produces a single row with rule number 0 and status 'unreadable'.
    """
    return (
        _parse_entries(suites_df)
        .where(F.col("status").isNotNull())
        .select(
            "suite_name",
            "rule_no",
            "expectation_type",
            "column_name",
            F.array_join("arguments", "|").alias("argument"),
            "status",
        )
    )


def parse_suites(suites_df: DataFrame) -> list[Suite]:
    """Parse every suite in the table, returning each with either its rules or its errors.

    For an invalid suite of any size, only the first error and the error count are collected.
    """
    entry = F.struct(
        "rule_no", "expectation_type", "column_name", "arguments", "given", "status"
    )
    is_invalid = F.col("status") != "ok"
    error_count = F.count_if(is_invalid)
    # Each suite body is a single value that fits in one task, so its parsed entries fit too.
    by_suite = _parse_entries(suites_df).groupBy("suite_name")
    summary_df = by_suite.agg(
        error_count.alias("faults"),
        F.min(F.when(is_invalid, entry)).alias("first_fault"),
        F.when(error_count == 0, F.collect_list(F.when(~is_invalid, entry))).alias(
            "rules"
        ),
    )
    suites = [
        _build_suite(suites_df.sparkSession, summary)
        for summary in summary_df.collect()
    ]
    return sorted(suites, key=lambda suite: suite.name)


def find_suite(
    suites_df: DataFrame, name: str = DEFAULT_SUITE, extended: bool = False
) -> Suite:
    """Return the suite with the given name, or an unusable suite if it does not exist."""
    matching_df = suites_df.where(F.col("suite_name") == name)
    if extended:
        is_valid_regex = partial(_is_valid_java_regex, suites_df.sparkSession)
        suites = [
            parse_extended_suite(name, row.body, is_valid_regex)
            for row in matching_df.collect()
        ]
    else:
        suites = parse_suites(matching_df)
    return suites[0] if suites else Suite(name, problems=("the suite does not exist",))


def load_suite(
    spark: SparkSession, path: str, name: str = DEFAULT_SUITE, extended: bool = False
) -> Suite:
    """Load a suite from a ``.json`` file, or by ``name`` from a Parquet table."""
    is_json_file = path.lower().endswith(".json")
    name = PurePosixPath(path).stem if is_json_file else name
    if not files.exists(spark, path):
        return Suite(name, problems=(f"nothing found at {path}",))
    if is_json_file:
        suites_df = literal_table(
            spark, [(name, files.read_text(spark, path))], SUITE_SCHEMA
        )
    else:
        suites_df = read_table(spark, path, SUITE_SCHEMA)
    return find_suite(suites_df, name, extended)


def load_packaged_suite(spark: SparkSession, name: str) -> Suite:
    """Load an extended suite bundled in the package's ``suite_files`` directory."""
    file = resources.files("assaylake.quality") / "suite_files" / f"{name}.json"
    return parse_extended_suite(
        name, file.read_text(encoding="utf-8"), partial(_is_valid_java_regex, spark)
    )


def _parse_entries(suites_df: DataFrame) -> DataFrame:
    """Parse suites into one row per entry; a readable empty suite gets a row with null status."""
    expectations = F.from_json("body", "expectations array<string>")["expectations"]
    rule_type = F.col("entry.expectation_type")
    kwargs = F.col("entry.kwargs")
    arguments = (
        F.when(rule_type == RuleType.IN_SET, kwargs["value_set"])
        .when(rule_type == RuleType.HAS_TYPE, kwargs["type_list"])
        .when(
            (rule_type == RuleType.MATCHES) & kwargs["regex"].isNotNull(),
            F.array(kwargs["regex"]),
        )
    )
    arguments_with_fallback = F.coalesce(
        arguments,
        F.when(kwargs["regex"].isNotNull(), F.array(kwargs["regex"])),
        kwargs["value_set"],
        kwargs["type_list"],
    )
    is_missing_arguments = (
        ~rule_type.isin(RuleType.EXISTS, RuleType.NOT_NULL) & arguments.isNull()
    )
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(F.col("place").isNull(), None)
        .when(rule_type.isNull() | ~rule_type.isin(*BASIC_TYPES), "unknown_type")
        .when(kwargs["column"].isNull() | is_missing_arguments, "missing_argument")
        .otherwise("ok")
    )
    return (
        suites_df.withColumn("readable", _is_json_object(F.col("body")))
        .select(
            "suite_name",
            "readable",
            F.posexplode_outer(F.when(F.col("readable"), expectations)).alias(
                "place", "entry"
            ),
        )
        .withColumn("given", F.json_object_keys(F.get_json_object("entry", "$.kwargs")))
        .withColumn("entry", F.from_json("entry", _ENTRY_SCHEMA))
        .select(
            "suite_name",
            F.coalesce(F.col("place") + 1, F.lit(0)).alias("rule_no"),
            rule_type.alias("expectation_type"),
            kwargs["column"].alias("column_name"),
            arguments_with_fallback.alias("arguments"),
            "given",
            status.alias("status"),
        )
    )


def _is_json_object(text: Column) -> Column:
    # The parser stops after the first value, so wrap the text in an array to reject trailing text.
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", _STRICT_JSON
    )
    return (text.rlike(r"\A\s*\{") & (F.array_size(parsed) == 2)).eqNullSafe(True)


def _build_suite(spark: SparkSession, summary: Row) -> Suite:
    if summary.faults:
        other_errors = (
            [f"further faulty rules: {summary.faults - 1}"]
            if summary.faults > 1
            else []
        )
        return Suite(
            summary.suite_name,
            problems=(_get_entry_error(spark, summary.first_fault), *other_errors),
        )
    entries = sorted(summary.rules, key=lambda entry: entry.rule_no)
    if errors := tuple(
        filter(None, (_get_entry_error(spark, entry) for entry in entries))
    ):
        return Suite(summary.suite_name, problems=errors)
    return Suite(summary.suite_name, tuple(map(_build_rule, entries)))


def _build_rule(entry: Row) -> Rule:
    rule_type = RuleType(entry.expectation_type)
    arguments = tuple(item for item in entry.arguments or () if item is not None)
    ignored = set(entry.given or ()) - {"column", _ARGUMENT_BY_RULE_TYPE.get(rule_type)}
    return Rule(rule_type, entry.column_name, arguments, ignored=tuple(sorted(ignored)))


def _get_entry_error(spark: SparkSession, entry: Row) -> str | None:
    if entry.status == "unreadable":
        return "the text is not a JSON object"
    rule_label = f"rule {entry.rule_no} ({entry.expectation_type})"
    if entry.status != "ok":
        return f"{rule_label}: {entry.status.replace('_', ' ')}"
    if entry.expectation_type == RuleType.MATCHES and not _is_valid_java_regex(
        spark, entry.arguments[0]
    ):
        return f"{rule_label}: invalid regex"
    return None


def _is_valid_java_regex(spark: SparkSession, regex: str) -> bool:
    """Check that the regex compiles in Java (Spark's dialect), so it cannot fail a shared scan."""
    try:
        getattr(spark._jvm, "java.util.regex.Pattern").compile(regex)
    except IllegalArgumentException:
        return False
    return True
