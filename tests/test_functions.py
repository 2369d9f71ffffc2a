"""Test column expressions against plain Python references. Malformed inputs are synthetic."""

import csv
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from assaylake.functions import numbers, text, times
from assaylake.operators.cleaning import clean, with_local_time
from assaylake.sources.tables import literal_table
from tests.support import evaluate, raw_table, rows_of, txn

DECIMAL_CONTEXT = Context(prec=100, rounding=ROUND_HALF_UP)


def assert_maps(spark, column_fn, cases: dict, data_type: str = "string"):
    assert (
        dict(
            zip(cases, evaluate(spark, column_fn, list(cases), data_type), strict=True)
        )
        == cases
    )


def test_missing_numbers_become_zero(spark):
    assert_maps(
        spark, numbers.clean_number, dict.fromkeys([None, "none", "NONE", "NoNe"], 0)
    )


def test_unparseable_numbers_become_null(spark):
    non_numeric = [
        " none ",
        "none\n",
        "",
        " ",
        "n/a",
        "NaN",
        "Infinity",
        "1,5",
        "0x10",
        "1_000",
        "١٢",
    ]
    invalid = [
        ".",
        "-",
        "1e",
        "e3",
        "1.2.3",
        "1 2",
        "\x011",
        "1d",
        "9" * 35,
        "1e34",
        "1e999999999",
    ]
    rounding_overflow = "9" * 34 + ".99995"
    assert_maps(
        spark,
        numbers.clean_number,
        dict.fromkeys([*non_numeric, *invalid, rounding_overflow]),
    )


def test_valid_numbers_are_rounded_half_away_from_zero(spark):
    rng = random.Random(1)
    texts = [
        " 1.5 ",
        "\t2\n",
        "1e3",
        ".5",
        "5.",
        "+5",
        "1.00005",
        "-1.00005",
        "9" * 34,
        "0" * 50,
    ]
    for _ in range(300):
        integer_part = rng.randint(-(10**12), 10**12)
        fraction = rng.randrange(10**6)
        texts.append(f"{integer_part}.{fraction:06}e{rng.randint(-15, 15)}")
    expected = {
        item: DECIMAL_CONTEXT.quantize(Decimal(item), Decimal("0.0001"))
        for item in texts
    }
    assert_maps(spark, numbers.clean_number, expected | {"1e-999999999": 0, "0e99": 0})


def test_clean_number_accepts_numeric_columns(spark):
    cases = {1.00005: Decimal("1.0001"), 1e-5: 0, None: 0, 1e20: 10**20}
    assert_maps(spark, numbers.clean_number, cases, "double")


def test_detects_precision_loss_beyond_four_decimal_places(spark):
    lossless = dict.fromkeys(
        ["1.500000", "1.2345", "0.00000", "1.23456e1", "100e-6"], False
    )
    lossy = dict.fromkeys(["1.23456", "1e-5", "1." + "0" * 60 + "1", "-.00001"], True)
    assert_maps(spark, numbers.loses_digits, lossless | lossy)


def test_decimal_comma_always_has_four_places(spark):
    cases = {
        "0": "0,0000",
        "46.68125": "46,6813",
        "-12.5": "-12,5000",
        "1e7": "10000000,0000",
    }
    decimal_cases = {
        Decimal(number): formatted for number, formatted in cases.items()
    } | {None: None}
    assert_maps(spark, numbers.decimal_comma, decimal_cases, numbers.MEAN_TYPE)


def test_mean_from_total_is_exact(spark):
    rng = random.Random(2)
    pairs = [(Decimal("0.0001"), 20000), (Decimal("-0.0001"), 20000), (Decimal(5), 3)]
    for digits in [5, 15, 33] * 50:
        total = DECIMAL_CONTEXT.scaleb(
            Decimal(rng.randint(-(10**digits), 10**digits)), -4
        )
        pairs.append((total, rng.randint(1, 10 ** rng.randint(1, 13))))
    df = literal_table(spark, pairs, f"total {numbers.NUMBER_TYPE}, n bigint")
    means = df.select("*", numbers.mean_from_total(df.total, df.n))
    for total, n, mean in means.collect():
        assert mean == DECIMAL_CONTEXT.quantize(
            DECIMAL_CONTEXT.divide(total, n), Decimal("1e-8")
        )


def test_total_is_zero_without_values_and_null_on_overflow(spark):
    huge_row = ("huge", Decimal("9" * 34))
    rows = [("none", None), huge_row, huge_row, ("some", Decimal(2)), ("some", None)]
    df = literal_table(spark, rows, f"kind string, value {numbers.NUMBER_TYPE}")
    totals = df.groupBy("kind").agg(numbers.total("value"))
    assert dict(totals.collect()) == {"none": 0, "huge": None, "some": 2}


def test_out_of_range_epochs_yield_null_date_and_time(spark):
    def to_date_and_time(epoch):
        valid_epoch = times.valid_epoch(epoch)
        return F.struct(
            times.epoch_to_date(valid_epoch), times.epoch_to_time(valid_epoch)
        )

    invalid_epochs = [
        None,
        1618185082000,
        times.MAX_EPOCH_SECONDS + 1,
        times.MIN_EPOCH_SECONDS - 1,
        -(2**63),
    ]
    cases = {
        1618185082: (date(2021, 4, 11), "23:51:22"),
        -1: (date(1969, 12, 31), "23:59:59"),
        times.MIN_EPOCH_SECONDS: (date.min, "00:00:00"),
        times.MAX_EPOCH_SECONDS: (date.max, "23:59:59"),
    }
    assert_maps(
        spark,
        to_date_and_time,
        cases | dict.fromkeys(invalid_epochs, (None, None)),
        "bigint",
    )


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Asia/Kathmandu", "Australia/Lord_Howe"]
)
def test_local_time_handles_dst_transitions(spark, zone):
    transitions = [1699164000, 1710054000, 1696087800]
    epochs = [
        transition + offset
        for transition in transitions
        for offset in (-1800, -1, 0, 1800)
    ]
    df = literal_table(spark, [(epoch,) for epoch in epochs], "timestamp bigint")
    for row in with_local_time(df, zone).collect():
        local = datetime.fromtimestamp(row.timestamp, UTC).astimezone(ZoneInfo(zone))
        assert (row.data_transacao, row.hora_transacao) == (
            local.date(),
            f"{local:%H:%M:%S}",
        )
        assert row.utc_offset_seconds == local.utcoffset().total_seconds()


def test_split_fields_matches_standard_csv_reader(spark):
    rng = random.Random(3)
    fields = ["", " a ", "10.10", '"1,5"', '""', '"say ""hi"", twice"', "é😀", '","']
    lines = [",".join(rng.choices(fields, k=rng.randint(2, 6))) for _ in range(200)]
    assert evaluate(spark, text.split_fields, lines) == list(csv.reader(lines))


def test_comma_is_delimiter_after_even_number_of_quotes(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choices('é,,"', k=rng.randint(1, 12))) for _ in range(300)]
    lines.append('"a,' * 50_001)
    expected = [
        1 + sum(part.count(",") for part in line.split('"')[::2]) for line in lines
    ]
    assert evaluate(spark, text.field_count, lines) == expected
    assert (
        evaluate(spark, lambda line: F.size(text.split_fields(line)), lines) == expected
    )


def test_infers_narrowest_type_for_each_string(spark):
    values_by_type = {
        "IntegerType": ["0", "+5", "-2147483648", "2147483647", "0" * 30 + "7"],
        "LongType": ["2147483648", "-2147483649", str(2**63 - 1), str(-(2**63))],
        "DoubleType": [str(2**63), ".5", "5.", "1e3", "-1.5E-7"],
        "StringType": ["none", "NaN", "1,5", " 1", "1\n", "١", "+", None],
    }
    cases = {
        item: type_name for type_name, items in values_by_type.items() for item in items
    }
    assert_maps(spark, lambda value: text.type_name(text.type_width(value)), cases)


def test_clean_preserves_extra_columns_and_column_order(spark):
    raw_df = raw_table(spark, txn(1, ip_prefix="10,10,0")).withColumn(
        "a.b", F.lit("kept")
    )
    silver_df = clean(raw_df)
    assert silver_df.columns == [*raw_df.columns, "data_transacao", "hora_transacao"]
    assert rows_of(silver_df, "ip_prefix", "`a.b`") == [("10.10.0", "kept")]


def test_clean_accepts_custom_numeric_columns(spark):
    raw_df = raw_table(spark, txn(1)).withColumn("fee", F.lit("None"))
    assert rows_of(clean(raw_df, numbers=["amount", "fee"]), "fee", "risk_score") == [
        (0, "20")
    ]
