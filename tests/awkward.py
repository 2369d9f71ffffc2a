"""Small edge-case input tables: ties, duplicates, nulls, hot keys and malformed text.

All data here is synthetic, including the deliberately corrupted lines and suites.
"""

import random
from datetime import datetime, timedelta

from pyspark.sql import SparkSession

from assaylake.quality.rules import PLAIN_NUMBER_PATTERN, VALID_REGIONS, RuleType
from assaylake.sources.tables import literal_table, table_path
from tests.support import (
    DAY,
    HEADER,
    NOON,
    SCHEMAS,
    make_change,
    make_rule_entry,
    to_line_rows,
    make_suite_json,
    txn,
)

NUMBERS = [
    *["10", "10", "10", "25.5", "25.5", "99.99", "0", "100", "7", "42.1234", "5000000"],
    *[
        None,
        "none",
        "NoNe",
        " none ",
        "",
        "n/a",
        "NaN",
        "1,5",
        "١٢",
        "1_000",
        "-3.25",
        "+5",
    ],
    *[
        ".5",
        "5.",
        " 1.5\t",
        "1.5\n",
        "1e3",
        "1.0E-5",
        "1.00005",
        "-1.00005",
        "1.500000",
        "9" * 36,
    ],
]
EPOCHS = [
    *[NOON + days * DAY for days in (0, 0, 0, 1, 2, 5, 6, 7, 8, 20, 45)],
    *[None, 0, -1, NOON * 1000, -(2**63), 2**63 - 1, 253402300799],
    # DST transitions: the repeated hour in New York and the skipped hour in Los Angeles.
    *[1699162200, 1699165800, 1710037800],
]
ADDRESSES = [*["hub"] * 8, None, "", "HUB", "hub ", "é", "￿", "😀", *"abcdefghijklmn"]
TYPES = [*["sale"] * 8, *["transfer"] * 3, "purchase", "Sale", "sale ", None]
REGIONS = [*VALID_REGIONS, *["Europe"] * 4, "0", None, "", "europe", " Asia", "Oceania"]
PREFIXES = ["10.1", "10.10", "10,1", "172,16", "172.16", "10,0,0", "unknown", "", None]
ARRIVALS = [
    datetime(2023, 11, 21, 11, 0),
    datetime(2023, 11, 22, 12, 0, 0, 999999),
    datetime(2023, 11, 22, 12, 0, 1),
    datetime(2023, 11, 29, 0, 0),
    datetime(2023, 11, 30, 23, 59, 59, 999999),
    datetime(2023, 12, 1),
    datetime(2024, 3, 10, 2, 30),
]

VALID_LINE = f"1,{NOON},payer,shop,10.5,sale,Europe,10.10,20,web,60"
OTHER_VALID_LINE = f"2,{NOON},payer,shop,99,sale,Asia,10.1,30.5,app,5"
FILES = {
    1: [HEADER, VALID_LINE, OTHER_VALID_LINE, VALID_LINE],
    2: ["", "  ", HEADER, OTHER_VALID_LINE, "", VALID_LINE, VALID_LINE],
    3: [HEADER, VALID_LINE, OTHER_VALID_LINE, OTHER_VALID_LINE],
    4: [HEADER],
    5: [HEADER, " "],
    6: ["", " "],
    7: [
        HEADER,
        f'3,{NOON},"a,b","",  7 ,sale,0,"172,16",none,"say ""hi""",2147483648',
        f"+4, {NOON},,,1,5,sale,Europe,10,1,20,web,60,,,",
        '5,"never closed,sale,Europe',
        f"99999999999999999999,{NOON}000,p,q,1e2,sale,Africa,1.1,.5",
        "\t",
        ",,,,,,,,,,",
        "junk " * 3000,
        HEADER,
    ],
    8: [
        '"risk_score",amount,,amount,receiving_address,transaction_type,location_region,fee',
        "1,2,3,4,shop,sale,Asia,0.5",
        "5.,6,7,8,other,sale,Asia,",
    ],
    9: [
        "Amount,FEE,file_id,a.b,`x`,region name,txn_id",
        "1,2,3,4,5,6,7",
        "1,,,4,5,x,8",
    ],
    10: [VALID_LINE, HEADER, OTHER_VALID_LINE, VALID_LINE],
    11: [
        HEADER,
        *[
            f"{n % 7},{NOON + n % 3},p,shop{n % 5},{n},sale,Asia,1.1,{n}"
            for n in range(90)
        ],
    ],
}

BASELINE = make_suite_json(
    make_rule_entry(RuleType.EXISTS, "amount"),
    make_rule_entry(RuleType.NOT_NULL, "receiving_address"),
    make_rule_entry(RuleType.IN_SET, "location_region", value_set=VALID_REGIONS),
    make_rule_entry(RuleType.MATCHES, "risk_score", regex=PLAIN_NUMBER_PATTERN),
    make_rule_entry(
        RuleType.HAS_TYPE, "risk_score", type_list=["IntegerType", "DoubleType"]
    ),
)
SUITES = {
    "baseline": BASELINE,
    "proposed": make_suite_json(
        make_rule_entry(RuleType.IN_SET, "session_seconds", value_set=[60, 5]),
        make_rule_entry(RuleType.MATCHES, "timestamp", regex="^[0-9]{10}$"),
        make_rule_entry(RuleType.MATCHES, "timestamp", regex="00"),
        make_rule_entry(RuleType.NOT_NULL, "Amount"),
        make_rule_entry(
            RuleType.HAS_TYPE, "arrived_at", type_list=["TimestampNTZType"]
        ),
    ),
    "repeats": make_suite_json(
        *[make_rule_entry(RuleType.IN_SET, "channel", value_set=[])] * 2
    ),
    "no_types": make_suite_json(
        make_rule_entry(RuleType.HAS_TYPE, "amount", type_list=[])
    ),
    "empty": make_suite_json(),
    "no_list": '{"expectations": 5}',
    "unknown": make_suite_json(make_rule_entry("expect_magic", "amount"), {}, None, 7),
    "incomplete": make_suite_json(
        make_rule_entry(RuleType.MATCHES, "amount"),
        {"expectation_type": RuleType.EXISTS},
    ),
    "cut_off": BASELINE[:90],
    "trailing": BASELINE + " }",
    "a_list": "[]",
    "null": "null",
    "blank": "",
    "single_quotes": "{'expectations': []}",
}


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    rng = random.Random(seed)

    def random_fields() -> dict:
        return {
            "timestamp": rng.choice(EPOCHS),
            "sending_address": rng.choice(ADDRESSES),
            "receiving_address": rng.choice(ADDRESSES),
            "amount": rng.choice(NUMBERS),
            "transaction_type": rng.choice(TYPES),
            "location_region": rng.choice(REGIONS),
            "ip_prefix": rng.choice(PREFIXES),
            "risk_score": rng.choice(NUMBERS),
            "channel": rng.choice(["web", "app", None]),
            "session_seconds": rng.choice([60, 5, -1, None]),
            "memo": rng.choice([None, None, "", 'two\nlines, "quoted" 😀']),
        }

    raw_txns = []
    for txn_id in [*range(160), -5, 2**40, 2**63 - 1]:
        fields = random_fields()
        for arrived_at in rng.sample(ARRIVALS, rng.choice([1, 1, 1, 2, 3])):
            fields = rng.choice(
                [fields, fields, fields | {"memo": "again"}, random_fields()]
            )
            raw_txns += [txn(txn_id, **fields, arrived_at=arrived_at)] * rng.choice(
                [1, 1, 1, 2]
            )
    raw_txns += [txn(200, receiving_address="hub")] * 130
    raw_txns.append(
        txn(201, location_region="Nowhere", risk_score="n/a", timestamp=NOON + 99 * DAY)
    )
    edges = [
        *zip("uvwxyz", "vwxyzu", strict=True),
        ("t", "t"),
        ("", "s"),
        (None, "r"),
        ("q", None),
    ]
    for txn_id, (payer, payee) in enumerate(edges, start=300):
        txn_type = (
            "transfer" if 301 < txn_id < 306 else rng.choice(["scam", "phishing"])
        )
        addresses = {"sending_address": payer, "receiving_address": payee}
        raw_txns.append(txn(txn_id, **addresses, transaction_type=txn_type))

    changes = [make_change(0, ARRIVALS[0], 201)]
    for change_id in range(1, 150):
        txn_id = rng.choice([7, rng.randrange(120), rng.randrange(150, 170)])
        changed_at = ARRIVALS[0] + timedelta(days=rng.randrange(4))
        fields = rng.choice(
            [random_fields(), random_fields(), {"amount": "none"}, {"amount": "0.0"}]
        )
        arrived_at = rng.choice(ARRIVALS)
        change_record = make_change(
            change_id, changed_at, txn_id, **fields, arrived_at=arrived_at
        )
        changes += [change_record] * rng.choice([1, 1, 2])

    verdicts = [True, False, False, None]
    reviews = [
        (rng.randrange(180), rng.choice(ARRIVALS[:2]), rng.choice(verdicts))
        for _ in range(200)
    ]
    deletes = []
    for delete_id in range(70):
        deleted_at = ARRIVALS[0] + timedelta(days=rng.randrange(-1, 5))
        delete_record = delete_id, deleted_at, rng.randrange(190), rng.choice(ARRIVALS)
        deletes += [delete_record] * rng.choice([1, 1, 2])
    return {
        "transaction_deletes": deletes,
        "raw_transactions": [tuple(row.values()) for row in raw_txns],
        "transaction_changes": [tuple(row.values()) for row in changes],
        "csv_lines": to_line_rows(FILES),
        "fraud_reviews": reviews,
        "quality_suites": list(SUITES.items()),
    }


def write_data_folder(
    spark: SparkSession, data_dir: str, tables: dict[str, list[tuple]]
) -> str:
    """Write each input table as multiple Parquet files; tables not provided are written empty."""
    for name, schema in SCHEMAS.items():
        df = literal_table(spark, tables.get(name, []), schema)
        df.repartition(3).write.parquet(table_path(data_dir, name))
    return data_dir
