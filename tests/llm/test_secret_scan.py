"""All credentials in these tests are fake."""

import hashlib
import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from assaylake.llm import queries
from assaylake.llm.guess_cost import SEGMENT_BITS, GuessCostEstimator, brute_force_bits
from assaylake.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    column_by_id,
    make_corpus,
    corpus_from_texts,
    generate_prose,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, rows_of

GUESSER = GuessCostEstimator()
ACCESS_KEY = "AKIA" + "MADEUP42" * 2
HEX = "0123456789abcdef" * 2
CASES = {
    'API_Key" = "k7/Rq+2x9ZmW4t"': [
        ("assign", "k7/Rq+2x9ZmW4t"),
        ("strong", "k7/Rq+2x9ZmW4t"),
    ],
    "pwd: Dr@gon1987": [("weak", "Dr@gon1987")],
    "my password is qwerty123.": [("weak", "qwerty123")],
    "run --password 1qaz2wsx now": [("weak", "1qaz2wsx")],
    "db://app:x9!Tq#2vLp7@host/db": [("strong", "x9!Tq#2vLp7")],
    f"😀 {ACCESS_KEY} {ACCESS_KEY[:19]}": [("access", ACCESS_KEY)],
    f"x{HEX} {HEX[:23]} {HEX.upper()}": [("hex", HEX)],
    "password = your_password_here": [("assign", "your_password_here")],
    "password: ******** token=${TOKEN} secret: <value> pwd=getenv(name)": [],
    "the password is wrong, and a token: ab": [],
    "to\u212aen=abcdefgh": [],
}


def base_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    assignments = re.finditer(assignment_pattern, text, re.ASCII | re.IGNORECASE)
    spans = [(*m.span(), "assign") for m in assignments if len(m[2]) >= 6]
    spans += [
        (*m.span(), "access")
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        (*m.span(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.mark.parametrize(
    "value, patterns",
    [
        ("P@ssw0rd", ["word"]),
        ("monkey24.12.1999", ["word", "date"]),
        ("zxcvbnm,./", ["walk"]),
        ("k9#k9#k9#k9#", ["repeat"]),
        ("summerJ7$wLasdfgh", ["word", "brute_force", "walk"]),
        ("", []),
    ],
)
def test_segments_values_into_expected_patterns(value, patterns):
    assert [segment.pattern for segment in GUESSER.read(value).segments] == patterns


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("pass word 1999 0412 qwe rty a b A 1 ! é".split()), max_size=7
    )
)
def test_selects_minimum_cost_segmentation(parts):
    value = "".join(parts)
    matches = list(GUESSER.matches(value))

    @cache
    def min_cost_from(start: int) -> float:
        ends = range(start + 1, len(value) + 1)
        steps = [(end, (end - start) * brute_force_bits(value)) for end in ends]
        steps += [(match.end, match.bits) for match in matches if match.start == start]
        return min(
            (bits + SEGMENT_BITS + min_cost_from(end) for end, bits in steps), default=0
        )

    estimate = GUESSER.read(value)
    assert estimate.bits == pytest.approx(min_cost_from(0))
    assert (
        "".join(value[segment.start : segment.end] for segment in estimate.segments)
        == value
    )


def test_detects_secrets_and_ignores_placeholders(spark):
    cases = CASES | dict.fromkeys(EDGE_CASE_TEXTS, [])
    cases[f"{generate_prose(1, 200_000)} pwd=letmein"] = [("weak", "letmein")]
    cases["pwd=" + "q!" * 50_000] = [("weak", "q!" * 50_000)]
    secrets_per_doc = column_by_id(
        scan_secrets(corpus_from_texts(spark, list(cases))), "secrets"
    )
    for (text, expected), secrets in zip(cases.items(), secrets_per_doc, strict=True):
        assert [
            (secret.kind, text[secret.start : secret.end]) for secret in secrets
        ] == expected


def test_redaction_removes_all_secrets_and_preserves_other_data(spark):
    text_with_secrets = f'é token = "{HEX}" and {ACCESS_KEY}.'
    clean_rows = [(2, "plain"), (None, None)]
    docs = with_conflicting_columns(
        make_corpus(
            spark, [(1, text_with_secrets), (1, text_with_secrets), *clean_rows]
        )
    )
    redacted = redact_secrets(docs)
    expected_text = 'é token = "[REDACTED]" and [REDACTED].'
    assert rows_of(redacted, "doc_id", "text") == [
        (1, expected_text),
        (1, expected_text),
        *clean_rows,
    ]
    assert redacted.columns == docs.columns
    assert rows_of(scan_secrets(redacted), "secrets") == [([],)] * 4
    assert scan_secrets(docs.limit(0)).collect() == []


def test_query_reports_regex_matches_for_every_document(spark, data_dir, tmp_path):
    texts = [text for (text,) in run_corpus_sql(data_dir, "SELECT text FROM documents")]
    texts += [*CASES, *EDGE_CASE_TEXTS, "token=token=abcdef secret:token:abcdefg"]
    corpus_from_texts(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = queries.secret_spans(spark, str(tmp_path))
    for row, text in zip(sorted(result.collect()), texts, strict=True):
        spans = base_spans(text or "")
        serialized_spans = [f"{kind}:{start}:{end}" for start, end, kind in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
        for kind in ("assign", "access", "hex"):
            assert row[f"n_{kind}"] == sum(span[2] == kind for span in spans)
    assert "Exchange" not in get_executed_plan(result)


def test_query_assignment_span_starts_at_key_name(spark, tmp_path):
    # In the second text, the key name's first letter is also the last character of the hex match.
    texts = [f'😀 Token = "{HEX}"', f"{HEX}apikey=abcdef", "pwd=token=letmein"]
    corpus_from_texts(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    regex_spans = ["assign:2:43,hex:11:43", "hex:0:33,assign:32:45", "assign:4:17"]
    assert [r.base_sha256 for r in rows] == [
        hashlib.sha256(s.encode()).hexdigest() for s in regex_spans
    ]
    weak_spans = ["weak:11:43", "weak:39:45", "weak:4:17"]
    assert [r.spans for r in rows] == [
        ",".join(spans) for spans in zip(regex_spans, weak_spans)
    ]
