"""Detect and redact credentials without a shuffle.

Three regexes flag assigned values, access keys and long hex strings regardless of their content.
In addition, every value in a credential context is segmented by a guess cost estimator. The result
separates passwords from placeholders, and guessable (``weak``) passwords from ``strong`` ones.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from assaylake.llm.guess_cost import COMMON_PASSWORDS, GuessCostEstimator, Segmentation
from assaylake.llm.texts import map_texts

KINDS = ["assign", "access", "hex", "weak", "strong"]
# About 10 billion guesses.
STRONG_BITS = 33

# Words used in place of real credentials in forms, templates and messages.
_PLACEHOLDER_WORDS = """
    your my the here enter insert new old api key token secret password value string example
    placeholder redacted hidden none null true false empty required optional missing invalid expired
""".split()

_IGNORE_CASE_FLAGS = re.ASCII | re.IGNORECASE
_ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Maps each kind to a regex that captures the secret, and the minimum secret length.
_PATTERNS = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, _IGNORE_CASE_FLAGS), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f]{24,})"), 24),
}
_SECRET_NAME_PATTERN = "(?:pass(?:word|wd|wort|phrase|code)|pwd|secret|token|(?:api|access|secret)[_-]?key)"
# Credential contexts: quoted or unquoted settings, CLI options, URL credentials and prose.
_CONTEXT_PATTERN = re.compile(
    rf"""{_SECRET_NAME_PATTERN}["']?[ \t]*+(?:=>|[:=])[ \t]*+(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"',;]++))
    | --{_SECRET_NAME_PATTERN}[ ]([^\s"',;-][^\s"',;]*+)
    | ://[^\s:/@]++:([^\s/@]++)@
    | {_SECRET_NAME_PATTERN}[ ]is[ ](?=[^\s\d]*+\d)([^\s"',;]*[^\s"',;.])""",
    _IGNORE_CASE_FLAGS | re.VERBOSE,
)
# Matches a superset of the texts matched above, and runs in Arrow's much faster regex engine.
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_NAME_PATTERN})|AKIA|[0-9a-f]{{24}}|://[^:/@]+:[^/@]+@"
)
_REFERENCE_PATTERN = re.compile(
    r"\$[A-Z_]+|[$%]?[{(<\[].*[})>\]]s?|[\w.]+[(\[].*", re.ASCII
)
_MIN_PASSWORD_LENGTH = 4
_SECRETS_TYPE = (
    "array<struct<kind string, start bigint, end bigint, bits double, reading string, "
    "match_start bigint>>"
)


class Secret(NamedTuple):
    """A detected secret's span in code points, end exclusive.

    Weak and strong passwords include their guess cost and segment patterns. Other kinds include
    the start of the full regex match, which for ``assign`` is the start of the key name.
    """

    kind: str
    start: int
    end: int
    bits: float | None = None
    reading: str | None = None
    match_start: int | None = None


def scan_secrets(
    docs: DataFrame, wordlist: Sequence[str] = COMMON_PASSWORDS
) -> DataFrame:
    """Add a ``secrets`` column with the spans found in each full text, sorted by start and kind.

    ``wordlist`` is the estimator's dictionary, most likely first. Spans of different kinds may
    overlap. Null or empty text yields an empty array. All rows, including duplicates, and all other
    columns are preserved. An existing ``secrets`` column is overwritten.
    """
    detected = _map_texts_with_secrets(
        lambda _, secrets: secrets, _SECRETS_TYPE, wordlist
    )
    return docs.withColumn("secrets", F.coalesce(detected, F.array()))


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    wordlist: Sequence[str] = COMMON_PASSWORDS,
) -> DataFrame:
    """Replace each secret, or each group of overlapping secrets, with ``mask``.

    Null texts and texts without secrets are unchanged. All rows and other columns are preserved.
    """

    def redact(text: str, secrets: list[Secret]) -> str:
        parts, cursor = [], 0
        for secret in secrets:
            if secret.start >= cursor:
                parts += [text[cursor : secret.start], mask]
            cursor = max(cursor, secret.end)
        return "".join(parts) + text[cursor:]

    return docs.withColumn(
        "text", F.coalesce(_map_texts_with_secrets(redact, "string", wordlist), "text")
    )


def find_secrets(text: str, estimator: GuessCostEstimator) -> list[Secret]:
    """Return the secrets in ``text``, sorted by start and then kind."""
    pattern_secrets = [
        Secret(kind, *match.span(1), match_start=match.start())
        for kind, (pattern, min_length) in _PATTERNS.items()
        for match in pattern.finditer(text)
        if len(match[1]) >= min_length
    ]
    secrets = [*pattern_secrets, *_find_passwords(text, estimator)]
    return sorted(secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind)))


def _find_passwords(text: str, estimator: GuessCostEstimator) -> Iterator[Secret]:
    for match in _CONTEXT_PATTERN.finditer(text):
        value = match[match.lastindex]
        if len(value) < _MIN_PASSWORD_LENGTH or _REFERENCE_PATTERN.fullmatch(value):
            continue
        segmentation = estimator.read(value)
        if not _is_placeholder(value, segmentation):
            kind = "strong" if segmentation.bits >= STRONG_BITS else "weak"
            patterns = " ".join(segment.pattern for segment in segmentation.segments)
            yield Secret(
                kind, *match.span(match.lastindex), segmentation.bits, patterns
            )


def _is_placeholder(value: str, segmentation: Segmentation) -> bool:
    """Check whether the value contains only placeholder words, separators and mask characters."""
    parts = (
        value[segment.start : segment.end].lower() for segment in segmentation.segments
    )
    return all(part in _PLACEHOLDER_WORDS or not part.strip("x*._- ") for part in parts)


def _map_texts_with_secrets(
    func: Callable[[str, list[Secret]], object],
    result_type: str,
    wordlist: Sequence[str],
) -> Column:
    """Apply ``func`` to each text and its secrets, returning null for texts without secrets."""
    estimator = GuessCostEstimator([*wordlist, *_PLACEHOLDER_WORDS])
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def scan_batch(texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(is_candidate):
            text = texts[row].as_py()
            if secrets := find_secrets(text, estimator):
                results[row] = func(text, secrets)
        return pa.array(results, arrow_type)

    return map_texts(scan_batch, result_type)
