"""Parser for extended suites, which add all rule types and tolerances to the basic JSON format.

``mostly`` is the fraction of checked rows that must pass, and ``min_value`` and ``max_value``
are inclusive bounds. Unrecognized rule arguments are ignored and reported by name.
"""

import json
import sys
from collections.abc import Callable
from decimal import Decimal
from fractions import Fraction

from assaylake.quality.rules import STATISTIC_TYPES, Rule, RuleType, Suite

_LIST_ARGUMENT = {
    RuleType.IN_SET: "value_set",
    RuleType.NOT_IN_SET: "value_set",
    RuleType.HAS_TYPE: "type_list",
}
_BOUNDED_TYPES = (RuleType.BETWEEN, RuleType.LENGTH_BETWEEN, *STATISTIC_TYPES)
# At this scale, a ratio times any row count is exact within Spark's maximum decimal precision.
_RATIO_DECIMALS = 15


class _InvalidRuleError(Exception):
    """Raised when a suite entry is not a valid rule."""


def parse_extended_suite(
    name: str, text: str, is_valid_regex: Callable[[str], bool]
) -> Suite:
    """Parse JSON text into a suite containing either its rules or its validation errors."""
    try:
        config = json.loads(text, parse_float=Decimal)
    except ValueError:
        config = None
    if not isinstance(config, dict):
        return Suite(name, problems=("the text is not a JSON object",))
    entries = config.get("expectations")
    rules, errors = [], []
    for rule_no, entry in enumerate(
        entries if isinstance(entries, list) else [], start=1
    ):
        type_name, kwargs = (
            _as_dict(entry).get(key) for key in ("expectation_type", "kwargs")
        )
        try:
            rules.append(_parse_rule(type_name, _as_dict(kwargs), is_valid_regex))
        except _InvalidRuleError as exc:
            errors.append(f"rule {rule_no} ({type_name}): {exc}")
    return Suite(name, problems=tuple(errors)) if errors else Suite(name, tuple(rules))


def _as_dict(value: object) -> dict:
    return value if isinstance(value, dict) else {}


def _parse_rule(
    type_name: object, kwargs: dict, is_valid_regex: Callable[[str], bool]
) -> Rule:
    if type_name not in list(RuleType):
        raise _InvalidRuleError("unknown type")
    rule_type = RuleType(type_name)
    unused_kwargs = dict(kwargs)

    def pop_argument(name: str, *types: type, required: bool = True):
        value = unused_kwargs.pop(name, None)
        if value is None and required:
            raise _InvalidRuleError(f"missing argument {name}")
        if value is not None and type(value) not in types:
            raise _InvalidRuleError(f"invalid argument {name}")
        return value

    def pop_number(name: str, minimum: float, maximum: float) -> Decimal | None:
        value = pop_argument(name, int, Decimal, required=False)
        if value is not None and not minimum <= value <= maximum:
            raise _InvalidRuleError(f"invalid argument {name}")
        return None if value is None else Decimal(value)

    column = None
    arguments = ()
    bounds = (None, None)
    mostly = None
    if rule_type is RuleType.UNIQUE_TOGETHER:
        if not (columns := _to_strings(pop_argument("column_list", list))):
            raise _InvalidRuleError("invalid argument column_list")
        column, arguments = columns[0], columns[1:]
    elif rule_type is not RuleType.ROW_COUNT:
        column = pop_argument("column", str)

    if rule_type in _LIST_ARGUMENT:
        arguments = _to_strings(pop_argument(_LIST_ARGUMENT[rule_type], list))
    elif rule_type in (RuleType.MATCHES, RuleType.NOT_MATCHES):
        arguments = (pop_argument("regex", str),)
        if not is_valid_regex(*arguments):
            raise _InvalidRuleError("invalid regex")
    elif rule_type in _BOUNDED_TYPES:
        max_float = sys.float_info.max
        limits = [
            pop_number(name, -max_float, max_float)
            for name in ("min_value", "max_value")
        ]
        if limits == [None, None]:
            raise _InvalidRuleError("missing argument min_value or max_value")
        bounds = tuple(None if limit is None else float(limit) for limit in limits)

    if rule_type not in STATISTIC_TYPES:
        mostly = pop_number("mostly", 0, 1)
    min_pass_ratio = Fraction(1 if mostly is None else round(mostly, _RATIO_DECIMALS))
    return Rule(
        rule_type,
        column,
        arguments,
        bounds,
        min_pass_ratio,
        tuple(sorted(unused_kwargs)),
    )


def _to_strings(items: list) -> tuple[str, ...]:
    """Convert the non-null items to strings for comparison with column values."""
    return tuple(
        json.dumps(item) if isinstance(item, bool) else str(item)
        for item in items
        if item is not None
    )
