"""Rule-based labelling, where the first matching rule in an ordered list sets the label."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """A condition and the label assigned to rows that match it."""

    condition: Column
    label: int


def label_by_rules(rules: Sequence[Rule], default: int | None = 0) -> Column:
    """Return the label of the first matching rule, or ``default`` if none match."""
    return F.coalesce(
        *(F.when(rule.condition, rule.label) for rule in rules), F.lit(default)
    )


def first_matching_rule_number(rules: Sequence[Rule]) -> Column:
    """Return the 1-based index of the first matching rule, or ``len(rules) + 1`` if none match."""
    numbered_rules = [
        Rule(rule.condition, number) for number, rule in enumerate(rules, start=1)
    ]
    return label_by_rules(numbered_rules, default=len(rules) + 1)
