"""Rule and lookup tables.

Rules (service names, usage groups, application aliases, resource name rules,
edge codes, the metric catalog) are small configuration tables kept in one
``lookup_rules`` table keyed by ``kind`` and ``priority``.  Operators fold
them into column expressions, so the rules reach the driver; the read is
size-checked so a mistaken fact table can never be pulled in this way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_RULES_PER_KIND = 5000


@dataclass(frozen=True)
class Rule:
    priority: int
    service: str | None
    pattern: str
    value: str
    unit: str | None = None


class RuleTableTooLarge(ValueError):
    pass


def rules_of(lookup_rules: DataFrame, kind: str, limit: int = MAX_RULES_PER_KIND) -> list[Rule]:
    """Rules of one kind in ascending priority; repeated rows count once."""
    rows = (
        lookup_rules.where(F.col("kind") == kind)
        .select("priority", "service", "pattern", "value", "unit")
        .distinct()
        .orderBy("priority", "pattern")
        .limit(limit + 1)
        .collect()
    )
    if len(rows) > limit:
        raise RuleTableTooLarge(f"more than {limit} rules of kind {kind!r}")
    return [Rule(r.priority, r.service, r.pattern, r.value, r.unit) for r in rows]


def rules_frame(lookup_rules: DataFrame, kind: str) -> DataFrame:
    """Rules of one kind as a DataFrame, for joins (service names, edge codes, catalog)."""
    return (
        lookup_rules.where(F.col("kind") == kind)
        .select("priority", "service", "pattern", "value", "unit")
        .dropDuplicates(["priority"])
    )
