"""Validation rules: named predicates that drop rows or only count them.

A rule is a name, a predicate (SQL text, a ``Column`` or a function
returning one) and an action,
``drop`` or ``warn``. A NULL predicate is a violation. Dropping is a filter on
the conjunction of the drop rules; warnings attach an ``Observation`` to the
plan, so the counts are gathered by the same scan that produces the rows,
in batch and in streaming queries alike.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, functions as F

DROP = "drop"
WARN = "warn"

# Observation names must be unique within one plan.
_OBSERVATION_IDS = itertools.count()


@dataclass(frozen=True)
class Rule:
    """A named predicate: SQL text, a ``Column``, or a function returning one."""

    name: str
    predicate: object
    action: str = DROP

    def column(self) -> Column:
        p = self.predicate
        if isinstance(p, str):
            p = F.expr(p)
        elif callable(p) and not isinstance(p, Column):
            p = p()
        return F.coalesce(p, F.lit(False))


def passes_all(rules) -> Column:
    """True when a row passes every rule (NULL predicates fail)."""
    cond = F.lit(True)
    for rule in rules:
        cond = cond & rule.column()
    return cond


def expect_or_drop(df: DataFrame, rules) -> DataFrame:
    """Keep the rows that pass every rule."""
    rules = [r for r in rules if r.action == DROP]
    return df.filter(passes_all(rules)) if rules else df


def violation_metrics(rules) -> list[Column]:
    """One ``count_if`` of violations per rule, named after the rule."""
    return [F.count_if(~r.column()).alias(r.name) for r in rules]


def expect_or_warn(df: DataFrame, rules, name: str = "warnings") -> tuple[DataFrame, Observation]:
    """Keep every row; count the violations of each rule while the query runs.

    Returns the observed DataFrame and the ``Observation`` whose ``get``
    holds ``{rule name: violations}`` once an action has run.
    """
    observation = Observation(f"{name}_{next(_OBSERVATION_IDS)}")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"), *violation_metrics(rules))
    return observed, observation


def apply_rules(df: DataFrame, rules, name: str = "rules",
                observe: bool = False) -> tuple[DataFrame, Observation | None]:
    """Drop rows by the drop rules; with ``observe``, count every rule's violations too.

    Each ``Observation`` registers a listener on the session until its query
    runs, so counts are observed only where a job reports them.
    """
    if not observe:
        return expect_or_drop(df, rules), None
    observed, observation = expect_or_warn(df, rules, name)
    return expect_or_drop(observed, rules), observation


def rule_counts(df: DataFrame, rules, table_name: str) -> DataFrame:
    """Checked, passed and failed rows per rule, in one aggregation pass."""
    aggs = [F.count(F.lit(1)).alias("__checked")]
    aggs += [F.count_if(r.column()).alias(f"__pass_{i}") for i, r in enumerate(rules)]
    wide = df.agg(*aggs)
    stack = ", ".join(
        f"'{r.name}', '{r.action}', `__pass_{i}`" for i, r in enumerate(rules))
    return wide.selectExpr(
        f"'{table_name}' AS table_name",
        f"stack({len(rules)}, {stack}) AS (rule_name, action, passed)",
        "__checked AS checked",
    ).select(
        "table_name", "rule_name", "action", "checked", "passed",
        (F.col("checked") - F.col("passed")).alias("failed"),
    )
