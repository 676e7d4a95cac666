"""Data quality rules: count violations per batch or flag the violating rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NullType

from loadbay.errors import ValidationError, reported_as
from loadbay.folders import Materializer, materialize
from loadbay.frames import union_all
from loadbay.functions.columns import (
    column,
    columns,
    matching_labels,
    normalize_column_list,
)
from loadbay.operators.joins import lookup

Validation = Mapping[str, Any]

_RULE_KINDS = {"non_null", "unique", "custom"}


@dataclass(frozen=True)
class Rule:
    """A data quality check. If `key` is set it must be unique; otherwise `condition` must never be false."""

    number: int
    kind: str
    subject: str
    condition: Column | None = None
    key: tuple[str, ...] = ()


def parse_rules(validations: Sequence[Validation]) -> list[Rule]:
    """Parse a spec's `validations` into rules numbered from 1.

    Each entry has an optional `name` for reports and one or more of the following, numbered in this order:

    - `non_null: [columns]`, one rule per column. NaN and empty strings aren't null.
    - `unique: [columns]`, one composite key, with nulls treated as equal.
    - `custom: condition`, a SQL expression. As in a CHECK constraint, a null result passes.
    """
    rules: list[Rule] = []
    for entry in validations:
        kinds = entry.keys() - {"name"} if isinstance(entry, Mapping) else set()
        if not kinds or not kinds <= _RULE_KINDS:
            raise ValidationError(
                f"a rule must be non_null, unique or custom, not {entry}"
            )
        for name in normalize_column_list(entry.get("non_null")):
            rules.append(
                Rule(
                    len(rules) + 1, "non_null", name, condition=column(name).isNotNull()
                )
            )
        if key := normalize_column_list(entry.get("unique")):
            rules.append(
                Rule(
                    len(rules) + 1, "unique", entry.get("name", ",".join(key)), key=key
                )
            )
        if "custom" in entry:
            sql = str(entry["custom"])
            rules.append(
                Rule(
                    len(rules) + 1,
                    "custom",
                    entry.get("name", sql),
                    condition=F.expr(sql),
                )
            )
    return rules


def get_custom_conditions(validations: Sequence[Validation]) -> list[str]:
    return [str(entry["custom"]) for entry in validations if "custom" in entry]


def _result_column_name(rule: Rule) -> str:
    return f"_rule_{rule.number}"


def _with_rule_results(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one column per rule containing the result of its condition."""
    evaluated_df = df.withColumns(
        {_result_column_name(rule): rule.condition for rule in rules}
    )
    for rule in rules:
        if not isinstance(
            evaluated_df.schema[_result_column_name(rule)].dataType,
            BooleanType | NullType,
        ):
            raise ValidationError(
                f"rule {rule.number} ({rule.subject}) isn't a condition"
            )
    return evaluated_df


def _finding(
    rule: Rule, violation_count: Column, row_count: Column, null_count: Column
) -> Column:
    return F.struct(
        F.lit(rule.number).alias("rule_no"),
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.subject).alias("subject"),
        violation_count.alias("violations"),
        row_count.alias("rows_involved"),
        null_count.cast("bigint").alias("undecided"),
    )


def _condition_findings(
    df: DataFrame, rules: Sequence[Rule], by: Sequence[str]
) -> DataFrame:
    findings = []
    for rule in rules:
        result = F.col(_result_column_name(rule))
        violation_count = F.count_if(~result)
        findings.append(
            _finding(
                rule, violation_count, violation_count, F.count_if(result.isNull())
            )
        )
    return (
        _with_rule_results(df, rules)
        .groupBy(*columns(by))
        .agg(F.array(*findings).alias("_findings"))
    )


def _batch_key(rule: Rule, by: Sequence[str]) -> list[str]:
    return list({name.lower(): name for name in (*rule.key, *by)}.values())


def _count_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    return df.groupBy(*columns(key)).agg(F.count("*").alias("_copies"))


def _unique_findings(df: DataFrame, rule: Rule, by: Sequence[str]) -> DataFrame:
    is_duplicate = F.col("_copies") > 1
    duplicate_row_count = F.coalesce(
        F.sum(F.when(is_duplicate, F.col("_copies"))), F.lit(0)
    )
    finding = _finding(rule, F.count_if(is_duplicate), duplicate_row_count, F.lit(0))
    return (
        _count_by_key(df, _batch_key(rule, by))
        .groupBy(*columns(by))
        .agg(F.array(finding).alias("_findings"))
    )


def rule_report(
    df: DataFrame, validations: Sequence[Validation], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per rule and batch, where the `by` columns identify the batches in `df`.

    `violations` counts failing rows, or duplicate keys for a unique rule, and `rows_involved` counts the affected
    rows. `undecided` counts null condition results. All conditions share one scan, and each unique key needs
    one pre-aggregated shuffle of its own columns, regardless of the number of batches.
    """
    with reported_as(ValidationError, "a rule can't be resolved"):
        rules = parse_rules(validations)
        if not rules:
            raise ValidationError("a report needs at least one rule")
        findings = [_unique_findings(df, rule, by) for rule in rules if rule.key]
        if condition_rules := [rule for rule in rules if not rule.key]:
            findings.append(_condition_findings(df, condition_rules, by))
    report_df = union_all(findings).select(*columns(by), F.inline("_findings"))
    return report_df.withColumn("passed", F.col("violations") == 0)


def mark_blocking(report_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add a `blocks` column to a rule report that is true for the first failing rule of each batch."""
    first_failing = F.min(F.when(~F.col("passed"), F.col("rule_no"))).over(
        Window.partitionBy(*columns(by))
    )
    return report_df.withColumn("blocks", F.col("rule_no").eqNullSafe(first_failing))


def _collect_failures(
    df: DataFrame, validations: Sequence[Validation], by: Sequence[str]
) -> list[Row]:
    """Collect the failing rows of the rule report in rule order, at most one per rule and batch."""
    with reported_as(ValidationError, "the rules couldn't be evaluated"):
        if not parse_rules(validations):
            return []
        report = rule_report(df, validations, by).collect()
    return sorted(
        (finding for finding in report if not finding.passed),
        key=lambda finding: finding.rule_no,
    )


def _format_failure(failure: Row) -> str:
    unit = "repeated keys" if failure.kind == "unique" else "rows"
    return f"rule {failure.rule_no} ({failure.kind}: {failure.subject}) is broken by {failure.violations} {unit}"


def require_rules(df: DataFrame, validations: Sequence[Validation]) -> None:
    """Validate a single batch and raise `ValidationError` for its first failing rule."""
    if failures := _collect_failures(df, validations, ()):
        raise ValidationError(_format_failure(failures[0]))


def find_rejected_batches(
    df: DataFrame, validations: Sequence[Validation], batch_column: str
) -> dict[Any, str]:
    """Validate multiple batches at once and map each failing batch to its first failing rule and violation count."""
    rejected: dict[Any, str] = {}
    for failure in _collect_failures(df, validations, [batch_column]):
        rejected.setdefault(failure[batch_column], _format_failure(failure))
    return rejected


def mark_rule_violations(
    df: DataFrame,
    validations: Sequence[Validation],
    materializer: Materializer = materialize,
) -> DataFrame:
    """Add a `reasons` column listing the kind of each rule that the row violates, in rule order.

    Every row with a duplicate key violates a unique rule, including the first. Duplicate keys are materialized
    with `materializer` so that Spark knows their size and can avoid shuffling `df` if there are few of them.
    """
    with reported_as(ValidationError, "a rule can't be resolved"):
        rules = parse_rules(validations)
        evaluated_df = _with_rule_results(df, [rule for rule in rules if not rule.key])
        for rule in (rule for rule in rules if rule.key):
            key = _batch_key(rule, by=())
            duplicate_keys_df = _count_by_key(df, key).filter(F.col("_copies") > 1)
            violations_df = duplicate_keys_df.select(
                *columns(key), F.lit(False).alias(_result_column_name(rule))
            )
            evaluated_df = lookup(
                evaluated_df, materializer(violations_df), key, nulls_match=True
            )
    reasons = matching_labels(
        (rule.kind, ~F.col(_result_column_name(rule))) for rule in rules
    )
    return evaluated_df.select(*columns(df.columns), reasons.alias("reasons"))
