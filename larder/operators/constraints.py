"""Relational constraints, checked as queries because Parquet tables cannot enforce them."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from larder.functions.literals import quote, quote_all
from larder.operators.columns import union_by_name, aggregate_by


class ConstraintViolation(ValueError):
    """Raised to prevent publishing tables that violate their constraints."""


@dataclass(frozen=True)
class Check:
    """Row-level constraint, violated by each row where the SQL condition ``broken`` is true."""

    name: str
    broken: str


@dataclass(frozen=True)
class Unique:
    """Constraint violated by each row that duplicates an earlier non-null value of ``column``."""

    name: str
    column: str


@dataclass(frozen=True)
class ForeignKey:
    """Constraint violated by each row whose non-null ``column`` is not in ``parent[column]``."""

    name: str
    column: str
    parent: DataFrame


Rule = Check | Unique | ForeignKey


def not_null(column: str) -> Check:
    """Require the column to be non-null."""
    return Check(f"{column}_not_null", f"{column} IS NULL")


def max_length(column: str, max_chars: int) -> Check:
    """Limit the column to ``max_chars`` code points."""
    return Check(f"{column}_length", f"length({column}) > {max_chars}")


def one_of(column: str, allowed_values: Iterable[str]) -> Check:
    """Require the column to be non-null and one of ``allowed_values``."""
    return Check(
        f"{column}_exists", f"({column} IN ({quote_all(allowed_values)})) IS NOT TRUE"
    )


def unique(column: str) -> Unique:
    """Require the column's non-null values to be unique."""
    return Unique(f"{column}_unique", column)


def count_violations(
    tables: Mapping[str, tuple[DataFrame, Sequence[Rule]]],
) -> DataFrame:
    """Return ``rows_checked`` and ``violations`` for each ``table_name`` and ``rule``.

    Each rule has a subject: a key column, or the list of checks that a row fails. The values of
    all subjects are counted in one aggregation, where partial aggregation reduces a hot key to one
    row per task.
    """
    table_rules = [
        (name, rule) for name, (_, rules) in tables.items() for rule in rules
    ]
    subjects = list(
        dict.fromkeys(_get_rule_subject(*table_rule) for table_rule in table_rules)
    )
    values = union_by_name(
        _extract_subject_values(name, *table, subjects)
        for name, table in tables.items()
    )
    value_counts = aggregate_by(
        values,
        ["subject", "number", "text"],
        "sum(own) AS copies",
        "min(own) = 0 AS known",
    )
    count_exprs = (
        _violation_counts_sql(name, rule, subjects.index(_get_rule_subject(name, rule)))
        for name, rule in table_rules
    )
    return value_counts.selectExpr(f"inline(array({', '.join(count_exprs)}))")


def enforce_constraints(tables: Mapping[str, tuple[DataFrame, Sequence[Rule]]]) -> None:
    """Raise ``ConstraintViolation`` if any of the named tables violates one of its rules."""
    counts = count_violations(tables).collect()
    _raise_on_violations(
        {f"{row.table_name}.{row.rule}": row.violations for row in counts}
    )


@contextmanager
def checking(
    table: str, frame: DataFrame, checks: Sequence[Check]
) -> Iterator[DataFrame]:
    """Yield an observed DataFrame and enforce its row-level checks on exit.

    The ``with`` block must write the yielded DataFrame once to populate the violation counts.
    """
    observation = Observation()
    counts = (F.expr(f"count_if({check.broken})").alias(check.name) for check in checks)
    yield frame.observe(observation, *counts)
    _raise_on_violations(
        {f"{table}.{rule}": violations for rule, violations in observation.get.items()}
    )


def _raise_on_violations(violations: Mapping[str, int]) -> None:
    if failed_rules := [
        f"{rule} ({count} rows)" for rule, count in violations.items() if count
    ]:
        raise ConstraintViolation(f"Broken constraints: {', '.join(failed_rules)}")


def _get_rule_subject(table: str, rule: Rule) -> tuple[str, str | None]:
    return table, None if isinstance(rule, Check) else rule.column


def _violation_counts_sql(table: str, rule: Rule, subject_index: int) -> str:
    has_value = "(number IS NOT NULL OR text IS NOT NULL)"
    violation_exprs = {
        Check: f"if(find_in_set({quote(rule.name)}, text) > 0, copies, 0)",
        Unique: f"if({has_value}, greatest(copies - 1, 0), 0)",
        ForeignKey: f"if({has_value} AND NOT known, copies, 0)",
    }
    return f"""struct(
        {quote(table)} AS table_name, {quote(rule.name)} AS rule,
        nvl(sum(if(subject = {subject_index}, copies, 0)), 0) AS rows_checked,
        nvl(sum(if(subject = {subject_index}, {violation_exprs[type(rule)]}, 0)), 0) AS violations)"""


def _extract_subject_values(
    table: str, frame: DataFrame, rules: Sequence[Rule], subjects: list[tuple]
) -> DataFrame:
    """Unpivot subject values in one scan (``own`` = 1) and append parent keys (``own`` = 0)."""
    failures = [
        f"if({r.broken}, {quote(r.name)}, NULL)" for r in rules if isinstance(r, Check)
    ]

    def build_stack_row(rule: Rule) -> str:
        if isinstance(rule, Check):
            value = f"bigint(NULL), concat_ws(',', {', '.join(failures)})"
        elif isinstance(frame.schema[rule.column].dataType, IntegralType):
            value = f"bigint({rule.column}), string(NULL)"
        else:
            value = f"bigint(NULL), string({rule.column})"
        return f"{subjects.index(_get_rule_subject(table, rule))}, {value}"

    def unpivot(source: DataFrame, stack_rows: set[str], own_flag: int) -> DataFrame:
        stack_expr = f"stack({len(stack_rows)}, {', '.join(sorted(stack_rows))}) AS (subject, number, text)"
        return source.selectExpr(stack_expr, f"{own_flag} AS own")

    parent_keys = (
        unpivot(r.parent, {build_stack_row(r)}, 0)
        for r in rules
        if isinstance(r, ForeignKey)
    )
    return union_by_name(
        [unpivot(frame, set(map(build_stack_row, rules)), 1), *parent_keys]
    )
