"""Rule-based validation: whole-value mappings, numeric ranges and allowed
values, read from a spec table.

Specs are configuration, a handful of rows per table, so they are read to
the driver and turned into column expressions. A row is checked against every
rule in ``rule_id`` order in a single pass: each rule sees its column as the
rules before it left it, and the first rule a row fails is recorded, which
equals filtering rule by rule. The expressions grow in proportion to the rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillfold.functions.numbers import to_number

REJECTED_BY = "rejected_by"


@dataclass(frozen=True)
class Rule:
    rule_id: int
    column: str
    mapping: tuple[tuple[str, str], ...] | None = None
    min_value: float | None = None
    max_value: float | None = None
    allowed: tuple[str, ...] | None = None


def load_rules(specs: DataFrame, target_table: str) -> list[Rule]:
    """Rules of one target table in ``rule_id`` order."""
    rows = specs.where(F.col("target_table") == target_table).orderBy("rule_id").collect()
    rules = []
    for r in rows:
        mapping = None
        if r["mapping"] is not None:
            mapping = tuple((m["from_value"], m["to_value"]) for m in r["mapping"])
        allowed = None if r["allowed_values"] is None else tuple(r["allowed_values"])
        rules.append(Rule(int(r["rule_id"]), r["column_name"], mapping, r["min_value"], r["max_value"], allowed))
    return rules


@dataclass
class _RuledColumn:
    """What the rules seen so far make of a column: whole values replaced, then
    perhaps read as a number."""

    column: Column
    dtype: T.DataType
    replaced: dict[str, str]
    numeric: bool = False

    def replace(self, mapping: Sequence[tuple[str, str]]) -> None:
        """Add a whole-value, case-sensitive mapping; only text can match. The
        first entry for a value counts, and earlier replacements are mapped on."""
        if self.numeric or not isinstance(self.dtype, T.StringType):
            return
        new = dict(reversed(mapping))
        self.replaced = new | {src: new.get(dst, dst) for src, dst in self.replaced.items()}

    def value(self) -> Column:
        value = self.column
        if self.replaced:
            cases = iter(self.replaced.items())
            src, dst = next(cases)
            found = F.when(value == F.lit(src), F.lit(dst))
            for src, dst in cases:
                found = found.when(value == F.lit(src), F.lit(dst))
            value = found.otherwise(value)
        return to_number(value, self.dtype) if self.numeric else value


def check_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """All rows, with rule columns rewritten and ``rejected_by`` set to the
    first failing rule (null when the row passes every rule)."""
    ruled = {f.name: _RuledColumn(F.col(f.name), f.dataType, {}) for f in df.schema.fields}
    failures = []
    for rule in rules:
        if rule.column not in ruled:
            continue
        column = ruled[rule.column]
        fails = []
        if rule.mapping:
            column.replace(rule.mapping)
        if rule.min_value is not None or rule.max_value is not None:
            column.numeric = True
            number = column.value()
            low = F.lit(float("-inf") if rule.min_value is None else float(rule.min_value))
            high = F.lit(float("inf") if rule.max_value is None else float(rule.max_value))
            fails.append(~F.coalesce(number.between(low, high), F.lit(False)))
        if rule.allowed is not None:
            allowed = sorted({a.lower() for a in rule.allowed})
            text = F.lower(F.coalesce(column.value().cast("string"), F.lit("")))
            fails.append(~text.isin(allowed))
        failures += [F.when(f, F.lit(rule.rule_id).cast("long")) for f in fails]
    rejected = F.coalesce(*failures, F.lit(None).cast("long"))
    return df.select(*[ruled[c].value().alias(c) for c in df.columns], rejected.alias(REJECTED_BY))


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Rows that pass every rule, with rule columns rewritten."""
    return check_rules(df, rules).where(F.col(REJECTED_BY).isNull()).drop(REJECTED_BY)


def rule_mapping(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Only the mappings of ``rules``; no row is dropped."""
    return apply_rules(df, [Rule(r.rule_id, r.column, mapping=r.mapping) for r in rules if r.mapping])


def rule_range(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Only the numeric ranges of ``rules``."""
    return apply_rules(
        df,
        [
            Rule(r.rule_id, r.column, min_value=r.min_value, max_value=r.max_value)
            for r in rules
            if r.min_value is not None or r.max_value is not None
        ],
    )


def rule_allowed_values(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Only the allowed-value lists of ``rules``."""
    return apply_rules(df, [Rule(r.rule_id, r.column, allowed=r.allowed) for r in rules if r.allowed is not None])
