"""Checks declared as data: a list of rules for any table, and the rows that break them.

Rules about single rows are marked in one pass. Rules about the whole table are added up together with
the marks in a second one. Only unique keys and coverage need a pass for each key or period column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketscope.session import store

ROW_KINDS = ("not_null", "not_blank", "not_negative", "in_range", "allowed", "unique")
TABLE_KINDS = ("has_rows", "positive_total", "rows_exist", "coverage", "same_row_count")
_MARKS = "_broken_rules"


@dataclass(frozen=True)
class Rule:
    """One check. What it reads depends on ``kind``:

    - ``not_null``, ``not_blank``, ``not_negative``: no value of ``columns`` is NULL, NULL or blank, below 0;
    - ``in_range``: values of ``columns`` lie between ``least`` and ``most``;
    - ``allowed``: values of ``columns`` are among ``values``;
    - ``unique``: no two rows agree in all ``columns`` (NULL equals NULL);
    - ``has_rows``: there is a row; ``rows_exist``: there is one for which the SQL condition ``where`` is true;
    - ``positive_total``: the sum of each of ``columns`` is above 0;
    - ``coverage``: at least ``least`` different values of ``columns``, in the greatest ``period`` if one is given;
    - ``same_row_count``: as many rows as the table named ``other``.

    NULL values break only ``not_null`` and ``not_blank``.
    """

    name: str
    kind: str
    columns: tuple[str, ...] = ()
    least: float | None = None
    most: float | None = None
    values: tuple = ()
    period: str | None = None
    where: str | None = None
    other: str | None = None

    def __post_init__(self):
        needed = {
            "has_rows": (), "rows_exist": ("where",), "same_row_count": ("other",), "in_range": ("columns", "least", "most"),
            "allowed": ("columns", "values"), "coverage": ("columns", "least")}
        if self.kind not in ROW_KINDS + TABLE_KINDS:
            raise ValueError(f"rule {self.name}: unknown kind {self.kind}; kinds are {', '.join(ROW_KINDS + TABLE_KINDS)}")
        missing = [part for part in needed.get(self.kind, ("columns",)) if getattr(self, part) in (None, ())]
        if missing:
            raise ValueError(f"rule {self.name} of kind {self.kind} needs {', '.join(missing)}")

    def broken(self) -> Column:
        """Whether a row breaks this rule about single rows; never NULL."""
        tests = {
            "not_null": lambda c: c.isNull(),
            "not_blank": lambda c: c.isNull() | (F.trim(c) == ""),
            "not_negative": lambda c: c < 0,
            "in_range": lambda c: (c < self.least) | (c > self.most),
            "allowed": lambda c: ~c.isin(*self.values),
        }
        return reduce(Column.__or__, [F.coalesce(tests[self.kind](F.col(c)), F.lit(False)) for c in self.columns])


def _marked(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """``df`` with the names of the rules that each row breaks."""
    marks = []
    for k, rule in enumerate(r for r in rules if r.kind in ROW_KINDS):
        if rule.kind != "unique":
            marks.append(F.when(rule.broken(), rule.name))
            continue
        twice = df.groupBy(*rule.columns).count().where("count > 1").select(*[F.col(c).alias(f"_key{k}_{i}") for i, c in enumerate(rule.columns)], F.lit(True).alias(f"_twice{k}"))
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_key{k}_{i}")) for i, c in enumerate(rule.columns)])
        df = df.join(twice, same, "left").drop(*[f"_key{k}_{i}" for i in range(len(rule.columns))])
        marks.append(F.when(F.col(f"_twice{k}"), rule.name))
    names = F.array_compact(F.array(*marks)) if marks else F.array().cast("array<string>")
    return df.withColumn(_MARKS, names).drop(*[c for c in df.columns if c.startswith("_twice")])


def run_rules(df: DataFrame, rules: Sequence[Rule], others: Mapping[str, DataFrame] | None = None) -> tuple[list[tuple], DataFrame]:
    """Check ``df``: (name, 'PASS' or 'FAIL', rows that break it) for each rule, and the failing rows.

    Failing rows come once for each rule they break, named in ``check_name``. Rules about the whole table have
    no failing rows; their number is None. A failed check never raises. ``others`` holds the tables
    that ``same_row_count`` names.
    """
    if len({r.name for r in rules}) < len(rules):
        raise ValueError("rules must have different names")
    marked = store(_marked(df, rules), "checked")
    sums = {"rows": F.count(F.lit(1))}
    for k, rule in enumerate(rules):
        if rule.kind in ROW_KINDS:
            sums[f"r{k}"] = F.count_if(F.array_contains(_MARKS, rule.name))
        elif rule.kind == "positive_total":
            sums[f"r{k}"] = F.least(*[F.coalesce(F.sum(c), F.lit(0)) for c in rule.columns], F.coalesce(F.sum(rule.columns[0]), F.lit(0)))
        elif rule.kind == "rows_exist":
            sums[f"r{k}"] = F.count_if(F.expr(rule.where))
        elif rule.kind == "coverage" and not rule.period:
            sums[f"r{k}"] = F.count_distinct(*rule.columns)
    seen = marked.agg(*[value.alias(name) for name, value in sums.items()]).first()
    results = []
    for k, rule in enumerate(rules):
        if rule.kind in ROW_KINDS:
            results.append((rule.name, "FAIL" if seen[f"r{k}"] else "PASS", seen[f"r{k}"]))
            continue
        if rule.kind == "has_rows":
            passed = seen["rows"] > 0
        elif rule.kind == "same_row_count":
            passed = seen["rows"] == (others or {})[rule.other].count()
        elif rule.kind == "coverage":
            passed = (_latest_coverage(marked, rule) if rule.period else seen[f"r{k}"]) >= rule.least
        else:
            passed = seen[f"r{k}"] > 0
        results.append((rule.name, "PASS" if passed else "FAIL", None))
    return results, marked.select(F.explode(_MARKS).alias("check_name"), *df.columns)


def _latest_coverage(df: DataFrame, rule: Rule) -> int:
    by_period = df.where(F.col(rule.period).isNotNull()).groupBy(rule.period).agg(F.count_distinct(*rule.columns).alias("n"))
    return by_period.agg(F.max_by("n", rule.period)).first()[0] or 0
