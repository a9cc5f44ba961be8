"""Feature specifications: frozen dataclasses that can also be read from TOML.

A spec names the entity keys, an optional date range with a daily decay, and
one or more calculators. A calculator divides an entity's rows by one
dimension (a column, or equal-width bins of a numeric column) and computes
tasks; each task sums one measure per cell and summarises the cell sums with
one statistic.

TOML layout::

    [Group]
        db = "shop"                 # optional catalog database
        table = "user_click_order"  # optional catalog table
        column = ["userid"]         # entity key(s)
    [Range]
        column = "data_dt"
        end = "2026-07-31"          # exclusive lower bound, compared by day
        factor = 0.9                # daily decay; 1.0 or more means none
        as_of = "2026-08-29"        # day of weight 1; default yesterday
    [[Calculator]]
        dimension = "category"
        name = "category"           # optional, defaults to the dimension
        split = "10"                # optional; turns equal-width binning on
        bins = 10                   # optional number of bins
        [[Calculator.task]]
            column = "click"
            name = "category_click_count"
            stat = "sum"            # sum, mean, cells, rate, concat, percentile
"""

from __future__ import annotations

import datetime as dt
import tomllib
from dataclasses import dataclass, field
from fractions import Fraction

STATS = ("sum", "mean", "cells", "rate", "concat", "percentile")

DECILES: tuple[Fraction, ...] = tuple(Fraction(k, 10) for k in range(1, 11))


def exact_probabilities(values) -> tuple[Fraction, ...]:
    """Probabilities as exact fractions, read from their decimal text."""
    out = tuple(v if isinstance(v, Fraction) else Fraction(str(v)) for v in values)
    for p in out:
        if not 0 < p <= 1:
            raise ValueError(f"percentile probability {p} is outside (0, 1]")
    return out


@dataclass(frozen=True)
class Task:
    """One output feature: a statistic over the cell sums of one measure."""

    name: str
    column: str
    stat: str
    probabilities: tuple[Fraction, ...] = DECILES

    def __post_init__(self):
        object.__setattr__(self, "probabilities", exact_probabilities(self.probabilities))


@dataclass(frozen=True)
class Calculator:
    """One dimension and the tasks computed over its cells."""

    dimension: str
    tasks: tuple[Task, ...]
    name: str | None = None
    binned: bool = False
    bins: int = 10

    @property
    def label(self) -> str:
        return self.name or self.dimension

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(t.column for t in self.tasks))


@dataclass(frozen=True)
class DateRange:
    """Rows whose ``column`` falls on a day after ``after``; optional decay."""

    column: str
    after: str
    factor: float = 1.0
    as_of: str | None = None

    @property
    def decays(self) -> bool:
        return self.factor < 1.0

    def as_of_day(self) -> dt.date:
        if self.as_of is not None:
            return dt.date.fromisoformat(self.as_of)
        return dt.date.today() - dt.timedelta(days=1)


@dataclass(frozen=True)
class FeatureSpec:
    keys: tuple[str, ...]
    calculators: tuple[Calculator, ...]
    range: DateRange | None = None
    table: str | None = None
    db: str | None = None
    extra: dict = field(default_factory=dict, compare=False)

    def validate(self) -> "FeatureSpec":
        if not self.keys:
            raise ValueError("a spec needs at least one entity key")
        if not self.calculators:
            raise ValueError("a spec needs at least one calculator")
        labels = [c.label for c in self.calculators]
        dup = {x for x in labels if labels.count(x) > 1}
        if dup:
            raise ValueError(f"calculator names repeat: {sorted(dup)}; give each a distinct name")
        for c in self.calculators:
            if not c.tasks:
                raise ValueError(f"calculator {c.label!r} has no task")
            if c.bins < 1:
                raise ValueError(f"calculator {c.label!r} needs at least one bin")
            names = [t.name for t in c.tasks]
            dup = {x for x in names if names.count(x) > 1}
            if dup:
                raise ValueError(f"calculator {c.label!r} repeats task names {sorted(dup)}")
            for t in c.tasks:
                if t.stat not in STATS:
                    raise ValueError(
                        f"task {t.name!r} of calculator {c.label!r} has unknown stat {t.stat!r}; "
                        f"known: {', '.join(STATS)}")
                if t.name in self.keys:
                    raise ValueError(f"task name {t.name!r} clashes with an entity key")
        if self.range is not None:
            if self.range.factor <= 0:
                raise ValueError("the decay factor must be positive")
            dt.date.fromisoformat(self.range.after)
            if self.range.as_of is not None:
                dt.date.fromisoformat(self.range.as_of)
        return self

    def columns(self) -> list[str]:
        """Key, range, dimension and measure columns, each once, in that order."""
        cols = list(self.keys)
        if self.range is not None:
            cols.append(self.range.column)
        for c in self.calculators:
            cols.append(c.dimension)
            cols.extend(c.measures)
        return list(dict.fromkeys(cols))

    @classmethod
    def from_dict(cls, d: dict) -> "FeatureSpec":
        group = d.get("Group", {})
        keys = group.get("column", [])
        if isinstance(keys, str):
            keys = [k.strip() for k in keys.split(",") if k.strip()]
        rng = None
        if "Range" in d:
            r = d["Range"]
            rng = DateRange(column=r["column"], after=str(r["end"]),
                            factor=float(r.get("factor", 1.0)),
                            as_of=str(r["as_of"]) if "as_of" in r else None)
        calcs = []
        for c in d.get("Calculator", []):
            tasks = tuple(
                Task(name=t["name"], column=t["column"], stat=t["stat"],
                     probabilities=tuple(t.get("probabilities", DECILES)))
                for t in c.get("task", []))
            calcs.append(Calculator(dimension=c["dimension"], tasks=tasks, name=c.get("name"),
                                    binned="split" in c or bool(c.get("binned", False)),
                                    bins=int(c.get("bins", 10))))
        return cls(keys=tuple(keys), calculators=tuple(calcs), range=rng,
                   table=group.get("table"), db=group.get("db")).validate()

    @classmethod
    def from_toml(cls, text: str) -> "FeatureSpec":
        return cls.from_dict(tomllib.loads(text))
