"""A table with one current row per key that many small changes can update, in plain Parquet folders.

Each step (a day, a micro-batch) writes the rows it changed to a folder of its own.
After every COMPACT_AFTER steps all current rows are written to a new base folder.
Spark marks a folder as complete when its last file is in place, and readers only
look at complete ones: at the newest base and the changes since. So a table switches
from one state to the next at once, and a step that fails leaves it as it was.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

COMPACT_AFTER = 8


class CurrentTable:
    """The table in ``path``, keyed by ``keys``. One writer at a time; any number of readers.

    Change sets and bases are removed once a later base has replaced them and
    been replaced itself, if this object has written them. Those of earlier
    runs stay until whoever owns the folder clears it.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str]):
        self.spark, self.path, self.keys = spark, path.rstrip("/"), keys
        self.written: list[tuple[str, int]] = []

    def _folder(self, kind: str, step: int) -> str:
        return f"{self.path}/{kind}/step={step}"

    def _files(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target.getFileSystem(self.spark._jsc.hadoopConfiguration()), target

    def steps(self, kind: str) -> list[int]:
        """Complete steps, in order."""
        system, pattern = self._files(f"{self.path}/{kind}/step=*/_SUCCESS")
        return sorted(int(status.getPath().getParent().getName().split("=")[1]) for status in system.globStatus(pattern) or [])

    def last_step(self) -> int | None:
        return max([*self.steps("changes"), *self.steps("base")], default=None)

    def _read(self, kind: str, steps: list[int]) -> DataFrame:
        return self.spark.read.option("basePath", f"{self.path}/{kind}").parquet(*(self._folder(kind, step) for step in steps))

    def read(self, *columns: str) -> DataFrame | None:
        """The current row of every key, with all columns or the keys and those named; None before the first step."""
        bases = self.steps("base")[-1:]
        changes = [step for step in self.steps("changes") if not bases or step > bases[0]]
        base = self._read("base", bases).drop("step") if bases else None
        if base is not None and columns:
            base = base.select(*self.keys, *columns)
        if not changes:
            return base
        rows = self._read("changes", changes)
        values = columns or [name for name in rows.columns if name not in (*self.keys, "step")]
        return self._current(base, rows, list(values))

    def _current(self, base: DataFrame | None, rows: DataFrame, values: list[str]) -> DataFrame:
        """The current rows, from the newest base and the changes since."""
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*values), "step").alias("row")).select(*self.keys, "row.*")
        return newest if base is None else base.join(newest, self.keys, "left_anti").select(newest.columns).union(newest)

    def write(self, changed: DataFrame, step: int) -> bool:
        """Make ``changed`` the current rows of their keys. A step that is complete is left alone; returns whether it was new."""
        done = self.last_step()
        if done is not None and step <= done:
            return False
        changed.write.mode("overwrite").parquet(self._folder("changes", step))
        self.written.append(("changes", step))
        since = self.steps("base")[-1:] or [-1]
        if len([other for other in self.steps("changes") if other > since[0]]) >= COMPACT_AFTER:
            self.compact()
        return True

    def compact(self) -> None:
        """Write all current rows to a new base."""
        step, bases = self.last_step(), self.steps("base")
        if step is None or bases[-1:] == [step]:
            return
        self.read().write.mode("overwrite").parquet(self._folder("base", step))
        self.written.append(("base", step))
        replaced = [(kind, old) for kind, old in self.written if bases and (old < bases[-1] or (kind, old) == ("changes", bases[-1]))]
        for kind, old in replaced:
            system, folder = self._files(self._folder(kind, old))
            system.delete(folder, True)
            self.written.remove((kind, old))


class TotalsTable(CurrentTable):
    """A table of totals: a step writes only what it adds to them.

    ``totals`` names the aggregate that puts a value's parts together, for each value column.
    """

    def __init__(self, spark: SparkSession, path: str, keys: list[str], totals: dict[str, Callable[[str], Column]]):
        super().__init__(spark, path, keys)
        self.totals = totals

    def _current(self, base: DataFrame | None, rows: DataFrame, values: list[str]) -> DataFrame:
        parts = rows.select(*self.keys, *values)
        if base is not None:
            parts = parts.union(base.select(parts.columns))
        return parts.groupBy(*self.keys).agg(*(self.totals[name](name).alias(name) for name in values))
