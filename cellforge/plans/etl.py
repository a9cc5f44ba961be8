"""The ETL job: register inputs as views, then run SQL tasks into tables, in order.

A spec holds one or more blocks; every block registers its views and then runs
its tasks in file order, so later tasks (and later blocks) can read earlier
outputs. A task's SQL result becomes a catalog table:

* ``drop = false`` (the default): the table must not exist yet; if it does the
  task fails, naming itself.
* ``drop = true``: the new result is first written to a staging table; only
  when that succeeded is the old table dropped and the staging table renamed,
  so a failing query leaves the old table intact.

An optional ``jsonpath`` writes a JSON-lines copy of the output, replacing an
older copy. A failing task raises :class:`EtlTaskError` with its name and the
remaining tasks do not run.

TOML layout (``${name}`` placeholders are filled from ``variables``)::

    [[ETL]]
        [[ETL.tmpTable]]
            format = "parquet"
            path = "${data_dir}/user_click_order.parquet"
            tmpTable = "log"
        [[ETL.task]]
            output = "user_day"
            drop = true
            sql = "SELECT ..."
            jsonpath = "${export_dir}/user_day"   # optional
"""

from __future__ import annotations

import logging
import re
import string
import tomllib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cellforge.session import run_id, work_path
from cellforge.sources.tables import register_file_view

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")

log = logging.getLogger("cellforge.etl")


class EtlTaskError(RuntimeError):
    """An ETL task failed; the message names the task."""


@dataclass(frozen=True)
class ViewSource:
    format: str
    path: str
    name: str


@dataclass(frozen=True)
class EtlTask:
    output: str
    sql: str
    drop: bool = False
    jsonpath: str | None = None
    name: str | None = None

    @property
    def label(self) -> str:
        return self.name or self.output


@dataclass(frozen=True)
class EtlBlock:
    views: tuple[ViewSource, ...]
    tasks: tuple[EtlTask, ...]


@dataclass(frozen=True)
class EtlSpec:
    blocks: tuple[EtlBlock, ...]

    def validate(self) -> "EtlSpec":
        for b in self.blocks:
            for t in b.tasks:
                if not _NAME.match(t.output):
                    raise ValueError(f"ETL task {t.label!r}: output {t.output!r} is not a table name")
                if not t.sql.strip():
                    raise ValueError(f"ETL task {t.label!r} has no SQL")
        return self

    @classmethod
    def from_dict(cls, d: dict) -> "EtlSpec":
        blocks = []
        for b in d.get("ETL", []):
            views = tuple(ViewSource(v["format"], v["path"], v["tmpTable"]) for v in b.get("tmpTable", []))
            tasks = tuple(EtlTask(output=t["output"], sql=t["sql"], drop=bool(t.get("drop", False)),
                                  jsonpath=t.get("jsonpath"), name=t.get("name"))
                          for t in b.get("task", []))
            blocks.append(EtlBlock(views, tasks))
        return cls(tuple(blocks)).validate()

    @classmethod
    def from_toml(cls, text: str, variables: dict[str, str] | None = None) -> "EtlSpec":
        if variables:
            text = string.Template(text).substitute(variables)
        return cls.from_dict(tomllib.loads(text))


def _qualified(name: str, database: str | None) -> str:
    return name if "." in name or not database else f"{database}.{name}"


def write_table(spark: SparkSession, result: DataFrame, target: str, replace: bool) -> str:
    """Write ``result`` as table ``target``.

    Without ``replace`` the table must not exist. With it, the result is
    written to a staging table first; the old table is dropped and the
    staging table renamed only after that write succeeded. A failed write
    leaves the old table and no staging table.
    """
    if not spark.catalog.tableExists(target):
        result.write.mode("errorifexists").saveAsTable(target)
    elif not replace:
        raise ValueError(f"table {target} already exists")
    else:
        staging = f"{target}__staging_{run_id()}"
        result.limit(0).write.mode("errorifexists").saveAsTable(staging)
        try:
            result.write.insertInto(staging)
        except Exception:
            spark.sql(f"DROP TABLE {staging}")
            raise
        spark.sql(f"DROP TABLE IF EXISTS {target}")
        spark.sql(f"ALTER TABLE {staging} RENAME TO {target}")
    return target


def write_rejects(spark: SparkSession, rejects: DataFrame, table: str) -> int:
    """Replace ``table`` by the rejected rows; logs and returns their number."""
    write_table(spark, rejects, table, replace=True)
    n = spark.table(table).count()
    log.info("%d rejected samples are in %s", n, table)
    return n


def run_task(spark: SparkSession, task: EtlTask, database: str | None = None) -> str:
    """Run one task; returns the output table's qualified name."""
    target = _qualified(task.output, database)
    try:
        exists = spark.catalog.tableExists(target)
        if exists and not task.drop:
            raise EtlTaskError(f"ETL task {task.label!r}: table {target} already exists and drop is false")
        write_table(spark, spark.sql(task.sql), target, replace=task.drop)
        if task.jsonpath:
            spark.table(target).write.mode("overwrite").json(task.jsonpath)
    except EtlTaskError:
        raise
    except Exception as e:
        raise EtlTaskError(f"ETL task {task.label!r} failed: {e}") from e
    return target


def run_etl(spark: SparkSession, spec: EtlSpec, database: str | None = None) -> list[str]:
    """Run every block in order; returns the output tables in the order written."""
    spec.validate()
    outputs = []
    for block in spec.blocks:
        for v in block.views:
            register_file_view(spark, v.format, v.path, v.name)
        for task in block.tasks:
            outputs.append(run_task(spark, task, database))
    return outputs


def session_database(spark: SparkSession, prefix: str = "cellforge") -> str:
    """A database for this application's tables, located in the shared folder."""
    app = re.sub(r"[^A-Za-z0-9_]", "_", spark.sparkContext.applicationId)
    name = f"{prefix}_{app}".lower()
    location = work_path(spark, "warehouse", name)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def read_json_copy(spark: SparkSession, table: str, jsonpath: str) -> DataFrame:
    """A JSON export read back with the table's schema."""
    return spark.read.schema(spark.table(table).schema).json(jsonpath)
