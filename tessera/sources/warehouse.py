"""Layered warehouse store on Parquet with failure-safe full refresh.

A failed overwrite of a Parquet table can leave it empty or partial, so a
refresh never overwrites: every run writes each table to a new folder
``<root>/<layer>/<table>/run=<run_id>``. When all tables of a layer are
written, one record is added to the commit log ``<root>/_commits``; readers
resolve a layer's tables through the latest committed run of that layer, so
they switch to a new run only after the whole layer succeeded and a failed or
stopped run leaves the previous tables in place. Every table write also
adds a record to the run log ``<root>/_run_log`` (rows, seconds, status,
error). Every record has a folder of its own, so loads that run at the same
time never touch each other's files. The root must be shared storage on a
cluster.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

RUN_LOG_DDL = (
    "run_id string, layer string, table_name string, rows bigint, seconds double, "
    "status string, error string, finished_at timestamp"
)
COMMITS_DDL = "run_id string, layer string, tables array<string>, committed_at timestamp"


def new_run_id() -> str:
    """Sortable, unique run id: UTC start time plus a random suffix."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


@dataclass
class TableWrite:
    layer: str
    table_name: str
    rows: int
    seconds: float


class LoadFailed(RuntimeError):
    """A table of a layer could not be written; the layer was not committed."""


class Warehouse:
    """Run-versioned tables of the bronze, silver and gold layers under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # Paths -------------------------------------------------------------------

    def table_path(self, layer: str, table: str, run_id: str) -> str:
        return f"{self.root}/{layer}/{table}/run={run_id}"

    @property
    def run_log_path(self) -> str:
        return f"{self.root}/_run_log"

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    # Writing -----------------------------------------------------------------

    def write_table(self, df: DataFrame, layer: str, table: str, run_id: str) -> TableWrite:
        """Write one table of a run, counting its rows during the write itself."""
        started = time.monotonic()
        observation = Observation(f"{layer}.{table}.{run_id}")
        try:
            observed = df.observe(observation, F.count(F.lit(1)).alias("rows"))
            # Every run stores whole tables, so they are packed tighter than by default.
            observed.write.mode("errorifexists").option("compression", "zstd").parquet(self.table_path(layer, table, run_id))
            rows = int(observation.get["rows"])
        except Exception as exc:
            self._log(run_id, layer, table, None, time.monotonic() - started, "failed", f"{type(exc).__name__}: {exc}")
            raise LoadFailed(f"writing {layer}.{table} failed: {exc}") from exc
        seconds = time.monotonic() - started
        self._log(run_id, layer, table, rows, seconds, "ok", None)
        return TableWrite(layer, table, rows, seconds)

    def write_layer(
        self, layer: str, tables: dict[str, callable], run_id: str, before_commit: callable | None = None
    ) -> list[TableWrite]:
        """Write every table of a layer, then commit the layer; raise on the first failure.

        ``tables`` maps names to functions building the DataFrames, so a table
        is planned only after the previous one was written. ``before_commit`` is called
        between the last write and the commit.
        """
        written = []
        for name, build in tables.items():
            try:
                df = build()
            except LoadFailed:
                raise
            except Exception as exc:
                self._log(run_id, layer, name, None, 0.0, "failed", f"{type(exc).__name__}: {exc}")
                raise LoadFailed(f"planning {layer}.{name} failed: {exc}") from exc
            written.append(self.write_table(df, layer, name, run_id))
        if before_commit:
            before_commit()
        self.commit(layer, run_id, [w.table_name for w in written])
        return written

    def commit(self, layer: str, run_id: str, tables: list[str]) -> None:
        row = [(run_id, layer, tables, datetime.now(timezone.utc).replace(tzinfo=None))]
        self._add_record(self.commits_path, row, COMMITS_DDL)

    def _log(self, run_id, layer, table, rows, seconds, status, error) -> None:
        row = [(run_id, layer, table, rows, float(seconds), status, error, datetime.now(timezone.utc).replace(tzinfo=None))]
        self._add_record(self.run_log_path, row, RUN_LOG_DDL)

    def _add_record(self, log: str, row: list[tuple], ddl: str) -> None:
        self.spark.createDataFrame(row, ddl).coalesce(1).write.parquet(f"{log}/{new_run_id()}")

    def _records(self, log: str, ddl: str) -> DataFrame:
        return self.spark.read.schema(ddl).option("recursiveFileLookup", True).parquet(log)

    # Reading -----------------------------------------------------------------

    def current_run(self, layer: str) -> str | None:
        """The latest committed run of a layer, or None before the first commit."""
        try:
            commits = self._records(self.commits_path, COMMITS_DDL)
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        row = (
            commits.where(F.col("layer") == layer)
            .orderBy(F.col("committed_at").desc(), F.col("run_id").desc())
            .select("run_id")
            .limit(1)
            .collect()
        )
        return row[0]["run_id"] if row else None

    def read(self, layer: str, table: str, run_id: str | None = None) -> DataFrame:
        """A table of the given run, by default of the layer's current run."""
        run = run_id or self.current_run(layer)
        if run is None:
            raise LookupError(f"layer {layer} has no committed run under {self.root}")
        return self.spark.read.parquet(self.table_path(layer, table, run))

    def layer_tables(self, layer: str, tables, run_id: str | None = None) -> dict[str, DataFrame]:
        run = run_id or self.current_run(layer)
        return {t: self.read(layer, t, run) for t in tables}

    def run_log(self) -> DataFrame:
        return self._records(self.run_log_path, RUN_LOG_DDL)

    def publish_names(self, layer: str, tables, database: str | None = None, additions: dict[str, str] | None = None) -> None:
        """Make a committed layer readable as ``<database>.<table>`` in every session of the catalog.

        The names are views that look up the newest commit each time they are read. So one
        commit moves all of them at once, and a refresh that fails leaves them as they were.
        ``additions`` names, for some tables, a committed layer with a table of the same name
        whose rows belong to it: those whose ``<layer>_run`` is the newest run of ``layer``.
        """
        database = database or layer
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")

        def newest(of: str) -> str:
            return (
                "(SELECT max_by(run_id, struct(committed_at, run_id)) "
                f"FROM parquet.`{self.commits_path}/*` WHERE layer = '{of}')"
            )

        for name, df in self.layer_tables(layer, tables).items():
            columns = ", ".join(f"`{c}`" for c in df.columns)
            rows = f"SELECT {columns} FROM parquet.`{self.root}/{{0}}/{name}` WHERE CAST(run AS STRING) = {{1}}"
            view = rows.format(layer, newest(layer))
            if other := (additions or {}).get(name):
                view += f" UNION ALL {rows.format(other, newest(other))} AND {layer}_run = {newest(layer)}"
            self.spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{name}` AS {view}")

    def superseded_runs(self, idle_hours: float = 24) -> DataFrame:
        """Stored table copies that readers no longer use: layer, table_name, run, rows, bytes, path.

        ``run`` numbers the runs in order of start. A copy is in use while its run is the newest
        committed one of the layer. Copies of a run that may still be going are left out: a run
        is over once it committed the gold layer, logged a failure, or wrote nothing for
        ``idle_hours``. Rows are NULL for a copy whose write never ended. Only lists; nothing is
        changed or removed.
        """
        copies = self.spark.createDataFrame(
            self._stored_copies(), "layer string, table_name string, run_id string, path string, bytes bigint, written_ms bigint"
        )
        commits, log = self._records(self.commits_path, COMMITS_DDL), self.run_log()
        newest = commits.groupBy("layer").agg(F.max_by("run_id", F.struct("committed_at", "run_id")).alias("run_id"))
        ended = commits.where("layer = 'gold'").select("run_id").union(log.where("status = 'failed'").select("run_id"))
        idle = F.max("written_ms") < int((time.time() - 3600 * idle_hours) * 1000)
        # One row per run, so this window stays small.
        runs = copies.groupBy("run_id").agg(idle.alias("idle")).withColumn(
            "run", F.row_number().over(Window.orderBy("run_id"))
        )
        over = runs.join(ended.distinct().withColumn("ended", F.lit(True)), "run_id", "left").where("idle OR ended")
        rows = log.where("status = 'ok'").groupBy("layer", "table_name", "run_id").agg(F.max("rows").alias("rows"))
        return (
            copies.join(newest, ["layer", "run_id"], "left_anti")
            .join(over, "run_id")
            .join(rows, ["layer", "table_name", "run_id"], "left")
            .select("layer", "table_name", "run", "rows", "bytes", "path")
        )

    def _stored_copies(self) -> list[tuple]:
        """Every table copy in the store, also what a stopped write left in its temporary folders.

        One row per table and run. Only folders are looked at, with the file system's own
        total of their bytes; a write that is going on keeps adding folders of its attempts.
        """
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        fs = path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        inside = lambda folder: [s for s in fs.listStatus(folder.getPath()) if s.isDirectory()]
        copies = []
        for layer in inside(fs.getFileStatus(path(self.root))):
            if layer.getPath().getName().startswith("_"):
                continue
            for table in inside(layer):
                for run in inside(table):
                    name, folder = run.getPath().getName(), run.getPath()
                    if name.startswith("run="):
                        attempts = [run]
                        for _ in range(3):  # _temporary/0/_temporary holds a folder for each attempt
                            attempts += [s for s in inside(attempts[-1]) if s.getPath().getName() in ("_temporary", "0")]
                        copies.append((
                            layer.getPath().getName(), table.getPath().getName(), name[4:], folder.toString(),
                            fs.getContentSummary(folder).getLength(), max(s.getModificationTime() for s in attempts),
                        ))
        return copies
