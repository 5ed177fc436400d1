"""Snapshot publishing of warehouse tables.

Every run writes its tables to fresh folders ``<root>/<layer>/<name>/run=<id>``
and never touches earlier runs.  After the run's checks pass, one row per
table is added to the publish log ``<root>/_published`` in a single
one-file write to a new folder; readers resolve each table to the newest logged run.  A set of
tables therefore becomes visible together or not at all, a failed or
interrupted run leaves the previous tables readable, and a rerun simply
writes a new run.  A run log ``<root>/_runs`` records when runs start and how
they end, so an unfinished run can be detected; leases in ``<root>/_leases`` tell
running ones from dead ones.  Jobs may publish at the same
time: the table published last is the current one.

A table may be stored in buckets of its leading key column.  A change to some
keys (``replace_keys``) then writes only the buckets that hold them; the log
entry of the new version names the folder of every bucket, old or new.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.quality import duplicate_keys, missing_any
from tallyhouse.schemas import TableSpec
from tallyhouse.session import warehouse_root

_PUBLISHED_SCHEMA = (
    "runId string, tableName string, path string, rows bigint, publishedAt timestamp, "
    "buckets int, parts array<struct<bucket: int, path: string, rows: bigint>>"
)
LEASE_SECONDS = 120
"""A run whose lease is older than this is dead; live runs renew theirs four times as often."""
_RUNS_SCHEMA = "runId string, job string, status string, at timestamp"


@dataclass
class Finding:
    table: str
    check: str
    failures: int


@dataclass(frozen=True)
class Buckets:
    """The stored buckets of a table: how many its keys are spread over, and (path, rows) of each that has rows."""

    count: int
    parts: dict[int, tuple[str, int]] = field(default_factory=dict)

    def without(self, numbers: list[int]) -> Buckets:
        return Buckets(self.count, {n: part for n, part in self.parts.items() if n not in numbers})

    @property
    def rows(self) -> int:
        return sum(rows for _, rows in self.parts.values())


@dataclass
class RunResult:
    run_id: str
    published: bool
    built: dict[str, int] = field(default_factory=dict)
    stored: dict[str, int] = field(default_factory=dict)
    findings: list[Finding] = field(default_factory=list)


def new_run_id() -> str:
    """A run id that sorts by start time."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def content_sum(df: DataFrame) -> Column:
    """A sum over all rows' hashes: the same for equal rows in any order, another when a value differs."""
    columns = [F.col(f"`{c}`") for c in df.columns]
    return F.coalesce(F.sum(F.xxhash64(*columns, *[c.isNull() for c in columns]).cast("decimal(20,0)")), F.lit(0))


def _bucket(spec: TableSpec, count: int) -> Column:
    """The bucket of a row, by its leading key column; NULL keys share one."""
    return F.pmod(F.xxhash64(F.col(spec.key[0])), F.lit(count)).cast("int")


class _Lease:
    """Renews a run's lease file from a thread of its own until it is stopped or the process ends."""

    def __init__(self, renew: Callable[[], None], seconds: float) -> None:
        self._ended = threading.Event()
        renew()

        def keep() -> None:
            while not self._ended.wait(seconds):
                renew()

        self._thread = threading.Thread(target=keep, daemon=True)
        self._thread.start()

    def stop(self) -> None:
        self._ended.set()
        self._thread.join()


class Warehouse:
    """Published tables under one root folder (by default from the session's settings)."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self._written: dict[str, int] = {}
        """Folders this object has written, and the content sum of each."""
        self._leases: dict[str, _Lease] = {}

    # logs -------------------------------------------------------------------
    def _append(self, folder: str, rows: list[tuple], schema: str) -> None:
        """Write a log entry to a folder of its own, so that jobs that log at once don't disturb each other."""
        self.spark.createDataFrame(rows, schema).coalesce(1).write.json(f"{self.root}/{folder}/{new_run_id()}")

    def _read_log(self, folder: str, schema: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(schema).json(f"{self.root}/{folder}/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def log_run(self, run_id: str, job: str, status: str) -> None:
        """Record that a run started or how it ended; its end also ends its lease."""
        if status != "started":
            self.release(run_id)
        self._append("_runs", [(run_id, job, status, dt.datetime.now(dt.timezone.utc))], _RUNS_SCHEMA)

    def unfinished_runs(self, job: str) -> list[str]:
        """Runs of ``job`` that started but never logged an outcome."""
        log = self._read_log("_runs", _RUNS_SCHEMA)
        if log is None:
            return []
        mine = log.where(F.col("job") == job)
        started = mine.where(F.col("status") == "started").select("runId")
        ended = mine.where(F.col("status") != "started").select("runId")
        return sorted(r.runId for r in started.join(ended, "runId", "left_anti").collect())

    # leases -----------------------------------------------------------------
    def _files(self, name: str):
        """The file system of a lease file, and its path."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_leases/{name}")
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _renew(self, name: str) -> None:
        files, path = self._files(name)
        files.create(path, True).close()

    def release(self, run_id: str) -> None:
        """End the lease of a run that this object started."""
        lease = self._leases.pop(run_id, None)
        if lease is not None:
            lease.stop()
            files, path = self._files(run_id)
            files.delete(path, False)

    def dead_runs(self, job: str) -> list[str]:
        """Unfinished runs of ``job`` whose lease has run out, so that nothing works on them any more.

        Both times compared come from the store that holds the leases, so clocks
        of different machines don't matter.
        """
        runs = self.unfinished_runs(job)
        if not runs:
            return []
        probe = f"probe-{new_run_id()}"
        self._renew(probe)
        files, path = self._files(probe)
        now = files.getFileStatus(path).getModificationTime()
        files.delete(path, False)

        def alive(run_id: str) -> bool:
            _, lease = self._files(run_id)
            return files.exists(lease) and now - files.getFileStatus(lease).getModificationTime() < 1000 * LEASE_SECONDS

        return [run_id for run_id in runs if not alive(run_id)]

    # tables -----------------------------------------------------------------
    def path(self, spec: TableSpec, run_id: str) -> str:
        return f"{self.root}/{spec.layer}/{spec.name}/run={run_id}"

    def _current(self) -> dict[str, Row]:
        """The log entry of the published version of every table, by qualified name."""
        log = self._read_log("_published", _PUBLISHED_SCHEMA)
        if log is None:
            return {}
        newest = log.groupBy("tableName").agg(F.max_by(F.struct("path", "rows", "buckets", "parts"), F.struct("publishedAt", "runId")).alias("last"))
        return {r.tableName: r.last for r in newest.collect()}

    def current_tables(self) -> dict[str, tuple[str, int]]:
        """(path of the last run, rows) of the published version of every table, by qualified name."""
        return {name: (entry.path, entry.rows) for name, entry in self._current().items()}

    def current(self, spec: TableSpec) -> tuple[str, int] | None:
        """(path of the last run, rows) of the published version of a table, or None."""
        return self.current_tables().get(spec.qualified)

    def current_buckets(self, spec: TableSpec) -> Buckets | None:
        """The buckets of a table's published version, or None if it has none."""
        entry = self._current().get(spec.qualified)
        if entry is None or entry.buckets is None:
            return None
        return Buckets(entry.buckets, {p.bucket: (p.path, p.rows) for p in entry.parts})

    def read(self, spec: TableSpec) -> DataFrame:
        entry = self._current().get(spec.qualified)
        if entry is None:
            raise LookupError(f"{spec.qualified} has not been published")
        paths = [entry.path] if entry.buckets is None else [p.path for p in entry.parts]
        return self._read_parts(spec, paths)

    def _read_parts(self, spec: TableSpec, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], spec.schema)
        return self.spark.read.schema(spec.schema).parquet(*paths).select(*spec.schema.fieldNames())

    def write(self, spec: TableSpec, df: DataFrame, run_id: str, buckets: int | None = None) -> int:
        """Write a table of a run, conformed to its schema; returns the rows written.

        Columns that ``df`` lacks become NULL and columns the table lacks are left out.
        With ``buckets``, rows are stored in that many folders by their leading key
        column; a bucket that outgrows a task is written by several.
        """
        present = set(df.columns)
        conformed = df.select(
            *[(F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name) for f in spec.schema.fields]
        )
        content = content_sum(conformed)
        if buckets is not None:
            conformed = conformed.withColumn("bucket", _bucket(spec, buckets)).hint("rebalance", F.col("bucket"))
        observed = Observation(f"rows_{spec.layer}_{spec.name}")
        watched = conformed.observe(observed, F.count(F.lit(1)).alias("rows"), content.alias("content"))
        writer = watched.write.mode("errorifexists")
        (writer if buckets is None else writer.partitionBy("bucket")).parquet(self.path(spec, run_id))
        self._written[self.path(spec, run_id)] = int(observed.get["content"])
        return int(observed.get["rows"])

    def discard(self, spec: TableSpec, run_id: str) -> None:
        """Remove an intermediate table that this object wrote; anything else stays."""
        path = self.path(spec, run_id)
        if self._written.pop(path, None) is not None:
            folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def stored(self, spec: TableSpec, run_id: str) -> DataFrame:
        return self._read_parts(spec, [self.path(spec, run_id)])

    def stored_buckets(self, spec: TableSpec, run_id: str, count: int) -> Buckets:
        """The buckets that a run wrote."""
        path = self.path(spec, run_id)
        sizes = self.stored(spec, run_id).groupBy(_bucket(spec, count).alias("bucket")).count().collect()
        return Buckets(count, {r.bucket: (f"{path}/bucket={r.bucket}", r["count"]) for r in sizes})

    def publish(self, run_id: str, specs: list[TableSpec], rows: dict[str, int], kept: dict[str, Buckets] | None = None) -> None:
        """Make the tables of a run current; ``kept`` has the unchanged buckets of those stored in buckets."""
        now = dt.datetime.now(dt.timezone.utc)
        entries = []
        for s in specs:
            entry = (run_id, s.qualified, self.path(s, run_id), int(rows[s.qualified]), now)
            old = (kept or {}).get(s.qualified)
            if old is None:
                entries.append((*entry, None, None))
            else:
                parts = old.parts | self.stored_buckets(s, run_id, old.count).parts
                entries.append((*entry[:3], old.rows + entry[3], now, old.count, [(n, *part) for n, part in sorted(parts.items())]))
        self._append("_published", entries, _PUBLISHED_SCHEMA)

    # the whole cycle --------------------------------------------------------
    def begin(self, job: str) -> str:
        """Start a run of ``job``: a fresh run id, logged as started, with a lease that shows it is alive."""
        run_id = new_run_id()
        self._leases[run_id] = _Lease(lambda: self._renew(run_id), LEASE_SECONDS / 4)
        self.log_run(run_id, job, "started")
        return run_id

    def finish(
        self,
        job: str,
        run_id: str,
        specs: list[TableSpec],
        built: dict[str, int],
        check_required: bool = True,
        check_keys: bool = True,
        findings: tuple[Finding, ...] = (),
        kept: dict[str, Buckets] | None = None,
    ) -> RunResult:
        """Check the stored tables of a run and publish all of them or none.

        Checks per table: the stored rows are those that were built, by count and
        by content; no NULL in a required column; no repeated unique key (keys with
        a NULL never collide); an empty table never replaces a non-empty published
        one, unless the table may be empty. ``findings`` adds the job's own checks.
        ``kept`` has unchanged buckets that stay part of a table. They were checked
        when written, and a key never spans buckets, so they are not read again.
        """
        result = RunResult(run_id, False, dict(built), findings=list(findings))
        published = self.current_tables()
        for spec in specs:
            stored = self.stored(spec, run_id)
            name = spec.qualified
            absent = missing_any(spec.required if check_required else ())
            found = stored.agg(F.count(F.lit(1)).alias("rows"), content_sum(stored).alias("content"), F.count_if(absent).alias("absent")).first()
            result.stored[name] = found.rows
            written = self._written.get(self.path(spec, run_id), int(found.content))
            dupes = duplicate_keys(stored, list(spec.key)).count() if check_keys and spec.key else 0
            unchanged = kept[name].rows if kept and name in kept else 0
            emptied = not spec.may_be_empty and built[name] + unchanged == 0 and published.get(name, ("", 0))[1] > 0
            result.findings += [
                Finding(name, "row_count", int(found.rows != built[name])),
                Finding(name, "content", int(int(found.content) != written)),
                Finding(name, "required_fields", found.absent),
                Finding(name, "unique_key", dupes),
                Finding(name, "not_emptied", int(emptied)),
            ]
        if all(f.failures == 0 for f in result.findings):
            self.publish(run_id, specs, result.stored, kept)
            result.published = True
            self.log_run(run_id, job, "published")
        else:
            self.log_run(run_id, job, "refused")
        return result

    def run(self, job: str, tables: list[tuple[TableSpec, DataFrame]], **checks: bool) -> RunResult:
        """Write ``tables`` as one run, check the stored snapshot, publish all of them or none."""
        run_id = self.begin(job)
        built = {spec.qualified: self.write(spec, df, run_id) for spec, df in tables}
        return self.finish(job, run_id, [spec for spec, _ in tables], built, **checks)

    def replace_keys(self, job: str, changes: list[KeyChange], **checks: bool) -> RunResult | None:
        """Replace all rows of some leading keys in tables stored in buckets, and publish the tables together.

        Only buckets that hold a replaced key are read and written; all others stay
        where they are. Without any key to replace, nothing is written and the
        result is None. Changes build on the stored version they were given, so jobs
        that change one table must not run at the same time.
        """
        touched = [
            [r.bucket for r in c.keys.select(_bucket(c.spec, c.stored.count).alias("bucket")).distinct().collect()] for c in changes
        ]
        if not any(touched):
            return None
        run_id = self.begin(job)
        built, kept = {}, {}
        for change, numbers in zip(changes, touched):
            spec, key = change.spec, change.spec.key[0]
            old = self._read_parts(spec, [change.stored.parts[n][0] for n in numbers if n in change.stored.parts])
            replaced = change.keys.select(F.col(key).alias("_key")).distinct()
            staying = old.join(replaced, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
            entering = change.rows.join(replaced, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
            merged = staying.unionByName(entering.select(*spec.schema.fieldNames()))
            built[spec.qualified] = self.write(spec, merged, run_id, change.stored.count)
            kept[spec.qualified] = change.stored.without(numbers)
        return self.finish(job, run_id, [c.spec for c in changes], built, kept=kept, **checks)


@dataclass(frozen=True)
class KeyChange:
    """New rows for some leading key values of a table stored in buckets.

    All stored rows of the values in ``keys`` (a column named as the table's
    leading key; NULL is a value) give way to those of ``rows`` with such a value.
    """

    spec: TableSpec
    stored: Buckets
    keys: DataFrame
    rows: DataFrame
