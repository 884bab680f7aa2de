"""All-or-nothing layer loads on plain Parquet folders, with an audit table.

Layout under a warehouse root (any Hadoop file system path)::

    <root>/<layer>/<table>/load=<load_id>/part-*.parquet   every version of a table
    <root>/<layer>/_commits/<load_id>.json                 one record per complete load
    <root>/_manifests/<id>.json                            which load of each table is current
    <root>/_audit/                                         audit rows (Parquet, appended)

A load writes every table of a layer under a new load id; nothing readers use
changes until a manifest names it. One manifest names the current version of
every table of every layer, so layers that are published together switch
together, and a failed or half-written load is invisible. Readers resolve the
newest manifest. Ids sort in creation order. One writer per warehouse is
assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import time
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

AUDIT_SCHEMA = T.StructType([
    T.StructField("load_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("scope", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])


class LoadFailed(RuntimeError):
    """A layer load failed; the previously published load is still current."""


def new_load_id() -> str:
    """A load id that sorts in creation order."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class FileSystem:
    """The few file operations the warehouse needs, on the cluster's Hadoop file system."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark._jvm
        self._jvm = jvm
        self._path = lambda p: jvm.org.apache.hadoop.fs.Path(p)
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def list_names(self, path: str) -> list[str]:
        p = self._path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p))

    def write_text_atomic(self, path: str, text: str) -> None:
        """Write a small file under a hidden temporary name, then rename it into place."""
        folder, name = path.rsplit("/", 1)
        tmp = self._path(f"{folder}/.{name}-{uuid.uuid4().hex[:8]}")
        out = self._fs.create(tmp, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(tmp, self._path(path)):
            raise OSError(f"could not publish {path}")

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            reader = self._jvm.java.io.BufferedReader(self._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def delete_at_exit(self, path: str) -> None:
        """Delete a folder made by this session when the session's JVM ends."""
        self.make_folder(path)
        self._fs.deleteOnExit(self._path(path))

    def delete(self, path: str) -> None:
        self._fs.delete(self._path(path), True)


@dataclass
class LoadResult:
    load_id: str
    layer: str = ""
    marker: dict = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    seconds: dict[str, float] = field(default_factory=dict)


class Warehouse:
    """Staged, published and audited layer loads under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fs = FileSystem(spark, self.root)
        # What this object wrote, and so may remove: (layer, table, load id), and manifest ids.
        self._made: list[tuple[str, str, str]] = []
        self._manifests: list[str] = []

    def _layer(self, layer: str) -> str:
        return f"{self.root}/{layer}"

    def table_path(self, layer: str, load_id: str, table: str) -> str:
        return f"{self._layer(layer)}/{table}/load={load_id}"

    def manifest(self) -> dict:
        """The newest manifest: ``loads`` (load id by layer) and ``tables`` (load id by ``layer.table``)."""
        names = [n for n in self.fs.list_names(f"{self.root}/_manifests") if n.endswith(".json")]
        return json.loads(self.fs.read_text(f"{self.root}/_manifests/{names[-1]}")) if names else {"loads": {}, "tables": {}}

    def current_load(self, layer: str) -> str | None:
        """The published load id of ``layer``, or None."""
        return self.manifest()["loads"].get(layer)

    def commit_info(self, layer: str, load_id: str) -> dict:
        return json.loads(self.fs.read_text(f"{self._layer(layer)}/_commits/{load_id}.json"))

    def read(self, layer: str, table: str, load_id: str | None = None) -> DataFrame:
        """A table of the published load (or of ``load_id``), which may have kept it from an earlier one."""
        if load_id is None:
            load_id = self.manifest()["tables"].get(f"{layer}.{table}")
            if load_id is None:
                raise LookupError(f"no published {table} in layer {layer}")
        elif self.fs.exists(f"{self._layer(layer)}/_commits/{load_id}.json"):
            load_id = self.commit_info(layer, load_id).get("kept", {}).get(table, load_id)
        return self.spark.read.parquet(self.table_path(layer, load_id, table))

    def tables(self, layer: str, load_id: str | None = None) -> list[str]:
        load_id = load_id or self.current_load(layer)
        return self.commit_info(layer, load_id)["tables"] if load_id else []

    def load(
        self,
        layer: str,
        tables: dict[str, Callable[[], DataFrame] | DataFrame],
        load_id: str | None = None,
        info: dict | None = None,
        keep_others: bool = False,
        publish: bool = True,
    ) -> LoadResult:
        """Write every table of a new load, then publish it; on any failure publish nothing.

        Tables are written in order; each write counts its rows with an
        observation (no second pass over the data) and adds an audit row. A
        failure adds a failed audit row with the error text and raises
        :class:`LoadFailed`; the previous load stays current. With
        ``keep_others``, the current load's other tables stay part of the
        new one without being written again. Without ``publish`` the load
        stays staged until :meth:`publish` is called with its result.
        """
        load_id = load_id or new_load_id()
        result = LoadResult(load_id, layer)
        started = time.perf_counter()
        current = None
        try:
            for name, make in tables.items():
                current = name
                t = time.perf_counter()
                df = make() if callable(make) else make
                obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
                self._made.append((layer, name, load_id))
                df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(
                    self.table_path(layer, load_id, name)
                )
                result.rows[name] = int(obs.get["rows"])
                result.seconds[name] = time.perf_counter() - t
                self.audit(load_id, layer, name, "table", "written", result.rows[name], result.seconds[name])
            current = None
            kept = {}
            if keep_others and (before := self.current_load(layer)):
                was = self.commit_info(layer, before)
                kept = {t: was.get("kept", {}).get(t, before) for t in was["tables"] if t not in tables}
            result.marker = {"load_id": load_id, "tables": [*tables, *kept], "rows": result.rows, "kept": kept, **(info or {})}
            self.fs.write_text_atomic(f"{self._layer(layer)}/_commits/{load_id}.json", json.dumps(result.marker))
            if publish:
                self._switch([result])
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
            self.audit(load_id, layer, current or "", "table" if current else "layer", "failed", None,
                       time.perf_counter() - started, error)
            self.audit(load_id, layer, "", "layer", "failed", None, time.perf_counter() - started, error)
            raise LoadFailed(f"{layer} load {load_id} failed at {current}: {error}") from exc
        if publish:
            self._audit_published([result])
        return result

    def publish(self, *results: LoadResult) -> None:
        """Make staged loads of one or more layers current, all in one step."""
        self._switch(results)
        self._audit_published(results)

    def _switch(self, results: Iterable[LoadResult]) -> None:
        now = self.manifest()
        for r in results:
            now["loads"][r.layer] = r.load_id
            others = {t: i for t, i in now["tables"].items() if not t.startswith(f"{r.layer}.")}
            now["tables"] = others | {f"{r.layer}.{t}": r.marker["kept"].get(t, r.load_id) for t in r.marker["tables"]}
        now["id"] = new_load_id()
        self.fs.write_text_atomic(f"{self.root}/_manifests/{now['id']}.json", json.dumps(now))
        self._manifests.append(now["id"])

    def _audit_published(self, results: Iterable[LoadResult]) -> None:
        for r in results:
            self.audit(r.load_id, r.layer, "", "layer", "published", sum(r.rows.values()), sum(r.seconds.values()))

    def purge(self, layers: Iterable[str], in_use: Iterable[str] = ()) -> list[tuple[str, str, str, str]]:
        """Free the storage of table versions that no manifest needs any more, failed and unfinished ones included.

        Only versions written through this object are removed; those of other
        writers, of loads listed in ``in_use`` (ids of loads that still have
        readers) and the current ones stay. Returns what was found as (layer,
        table, load id, status), where status is 'removed', 'current', 'in use'
        or 'other writer'. A second call removes nothing.
        """
        manifest, in_use, found = self.manifest(), set(in_use), []
        for layer in layers:
            tables = [n for n in self.fs.list_names(self._layer(layer)) if not n.startswith(("_", "."))]
            for table in tables:
                for name in self.fs.list_names(f"{self._layer(layer)}/{table}"):
                    load_id = name.removeprefix("load=")
                    if manifest["tables"].get(f"{layer}.{table}") == load_id:
                        status = "current"
                    elif load_id in in_use:
                        status = "in use"
                    elif (layer, table, load_id) not in self._made:
                        status = "other writer"
                    else:
                        self.fs.delete(self.table_path(layer, load_id, table))
                        status = "removed"
                    found.append((layer, table, load_id, status))
        for old in self._manifests:
            if old != manifest["id"]:
                self.fs.delete(f"{self.root}/_manifests/{old}.json")
        self._manifests = self._manifests[-1:]
        return found

    def audit(self, load_id: str, layer: str, table: str, scope: str, status: str,
              rows: int | None, seconds: float, error: str | None = None) -> None:
        row = (load_id, layer, table, scope, status, rows, float(seconds), error,
               dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
        self.spark.createDataFrame([row], AUDIT_SCHEMA).write.mode("append").parquet(f"{self.root}/_audit")

    def audit_log(self) -> DataFrame:
        return self.spark.read.schema(AUDIT_SCHEMA).parquet(f"{self.root}/_audit")


def shared_warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse directory; on a cluster without one, ``spark.checkpoint.dir``.

    Spark's default warehouse is a folder on the machine that started the
    session, so executors elsewhere would each write to a disk of their own.
    The checkpoint folder is shared. With neither, a cluster is refused.
    """
    base, context = spark.conf.get("spark.sql.warehouse.dir").rstrip("/"), spark.sparkContext
    if context.master.startswith("local") or not (base.endswith("/spark-warehouse") and base.startswith(("file:", "/"))):
        return base
    if checkpoints := context.getCheckpointDir():
        return checkpoints.rstrip("/")
    raise ValueError("set spark.sql.warehouse.dir or spark.checkpoint.dir to a folder that all executors share")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder for one run of a job, under :func:`shared_warehouse_dir`."""
    base = shared_warehouse_dir(spark)
    return f"{base}/layerhouse-{purpose}-{new_load_id()}"
