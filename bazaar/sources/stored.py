"""Stored tables of one folder that readers see change together.

A write makes new files beside the old ones. Publishing adds a small manifest that names the current files of every table,
and readers follow the newest manifest. A run that stops halfway thus leaves all tables as they were.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SmallFiles:
    """Small text files in whatever store a folder names, written whole or not at all."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        jvm, self.folder = spark.sparkContext._jvm, folder.rstrip("/")
        self._path = jvm.org.apache.hadoop.fs.Path
        self._text = jvm.org.apache.commons.io.IOUtils
        self._store = self._path(self.folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        folder = self._path(self.folder)
        found = self._store.listStatus(folder) if self._store.exists(folder) else []
        return sorted(n for n in (f.getPath().getName() for f in found) if not n.startswith((".", "_")))

    def read(self, name: str) -> str:
        stream = self._store.open(self._path(f"{self.folder}/{name}"))
        try:
            return self._text.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Raises FileExistsError when another writer was first."""
        hidden, final = self._path(f"{self.folder}/.{uuid.uuid4().hex}"), self._path(f"{self.folder}/{name}")
        stream = self._store.create(hidden, False)
        stream.write(bytearray(text.encode()))
        stream.close()
        if self._store.exists(final) or not self._store.rename(hidden, final):
            self._store.delete(hidden, False)
            raise FileExistsError(f"{self.folder}/{name}")


class StoredTables:
    """The tables under ``folder``: ``read`` what is published, ``write`` new contents, then ``publish`` them together."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder.rstrip("/")
        self._manifests = SmallFiles(spark, f"{self.folder}/manifests")
        self._written: dict[str, dict] = {}

    def _published(self) -> tuple[int, dict[str, dict]]:
        names = self._manifests.names()
        return (int(names[-1].split(".")[0]), json.loads(self._manifests.read(names[-1]))) if names else (0, {})

    def rows(self, name: str) -> int:
        """Rows of a published table, counted when it was written; 0 for one that doesn't exist."""
        return self._published()[1].get(name, {"rows": 0})["rows"]

    def read(self, name: str) -> DataFrame | None:
        entry = self._published()[1].get(name)
        return entry and self._open(entry)

    def _open(self, entry: dict) -> DataFrame:
        return self.spark.read.schema(StructType.fromJson(entry["schema"])).parquet(f"{self.folder}/{entry['files']}")

    def write(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> tuple[DataFrame, int]:
        """Store new contents of a table, for this writer only until ``publish``; returns them as stored, and their number of rows."""
        files, seen = f"{name}/{uuid.uuid4().hex[:12]}", Observation()
        counted = df.observe(seen, F.count(F.lit(1)).alias("rows"))
        counted.write.partitionBy(*partition_by).parquet(f"{self.folder}/{files}")
        last = StructType([*(f for f in df.schema if f.name not in partition_by), *(df.schema[c] for c in partition_by)])
        self._written[name] = {"files": files, "rows": int(seen.get.get("rows") or 0), "schema": last.jsonValue()}
        return self._open(self._written[name]), self._written[name]["rows"]

    def publish(self) -> None:
        """Let readers see all tables written since the last time; tables not written stay as they are."""
        version, tables = self._published()
        self._manifests.write(f"{version + 1:010d}.json", json.dumps(tables | self._written))
        self._written = {}
