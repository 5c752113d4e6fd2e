"""Stored tables as a base snapshot plus appended, committed batches.

Plain Parquet has no transaction across tables, so each run writes its rows
into a new ``batch=<key>/attempt=<id>`` folder of every table it touches,
then records the key and its attempt in a ``commits`` table. Readers see the
base snapshot and committed attempts only, so the partial output of a failed
attempt is never read, and nothing is overwritten or deleted; a retry of an
uncommitted run excludes its key from what it compares against.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hammerprice import schemas
from hammerprice.session import shared_dir, small_table
from hammerprice.sources.tables import read_table

_INIT = "_init"
_COMMITS = "commits"
_COMMIT_SCHEMA = T.StructType([T.StructField("batch", T.StringType()), T.StructField("attempt", T.StringType())])


def store_rejects(spark: SparkSession, rejects: DataFrame, root: str | None = None) -> None:
    """Append (stage, item, reason) rows to the ``ingest_rejects`` of a store, as a committed batch of their own.

    Rows that an earlier run stored are left out. Without a ``root``, the store is the folder ``rejects`` of the shared folder.
    """
    store = TableStore(spark, root or os.path.join(shared_dir(spark), "rejects"))
    key = f"rejects-{uuid.uuid4().hex[:16]}"
    store.write_batch("ingest_rejects", key, rejects.join(store.read("ingest_rejects"), ["stage", "item", "reason"], "left_anti"))
    store.commit(key)


class TableStore:
    """Tables of one store folder, on top of base tables read from a landed folder."""

    def __init__(self, spark: SparkSession, root: str, base_folder: str | None = None,
                 extra_schemas: dict[str, T.StructType] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_folder = base_folder
        self.schemas = dict(schemas.TABLES)
        self.schemas.update(extra_schemas or {})
        # The attempt of each key this store object writes; a new object is a new attempt.
        self._attempts: dict[str, str] = {}
        self._ensure(_COMMITS, _COMMIT_SCHEMA, partitioned=False)

    def _path(self, name: str) -> str:
        return os.path.join(self.root, name)

    def _ensure(self, name: str, schema: T.StructType, partitioned: bool = True) -> None:
        """Create an empty table folder (with its schema) if there is none yet; never replaces one."""
        marker = os.path.join(self._path(name), f"batch={_INIT}", f"attempt={_INIT}") if partitioned \
            else os.path.join(self._path(name), f"{_INIT}")
        try:
            self.spark.read.schema(schema).parquet(marker).limit(0).collect()
        except Exception:
            small_table(self.spark, [], schema).write.parquet(marker)

    def attempt(self, key: str) -> str:
        """This store object's attempt id for a key (letters first, so it is read back as text)."""
        if key not in self._attempts:
            self._attempts[key] = "a" + uuid.uuid4().hex[:16]
        return self._attempts[key]

    def committed(self) -> DataFrame:
        """(batch, attempt) of every committed run; the first commit of a key wins."""
        rows = self.spark.read.schema(_COMMIT_SCHEMA).parquet(self._path(_COMMITS)).where(F.col("batch").isNotNull())
        return rows.groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def is_committed(self, key: str) -> bool:
        return self.committed().where(F.col("batch") == key).limit(1).count() > 0

    def appended(self, name: str, exclude: str | None = None, committed_only: bool = True) -> DataFrame:
        """Rows appended to a table by batches, with their ``batch`` column."""
        schema = self.schemas[name]
        self._ensure(name, schema)
        full = T.StructType(list(schema.fields) + [T.StructField("batch", T.StringType()),
                                                   T.StructField("attempt", T.StringType())])
        rows = self.spark.read.schema(full).option("basePath", self._path(name)).parquet(self._path(name))
        rows = rows.where(F.col("batch") != _INIT)
        if exclude is not None:
            rows = rows.where(F.col("batch") != exclude)
        if committed_only:
            rows = rows.join(self.committed(), ["batch", "attempt"], "left_semi")
        return rows.drop("attempt")

    def read(self, name: str, exclude: str | None = None) -> DataFrame:
        """The base table (if any) followed by committed appended rows, without the batch column.

        Rows with a stored correction are replaced by the latest one of their id.
        """
        columns = [f.name for f in self.schemas[name].fields]
        rows = self.appended(name, exclude).select(*columns)
        if self.base_folder is not None:
            rows = read_table(self.spark, self.base_folder, name).unionByName(rows)
        if not self._corrections(name):
            return rows
        latest = self.appended(f"{name}_corrections").groupBy("id").agg(F.max_by(F.struct(*columns), "batch").alias("row")).select("row.*")
        return rows.join(latest.select("id"), "id", "left_anti").select(*columns).unionByName(latest)

    def _corrections(self, name: str) -> int:
        """How many batches of corrections a table has."""
        self.schemas[f"{name}_corrections"] = self.schemas[name]
        return self.committed().where(F.col("batch").startswith(f"{name}-corrections-")).count()

    def correct(self, name: str, rows: DataFrame) -> DataFrame:
        """Stores corrected rows of a table, which are read in place of the old ones from now on; returns them."""
        key = f"{name}-corrections-{self._corrections(name) + 1:08d}"
        self.write_batch(f"{name}_corrections", key, rows)
        self.commit(key)
        return self.batch(f"{name}_corrections", key)

    def batch(self, name: str, key: str) -> DataFrame:
        """Rows one batch wrote to a table: this object's attempt if it wrote one, else the committed one."""
        schema = self.schemas[name]
        cols = [f.name for f in schema.fields]
        if key in self._attempts:
            path = os.path.join(self._path(name), f"batch={key}", f"attempt={self._attempts[key]}")
            return self.spark.read.schema(schema).parquet(path).select(*cols)
        return self.appended(name).where(F.col("batch") == key).select(*cols)

    def write_batch(self, name: str, key: str, rows: DataFrame) -> None:
        """Write a run's rows for one table into a new attempt folder of its key."""
        schema = self.schemas[name]
        self._ensure(name, schema)
        rows.select(*[f.name for f in schema.fields]).write.parquet(
            os.path.join(self._path(name), f"batch={key}", f"attempt={self.attempt(key)}"))

    def commit(self, key: str) -> None:
        if not self.is_committed(key):
            small_table(self.spark, [(key, self.attempt(key))], _COMMIT_SCHEMA).write.mode("append").parquet(
                self._path(_COMMITS))
