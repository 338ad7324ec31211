"""Managed tables in Spark's catalog: dated versions, backups, and putting a backup back.

A managed table ``t`` of a database is the newest of the tables ``t_v0001``, ``t_v0002``
and so on.  Each change is one more table, written by Spark and entered in the catalog
when it is complete, so readers see the rows from before a change or from after it.  Of
two writers that start from the same version, the second finds the name taken and fails:
its change has to be made again, on top of the other.

Small changes that follow each other, as in a stream, need not write the whole table each
time.  :meth:`ManagedTable.merge` writes the arriving rows only; the new version is a view
that merges them over the last whole version when it is read.

A backup is a dated view of a version.  Versions never change, so it copies nothing and
does not depend on the delivered files.  The catalog keeps all this from session to
session if the cluster has a metastore.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from martlens.session import run_folder

#: Tables of changes that a version is read from, at most; more are first merged into one.
MOST_CHANGES = 10


def open_database(spark: SparkSession, database: str | None = None) -> str:
    """The database for managed tables; without a name a new one in the shared work folder."""
    name = database or f"martlens_{uuid.uuid4().hex[:12]}"
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION '{run_folder(spark, name)}'")
    return name


class ManagedTable:
    """One managed table of a database."""

    def __init__(self, spark: SparkSession, database: str, name: str):
        self.spark, self.database, self.name = spark, database, name

    def _named(self, pattern: str) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN `{self.database}` LIKE '{self.name.lower()}_*'").collect()
        return sorted(t.tableName for t in tables if re.fullmatch(f"{re.escape(self.name.lower())}_{pattern}", t.tableName))

    def versions(self) -> list[str]:
        """Tables of this managed table, oldest first."""
        return self._named(r"v\d{4,}")

    def backups(self) -> list[str]:
        return self._named(r"backup_\d{8}_\d{12}_\w+")

    def exists(self) -> bool:
        return bool(self.versions())

    def current(self) -> str:
        versions = self.versions()
        if not versions:
            raise LookupError(f"there is no managed table {self.name!r} in {self.database!r}")
        return f"`{self.database}`.`{max(versions, key=lambda v: int(v.rpartition('_v')[2]))}`"

    def read(self) -> DataFrame:
        return self.spark.table(self.current())

    def _next(self) -> str:
        number = 1 + max((int(v.rpartition("_v")[2]) for v in self.versions()), default=0)
        return f"`{self.database}`.`{self.name.lower()}_v{number:04}`"

    def replace(self, rows: DataFrame, partition_by: str | None = None, unique_key: str | None = None, buckets: int = 0) -> str:
        """Write ``rows`` as the new version; returns its name.

        ``unique_key`` notes that no value of that column occurs twice.  With ``buckets`` the
        table is also bucketed by it, so that later merges on the key need not shuffle it.
        """
        return self._save(rows, self._next(), partition_by, unique_key, buckets)

    def _save(self, rows: DataFrame, name: str, partition_by: str | None = None, unique_key: str | None = None, buckets: int = 0) -> str:
        location = self.spark.catalog.getDatabase(self.database).locationUri
        writer = rows.write.option("path", f"{location}/{self.name}-{uuid.uuid4().hex[:12]}")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        if buckets:
            writer = writer.bucketBy(buckets, unique_key).sortBy(unique_key)
        writer.saveAsTable(name)
        if unique_key:
            self.spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('unique_key' = '{unique_key}')")
        return name

    def merge(self, rows: DataFrame, key: str, order: str) -> str:
        """Merge ``rows`` in as a new version, in which each ``key`` keeps its greatest row by ``order``; returns its name.

        ``order`` is a list of SQL expressions; ties fall to the row's content.  Only ``rows`` are
        written, until the changes since the last whole version are many and hold a quarter as many rows.
        """
        name, found = self._next(), self._properties()
        whole, changes = found.get("whole", self.current()), found.get("changes", "").split()
        if found.get("merged_by") != f"{key}: {order}":
            whole, changes = self.current(), []
        changes.append(self._save(rows, self._changes()))
        if len(changes) > MOST_CHANGES:
            changes = [self._save(self.spark.sql(self._latest(changes, key, order)), self._changes())]
            if 4 * self.spark.table(changes[0]).count() >= self.spark.table(whole).count():
                return self._save(self.spark.sql(self._latest([whole, *changes], key, order)), name, unique_key=key)
        noted = {"whole": whole, "changes": " ".join(changes), "merged_by": f"{key}: {order}", "unique_key": key}
        properties = ", ".join(f"'{k}' = '{v}'" for k, v in noted.items())
        self.spark.sql(f"CREATE VIEW {name} TBLPROPERTIES ({properties}) AS {self._latest([whole, *changes], key, order)}")
        return name

    def _changes(self) -> str:
        return f"`{self.database}`.`{self.name.lower()}_changes_{uuid.uuid4().hex[:12]}`"

    def _latest(self, tables: list[str], key: str, order: str) -> str:
        """SQL for the greatest row of each key in several tables; columns that a table lacks are null in its rows."""
        fields = {t: {f.name: f.dataType.simpleString() for f in self.spark.table(t).schema} for t in tables}
        columns = {c: kind for found in fields.values() for c, kind in found.items()}
        rows = " UNION ALL ".join(
            f"SELECT {', '.join(f'`{c}`' if c in fields[t] else f'CAST(NULL AS {kind}) AS `{c}`' for c, kind in columns.items())} FROM {t}"
            for t in tables)
        return f"SELECT latest._row.* FROM (SELECT max(struct({order}, struct(*) AS _row)) AS latest FROM ({rows}) GROUP BY `{key}`)"

    def _properties(self) -> dict[str, str]:
        return {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.current()}").collect()}

    def unique_key(self) -> str | None:
        """The column in which the current version is known to have no value twice."""
        return self._properties().get("unique_key")

    def backup(self, reason: str) -> str:
        """Name the current version as a backup, with time and reason; returns the name."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S%f")
        name = f"{self.name.lower()}_backup_{stamp}_{reason}"
        self.spark.sql(f"CREATE VIEW `{self.database}`.`{name}` AS SELECT * FROM {self.current()}")
        return name

    def restore(self, backup: str) -> None:
        """Make a backup's rows the current version again; versions in between stay as they are."""
        self.spark.sql(f"CREATE VIEW {self._next()} AS SELECT * FROM `{self.database}`.`{backup}`")
