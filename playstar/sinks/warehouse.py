"""A star's tables: Parquet tables of one database, in a folder that outlives the session.

The folder needs no metastore.  Each table has its rows in a folder of its own and its
definition in a small file under ``_tables``; a new process that opens the location
registers them again.  Replacing a table writes a new folder and then exchanges the definition file,
so a run that stops leaves the old rows.  Folders that earlier runs made are never
removed; :meth:`Warehouse.unused_folders` lists those no table needs any more.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstar.session import apply_recommended_conf, run_dir

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def partitioned_by(*columns: str) -> str:
    """``PARTITIONED BY`` clause of a partitioned table whose overwrites replace partitions.

    The table option makes every ``INSERT OVERWRITE`` of the table a dynamic
    partition overwrite (only the partitions the write produces are replaced),
    whatever the session's ``spark.sql.sources.partitionOverwriteMode`` says,
    so no job has to flip that session-wide setting.
    """
    cols = ", ".join(f"`{c}`" for c in columns)
    return f" PARTITIONED BY ({cols}) OPTIONS (partitionOverwriteMode 'dynamic')"


def ddl_columns(schema: T.StructType, not_null: tuple[str, ...] = ()) -> str:
    cols = []
    for f in schema.fields:
        nn = " NOT NULL" if f.name in not_null else ""
        cols.append(f"`{f.name}` {f.dataType.simpleString()}{nn}")
    return ", ".join(cols)


class Warehouse:
    """Tables of one catalog database at ``location``; tables that earlier sessions left there are opened."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark = spark
        self.database = _check_name(database)
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`{loc}")
        rows = spark.sql(f"DESCRIBE DATABASE `{self.database}`").collect()
        self.location = next(r[1] for r in rows if r[0].lower() == "location").rstrip("/")
        self._made: set[str] = set()
        for table, definition in self._definitions().items():
            if definition and not self.exists(table):
                self._register(table, definition)

    def _path(self, name: str):
        """The Hadoop path of a name under the location, and its file system."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{name}")
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _definition(self, table: str) -> str:
        """What follows the name in the table's CREATE TABLE statement; empty if there is no such table."""
        path, fs = self._path(f"_tables/{table}.sql")
        if not fs.exists(path):
            return ""
        file = fs.open(path)
        try:
            return self.spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8").strip()
        finally:
            file.close()

    def _definitions(self) -> dict[str, str]:
        folder, fs = self._path("_tables")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        return {n[:-4]: self._definition(n[:-4]) for n in names if n.endswith(".sql")}

    def _remember(self, table: str, definition: str) -> None:
        """Exchanges the table's definition file in one step."""
        new, fs = self._path(f"_tables/{table}.{uuid.uuid4().hex}")
        out = fs.create(new)
        out.write(bytearray(definition + "\n", "utf-8"))
        out.close()
        jvm = self.spark._jvm
        overwrite = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 1)
        overwrite[0] = getattr(jvm.org.apache.hadoop.fs, "Options$Rename").OVERWRITE
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(new.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        files.rename(new, self._path(f"_tables/{table}.sql")[0], overwrite)

    def _register(self, table: str, definition: str) -> None:
        self.spark.sql(f"CREATE TABLE {self.qualified(table)} {definition}")
        if "PARTITIONED BY" in definition:
            self.spark.sql(f"ALTER TABLE {self.qualified(table)} RECOVER PARTITIONS")

    def _folder(self, definition: str) -> str:
        return definition.rpartition(" LOCATION '")[2].rstrip("'")

    def _discard(self, definition: str) -> None:
        """Removes the table's folder if this object made it."""
        folder = self._folder(definition)
        if folder in self._made:
            path, fs = self._path(folder.rpartition("/")[2])
            fs.delete(path, True)
            self._made.remove(folder)

    def unused_folders(self) -> list[str]:
        """Folders of rows that no table reads any more, left by replaced tables of earlier runs."""
        folder, fs = self._path("")
        used = {self._folder(d).rpartition("/")[2] for d in self._definitions().values()}
        names = [f.getPath().getName() for f in fs.listStatus(folder) if f.isDirectory()]
        return sorted(f"{self.location}/{n}" for n in names if re.search(r"-[0-9a-f]{12}$", n) and n not in used)

    def side_path(self, name: str) -> str:
        """A folder beside the tables (streaming checkpoints and sinks); readers skip '_' folders."""
        return f"{self.location}/_{_check_name(name)}"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty database under the session's shared folder."""
        name = f"{_check_name(label)}_{uuid.uuid4().hex[:10]}"
        return cls(spark, name, run_dir(spark, label) + ".db")

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{_check_name(table)}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{_check_name(table)}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def query(self, text: str) -> DataFrame:
        """The rows of a SQL text that names this database's tables plainly.

        It runs in a session of its own, so the caller's temporary views and current
        database neither change nor hide a table.
        """
        session = self.spark.newSession()
        apply_recommended_conf(session)
        session.conf.set("spark.sql.session.timeZone", self.spark.conf.get("spark.sql.session.timeZone"))
        session.catalog.setCurrentDatabase(self.database)
        return session.sql(text)

    def link(self, table: str, path: str) -> None:
        """Names the Parquet files at ``path`` as a table; dropping it leaves them there."""
        self.spark.sql(f"CREATE TABLE {self.qualified(table)} USING parquet LOCATION '{path}'")

    def create(
        self,
        table: str,
        schema: T.StructType,
        partition_by: tuple[str, ...] = (),
        not_null: tuple[str, ...] = (),
    ) -> None:
        """Create a Parquet table with the given columns unless it exists."""
        if self.exists(table):
            return
        part = partitioned_by(*partition_by) if partition_by else ""
        definition = f"({ddl_columns(schema, not_null)}) USING parquet{part} LOCATION '{self._new_folder(table)}'"
        self._register(table, definition)
        self._remember(table, definition)

    def _new_folder(self, table: str) -> str:
        name = f"{_check_name(table)}-{uuid.uuid4().hex[:12]}"
        path, fs = self._path(name)
        fs.mkdirs(path)
        self._made.add(f"{self.location}/{name}")
        return f"{self.location}/{name}"

    def drop(self, table: str) -> None:
        definition = self._definition(table)
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        if definition:
            self._remember(table, "")
            self._discard(definition)

    def replace(self, table: str, rows: DataFrame, accept: Callable[[DataFrame], bool] | None = None) -> bool:
        """Exchange the rows of an unpartitioned table for ``rows``, which have its columns.

        They are written to a new folder first.  If ``accept`` refuses what was written, or anything
        fails, the table keeps its old rows.  Without ``accept`` a NULL in a NOT NULL column fails.
        """
        old = self._definition(table)
        new = old.replace(f"'{self._folder(old)}'", f"'{self._new_folder(table)}'")
        scratch = self.scratch_name(table)
        self._register(scratch, new)
        if accept is None:  # Spark itself lets NULLs into such columns
            for c in re.findall(r"`([^`]+)` [^`]+ NOT NULL", old):
                rows = rows.withColumn(c, F.coalesce(c, F.raise_error(F.lit(f"{table}.{c}: NULL")).cast(rows.schema[c].dataType)))
        try:
            rows.write.insertInto(self.qualified(scratch))
            ok = accept is None or accept(self.read(scratch))
        except Exception:
            self._discard(new)
            raise
        finally:
            self.spark.sql(f"DROP TABLE {self.qualified(scratch)}")
        if ok:
            self._remember(table, new)
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
            self._register(table, new)
        self._discard(old if ok else new)
        return ok

    def scratch_name(self, table: str) -> str:
        return f"_scratch_{_check_name(table)}_{uuid.uuid4().hex[:8]}"
