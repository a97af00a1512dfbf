"""A catalog database whose Parquet tables share one root directory."""

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from dimsync.plans.concurrent import map_concurrently
from dimsync.sinks.files import Folder

TABLE_COLUMN = "table_name"
# The CTE name that a view query uses to reference its backing table.
STORED_ROWS = "stored_rows"

_CATALOG_FOLDER = "_catalog"
_STAGING_FOLDER = "_staging"
_LOG_SUFFIX = "__log"
_SAFE_NAME_PATTERN = re.compile(r"(?!.*__)[a-z][a-z0-9_]{0,99}")


def to_safe_identifier(name: str) -> str:
    """Map ``name`` to a unique identifier that is safe in the catalog and as a directory name.

    Table names come from rule rows, so they may contain any character, or differ only in case.
    """
    if _SAFE_NAME_PATTERN.fullmatch(name):
        return name
    slug = re.sub(r"[^a-z0-9]+", "_", name.lower())[:60]
    return f"x_{slug}__{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def backquote(name: str) -> str:
    """Quote a column name with backticks for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class TableDefinition:
    """The metadata needed to register a table in the catalog.

    ``view`` is an optional query over ``STORED_ROWS``. If set, it is registered under the table's
    name, and the backing table has the same name in a second database with the suffix ``__log``.
    """

    name: str
    columns: str
    partition_column: str | None
    properties: dict[str, str]
    view: str | None = None


class Namespace:
    """Create, write and drop tables, strictly within one database.

    The tables are managed, so the catalog deletes their data when they are dropped. Their
    directories are named like partitions, ``table_name=...``, which lets a single Spark write
    populate any number of them. Table definitions are also persisted under the root directory, so
    a session whose catalog lacks the namespace re-registers its tables when opening it.
    """

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = to_safe_identifier(name)
        self.folder = Folder(spark, location)
        catalog_path = f"{self.folder.location}/{_CATALOG_FOLDER}"
        for database, db_path in (
            (self.name, catalog_path),
            (self.name + _LOG_SUFFIX, catalog_path + _LOG_SUFFIX),
        ):
            if not spark.catalog.databaseExists(database):
                spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {_quote_sql_string(db_path)}"
                )
            elif not self._is_at(database, db_path):
                raise ValueError(
                    f"database {database} already exists outside {location}"
                )
        map_concurrently(spark, self._restore, self.tables().values())

    def tables(self) -> dict[str, TableDefinition]:
        """Return the definitions of all existing tables, keyed by name."""
        prefix = f"{TABLE_COLUMN}="
        table_dirs = [name for name in self.folder.names("") if name.startswith(prefix)]
        definitions = (
            self._read_definition(name.removeprefix(prefix))
            for name in sorted(table_dirs)
        )
        return {table.name: table for table in definitions}

    def describe(self, table: str) -> TableDefinition | None:
        """Return a table's definition, or ``None`` if it does not exist."""
        exists = self.folder.exists(self.path(table))
        return self._read_definition(to_safe_identifier(table)) if exists else None

    def sql_name(self, table: str) -> str:
        """Return a table's quoted, database-qualified SQL name."""
        return f"`{self.name}`.`{to_safe_identifier(table)}`"

    def path(self, table: str) -> str:
        """Return a table's directory, relative to the namespace root."""
        return f"{TABLE_COLUMN}={to_safe_identifier(table)}"

    def create_table(
        self,
        table: str,
        schema: StructType,
        partition_column: str | None = None,
        properties: Mapping[str, str] | None = None,
        view: str | None = None,
    ) -> None:
        """Create an empty table. An existing table and its data are left untouched."""
        if not self._is_ours(table):
            definition_args = (
                _schema_to_ddl(schema),
                partition_column,
                dict(properties or {}),
                view,
            )
            definition = self._define(TableDefinition(table, *definition_args))
            self.folder.make_folder(self.path(table))
            self._register(definition)

    def drop_table(self, table: str) -> None:
        """Drop a table owned by this namespace, including its data, if it exists."""
        if definition := self.describe(table):
            if definition.view:
                self.spark.sql(f"DROP VIEW IF EXISTS {self.sql_name(table)}")
            self.spark.sql(f"DROP TABLE IF EXISTS {self._storage_name(definition)}")

    def read(self, table: str) -> DataFrame:
        """Read a table through the catalog, as a SQL client would."""
        return self.spark.table(self.sql_name(table))

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_column: str | None = None,
        view: str | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return all stored rows.

        The old data stays readable until the new data is fully written. If ``view`` is given,
        that query over ``STORED_ROWS`` is registered under the table's name.
        """
        self._is_ours(table)
        staging_path = self._stage(df, partition_column)
        self.drop_table(table)
        definition_args = _schema_to_ddl(df.schema), partition_column, {}, view
        definition = self._define(TableDefinition(table, *definition_args))
        self.folder.move(staging_path, self.path(table))
        self._restore(definition)
        stored_df = self.spark.table(self._storage_name(definition))
        return stored_df.select(*map(backquote, df.columns))

    def replace_partitions(
        self, table: str, df: DataFrame, column: str, values: Sequence[object]
    ) -> DataFrame:
        """Overwrite the given partitions, dropping any with no new rows, and return the table.

        The old partitions stay readable until all new ones are fully written.
        """
        self.create_table(table, df.schema, column)
        staging_path = self._stage(df.filter(df[column].isin(*values)), column)
        partition_dirs = (
            name for name in self.folder.names(staging_path) if "=" in name
        )
        dirs_by_value = {
            unquote(name.partition("=")[2]): name for name in partition_dirs
        }
        existing_values = set(self.partitions(table))
        for value in dict.fromkeys(map(str, values)):
            self.drop_partitions(table, {value} & existing_values)
            if name := dirs_by_value.get(value):
                self.folder.move(f"{staging_path}/{name}", f"{self.path(table)}/{name}")
                self.add_partition(table, value)
        return self.read(table).select(*map(backquote, df.columns))

    def partitions(self, table: str) -> list[str]:
        """List a table's partition values."""
        partitions_df = self.spark.sql(
            f"SHOW PARTITIONS {self._storage_name(self.describe(table))}"
        )
        return [unquote(row[0].partition("=")[2]) for row in partitions_df.collect()]

    def add_partition(self, table: str, value: str) -> None:
        """Register a partition whose files were written directly to the table's directory."""
        self._alter_partitions(table, "ADD IF NOT EXISTS", [value])

    def drop_partitions(self, table: str, values: Iterable[str]) -> None:
        """Drop partitions and their data."""
        self._alter_partitions(table, "DROP IF EXISTS", list(values))

    def _alter_partitions(self, table: str, action: str, values: Sequence[str]) -> None:
        if values:
            definition = self.describe(table)
            column = backquote(definition.partition_column)
            clauses = ", ".join(
                f"PARTITION ({column} = {_quote_sql_string(value)})" for value in values
            )
            self.spark.sql(
                f"ALTER TABLE {self._storage_name(definition)} {action} {clauses}"
            )

    def _stage(self, df: DataFrame, partition_column: str | None) -> str:
        """Write ``df`` to a new staging directory outside any table, and return its path."""
        path = f"{_STAGING_FOLDER}/{uuid.uuid4().hex}"
        # Rebalancing avoids small files while still splitting large partitions across tasks.
        output_df = df.hint("rebalance", partition_column) if partition_column else df
        output_df.write.parquet(
            f"{self.folder.location}/{path}", partitionBy=partition_column
        )
        return path

    def _is_ours(self, table: str) -> bool:
        """Return whether a table exists here. Raise if a table created elsewhere has its name."""
        exists = self.folder.exists(self.path(table))
        if not exists and self.spark.catalog.tableExists(self.sql_name(table)):
            raise ValueError(
                f"{self.sql_name(table)} is in the catalog but was not created here"
            )
        return exists

    def _define(self, table: TableDefinition) -> TableDefinition:
        self.folder.write_text(
            _definition_path(to_safe_identifier(table.name)), json.dumps(asdict(table))
        )
        return table

    def _storage_name(self, table: TableDefinition) -> str:
        database = self.name + _LOG_SUFFIX if table.view else self.name
        return f"`{database}`.`{to_safe_identifier(table.name)}`"

    def _is_at(self, database: str, expected_location: str) -> bool:
        metadata = dict(self.spark.sql(f"DESCRIBE DATABASE `{database}`").collect())
        return expected_location in (
            metadata["Location"],
            unquote(metadata["Location"]),
        )

    def _read_definition(self, table_identifier: str) -> TableDefinition:
        text = self.folder.read_text(_definition_path(table_identifier))
        return TableDefinition(**json.loads(text))

    def _restore(self, table: TableDefinition) -> None:
        was_registered = self.spark.catalog.tableExists(self._storage_name(table))
        self._register(table)
        if table.partition_column and not was_registered:
            self.spark.catalog.recoverPartitions(self._storage_name(table))

    def _register(self, table: TableDefinition) -> None:
        name = self._storage_name(table)
        statement = f"CREATE TABLE IF NOT EXISTS {name} ({table.columns}) USING parquet"
        if table.partition_column:
            statement += f" PARTITIONED BY ({backquote(table.partition_column)})"
        pairs = [
            f"{_quote_sql_string(key)} = {_quote_sql_string(value)}"
            for key, value in table.properties.items()
        ]
        properties = f" TBLPROPERTIES ({', '.join(pairs)})" if pairs else ""
        self.spark.sql(statement + properties)
        # A LOCATION clause in the CREATE would make the table external: DROP would leave its data.
        location = f"{self.folder.location}/{self.path(table.name)}"
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION {_quote_sql_string(location)}")
        if table.view:
            query = f"WITH {STORED_ROWS} AS (SELECT * FROM {name}) {table.view}"
            view = self.sql_name(table.name) + properties
            self.spark.sql(f"CREATE VIEW IF NOT EXISTS {view} AS {query}")


def _definition_path(table_identifier: str) -> str:
    return f"{_CATALOG_FOLDER}/{table_identifier}.json"


def _schema_to_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{backquote(field.name)} {field.dataType.simpleString()}" for field in schema
    )


def _quote_sql_string(text: str) -> str:
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
