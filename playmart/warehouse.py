"""The warehouse: typed catalog tables in a database at a chosen location.

Tables are Parquet data-source tables created from explicit DDL, so column
types and ``VARCHAR`` lengths are enforced on every write.  Writes go through
``insertInto`` (columns bound by position after an explicit ``select``), and
an overwrite replaces a table's data in one job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.operators.keyed import require_unique_keys
from playmart.schemas import STAR_TABLES, TABLES, table_columns, table_ddl_columns, table_key


class Warehouse:
    """A database of the five star-schema tables (plus any extra tables)."""

    def __init__(self, spark: SparkSession, location: str, database: str = "playmart"):
        self.spark = spark
        self.location = location.rstrip("/")
        self.database = database

    def qualified(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def create(self) -> "Warehouse":
        """Create the database and the five typed tables where they are missing."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'"
        )
        for table in STAR_TABLES:
            self.create_table(table, table_ddl_columns(table))
        return self

    def create_table(self, table: str, ddl_columns: str) -> None:
        # Parquet tables take no key constraints, so a property names the key that every load checks.
        key = f" TBLPROPERTIES ('primary_key' = '{', '.join(table_key(table))}')" if table in TABLES else ""
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.qualified(table)} ({ddl_columns}) USING parquet{key}")

    def publish(self, tables: dict[str, DataFrame]) -> None:
        """Replace the given tables, all of them or none.

        Every table is first written to a folder of its own, where values too long
        for their column fail the write, and its key is checked there.  Only when
        all are good do the tables change over to the new folders, which copies
        nothing.  A frame read before still sees the earlier rows, whose files stay
        until the storage expires them.
        """
        run = uuid.uuid4().hex
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        staged: dict[str, tuple[str, str]] = {}
        try:
            for table, df in tables.items():
                known = table in TABLES
                columns = table_columns(table) if known else df.columns
                ddl = table_ddl_columns(table) if known else ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
                staging, path = self.qualified(f"{table}_{run}"), f"{self.location}/versions/{table}-{run}"
                self.spark.sql(f"CREATE TABLE {staging} ({ddl}) USING parquet LOCATION '{path}'")
                staged[table] = staging, path
                df.select(*columns).write.insertInto(staging)
                self.create_table(table, ddl)
                if known:
                    require_unique_keys(self.spark.table(staging), table_key(table), table)
            for table, (staging, path) in staged.items():
                new = [f for f in self.spark.table(staging).schema if f.name not in self.read(table).columns]
                for field in new:
                    self.spark.sql(f"ALTER TABLE {self.qualified(table)} ADD COLUMNS (`{field.name}` {field.dataType.simpleString()})")
                self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{path}'")
        finally:
            for staging, _ in staged.values():
                self.spark.sql(f"DROP TABLE {staging}")  # its files stay

    def last_id(self, table: str) -> int:
        """The largest id that rows of ``table`` have ever had, 0 without rows."""
        kept = self.spark.sql(f"SHOW TBLPROPERTIES {self.qualified(table)}").where("key = 'last_id'").collect()
        largest = self.read(table).agg(F.max("id").alias("id")).collect()[0]["id"]
        return max(largest or 0, int(kept[0]["value"]) if kept else 0)

    def keep_last_id(self, table: str, last_id: int) -> None:
        """Remember an id that rows of ``table`` had, so that it is not given again after they are gone."""
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET TBLPROPERTIES ('last_id' = '{last_id}')")

    def reset(self) -> "Warehouse":
        """Drop the five star-schema tables with their rows and create them again, empty and typed.

        Rows of songplays get their ids from a load, so its id column comes with the first one.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.location}'")
        for table in STAR_TABLES:
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
            self.create_table(table, table_ddl_columns(table, without=["id"]))
        return self

    def describe(self) -> DataFrame:
        """The columns of the star-schema tables as the catalog declares them, with the number of rows of their table."""
        described = None
        for table in STAR_TABLES:
            declared = self.spark.sql(f"DESCRIBE TABLE {self.qualified(table)}").select("col_name", "data_type").collect()
            columns = F.array(
                *[
                    F.struct(F.lit(position).alias("position"), F.lit(name).alias("column_name"), F.lit(kind).alias("data_type"))
                    for position, (name, kind) in enumerate(declared, start=1)
                ]
            )
            counted = self.read(table).agg(F.count(F.lit(1)).alias("row_count"))
            rows = counted.select(F.lit(table).alias("table_name"), F.inline(columns), "row_count")
            described = rows if described is None else described.unionByName(rows)
        return described

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))

    def columns(self, table: str) -> list[str]:
        return table_columns(table) if table in TABLES else self.read(table).columns

    def overwrite(self, table: str, df: DataFrame) -> None:
        df.select(*self.columns(table)).write.insertInto(self.qualified(table), overwrite=True)

    def append(self, table: str, df: DataFrame) -> None:
        """Append all rows of ``df``, duplicates included; a failed job appends nothing."""
        df.select(*self.columns(table)).write.insertInto(self.qualified(table))

    def save_new(self, table: str, df: DataFrame) -> None:
        """Store ``df`` as a new table of its own schema (for tables outside the star)."""
        df.write.mode("overwrite").format("parquet").saveAsTable(f"{self.database}.{table}")


def insert_new(warehouse: Warehouse, table: str, incoming: DataFrame, keys: list[str]) -> None:
    """Append the incoming rows whose ``keys`` are not in ``table`` yet.

    ``incoming`` must hold one row per key.  Keys compare with plain
    equality, so NULL keys in the table match nothing.  Appending the same
    rows again adds nothing.
    """
    existing = warehouse.read(table).select(*keys).hint("merge")  # its compressed size hides how many rows a broadcast would send
    for k in keys:
        existing = existing.where(existing[k].isNotNull())
    warehouse.append(table, incoming.join(existing, keys, "left_anti"))
