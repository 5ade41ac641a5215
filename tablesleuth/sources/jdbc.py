"""Relational databases as bundle sources through Spark's JDBC reader.

Every user table is read with a pushed-down row bound when one is asked
for, and large tables can be split on a numeric column. Declared foreign
keys come from the database catalog (``information_schema``) as edges with
confidence 1.0. A JDBC driver for the database must be on the classpath.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..bundle import Bundle

DEFAULT_PORTS = {"mysql": 3306, "postgresql": 5432, "sqlserver": 1433}
DRIVERS = {
    "mysql": "com.mysql.cj.jdbc.Driver",
    "postgresql": "org.postgresql.Driver",
    "sqlserver": "com.microsoft.sqlserver.jdbc.SQLServerDriver",
    "sqlite": "org.sqlite.JDBC",
}


@dataclass
class DbConnection:
    db_type: str
    host: str = "localhost"
    port: int | None = None
    database: str = ""
    username: str = ""
    password: str = ""
    driver: str | None = None


def jdbc_url(cfg: DbConnection) -> str:
    t = cfg.db_type.lower()
    port = cfg.port or DEFAULT_PORTS.get(t)
    if t == "mysql":
        return f"jdbc:mysql://{cfg.host}:{port}/{cfg.database}"
    if t == "postgresql":
        return f"jdbc:postgresql://{cfg.host}:{port}/{cfg.database}"
    if t == "sqlserver":
        return f"jdbc:sqlserver://{cfg.host}:{port};databaseName={cfg.database};encrypt=false"
    if t == "sqlite":
        return f"jdbc:sqlite:{cfg.database}"
    raise ValueError(f"unsupported database type: {cfg.db_type}")


def jdbc_options(cfg: DbConnection, fetch_size: int = 10000) -> dict[str, str]:
    opts = {"url": jdbc_url(cfg), "driver": cfg.driver or DRIVERS[cfg.db_type.lower()], "fetchsize": str(fetch_size)}
    if cfg.username:
        opts["user"] = cfg.username
    if cfg.password:
        opts["password"] = cfg.password
    return opts


def list_tables_query(cfg: DbConnection) -> str:
    t = cfg.db_type.lower()
    if t == "sqlite":
        return "SELECT name AS table_name FROM sqlite_master WHERE type = 'table' AND name NOT LIKE 'sqlite_%'"
    schema = {"mysql": f"'{cfg.database}'", "postgresql": "'public'", "sqlserver": "'dbo'"}[t]
    return ("SELECT table_name FROM information_schema.tables "
            f"WHERE table_schema = {schema} AND table_type = 'BASE TABLE'")


def declared_fk_query(cfg: DbConnection) -> str:
    """Catalog query for declared foreign keys, one row per key column."""
    t = cfg.db_type.lower()
    if t == "mysql":
        return ("SELECT table_name AS child_table, column_name AS child_column, referenced_table_name AS parent_table, "
                "referenced_column_name AS parent_column, constraint_name, ordinal_position "
                "FROM information_schema.key_column_usage "
                f"WHERE table_schema = '{cfg.database}' AND referenced_table_name IS NOT NULL")
    return ("SELECT kcu.table_name AS child_table, kcu.column_name AS child_column, ccu.table_name AS parent_table, "
            "ccu.column_name AS parent_column, kcu.constraint_name, kcu.ordinal_position "
            "FROM information_schema.table_constraints tc "
            "JOIN information_schema.key_column_usage kcu ON tc.constraint_name = kcu.constraint_name "
            "JOIN information_schema.constraint_column_usage ccu ON tc.constraint_name = ccu.constraint_name "
            "WHERE tc.constraint_type = 'FOREIGN KEY'")


def read_query(spark: SparkSession, cfg: DbConnection, sql: str) -> DataFrame:
    return spark.read.format("jdbc").options(**jdbc_options(cfg)).option("query", sql).load()


def read_database_bundle(spark: SparkSession, cfg: DbConnection, row_limit: int = 0,
                         partition_column: dict[str, tuple[str, int, int, int]] | None = None) -> Bundle:
    """Every user table as a DataFrame. ``row_limit`` > 0 bounds the rows
    of each; ``partition_column`` maps a table to (column, lower, upper,
    partitions) for a parallel range read."""
    names = [r["table_name"] for r in read_query(spark, cfg, list_tables_query(cfg)).collect()]
    tables = {}
    for n in names:
        reader = spark.read.format("jdbc").options(**jdbc_options(cfg))
        reader = reader.option("dbtable", n)
        if partition_column and n in partition_column:
            col, lo, hi, parts = partition_column[n]
            reader = reader.options(partitionColumn=col, lowerBound=str(lo), upperBound=str(hi), numPartitions=str(parts))
        tables[n] = reader.load().limit(row_limit) if row_limit > 0 else reader.load()
    return Bundle(spark, tables)


def declared_fk_edges(catalog_rows: DataFrame) -> DataFrame:
    """Declared keys as edges: composite keys reported by their first column."""
    first = catalog_rows.where(F.coalesce(F.col("ordinal_position"), F.lit(1)) == 1)
    return first.select("child_table", "child_column", "parent_table", "parent_column",
                        F.lit("many-to-one").alias("relation_type"), F.lit(1.0).alias("confidence"),
                        F.lit("declared").alias("source")).distinct()
