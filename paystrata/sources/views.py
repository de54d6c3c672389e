"""Publish tables as views in the shared catalog so that analysts can query them with SQL.

A table's path also contains superseded rows, so an external table registers the written folders as partitions and a
view filters them to the current snapshot. Replacing the view switches all readers atomically.
"""

from __future__ import annotations

import zlib

from paystrata.sources.table import NULL_PARTITION, Table


def publish_view(table: Table, namespace: str, name: str, home: str) -> None:
    """Publish the table's current snapshot as the view `namespace.name`. A missing namespace is created at `home`."""
    spark = table.spark
    schema = table.stored_schema()
    folders = table.live_folders()
    # Sessions cache a table's schema and location, so changing either requires a new external table.
    external_table = f"{namespace}.{name}_files_{zlib.crc32(f'{table.path} {schema.simpleString()}'.encode()):08x}"
    partition_col = _quote_identifier(table.partition_by)
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION {_quote_literal(home)}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {external_table} ({schema.toNullable().toDDL()}, `write` STRING) USING parquet "
        f"PARTITIONED BY (`write`, {partition_col}) LOCATION {_quote_literal(table.path)}"
    )
    if folders:
        specs = (
            f"PARTITION (`write` = {_quote_literal(write_id)}, {partition_col} = {_value(value)})"
            for write_id, value in folders
        )
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {' '.join(specs)}")
    live_keys = (
        ", ".join(_quote_literal(f"{write_id}/{value}") for write_id, value in folders)
        or "NULL"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT {', '.join(map(_quote_identifier, schema.names))} FROM {external_table} "
        f"WHERE concat(`write`, '/', coalesce(string({partition_col}), {_quote_literal(NULL_PARTITION)})) IN ({live_keys})"
    )


def _quote_identifier(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _quote_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _value(partition: str) -> str:
    return "NULL" if partition == NULL_PARTITION else _quote_literal(partition)
