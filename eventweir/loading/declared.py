"""Load records into tables whose schemas are declared in a configuration table."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from eventweir.functions.exact_json import may_lose_precision
from eventweir.loading.parts import split_rows, rebalance_payloads
from eventweir.loading.records import append_or_dead_letter
from eventweir.operators.decode import valid_records
from eventweir.schemas import Fields, declare_fields, table_schema
from eventweir.session import cached
from eventweir.sinks.table import Batch, Table
from eventweir.sinks.warehouse import Warehouse
from eventweir.sources.logs import small_splits


def read_declared_schemas(config_df: DataFrame) -> dict[str, Fields]:
    """Build each table's fields from ``schema_name``, ``field_name`` and ``field_type`` rows."""
    field_rows = config_df.select("schema_name", "field_name", "field_type")
    types_by_table: dict[str, dict[str, str]] = defaultdict(dict)
    for name, field_name, field_type in sorted(field_rows.collect()):
        types_by_table[name][field_name] = field_type
    return {name: declare_fields(fields) for name, fields in types_by_table.items()}


def load_tables(
    messages: DataFrame,
    declarations: Mapping[str, Fields],
    warehouse: Warehouse,
    batch: Batch,
) -> dict[str, Table]:
    """Load every valid record into every declared table, creating any missing tables.

    Messages are parsed once for all tables, one size-bounded part at a time. Records that a table
    rejects are dead-lettered with the table's name as the stage.
    """
    spark = warehouse.spark
    folders = {name: _safe_folder_name(name) for name in declarations}
    tables = {
        name: Table(
            spark, warehouse.path(f"tables/{folders[name]}"), table_schema(fields)
        )
        for name, fields in declarations.items()
    }
    # Cache the raw payload only for the few records whose dead letters could need it.
    payload = when(may_lose_precision(col("payload")), col("payload")).alias("payload")
    with small_splits(messages.sparkSession):
        for df, part_batch in split_rows(messages, warehouse, batch):
            records = valid_records(rebalance_payloads(df)).select(
                "record", "texts", payload
            )
            with cached(records):
                for name, table in tables.items():
                    table_batch = part_batch / folders[name]
                    append_or_dead_letter(
                        records, table, warehouse.dead_letters, name, table_batch
                    )
    return tables


def _safe_folder_name(name: str) -> str:
    """Return ``name`` if it is a safe folder name, otherwise a name derived from its hash."""
    if re.fullmatch(r"[A-Za-z]\w{0,63}", name, re.ASCII):
        return name
    return "table-" + hashlib.sha256(name.encode()).hexdigest()[:32]
