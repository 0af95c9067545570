"""Evolve the raw table's schema to include new fields sent by producers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, explode, lit, when

from eventweir import schemas
from eventweir.functions.json_values import (
    as_integer,
    as_scalar_text,
    as_timestamp,
    is_present,
    is_string,
)
from eventweir.functions.text import ascii_lower
from eventweir.operators.decode import valid_records
from eventweir.schemas import Fields
from eventweir.session import materialize
from eventweir.sinks.table import Table


def infer_new_fields(messages: DataFrame, fields: Fields) -> DataFrame:
    """Return one row per populated undeclared key, with the narrowest type that fits its values.

    ``added`` is false if a key differs only in ASCII case from a declared key or another new key:
    it is most likely a typo, and the two column names would collide.
    """
    key, value = col("field_name"), col("value")
    field_type = (
        when(every(as_integer(value).isNotNull()), schemas.INTEGER)
        .when(
            every(is_string(value) & as_timestamp(value).isNotNull()), schemas.TIMESTAMP
        )
        .when(every(as_scalar_text(value).isNotNull()), schemas.STRING)
        .otherwise(schemas.JSON)
    )
    num_case_variants = count("*").over(Window.partitionBy(ascii_lower(key)))
    declared_keys = [ascii_lower(lit(field.key)) for field in fields]
    return (
        valid_records(messages)
        .select("publish_time", explode("record").alias("field_name", "value"))
        .where(~key.isin([field.key for field in fields]) & is_present(value))
        .groupBy(key)
        .agg(
            field_type.alias("field_type"),
            count("*").alias("records"),
            F.min("publish_time").alias("first_seen"),
        )
        .withColumn(
            "added", (num_case_variants == 1) & ~ascii_lower(key).isin(declared_keys)
        )
    )


def evolve_schema(messages: DataFrame, table: Table) -> DataFrame:
    """Add columns to ``table`` for new fields in ``messages``, and report all new fields."""
    fields = schemas.declared_fields(table.schema)
    report = materialize(infer_new_fields(messages, fields))
    added_fields = report.where("added").select("field_name", "field_type")
    field_types = dict(sorted(added_fields.collect()))
    if field_types:
        table.widen(schemas.table_schema(schemas.extend(fields, field_types)))
    return report
