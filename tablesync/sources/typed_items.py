"""Key-value store exports with type-tagged values: ``{"S": "text"}`` or ``{"N": "3"}``."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    explode,
    from_json,
    isnotnull,
    isnull,
    lit,
    size,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from tablesync.functions import json
from tablesync.functions.values import first_match
from tablesync.operators.ledger import JOB
from tablesync.session import create_literal_df
from tablesync.sources.folders import Folder, encode_folder_name

log = logging.getLogger(__name__)

# Decoded numbers have nine decimal places and must have an absolute value below 1e28.
NUMBER_TYPE = "decimal(38,9)"
NUMBER_LIMIT = "1e28"
NUMBER_PATTERN = r"\A[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"


def _get_type_tag(field: StructField) -> str:
    if isinstance(field.dataType, StringType):
        return "S"
    if isinstance(field.dataType, NumericType):
        return "N"
    raise TypeError(f"only text and numbers can be tagged, not {field.simpleString()}")


def encode_item(schema: StructType) -> Column:
    """Serialize a row as one line of type-tagged JSON, omitting null columns."""

    def encode_field(field: StructField) -> Column:
        text = col(field.name).cast("string")
        return when(text.isNotNull(), struct(text.alias(_get_type_tag(field)))).alias(
            field.name
        )

    return to_json(struct(*map(encode_field, schema)), {"ignoreNullFields": "true"})


def decode_items(df: DataFrame, item_column: str, schema: StructType) -> DataFrame:
    """Add the columns in ``schema``, parsed from type-tagged JSON. Invalid values become null."""
    tagged_schema = StructType(
        [
            StructField(f.name, StructType().add(_get_type_tag(f), "string"))
            for f in schema
        ]
    )
    typed_columns = {
        f.name: col("_tagged")[f.name][_get_type_tag(f)].try_cast(f.dataType)
        for f in schema
    }
    return (
        df.withColumn("_tagged", from_json(item_column, tagged_schema))
        .withColumns(typed_columns)
        .drop("_tagged")
    )


def _parse_decimal(text: Column) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if invalid or out of range."""
    rounded = text.try_cast(NUMBER_TYPE)
    limit = lit(NUMBER_LIMIT).cast(NUMBER_TYPE)
    # A value just below the limit (999...) is in range even if it rounds up to the limit.
    in_range = (F.abs(rounded) < limit) | (
        (F.abs(rounded) == limit) & text.rlike(r"\A[+-]?[0.]*9")
    )
    # Handle underflow first, because rescaling by an extreme exponent is very slow.
    underflows = F.abs(text.try_cast("double")) < 1e-10
    number = when(underflows, lit(0).cast(NUMBER_TYPE)).when(in_range, rounded)
    return when(text.rlike(NUMBER_PATTERN), number)


def explode_attributes(df: DataFrame, item_column: str) -> DataFrame:
    """Explode schemaless items into one row per attribute.

    Adds ``attribute``, a ``value_kind`` of string, number or invalid, and ``string_value`` or
    ``number_value``. An item that is not a JSON object yields a single row of kind ``broken``.
    """
    passthrough_columns = [name for name in df.columns if name != item_column]
    attribute_map = json.as_object(json.parse_strict(item_column))
    malformed_placeholder = create_map(lit(""), lit(None).cast("variant"))
    attributes = df.select(
        *passthrough_columns,
        explode(coalesce(attribute_map, malformed_placeholder)).alias(
            "attribute", "_value"
        ),
    )

    has_single_tag = size(json.as_object(col("_value"))) == 1
    values_by_tag = {
        tag: when(has_single_tag, json.get_string_at_path("_value", tag))
        for tag in "SN"
    }
    values = attributes.withColumns(
        {"string_value": values_by_tag["S"], "_digits": values_by_tag["N"]}
    )
    kind_rules = [
        (isnull("_value"), "broken"),
        (isnotnull("string_value"), "string"),
        (isnotnull("number_value"), "number"),
    ]
    return values.withColumn("number_value", _parse_decimal(col("_digits"))).select(
        *passthrough_columns,
        "attribute",
        first_match(kind_rules, "invalid").alias("value_kind"),
        "string_value",
        "number_value",
    )


def read_side_tables(folder: Folder, table_names: Sequence[str]) -> DataFrame:
    """Union per-job settings tables with different schemas as ``(table_name, job, item)``.

    Each row is serialized as plain JSON. A missing table is skipped with a warning; any other read
    error is raised.
    """
    schema = "table_name string, job_id string, job_type string, item string"
    tables = [create_literal_df(folder.spark, [], schema)]
    for name in table_names:
        if (table := folder / encode_folder_name(name)).exists():
            item = to_json(struct("*"), {"ignoreNullFields": "false"})
            tables.append(table.read().select(lit(name), *JOB, item))
        else:
            log.warning("The side table %s does not exist yet", name)
    return reduce(DataFrame.union, tables)
