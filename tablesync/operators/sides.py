"""Align the schemas of two tables for comparison."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, create_map, lit
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    NumericType,
    ShortType,
)

# Decimal precision required by each integer type and preserved exactly by each floating-point type.
_INTEGER_PRECISION = {ByteType: 3, ShortType: 5, IntegerType: 10, LongType: 19}
_FLOAT_PRECISION = {FloatType: 6, DoubleType: 15}
_MAX_DECIMAL_PRECISION = 38

_INTERNAL_NAME_PATTERN = re.compile(r"\A_c(\d+)")


def _digits(data_type: DataType) -> tuple[int, int]:
    """Return the number of integer digits and the scale of an exact numeric type."""
    if isinstance(data_type, DecimalType):
        return data_type.precision - data_type.scale, data_type.scale
    return _INTEGER_PRECISION[type(data_type)], 0


def _can_compare(left: DataType, right: DataType) -> bool:
    """Check whether both types can be losslessly widened to a common type."""
    if not (isinstance(left, NumericType) and isinstance(right, NumericType)):
        return left.simpleString() == right.simpleString()
    exact_digits = [
        _digits(dtype) for dtype in (left, right) if type(dtype) not in _FLOAT_PRECISION
    ]
    if len(exact_digits) == 2:
        return sum(map(max, zip(*exact_digits))) <= _MAX_DECIMAL_PRECISION
    float_precision = max(
        _FLOAT_PRECISION.get(type(dtype), 0) for dtype in (left, right)
    )
    return all(
        int_digits <= float_precision and not scale
        for int_digits, scale in exact_digits
    )


def _select_with_internal_names(
    df: DataFrame, internal_names: Mapping[str, str], keys: Sequence[str], label: str
) -> DataFrame:
    """Select and rename columns using a mapping from lowercase names to internal names."""
    columns = [name.lower() for name in df.columns]
    if missing := sorted({*internal_names, *keys} - set(columns)):
        raise ValueError(f"side {label} lacks the columns {missing}")
    if ambiguous := [name for name in internal_names if columns.count(name) > 1]:
        raise ValueError(f"side {label} has several columns for {ambiguous}")
    renamed = [internal_names.get(name, "_unused") for name in columns]
    selected = list(internal_names.values())
    return (
        df.toDF(*renamed)
        if renamed == selected
        else df.toDF(*renamed).selectExpr(*selected)
    )


@dataclass(frozen=True)
class AlignedTables:
    """Two tables with a common schema, using internal column names to avoid collisions.

    ``keys`` and ``values`` hold internal names; ``names`` holds the original names of all columns.
    """

    a: DataFrame
    b: DataFrame
    keys: list[str]
    values: list[str]
    names: list[str]

    @classmethod
    def of(
        cls,
        a: DataFrame,
        b: DataFrame,
        keys: Sequence[str] = (),
        values: Sequence[str] | None = None,
    ) -> AlignedTables:
        """Select the key and value columns (default: all of A's) and widen numeric types to match.

        Names are case-insensitive. Raises ``ValueError`` if a column is missing or ambiguous, or if
        two types cannot be compared losslessly, such as bigint and double.
        """
        names = a.columns if values is None else [*keys, *values]
        internal_names = {
            name.lower(): f"_c{index}" for index, name in enumerate(names)
        }
        keys = [key.lower() for key in keys]
        a, b = _select_with_internal_names(
            a, internal_names, keys, "A"
        ), _select_with_internal_names(b, internal_names, keys, "B")
        for name, left, right in zip(internal_names, a.schema, b.schema):
            if not _can_compare(left.dataType, right.dataType):
                types = " with ".join(
                    side.dataType.simpleString() for side in (left, right)
                )
                raise ValueError(f"cannot compare {types} in the column {name!r}")
        if a.dtypes != b.dtypes:
            widened = [
                col(field.name).cast(field.dataType) for field in a.union(b).schema
            ]
            a, b = a.select(*widened), b.select(*widened)
        keys = [internal_names[key] for key in keys]
        return cls(a, b, keys, [name for name in a.columns if name not in keys], names)

    def true_name(self, internal_name: str) -> str:
        """Return a column's original name, preserving any suffix, as in ``<column>_a``."""
        return _INTERNAL_NAME_PATTERN.sub(
            lambda match: self.names[int(match[1])], internal_name
        )

    def label(self, name_column: str) -> Column:
        """Map the internal names stored in ``name_column`` to their original names."""
        pairs = [lit(name) for pair in zip(self.a.columns, self.names) for name in pair]
        return create_map(*pairs)[col(name_column)]

    def restored(self, df: DataFrame) -> DataFrame:
        """Restore the original column names, appending underscores to any that would collide."""
        used_names = {
            name.lower()
            for name in df.columns
            if not _INTERNAL_NAME_PATTERN.match(name)
        }
        names = []
        for column in df.columns:
            name = self.true_name(column)
            while _INTERNAL_NAME_PATTERN.match(column) and name.lower() in used_names:
                name += "_"
            used_names.add(name.lower())
            names.append(name)
        return df.toDF(*names)
