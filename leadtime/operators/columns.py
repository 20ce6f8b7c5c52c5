"""Operators that validate, rename or derive columns without a shuffle."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, posexplode, split
from pyspark.sql.types import NumericType

from leadtime.functions.missing import nan_to_null, positive_log10


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def nan_to_null_sql(name: str) -> str:
    """Return a SQL expression that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(double({quoted(name)}), NULL)"


def number_array(expressions: Sequence[str]) -> Column:
    """Build an array of doubles from numeric SQL expressions, for exploding into long format."""
    return expr(f"CAST(array({', '.join(expressions)}) AS array<double>)")


def posexplode_numbers(columns: Sequence[str]) -> Column:
    """Unpivot numeric columns into one ``(place, value)`` row each, replacing NaN with null."""
    return posexplode(number_array([nan_to_null_sql(name) for name in columns])).alias(
        "place", "value"
    )


def unique_names(*groups: Iterable[str]) -> list[str]:
    """Flatten and deduplicate groups of names, preserving order."""
    return list(dict.fromkeys(name for group in groups for name in group))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if the results collide."""
    names = [name.lower() for name in df.columns]
    collisions = sorted(name for name, count in Counter(names).items() if count > 1)
    if collisions:
        raise ValueError(
            f"Column names collide when lower-cased: {', '.join(collisions)}."
        )
    return df if names == df.columns else df.toDF(*names)


def require_columns(
    df: DataFrame, required_cols: Iterable[str], source: str = "The input"
) -> None:
    """Check that the required columns exist, raising a ``ValueError`` that lists all missing ones."""
    existing_cols = set(df.columns)
    missing_cols = [
        name for name in unique_names(required_cols) if name not in existing_cols
    ]
    if missing_cols:
        raise ValueError(
            f"{source} lacks the needed columns: {', '.join(missing_cols)}."
        )


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of all numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {
            name: nan_to_null(quoted(name))
            for name, dtype in df.dtypes
            if dtype == "double"
        }
    )


def add_log10_features(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Add ``<column>_log`` for the given columns (default: all numeric). Non-positive values yield null."""
    columns = numeric_columns(df) if columns is None else columns
    return df.withColumns(
        {f"{name}_log": positive_log10(quoted(name)) for name in columns}
    )


def unpack_fields(
    df: DataFrame, fields_by_column: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Replace each comma-delimited column with the string fields named in ``fields_by_column``.

    Missing fields are null and extra fields are ignored.
    """
    split_df = df.withColumns(
        {packed_col: split(quoted(packed_col), ",") for packed_col in fields_by_column}
    )
    field_exprs = [
        f"get({quoted(packed_col)}, {index}) AS {quoted(name)}"
        for packed_col, field_names in fields_by_column.items()
        for index, name in enumerate(field_names)
    ]
    return split_df.selectExpr(
        *(quoted(name) for name in df.columns if name not in fields_by_column),
        *field_exprs,
    )


def schema_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema such as ``"id bigint, name string"``."""
    return [field_ddl.split()[0] for field_ddl in schema.split(",")]
