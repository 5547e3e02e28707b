"""Argument checks and the shared emit step of the extraction operators.

Each operator computes, per input row, an array of match structs with one SQL
expression, then emits one copy of the row per match.  A row without matches
disappears.  The emit step uses ``inline_outer`` followed by a not-null test
on a field every real match fills: a plain inner ``inline`` would make the
optimizer add a ``size(...) > 0`` filter below the generator that evaluates
the whole match expression a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordloom.schemas import ENTITY_TYPES


def sql_str(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def check_entity_type(entity_type) -> str:
    """Return the upper-case entity type, or raise before any data is read."""
    if isinstance(entity_type, bool) or not isinstance(entity_type, str):
        raise TypeError(f"entity type must be a string, got {type(entity_type).__name__}")
    upper = entity_type.strip().upper()
    if upper not in ENTITY_TYPES:
        raise ValueError(f"unknown entity type {entity_type!r}; expected one of {', '.join(ENTITY_TYPES)}")
    return upper


def check_flag(value, name: str) -> bool:
    if not isinstance(value, bool):
        raise TypeError(f"{name} must be a bool, got {value!r}")
    return value


def column_sql(df: DataFrame, column) -> str:
    """SQL text naming an input column; only plain column names are accepted."""
    if isinstance(column, Column):
        raise TypeError("pass the column by name so the match expression can be shared with SQL")
    if not isinstance(column, str):
        raise TypeError(f"column must be given by name, got {type(column).__name__}")
    if column not in df.columns:
        raise ValueError(f"no column {column!r} in {df.columns}")
    return "`" + column.replace("`", "``") + "`"


def check_no_clash(df: DataFrame, new_columns: list[str]) -> None:
    clash = sorted(set(c.lower() for c in df.columns) & set(c.lower() for c in new_columns))
    if clash:
        raise ValueError(
            f"input already has column(s) {clash}; pass prefix= to name the operator's columns apart"
        )


def emit(df: DataFrame, matches_sql: str, fields: list[str], required_field: str, prefix: str = "") -> DataFrame:
    """One copy of each input row per element of the match array ``matches_sql``.

    ``fields`` are the struct fields of a match, in output order;
    ``required_field`` is one that every real match fills.
    """
    out_names = [prefix + f for f in fields]
    check_no_clash(df, out_names)
    keep = [F.col("`" + c.replace("`", "``") + "`") for c in df.columns]
    gen = F.expr(f"inline_outer({matches_sql})").alias(*out_names)
    return df.select(*keep, gen).where(F.col("`" + prefix + required_field + "`").isNotNull())
