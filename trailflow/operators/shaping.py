"""Table shaping: select, rename, copy, default, null out, project, filter, stack and append.

All operators only extend the logical plan; Catalyst collapses the projections into one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` in list order; a name the table lacks is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"unknown columns: {missing}")
    return df.select(*[F.col(f"`{c}`") for c in columns])


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns entry by entry, each entry seeing the earlier ones.

    ``{a: p, p: q}`` takes ``a`` to ``q``; a name the table lacks at that point is ignored.
    A mapping that leaves two columns with one name is rejected.
    """
    names = list(df.columns)
    for old, new in mapping.items():
        names = [new if n == old else n for n in names]
    if len(set(names)) != len(names):
        raise ValueError(f"renaming gives duplicate column names: {names}")
    return df.toDF(*names)


def copy_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Add or replace columns as copies of others, entry by entry (``new -> source``).

    Each entry sees earlier ones, so chains resolve to the original columns. A replaced column
    keeps its position and type; new columns are appended in mapping order. A source name that
    does not exist at that point is an error.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    current: dict[str, Column] = {c: F.col(f"`{c}`") for c in df.columns}
    added: list[str] = []
    for new, source in mapping.items():
        if source not in current:
            raise ValueError(f"unknown source column {source!r}")
        current[new] = current[source]
        if new not in df.columns and new not in added:
            added.append(new)
    kept = [current[c].cast(types[c]).alias(c) for c in df.columns]
    return df.select(*kept, *[current[c].alias(c) for c in added])


def _literal(value: object) -> Column:
    if isinstance(value, bool):
        return F.lit(value)
    if isinstance(value, int):
        return F.lit(value).cast("bigint")
    return F.lit(value)


def with_constants(df: DataFrame, mapping: Mapping[str, object]) -> DataFrame:
    """Set each named column to a literal: existing columns in place, new ones appended.

    Python integers become ``bigint`` literals; other values keep Spark's literal type.
    """
    return df.withColumns({name: _literal(value) for name, value in mapping.items()})


def null_out(df: DataFrame, check: Sequence[str], targets: Sequence[str]) -> DataFrame:
    """Set ``targets`` to NULL on rows where every ``check`` column is NULL.

    Types, column order and all other values are unchanged; applying it twice equals once.
    """
    if not check or not targets:
        raise ValueError("check and target column lists must not be empty")
    all_null = reduce(lambda a, b: a & b, [F.col(c).isNull() for c in check])
    return df.withColumns({t: F.when(~all_null, F.col(t)) for t in targets})


def project_exprs(df: DataFrame, exprs: Mapping[str, Column | str]) -> DataFrame:
    """Project aliased expressions: Columns, or SQL expression strings."""
    cols = [
        (F.expr(e) if isinstance(e, str) else e).alias(alias) for alias, e in exprs.items()
    ]
    return df.select(*cols)


def predicate(kind: str, column: str, other: object = None) -> Column:
    """One filter predicate: ``not_null``, ``equals`` a literal, or ``same_as`` another column.

    Under SQL semantics a NULL in a compared column makes the predicate unknown, which drops
    the row.
    """
    if kind == "not_null":
        return F.col(column).isNotNull()
    if kind == "equals":
        return F.col(column) == F.lit(other)
    if kind == "same_as":
        return F.col(column) == F.col(str(other))
    raise ValueError(f"unknown predicate kind {kind!r}")


def where_all(df: DataFrame, predicates: Sequence[Column]) -> DataFrame:
    """Keep rows passing every predicate; an empty list keeps every row."""
    if not predicates:
        return df
    return df.where(reduce(lambda a, b: a & b, predicates))


def stack(
    df: DataFrame, columns: Sequence[str], output: str = "StackedColumn", cast: str | None = None
) -> DataFrame:
    """Stack ``columns`` into one: n rows and k columns give k*n rows, NULLs and duplicates kept.

    Runs as a single-scan unpivot. Columns must share a type unless ``cast`` names one.
    """
    src = df.select(*[(F.col(c).cast(cast) if cast else F.col(c)).alias(c) for c in columns])
    return src.unpivot([], list(columns), "_column", output).select(output)


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Append tables by column name, keeping duplicates; missing columns are NULL."""
    if not frames:
        raise ValueError("no tables to append")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
