"""Zip archives held as binary rows: listing, expanding, and reading CSV members.

The zip codec runs in Python inside Arrow batches (``mapInPandas``): each archive is read whole
by one task, as zip's central directory sits at the end of the file. Everything after the codec
— target keys, collisions between members, CSV line parsing — runs as Spark expressions.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import posixpath
import struct
import zipfile
import zlib
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.functions.paths import escapes_root, prefixed_key
from trailflow.runtime import broadcast_if_small, cut_lineage, ship_package
from trailflow.sources.objects import filesystem

#: Lines that a task holds while it reads a member of a stored archive.
LINES_AT_A_TIME = 10_000

ENTRY_FIELDS = (
    "readable boolean, member_index int, member_name string, is_dir boolean, "
    "n_bytes bigint, sha256 string, member binary"
)


def _entries(blob: bytes | None, with_bytes: bool) -> tuple[bool, list[tuple]]:
    if blob is None:
        return False, []
    try:
        with zipfile.ZipFile(io.BytesIO(blob)) as zf:
            out = []
            for i, info in enumerate(zf.infolist()):
                if info.is_dir():
                    out.append((i, info.filename, True, info.file_size, None, None))
                    continue
                data = zf.read(info)
                out.append(
                    (i, info.filename, False, info.file_size, hashlib.sha256(data).hexdigest(),
                     data if with_bytes else None)
                )
            return True, out
    except Exception:
        return False, []


def zip_entries(
    df: DataFrame, keys: Sequence[str], content: str = "content", with_bytes: bool = True
) -> DataFrame:
    """One row per central-directory entry of each archive in ``content``.

    Output: ``keys..., readable, member_index, member_name, is_dir, n_bytes, sha256, member``.
    An archive that cannot be read (not a zip, truncated, corrupt member) gives one row with
    ``readable`` false and NULL entry fields; a readable empty archive gives no rows. Nested
    archives are left as bytes.
    """
    ship_package(df.sparkSession)
    keys = list(keys)
    key_schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.select(*keys).schema)
    schema = f"{key_schema}, {ENTRY_FIELDS}"
    cols = keys + ["readable", "member_index", "member_name", "is_dir", "n_bytes", "sha256", "member"]

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for rec in pdf.itertuples(index=False):
                ident = [getattr(rec, k) for k in keys]
                ok, entries = _entries(getattr(rec, content), with_bytes)
                if not ok:
                    rows.append(ident + [False, None, None, None, None, None, None])
                for e in entries:
                    rows.append(ident + [True, *e])
            out = pd.DataFrame(rows, columns=cols)
            out["member_index"] = out["member_index"].astype("Int32")
            out["n_bytes"] = out["n_bytes"].astype("Int64")
            out["is_dir"] = out["is_dir"].astype("boolean")
            yield out

    return df.select(*keys, content).mapInPandas(expand, schema)


def unreadable(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Archives that could not be read as zip."""
    return entries.where(~F.col("readable")).select(*keys)


def members(entries: DataFrame) -> DataFrame:
    """File entries of readable archives (directories dropped)."""
    return entries.where(F.col("readable") & ~F.col("is_dir")).drop("readable", "is_dir")


def expand_to_prefix(entries: DataFrame, prefix: str, order: Sequence[str]) -> DataFrame:
    """Target keys and write decisions for archive members.

    ``target_key`` is ``prefix + member_name``. A member is ``written`` unless its name is
    absolute or has a ``..`` segment, or another member with a greater ``order`` tuple has the
    same target key (the last upload wins). The winner per key is found with an aggregate, so a
    key shared by many members is combined map-side.
    """
    m = members(entries).withColumn("target_key", prefixed_key(prefix, F.col("member_name")))
    rank = F.struct(*[F.col(c) for c in order])
    last = m.groupBy("target_key").agg(F.max(rank).alias("_last"))
    return (
        m.join(last, "target_key")
        .withColumn(
            "written", ~escapes_root(F.col("member_name")) & (rank == F.col("_last"))
        )
        .drop("_last")
    )


def csv_lines(
    member_rows: DataFrame, keys: Sequence[str], fields: Sequence[str], content: str = "member"
) -> tuple[DataFrame, DataFrame]:
    """Split CSV member bytes into lines and parse them, as ``parsed_lines`` does.

    The first line is the header; ``line_no`` 1 is the line after it.
    """
    # In this charset every byte is a character, so lines keep their bytes, valid or not.
    text = F.decode(F.col(content), "ISO-8859-1")
    lines = member_rows.select(*keys, F.posexplode(F.split(text, "\n")).alias("line_no", "line"))
    raw = F.encode(F.col("line"), "ISO-8859-1").alias("line")
    return parsed_lines(lines.where("line_no >= 1").select(*keys, "line_no", raw), keys, fields)


def parsed_lines(
    lines: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Parse rows ``keys..., line_no, line`` with the bytes of a line; empty lines are skipped.

    A line parses when it is valid UTF-8 with exactly ``len(fields)`` comma-separated fields. Returns
    (``keys..., line_no, fields...`` as strings, ``line``) and (``keys..., line_no, line``) for lines
    that don't parse, with invalid bytes replaced.
    """
    text = F.col("line").cast("string")
    shaped = lines.select(
        *keys,
        F.col("line_no").cast("int").alias("line_no"),
        F.regexp_replace(F.make_valid_utf8(text), "\r$", "").alias("line"),
        F.is_valid_utf8(text).alias("_valid"),
    ).where(F.col("line") != "")
    shaped = shaped.withColumn("_parts", F.split(F.col("line"), ",", -1))
    parses = (F.size("_parts") == len(fields)) & F.col("_valid")
    good = shaped.where(parses).select(
        *keys,
        "line_no",
        *[F.col("_parts").getItem(i).alias(name) for i, name in enumerate(fields)],
        "line",
    )
    return good, shaped.where(~parses).select(*keys, "line_no", "line")


def stored_entries(objects: DataFrame, root: str, path: str = "object") -> DataFrame:
    """``path, member_index, member_name`` of the files in every stored object that is a zip.

    Only the directories at the end of the archives are read, not their contents.
    """
    ship_package(objects.sparkSession)

    def entries(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        for frame in frames:
            rows = []
            for name in frame[path]:
                try:
                    with fs.open_input_file(posixpath.join(base, name)) as file, zipfile.ZipFile(file) as zf:
                        found = [(name, i, e.filename) for i, e in enumerate(zf.infolist()) if not e.is_dir()]
                # Not an archive; too short a file is a wrong position, which is a ValueError.
                except (zipfile.BadZipFile, NotImplementedError, ValueError, struct.error):
                    continue
                rows += found
            yield pd.DataFrame(rows, columns=[path, "member_index", "member_name"])

    return objects.select(path).mapInPandas(entries, f"`{path}` string, member_index int, member_name string")


def stored_lines(entries: DataFrame, root: str, suffix: str, path: str = "object") -> DataFrame:
    """``path, member_index, line_no, line``: the bytes of all lines after the header of the members
    whose name ends in ``suffix``.

    Every member is a row of ``entries`` that any task can read: it seeks to the member inside the
    stored archive and passes on its lines in small batches. So the members of one large archive are
    read side by side, and no task holds a whole one. All members are read to their end. If one is
    damaged, its archive counts as unreadable and none of its lines are returned.
    """
    ship_package(entries.sparkSession)
    columns = [path, "member_index", "line_no", "line"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fs, base = filesystem(root)
        for frame in frames:
            for name, index, member in frame[[path, "member_index", "member_name"]].itertuples(index=False):
                try:
                    with fs.open_input_file(posixpath.join(base, name)) as file, zipfile.ZipFile(file) as zf:
                        with zf.open(zf.infolist()[index]) as data:
                            if member.endswith(suffix):
                                lines = enumerate(iter(data.readline, b""))
                                while part := list(itertools.islice(lines, LINES_AT_A_TIME)):
                                    rows = [(name, index, at, line.removesuffix(b"\n")) for at, line in part if at]
                                    yield pd.DataFrame(rows, columns=columns)
                            else:
                                while data.read(2**20):
                                    pass
                except (zipfile.BadZipFile, zlib.error, EOFError, RuntimeError, ValueError):
                    yield pd.DataFrame([(name, index, -1, None)], columns=columns)

    kinds = f"`{path}` string, member_index int, line_no int, line binary"
    spread = entries.repartition(F.col(path), F.col("member_index"))
    lines = cut_lineage(spread.mapInPandas(read, kinds), "archive-lines")
    damaged = broadcast_if_small(lines.where("line_no < 0").select(path).distinct())
    return lines.join(damaged, path, "left_anti")


def integer_text(col: str):
    """A strict integer reading of a text field: digits with an optional sign, else NULL."""
    return F.when(F.col(col).rlike(r"^[+-]?[0-9]+$"), F.col(col).try_cast("bigint"))

