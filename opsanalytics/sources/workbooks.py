"""Spreadsheet workbooks (.xlsx) as rows of cells, read in parallel.

Spark has no workbook source, so a ``binaryFile`` scan hands file contents to a
first pass that takes each workbook apart into its sheets, still packed.  The
sheets are then spread over tasks, which decode their XML as a stream.  Shared
and inline strings, sparse cells and cached formula values are handled; each
row comes out as an array of text.
"""

from __future__ import annotations

import gzip
import io
import shutil
import sys
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from opsanalytics.session import run_folder
from opsanalytics.sources.tables import write_table

NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
      "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
      "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
BATCH_ROWS = 5000  # rows that a task decodes before it hands them to Spark
READ_BYTES = 1 << 16  # of XML parsed at a time
CELL, VALUE, INLINE = (f"{{{NS['m']}}}{name}" for name in ("c", "v", "is"))
DIGITS = "0123456789"

CELL_ROWS_SCHEMA = T.StructType([
    T.StructField("file", T.StringType()), T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.IntegerType()), T.StructField("cells", T.ArrayType(T.StringType())),
])
_SHEETS = "file string, sheet string, rows binary, texts binary"


@cache
def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{NS['m']}}}t"))


def _elements(packed: bytes, name: str) -> Iterator[ET.Element]:
    """Elements called ``name`` one after the other; those of a read part are forgotten before the next is read.

    The parser adds to a tree that is looked at between parts, which is much faster than an event per element.
    """
    tree, tag = ET.TreeBuilder(), f"{{{NS['m']}}}{name}"
    top = tree.start("top", {})
    parser = ET.XMLParser(target=tree)

    def finished(last: bool) -> Iterator[ET.Element]:
        parents = [top]
        while not last and len(parents[-1]) and parents[-1][-1].tag != tag:
            parents.append(parents[-1][-1])
        for parent in parents:
            done = len(parent) if last else len(parent) - 1  # the last one may still grow
            if done > 0:
                for node in parent[:done]:
                    yield from node.iter(tag)
                del parent[:done]

    with gzip.open(io.BytesIO(packed)) as xml:
        while part := xml.read(READ_BYTES):
            parser.feed(part)
            yield from finished(False)
    parser.close()
    yield from finished(True)


def _repacked(book: zipfile.ZipFile, member: str) -> bytes:
    """A member of a workbook as a gzip stream; it is never held unpacked."""
    out = io.BytesIO()
    with book.open(member) as source, gzip.open(out, "wb", compresslevel=1) as target:
        shutil.copyfileobj(source, target)
    return out.getvalue()


def packed_sheets(content: bytes, sheets: Sequence[str] | None, skip: Sequence[str]) -> Iterator[tuple[str, bytes, bytes | None]]:
    """``(sheet, its packed XML, the workbook's packed shared strings)`` for the chosen sheets."""
    with zipfile.ZipFile(io.BytesIO(content)) as book:
        shared = "xl/sharedStrings.xml"
        texts = _repacked(book, shared) if shared in book.namelist() else None
        rels = ET.fromstring(book.read("xl/_rels/workbook.xml.rels"))
        target = {r.get("Id"): r.get("Target") for r in rels.findall("rel:Relationship", NS)}
        for sheet in ET.fromstring(book.read("xl/workbook.xml")).findall("m:sheets/m:sheet", NS):
            name = sheet.get("name")
            if name in skip or (sheets is not None and name not in sheets):
                continue
            path = target[sheet.get(f"{{{NS['r']}}}id")].lstrip("/")
            yield name, _repacked(book, path if path.startswith("xl/") else f"xl/{path}"), texts


def sheet_rows(rows: bytes, texts: bytes | None) -> Iterator[tuple[int, list[str | None]]]:
    """``(row_no, cells)`` of one packed sheet."""
    shared = [_text_of(item) for item in _elements(texts, "si")] if texts else []
    for row in _elements(rows, "row"):
        values: dict[int, str | None] = {}
        for c in row:
            if c.tag != CELL:
                continue
            kind, v = c.get("t"), c.find(VALUE)
            column = _column_index(c.get("r").rstrip(DIGITS))
            if kind == "s" and v is not None:
                values[column] = shared[int(v.text)]
            elif kind == "inlineStr":
                values[column] = _text_of(c.find(INLINE))
            elif v is not None:
                values[column] = v.text
        yield int(row.get("r")), [values.get(i) for i in range(max(values, default=-1) + 1)]


def read_workbooks(spark: SparkSession, folder: str, sheets: Sequence[str] | None = None,
                   skip: Sequence[str] = ("Overview",)) -> DataFrame:
    """Rows of every chosen sheet of every ``.xlsx`` in ``folder``, with file and sheet names.

    Lock files (names starting with '~') are ignored.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(folder)
             .where(~F.regexp_extract("path", r"([^/]+)$", 1).startswith("~")))
    return decode_workbooks(files, sheets, skip)


def decode_workbooks(files: DataFrame, sheets: Sequence[str] | None = None,
                     skip: Sequence[str] = ("Overview",)) -> DataFrame:
    """Rows of every chosen sheet of workbooks given as ``(path, content)``.

    The sheets of one workbook are decoded by different tasks.  A task holds a packed sheet,
    the workbook's shared strings and ``BATCH_ROWS`` rows, however long the sheet is.
    The rows are stored, as later steps read them more than once and decoding takes long.
    """
    chosen, skipped = (list(sheets) if sheets is not None else None), list(skip)
    # The decoder travels with the task, so executors need no copy of this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])

    def take_apart(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for sheet, rows, texts in packed_sheets(content, chosen, skipped):
                    yield pd.DataFrame({"file": [path.rsplit("/", 1)[-1]], "sheet": [sheet], "rows": [rows], "texts": [texts]})

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, sheet, packed, texts in batch.itertuples(index=False):
                rows = sheet_rows(packed, texts)
                while part := list(islice(rows, BATCH_ROWS)):
                    yield pd.DataFrame({"file": file, "sheet": sheet, "row_no": [n for n, _ in part], "cells": [cells for _, cells in part]})

    spark = files.sparkSession
    units = files.select("path", "content").mapInPandas(take_apart, _SHEETS)
    # Packed sheets are small for the time that they take, so adaptive execution must not put all into a few tasks.
    dealt = units.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "file", "sheet")
    return write_table(dealt.mapInPandas(decode, CELL_ROWS_SCHEMA), run_folder(spark, "workbook_rows"))


def merge_header_rows(cells: DataFrame, id_cols: int = 2) -> DataFrame:
    """Per sheet, name columns from two header rows; data rows follow as ``(file, sheet, row_no, names, cells)``.

    Row 1 is filled rightwards, then a column is named ``top - bottom``.  The
    leading ``id_cols`` columns and columns with no top label use row 2
    alone; a blank row-2 cell uses the top label alone.  Columns without any
    label are named by position (``column 5``), and a name that comes again in a
    sheet is numbered (``Total (2)``), so no cell is lost.
    """
    def padded(c: str) -> F.Column:
        arr = F.coalesce(F.col(c), F.array().cast("array<string>"))
        return F.concat(arr, F.array_repeat(F.lit(None).cast("string"), F.col("width") - F.size(arr)))

    filled = F.expr(
        "aggregate(top, named_struct('out', cast(array() as array<string>), 'last', cast(null as string)), "
        "(acc, x) -> named_struct('out', concat(acc.out, array(coalesce(x, acc.last))), "
        "'last', coalesce(x, acc.last))).out")
    headers = (cells.groupBy("file", "sheet")
               .agg(F.max(F.when(F.col("row_no") == 1, F.col("cells"))).alias("top"),
                    F.max(F.when(F.col("row_no") == 2, F.col("cells"))).alias("bottom"),
                    F.max(F.size("cells")).alias("width"))
               # Labels reach as far as the header rows do; columns beyond them have none.
               .withColumn("labelled", F.greatest(F.size(F.coalesce("top", F.array())),
                                                  F.size(F.coalesce("bottom", F.array()))))
               .select("file", "sheet", "width", "labelled", padded("top").alias("top"), padded("bottom").alias("bottom"))
               .withColumn("top", filled))
    top, bottom = (lambda i: F.when(i < F.col("labelled"), F.get("top", i))), (lambda i: F.get("bottom", i))
    names = F.transform(F.sequence(F.lit(0), F.col("width") - 1), lambda i: F.coalesce(
        F.when((i < id_cols) | top(i).isNull(), bottom(i)).when(bottom(i).isNull(), top(i))
        .otherwise(F.concat(top(i), F.lit(" - "), bottom(i))),
        F.concat(F.lit("column "), (i + 1).cast("string"))))
    heads = headers.select("file", "sheet", F.when(F.col("width") > 0, names).otherwise(F.array()).alias("names"))
    before = F.expr("transform(names, (n, i) -> size(filter(slice(names, 1, i), x -> x = n)))")
    numbered = F.zip_with("names", before, lambda n, k: F.when(k == 0, n).otherwise(
        F.concat(n, F.lit(" ("), (k + 1).cast("string"), F.lit(")"))))
    return (cells.where("row_no > 2").join(heads.withColumn("names", numbered), ["file", "sheet"], "left")
            .select("file", "sheet", "row_no", "names", "cells"))


def append_sheets(merged: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Append all sheets by column name, NULL where a sheet lacks a column; file and sheet last.

    Without ``columns``, the distinct header names are gathered first (one
    small list: names only, never data) in order of first appearance.
    """
    if columns is None:
        found = (merged.select("file", "sheet", "names").distinct()
                 .select("file", "sheet", F.posexplode("names").alias("pos", "name"))
                 .groupBy("name").agg(F.min(F.struct("pos", "file", "sheet")).alias("first"))
                 .orderBy("first").collect())
        columns = [r["name"] for r in found]
    cell = {c: F.get("cells", (F.array_position("names", c) - 1).cast("int")) for c in columns}
    return merged.select(*[v.alias(c) for c, v in cell.items()], "file", "sheet")
