"""Native SAS data files (``.sas7bdat``) as distributed Spark tables.

Files are rows with a ``content`` column: a table of deliveries, or any folder through
:func:`sas_files`. A file is a header and pages of equal size. The first pages describe the
columns, and every page states how many rows it holds. So Spark can cut a file into row
windows without decoding it, and each window travels to its task with just the header, the
describing pages and its own pages. The task decodes it with the SAS reader of pandas.

SAS has no NaN: a missing number, special ones included, becomes a null, and so does blank
text. Text is padded with blanks, so trailing ones are not kept. Columns are matched by name
ignoring case. Compressed and big-endian files are refused.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from panelbeta.session import cut_lineage

# The first 32 bytes of every native SAS data file.
MAGIC = bytes.fromhex("000000000000000000000000C2EA8160B31411CFBD92080009C7318C181F1011")
# Kinds of pages: only column descriptions, these and rows, only rows.
META_PAGES, MIX_PAGE, DATA_PAGE = (0, 0x400, 0x4000), 0x200, 0x100
# A window holds about this much of a file, and a task several windows once there are many.
WINDOW_BYTES = 1 << 20
TASK_BYTES = 64 << 20

KINDS = {"string": T.StringType(), "date": T.DateType(), "timestamp": T.TimestampType(), "double": T.DoubleType()}


def sas_files(spark: SparkSession, path: str) -> DataFrame:
    """The SAS files under ``path`` (a file, folder or glob of any file system) as ``path`` and ``content``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.option("pathGlobFilter", "*.{sas7bdat,SAS7BDAT}").load(path).select("path", "content")


# ---------------------------------------------------------------------------
# Layout

LAYOUT_SCHEMA = T.StructType(
    [
        T.StructField("n_bytes", T.LongType()),
        T.StructField("lead", T.BinaryType()),
        T.StructField("header", T.LongType()),
        T.StructField("page", T.LongType()),
        T.StructField("page_rows", T.ArrayType(T.LongType())),
        T.StructField("front", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)


def _layout(data: np.ndarray) -> dict:
    if len(data) < 288 or data[:32].tobytes() != MAGIC:
        return {"error": "not a native SAS file"}
    if data[37] != 1:
        return {"error": "big-endian file"}
    # Files of 64-bit systems have a longer page head, and may have their sizes moved by 4 bytes.
    head, moved = 32 if data[32] == 0x33 else 16, 4 if data[35] == 0x33 else 0
    header, page, pages = (int(n) for n in data[196 + moved : 208 + moved].copy().view("<u4"))
    if not page or not pages or len(data) != header + page * pages:
        return {"error": f"{len(data)} bytes instead of {header + page * pages}"}
    if page < head + 6:
        return {"error": "page of unknown kind"}
    heads = data[header:].reshape(pages, page)[:, head : head + 6].copy().view("<u2").astype(np.int64)
    kind, blocks, described = heads[:, 0] & 0xFF00, heads[:, 1], heads[:, 2]
    rows = np.select([kind == DATA_PAGE, kind == MIX_PAGE, np.isin(kind, META_PAGES)], [blocks, blocks - described, 0], -1)
    if rows.min() < 0:
        return {"error": "page of unknown kind"}
    plain = np.flatnonzero(kind == DATA_PAGE)
    return {"header": header, "page": page, "page_rows": rows, "front": int(plain[0]) if len(plain) else pages}


def _dealt(files: DataFrame) -> DataFrame:
    """``files`` dealt to all cores, as a table of few row groups would be read by few tasks."""
    numbered = files.withColumn("_number", F.monotonically_increasing_id())
    return numbered.repartition(files.sparkSession.sparkContext.defaultParallelism, "_number").drop("_number")


def _without_content(batch: pa.RecordBatch) -> list[pa.Array]:
    return [batch.column(c) for c in batch.schema.names if c != "content"]


def with_layout(files: DataFrame) -> DataFrame:
    """The other columns of ``files`` with the place and size of their pages.

    Adds ``n_bytes``, ``lead`` (the header and the pages before the first one with rows only),
    ``header`` and ``page`` (bytes of each), ``page_rows`` (rows of each page), ``front`` (pages
    in ``lead``) and ``error`` for content that is no native SAS file or has lost its end; all but
    ``n_bytes`` are null then. A file is passed over once, however many pages it has.
    """
    kept = [field for field in files.schema.fields if field.name != "content"]
    schema = T.StructType(kept + LAYOUT_SCHEMA.fields)
    found_schema = to_arrow_schema(LAYOUT_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for content in batch.column("content"):
                data = np.frombuffer(content.as_buffer() or b"", np.uint8)
                laid = _layout(data)
                if "error" not in laid:
                    laid["lead"] = data[: laid["header"] + laid["front"] * laid["page"]].tobytes()
                found.append({"n_bytes": len(data) if content.is_valid else None, **laid})
            laid = pa.RecordBatch.from_pylist(found, schema=found_schema)
            yield pa.RecordBatch.from_arrays([*_without_content(batch), *laid.columns], schema.names)

    return _dealt(files).mapInArrow(run, schema)


# ---------------------------------------------------------------------------
# Headers

HEADER_SCHEMA = T.StructType(
    [
        T.StructField("n_rows", T.LongType()),
        T.StructField("n_columns", T.IntegerType()),
        T.StructField("columns", T.ArrayType(T.StringType())),
        T.StructField("column_types", T.ArrayType(T.StringType())),
        T.StructField("error", T.StringType()),
    ]
)


def _open(data: bytes):
    return pd.read_sas(io.BytesIO(data), format="sas7bdat", iterator=True, encoding="infer")


def _describe(data: bytes, rows: int) -> dict:
    with _open(data) as reader:
        if reader.compression:
            raise ValueError("compressed file")
        if reader.row_count != rows:
            raise ValueError(f"{rows} rows instead of {reader.row_count}")
        kinds = []
        for kind, form in zip(reader.read(0).dtypes, reader.column_formats):
            is_time = str(form).upper().startswith("DATETIME")
            kinds.append("string" if kind == object else "double" if kind.kind != "M" else "timestamp" if is_time else "date")
        names = list(reader.column_names)
    return {"n_rows": rows, "n_columns": len(names), "columns": names, "column_types": kinds}


def sas_metadata(files: DataFrame) -> DataFrame:
    """One row per file: its other columns, ``n_bytes``, row count, column names and types.

    Only the header and the describing pages of a file reach Python. A file that can't be
    read has its ``error`` instead.
    """
    kept = [c for c in files.columns if c != "content"]
    fronts = with_layout(files).selectExpr(
        *kept, "n_bytes", "error AS _error", "lead AS _front", "aggregate(page_rows, 0L, (a, b) -> a + b) AS _rows"
    )
    schema = T.StructType(fronts.schema.fields[: len(kept) + 1] + HEADER_SCHEMA.fields)
    found_schema = to_arrow_schema(HEADER_SCHEMA)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for error, front, rows in zip(*(batch.column(c).to_pylist() for c in ("_error", "_front", "_rows"))):
                try:
                    found.append({"error": error} if error else _describe(front, rows))
                except Exception as problem:
                    found.append({"error": f"{type(problem).__name__}: {problem}"})
            described = pa.RecordBatch.from_pylist(found, schema=found_schema)
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept) + 1], *described.columns], schema.names)

    return fronts.mapInArrow(run, schema)


def common_schema(headers: DataFrame) -> T.StructType:
    """All columns of the files described in ``headers``, in first-seen order, names told apart ignoring case.

    A column with different types is text.
    """
    found: dict[str, T.StructField] = {}
    for row in headers.select("columns", "column_types").distinct().sort("columns", "column_types").collect():
        for name, kind in zip(row.columns or [], row.column_types or []):
            known = found.setdefault(name.lower(), T.StructField(name, KINDS[kind]))
            if known.dataType != KINDS[kind]:
                found[name.lower()] = T.StructField(known.name, T.StringType())
    return T.StructType(list(found.values()))


# ---------------------------------------------------------------------------
# Rows


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("data", T.BinaryType()),
        T.StructField("skipped", T.LongType()),
        T.StructField("n_rows", T.LongType()),
        T.StructField("first_row", T.LongType()),
    ]
)


def _windows(data: np.ndarray, window_bytes: int) -> Iterator[tuple[bytes, int, int, int]]:
    laid = _layout(data)
    if "error" in laid or not laid["page_rows"].any():
        return
    header, page, front, pages = laid["header"], laid["page"], laid["front"], len(laid["page_rows"])
    before = np.concatenate([[0], np.cumsum(laid["page_rows"])]).tolist()
    step = max(1, int(window_bytes) // page)
    for first in range(front, max(front + 1, pages), step):
        own = data[header + first * page : header + (first + step) * page]
        # The rows of the describing pages belong to the first window.
        start = 0 if first == front else before[first]
        skipped = 0 if first == front else before[front]
        yield data[: header + front * page].tobytes() + own.tobytes(), skipped, before[min(first + step, pages)] - start, start


def row_windows(files: DataFrame, window_bytes: int = WINDOW_BYTES) -> DataFrame:
    """Cut readable files into row windows; a file without rows has none.

    Each window keeps the other columns of its file and has ``data`` (all bytes that it takes
    to decode it), ``skipped`` (rows of the describing pages, which come first in ``data`` but
    belong to the first window), ``n_rows`` and ``first_row``, its place in the file. Only the
    windows leave the task that cuts a file, so the work grows with its size.
    """
    kept = [field for field in files.schema.fields if field.name != "content"]
    schema = T.StructType(kept + WINDOW_SCHEMA.fields)
    types = to_arrow_schema(WINDOW_SCHEMA).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            others = _without_content(batch)
            for i, content in enumerate(batch.column("content")):
                for window in _windows(np.frombuffer(content.as_buffer() or b"", np.uint8), window_bytes):
                    own = [pa.array([value], kind) for value, kind in zip(window, types)]
                    yield pa.RecordBatch.from_arrays([*(c.slice(i, 1) for c in others), *own], schema.names)

    return _dealt(files).mapInArrow(run, schema)


def _to_arrow(values: pd.Series, kind: pa.DataType) -> pa.Array:
    if pa.types.is_date(kind) and values.dtype.kind == "f":
        values = pd.to_datetime(values, unit="D", origin="1960-01-01")
    return pa.array(values, from_pandas=True).cast(kind, safe=not pa.types.is_date(kind))


def scan_sas(
    files: DataFrame, schema: T.StructType | None = None, *, row_number: str | None = None, window_bytes: int = WINDOW_BYTES
) -> DataFrame:
    """All rows of all files, decoded in parallel row windows, after the other columns of ``files``.

    ``schema`` names the columns to return and their types; by default :func:`common_schema`.
    A column that a file lacks is null. ``row_number`` names a column for the 0-based place of
    a row in its file. A file that can't be read stops the scan before any row is returned.
    """
    headers = cut_lineage(sas_metadata(files))
    damaged = headers.where("error IS NOT NULL").drop("columns", "column_types").head(3)
    if damaged:
        raise OSError(f"unreadable SAS files, such as {damaged}")
    kept = [field for field in files.schema.fields if field.name != "content"]
    place = [T.StructField(row_number, T.LongType())] if row_number else []
    columns = (schema or common_schema(headers)).fields
    out = T.StructType(kept + place + columns)
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                data, skipped, n_rows, first = (batch.column(c)[i].as_py() for c in ("data", "skipped", "n_rows", "first_row"))
                with _open(data) as reader:
                    frame = reader.read(skipped + n_rows).iloc[skipped:]
                if len(frame) != n_rows:
                    raise OSError(f"{len(frame)} rows instead of {n_rows} from row {first}")
                found = {name.lower(): frame[name] for name in frame.columns}
                arrays = [pa.repeat(batch.column(c)[i], n_rows) for c in range(len(kept))]
                arrays += [pa.array(range(first, first + n_rows), pa.int64())] * len(place)
                for field in list(arrow)[len(arrays) :]:
                    values = found.get(field.name.lower())
                    arrays.append(pa.nulls(n_rows, field.type) if values is None else _to_arrow(values, field.type))
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    # A fixed number of tasks, since adaptive execution would put small windows into one task
    # although decoding them takes long.
    n_bytes, most = headers.agg(F.sum("n_bytes"), F.sum(F.ceil(F.col("n_bytes") / window_bytes))).first()
    tasks = max(n_bytes or 0, 1) // TASK_BYTES
    tasks = max(1, min(most or 0, max(tasks, files.sparkSession.sparkContext.defaultParallelism)))
    return row_windows(files, window_bytes).repartition(tasks).mapInArrow(run, out)
