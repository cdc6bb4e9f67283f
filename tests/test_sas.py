"""Native SAS files in row windows against pandas reading whole files."""

import io
import struct
import time

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from panelbeta import spec
from panelbeta.plans import sas_jobs
from panelbeta.sources.sas import MAGIC, row_windows, sas_files, sas_metadata, scan_sas, with_layout


@pytest.fixture(scope="module")
def deliveries(spark, data_dir):
    return spark.read.parquet(str(data_dir / "sf0.01" / "sas_deliveries.parquet"))


def whole(content):
    """One file read front to back, with the panel's column names."""
    frame = pd.read_sas(io.BytesIO(content), format="sas7bdat", encoding="infer")
    frame.columns = [c.upper() if c.upper() in spec.FACTORS else c.lower() for c in frame.columns]
    return frame.reindex(columns=sas_jobs.PANEL_FIELDS.names)


def plain(value):
    return None if pd.isna(value) else value.date() if isinstance(value, pd.Timestamp) else value


def test_rows_equal_whole_files(spark, data_dir, deliveries):
    found = sas_jobs.sas7bdat_scan(spark, str(data_dir / "sf0.01")).orderBy("file_id", "row_number").collect()
    wanted = []
    for file in sorted(deliveries.collect()):
        for number, row in enumerate(whole(file.content).itertuples(index=False, name=None)):
            row = [plain(v) for v in row]
            wanted.append((file.file_id, number, *row[:9], row[9:]))
    assert len(wanted) > 1000
    assert [tuple(r) for r in found] == wanted
    assert {type(r.security_id) for r in found} == {int}


@pytest.mark.parametrize("window_bytes", [1, 40_000, 1 << 30])
def test_windows_cover_each_row_once(deliveries, window_bytes):
    windows = row_windows(deliveries, window_bytes).select("file_id", "first_row", "n_rows").collect()
    rows = {r.file_id: r.n_rows for r in sas_metadata(deliveries).collect()}
    for file_id, total in rows.items():
        own = sorted((w.first_row, w.n_rows) for w in windows if w.file_id == file_id)
        assert [first for first, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) == total
    assert min(rows.values()) == 0
    largest = max(rows, key=rows.get)
    assert (sum(w.file_id == largest for w in windows) > 1) == (window_bytes < 1 << 30)


def test_layout_of_very_many_pages(spark):
    # Made up for this test: a header and 40,000 tiny pages of one row each.
    header = bytearray(288)
    header[:32], header[37], header[196:208] = MAGIC, 1, struct.pack("<3I", 288, 64, 40_000)
    page = bytearray(64)
    page[16:20] = struct.pack("<2H", 0x100, 1)
    files = spark.createDataFrame([(bytes(header) + bytes(page) * 40_000,)], "content binary")
    start = time.monotonic()
    found = with_layout(files).selectExpr("size(page_rows) AS pages", "array_distinct(page_rows) AS kinds", "front", "error").first()
    assert tuple(found) == (40_000, [1], 0, None)
    assert time.monotonic() - start < 30


def test_metadata_equals_headers(deliveries):
    files = {r.file_id: r for r in deliveries.collect()}
    for found in sas_metadata(deliveries).collect():
        reader = pd.read_sas(io.BytesIO(files[found.file_id].content), format="sas7bdat", iterator=True, encoding="infer")
        assert (found.path, found.n_bytes) == (files[found.file_id].path, len(files[found.file_id].content))
        assert (found.n_rows, found.columns, found.error) == (reader.row_count, reader.column_names, None)
        kinds = dict(zip(map(str.lower, found.columns), found.column_types))
        assert (kinds["name"], kinds["date"], kinds["ret"]) == ("string", "date", "double")


def test_damaged_files_stop_the_scan(spark, deliveries):
    good = bytes(deliveries.where("length(content) > 100000").first().content)
    for bad in (b"", b"no SAS file", good[:-1], good[: len(good) // 2], b"x" + good[1:], good[:-65536] + bytes(65536)):
        files = spark.createDataFrame([(1, good), (2, bad)], "file_id long, content binary")
        assert [r.error is None for r in sas_metadata(files).orderBy("file_id").collect()] == [True, False]
        with pytest.raises((OSError, PythonException)):
            scan_sas(files)


def test_files_of_a_folder_with_their_own_columns(spark, deliveries, tmp_path):
    rows = deliveries.orderBy("file_id").limit(4).collect()
    for row in rows:
        (tmp_path / f"{row.file_id}.sas7bdat").write_bytes(row.content)
    found = scan_sas(sas_files(spark, str(tmp_path)))
    assert found.count() == sum(len(whole(r.content)) for r in rows)
    assert len(found.columns) == 1 + len(sas_jobs.PANEL_FIELDS)
    assert scan_sas(sas_files(spark, str(tmp_path)).where("false")).count() == 0


def test_both_feeds_land_in_one_table(spark, data_dir, deliveries, tmp_path):
    folder = str(data_dir / "sf0.01")
    feeds = {"panel": spark.read.parquet(f"{folder}/exposure_panel.parquet"), "sas": sas_jobs.sas_scan(spark, folder)}
    landed, counts = sas_jobs.land_feeds(feeds, str(tmp_path / "landed"))
    files = pd.concat([whole(r.content).assign(source_file=r.path) for r in deliveries.collect()])
    kept = files[(files.aci_us == 1) | (files.aci_usmc == 1)]
    panel = feeds["panel"].where("aci_us = 1 or aci_usmc = 1").count()
    assert (counts["sas"].rows_read, counts["sas"].rows_kept) == (len(files), len(kept))
    assert (counts["panel"].rows_read, counts["panel"].rows_kept) == (feeds["panel"].count(), panel)
    from_files = landed.where("delivered_at is null").toPandas()
    assert landed.count() == panel + len(kept) == panel + len(from_files)
    assert from_files.groupby("source_file").ret.sum().round(9).equals(kept.groupby("source_file").ret.sum().round(9))
    assert landed.schema.names == sas_jobs.panel_from_all_feeds(spark, folder, str(tmp_path / "again")).schema.names


def test_files_read_by_one_task_are_dealt_to_all_cores(spark, deliveries):
    laid = with_layout(deliveries.coalesce(1))
    assert laid.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    assert laid.where("error IS NULL").count() == deliveries.count()


def test_cutting_a_file_into_many_windows_is_fast(spark):
    # Made up for this test: a header and 2,000 pages of 8 KB with one row each.
    header = bytearray(288)
    header[:32], header[37], header[196:208] = MAGIC, 1, struct.pack("<3I", 288, 8192, 2000)
    page = bytearray(8192)
    page[16:20] = struct.pack("<2H", 0x100, 1)
    files = spark.createDataFrame([(bytes(header) + bytes(page) * 2000,)], "content binary")
    start = time.monotonic()
    windows = row_windows(files, 8192)
    found = windows.agg(F.count("*"), F.sum("n_rows"), F.sum(F.length("data")), F.max("first_row")).first()
    assert tuple(found) == (2000, 2000, 2000 * (288 + 8192), 1999)
    assert time.monotonic() - start < 30
