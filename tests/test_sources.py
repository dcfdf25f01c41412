"""Readers of the feed's file formats: archives and plain CSV files."""

from __future__ import annotations

import zipfile

import pytest

from seatrack.schema import HEADER_TO_COLUMN
from seatrack.sources.csv_files import scan_csv
from seatrack.sources.tables import scan_country_sheet

# A made-up feed with the columns in a shuffled order and an unknown column among them.
HEADER = "MMSI,# Timestamp,Latitude,Longitude,Destination,Name,Extra note"
HEADER += "".join(f",{h}" for h in HEADER_TO_COLUMN if h not in HEADER.split(","))
REST = "," * (HEADER.count(",") - 6)
ROWS = [
    '219000001,01/03/2024 00:00:00,55.25,12.25,"AARHUS, DK",ALFA,x' + REST,
    "219000001,01/03/2024 00:00:10,55.5,12.5,N/A,,y" + REST,
    '219000001,01/03/2024 00:00:20,55.75,12.75,"say ""hi""",#N/A,z' + REST,
]


def write_zip(path, members):
    with zipfile.ZipFile(path, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)


def test_plain_csv_keeps_line_numbers_across_splits(spark, tmp_path):
    lines = [HEADER] + [
        f"{219000000 + i % 7},01/03/2024 00:{i // 60 % 60:02d}:{i % 60:02d},55.5,12.5,PORT {i},SHIP {i},n{REST}"
        for i in range(1, 5001)
    ]
    (tmp_path / "feed_a").write_text("\n".join(lines) + "\n")
    (tmp_path / "feed_b").write_text("\n".join(lines[:50]) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "16k")
    try:
        assert spark.read.csv(str(tmp_path / "feed_a")).rdd.getNumPartitions() > 4
        rows = scan_csv(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(key, before)
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append(r)
    assert sorted(len(v) for v in by_file.values()) == [49, 5000]
    for r in rows:
        assert r.destination == f"PORT {r.line_no}"
        assert r.name == f"SHIP {r.line_no}"


def test_files_of_different_widths_are_read_in_full(spark, tmp_path):
    wide = [HEADER, *ROWS]
    last = list(HEADER_TO_COLUMN.values())[-1]
    narrow = [",".join(HEADER_TO_COLUMN), "," * (len(HEADER_TO_COLUMN) - 1) + "7"]
    (tmp_path / "narrow").write_text("\n".join(narrow) + "\n")
    (tmp_path / "wide").write_text("\n".join(wide) + "\n")
    rows = {(r.file_name, r.line_no): r for r in scan_csv(spark, str(tmp_path)).collect()}
    assert rows["narrow", 1][last] in (7.0, "7") and rows["narrow", 1].extra is None
    assert [rows["wide", k].extra for k in (1, 2, 3)] == [f"Extra note={x}" for x in "xyz"]


@pytest.mark.parametrize(
    ("old", "new", "message"),
    [("AARHUS, DK", "AARHUS,\nDK", "line break within quotes in plain"), ("12.5,N/A", "12.5,N/A,more", "more fields than columns in plain line 2")],
)
def test_lines_that_would_be_misread_fail(spark, tmp_path, old, new, message):
    text = "\n".join([HEADER, *ROWS]).replace(old, new)
    (tmp_path / "plain").write_text(text + "\n")
    with pytest.raises(Exception, match=message):
        scan_csv(spark, str(tmp_path / "plain")).collect()


def test_quotes_and_blank_lines_of_plain_files(spark, tmp_path):
    (tmp_path / "plain").write_text("\r\n".join([HEADER, ROWS[0], "", *ROWS[1:]]) + "\r\n")
    rows = sorted(scan_csv(spark, str(tmp_path / "plain")).collect(), key=lambda r: r.line_no)
    assert [(r.line_no, r.destination) for r in rows] == [(1, "AARHUS, DK"), (2, None), (3, 'say "hi"')]


def test_country_sheet_keeps_its_order_and_text(spark, tmp_path):
    (tmp_path / "mid.csv").write_text('Note,Allocated to,Digit\nx," Åland, ""isles"" ",230\n,,219\n,"two\nlines",219\n')
    rows = [tuple(r) for r in scan_country_sheet(spark, str(tmp_path / "mid.csv")).collect()]
    assert rows == [(0, 230, ' Åland, "isles" '), (1, 219, None), (2, 219, "two\nlines")]
    (tmp_path / "bad.csv").write_text("Digit,Country\n230,Finland\n")
    with pytest.raises(ValueError, match="no column Allocated to"):
        scan_country_sheet(spark, str(tmp_path / "bad.csv"))
