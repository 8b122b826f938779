"""Test CSV exports and landed files against Python's ``csv`` module. All data is synthetic."""

import csv
import gzip
import io

import pyarrow.parquet as pq
import pytest

from tests.support import make_raw_df, settings, values
from tillhouse.functions.cells import NULL_TOKENS
from tillhouse.schemas import EXPORT_COLUMNS
from tillhouse.sources import landed_files
from tillhouse.streaming.queries import stream_file_ingest

ONE_LINE_CELLS = [
    "00420",
    " pad ",
    "\ttab",
    'say "hi"',
    '"',
    '""',
    "a,b",
    "\\",
    'x\\"',
    "#1",
    "😀",
]
MISSING_CELLS = ["", "NA", "null"]
CELLS = [
    *ONE_LINE_CELLS,
    *MISSING_CELLS,
    "a\nb",
    "a\r\nb",
    "a\rb",
    "\n",
    "\n\n,\n",
    '"\n"',
    "z\r",
]


def input_split_settings(spark, n_splits: int):
    conf_overrides = {
        "spark.sql.files.minPartitionNum": str(n_splits),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    return settings(spark, conf_overrides)


def as_csv(records, **dialect) -> str:
    buffer = io.StringIO(newline="")
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def expected_stored_value(value: str | None) -> str | None:
    return None if value in ("", *NULL_TOKENS) else value


def collect_in_file_order(df) -> list[tuple]:
    rows = sorted(map(tuple, df.collect()), key=lambda row: row[0])
    assert len({row[0] for row in rows}) == len(rows)
    return [row[1:] for row in rows]


def parse_landed(feed: str | None, content: str | None) -> tuple[str, list[tuple]]:
    """Parse a landed file with ``csv`` and return its expected status and stored records."""
    if feed not in EXPORT_COLUMNS:
        return "ignored", []
    buffer = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
    header, *records = [record for record in csv.reader(buffer) if record] or [[]]
    if any(len(record) > len(header) for record in records):
        return "rejected", []
    row_dicts = [dict(zip(header, record)) for record in records]
    return "loaded", [
        tuple(expected_stored_value(row.get(c)) for c in EXPORT_COLUMNS[feed])
        for row in row_dicts
    ]


def expected_numbered_records(files: list[dict]) -> list[tuple]:
    return [
        (file["file_id"], record_number, *record)
        for file in files
        if file["feed"] == "order_reviews"
        for record_number, record in enumerate(
            parse_landed(file["feed"], file["content"])[1], start=1
        )
    ]


def test_feed_names_must_match_exactly(spark):
    files = [
        {"feed": feed, "content": "a\n1,2"}
        for feed in (None, "Orders", "orders ", "orders")
    ]
    parsed_df = landed_files.parse_landed_files(
        make_raw_df(spark, "landing_files", files)
    )
    assert values(parsed_df, "status", "overlong_record") == [
        *[("ignored", None)] * 3,
        ("rejected", 1),
    ]
