"""Tests that streaming matches batch results regardless of batching, arrival order and restarts."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from tests.support import make_arrow_table, export_path, items, make_payments, values
from tillhouse.sources.exports import stream_export
from tillhouse.streaming import queries
from tillhouse.streaming.files import FileIngestJob
from tillhouse.streaming.items import CleanItemsJob


def land_file(landing_dir: Path, table: str, rows: pa.Table) -> None:
    """Atomically add a Parquet file to an export by renaming it once it is fully written."""
    folder = export_path(landing_dir, table)
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(rows, folder / "_arriving")
    (folder / "_arriving").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def crash_before_commit(monkeypatch, job, run) -> None:
    """Simulate a crash after a micro-batch is written but before Spark commits it."""
    store_batch = job.store_batch

    def store_and_fail(*args):
        store_batch(*args)
        raise OSError("staged crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="staged"
    ):
        patch.setattr(job, "store_batch", store_and_fail)
        run()


def test_late_arriving_data_inserts_updates_and_deletes_fact_rows(spark, tmp_path):
    landing_dir = tmp_path / "inbox"
    first, second, refund = items("10", "30", "-40")

    def ingest(**tables):
        for table, overrides in tables.items():
            land_file(landing_dir, table, make_arrow_table(table, overrides))
        fact_df = queries.stream_fact_sales(
            spark, str(landing_dir), str(tmp_path / "target")
        )
        return values(fact_df, "payment_value_allocated", "order_item_count")

    initial_tables = {
        "order_items": [first],
        "order_payments": make_payments("80"),
        "orders": [],
    }
    assert ingest(products=[{}], customers=[{}], **initial_tables) == []
    assert ingest(orders=[{}]) == [(80.0, 1)]
    assert ingest(order_items=[second]) == [(20.0, 2), (60.0, 2)]
    assert ingest(order_items=[refund]) == []


def test_daily_orders_drops_date_when_its_only_order_changes_date(spark, tmp_path):
    for source_row, day in ((9, "2024-01-02"), (4, "2024-01-01")):
        overrides = {"source_row": source_row, "order_purchase_timestamp": day}
        land_file(tmp_path, "orders", make_arrow_table("orders", [overrides]))
        daily_df = queries.stream_daily_orders(
            spark, str(tmp_path), str(tmp_path / "target")
        )
    assert [(str(day), n) for day, n in values(daily_df, "date_id", "n_orders")] == [
        ("2024-01-01", 1)
    ]


@pytest.mark.parametrize(("bytes_per_batch", "n_batches"), [(None, 1), (1, 3)])
def test_backlog_is_processed_in_one_batch_unless_size_limited(
    spark, tmp_path, bytes_per_batch, n_batches
):
    for order_id in "ABC":
        land_file(
            tmp_path, "orders", make_arrow_table("orders", [{"order_id": order_id}])
        )
    daily_df = queries.stream_daily_orders(
        spark, str(tmp_path), str(tmp_path / "job"), bytes_per_batch
    )
    assert values(daily_df, "n_orders") == [3]
    assert len(list(tmp_path.glob("job/checkpoint/commits/[0-9]"))) == n_batches


def test_running_job_processes_new_files(spark, tmp_path):
    land_file(
        tmp_path,
        "order_items",
        make_arrow_table("order_items", [{"source_row": 8, "price": "2"}]),
    )
    job = CleanItemsJob(spark, str(tmp_path / "target"))
    query = job.start(
        stream_export(spark, str(tmp_path), "order_items"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert values(job.read(), "price") == [2.0]
        land_file(
            tmp_path,
            "order_items",
            make_arrow_table("order_items", [{"source_row": 3, "price": "1"}]),
        )
        query.processAllAvailable()
        assert values(job.read(), "price") == [1.0]
    finally:
        query.stop()


def test_missing_export_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        queries.stream_daily_orders(spark, str(tmp_path))


def test_files_are_ingested_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    valid = {
        "feed": "sellers",
        "content": "seller_city,seller_id\nNA,s1\nvila nova,s2\n",
    }
    malformed = {"feed": "sellers", "content": "seller_id\ns3\ns4,extra\n"}
    target = str(tmp_path / "target")

    def run():
        return queries.stream_file_ingest(spark, str(tmp_path), target)

    land_file(
        tmp_path,
        "landing_files",
        make_arrow_table("landing_files", [valid, malformed, {"feed": "stock"}]),
    )
    crash_before_commit(monkeypatch, FileIngestJob, run)
    land_file(
        tmp_path,
        "landing_files",
        make_arrow_table("landing_files", [{**valid, "file_id": 4}]),
    )

    assert values(run()) == [
        (1, "sellers", "loaded", 2, 5),
        (2, "sellers", "rejected", 0, 0),
        (3, "stock", "ignored", 0, 0),
        (4, "sellers", "loaded", 2, 5),
    ]
    job = FileIngestJob(spark, target)
    assert values(job.records("sellers"), "file_id", "record_no", "seller_id") == [
        (1, 1, "s1"),
        (1, 2, "s2"),
        (4, 1, "s1"),
        (4, 2, "s2"),
    ]
    assert job.records("orders").isEmpty()
    assert values(job.rejected(), "content", "overlong_record") == [
        (malformed["content"], 2)
    ]
