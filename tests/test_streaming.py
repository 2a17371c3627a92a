"""Tests that streams match batch results regardless of batching, arrival order and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.cli import main
from tallyhouse.definitions import load_sql_definitions
from tallyhouse.jobs import JOBS
from tallyhouse.sources.tables import TableArea
from tests.comparison import fetch_rows, assert_matches_sql
from tests.failures import stopped_at_publication
from tests.marketplace import Line, write_rows
from tests.shuffles import measure_max_shuffle_rows

NUM_FILES = 4


@pytest.mark.parametrize(
    ("name", "table", "quarantine"),
    [
        ("order_status", "raw_order_updates", None),
        ("category_revenue", "raw_order_items", "order_items_rejected"),
        ("seller_scores", "raw_reviews", "reviews_rejected"),
    ],
)
def test_stream_matches_batch_after_restarts(
    spark, messy, tmp_path, output, name, table, quarantine
):
    job_name = f"stream_{name}"
    input_dir = tmp_path / "inbox"
    source_dir = input_dir / f"{table}.parquet"
    source_dir.mkdir(parents=True)
    for file in Path(messy).iterdir():
        if file.name != source_dir.name:
            (input_dir / file.name).write_bytes(file.read_bytes())
    source_table = pq.read_table(Path(messy, source_dir.name))

    def write_source_file(file_index):
        part = source_table.take(
            list(range(file_index, source_table.num_rows, NUM_FILES))
        )
        pq.write_table(part, source_dir / f"{file_index}.parquet")

    def run_stream():
        return JOBS[job_name](spark, str(input_dir), output, files_per_batch=1)

    assert run_stream().isEmpty()
    for file_index in range(NUM_FILES - 1):
        write_source_file(file_index)
    with stopped_at_publication(2):
        run_stream()
    with stopped_at_publication(1, after=True):
        run_stream()
    assert main(["compact", "--data", f"{output}/streams/{name}"]) == 0
    write_source_file(NUM_FILES - 1)
    run_stream()

    assert_matches_sql(run_stream(), messy, load_sql_definitions()[job_name])
    if quarantine:
        quarantine_df = (
            TableArea(spark, output).area(f"streams/{name}").tables()[quarantine]
        )
        assert [(quarantine_df.count(),)] == fetch_rows(
            messy, f"SELECT {quarantine} FROM rejections"
        )


def test_stream_raises_on_missing_input_directory(spark, output):
    with pytest.raises(FileNotFoundError):
        JOBS["stream_order_status"](spark, output)


def test_new_review_is_processed_incrementally(shop, output):
    for i in range(300):
        order_id = shop.order("2017-03-01", Line(10, seller=f"s{i}"), scores=[5])
    source_dir = shop.folder / "raw_reviews.parquet"
    write_rows("raw_reviews", shop.rows.pop("raw_reviews"), source_dir / "0.parquet")
    job = JOBS["stream_seller_scores"]
    area = TableArea(shop.spark, f"{output}/streams/seller_scores")
    shop.run(job, output)
    paths_before = set(area.folders("seller_scores"))

    write_rows("raw_reviews", [("late", order_id, 1)], source_dir / "1.parquet")
    assert measure_max_shuffle_rows(shop.spark, lambda: shop.run(job, output)) < 30
    assert len(paths_before - set(area.folders("seller_scores"))) == 1
