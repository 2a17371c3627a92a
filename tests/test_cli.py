"""Tests for the command-line interface."""

import pytest

from tallyhouse.cli import main
from tallyhouse.jobs import JOBS
from tallyhouse.measures import MEASURES
from tallyhouse.sources.csv_exports import write_export
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.schemas import EXPORT_SCHEMAS
from tallyhouse.sources.tables import TableArea
from tests.comparison import rows
from tests.marketplace import Line


@pytest.fixture
def data(shop):
    shop.products(lamp="light", desk="office")
    shop.order("2017-01-10", Line(1200), Line(50, "desk"))
    shop.order("2017-02-10", Line(300), status="Delivered")
    return ["--data", shop.save()]


def test_list_describes_every_job_and_measure(capsys):
    assert main(["list"]) == 0
    listed_names = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if line[:1] == " "
    }
    assert listed_names == {*JOBS, *MEASURES}


def test_run_applies_filters_and_saves_result(spark, data, output):
    options = ["--period", "2017-01-01:2017-01-31", "--category", "office"]
    assert (
        main(["run", "top_category_trend", *data, *options, "--save-parquet", output])
        == 0
    )
    assert rows(spark.read.parquet(output)) == [("office", "2017-01", 1, 50)]


def test_measure_prints_formatted_values(data, capsys):
    main(
        [
            "measure",
            "total_revenue",
            "category_revenue_share",
            *data,
            "--by",
            "category",
        ]
    )
    assert "|light|1,200|96.0%|" in capsys.readouterr().out.replace(" ", "")


def test_order_by_sorts_printed_result(data, capsys):
    main(["run", "category_mix", *data, "--order-by", "category DESC", "--show", "1"])
    stdout = capsys.readouterr().out
    assert "office" in stdout and "light" not in stdout


def test_loads_csv_builds_warehouse_and_runs_sql(spark, data, tmp_path, output):
    raw_tables = read_raw(spark, data[1])
    export_dir = tmp_path / "exports"
    result_dir = tmp_path / "saved"
    for name in (*EXPORT_SCHEMAS, "raw_order_updates"):
        write_export(
            raw_tables[name],
            f"{export_dir}/{name.replace('raw_orders', 'headers')}.csv",
        )
    load_args = ["load", "--data", str(export_dir), "--output-dir", output]
    assert main([*load_args, "--file", "raw_orders", "headers.csv"]) == 0
    path_args = ["--data", f"{output}/raw", "--output-dir", output]
    assert (
        main(["run", "build_warehouse", *path_args, "--cleaning", "normalise_status"])
        == 0
    )
    assert main(["run", "fact_orders_upsert", *path_args]) == 0
    query = "SELECT sum(price) AS revenue FROM fact_order_items WHERE order_status = 'delivered'"
    assert (
        main(
            [
                "sql",
                query,
                "--data",
                f"{output}/warehouse",
                "--save-csv",
                str(result_dir),
            ]
        )
        == 0
    )
    assert [file.read_text() for file in result_dir.glob("*.csv")] == [
        "revenue\n1550.00\n"
    ]


def test_stored_tables_can_be_queried_and_their_paths_listed(
    spark, data, tmp_path, output, capsys
):
    main(["run", "stg_orders", *data, "--output-dir", output])
    staging_args = ["--data", f"{output}/staging"]
    listing_dir = str(tmp_path / "listing")
    main(["sql", "SELECT count(*) + 40 AS answer FROM orders", *staging_args])
    assert "|42 " in capsys.readouterr().out
    main(["folders", *staging_args, "--save-parquet", listing_dir])
    assert (
        spark.read.parquet(
            dict(rows(spark.read.parquet(listing_dir)))["orders"]
        ).count()
        == 2
    )


def test_trial_assignment_and_readout(spark, shop, tmp_path, output):
    for person in ("ann", "bob"):
        shop.order("2019-01-10", 10, person=person)
    options = [
        "--output-dir",
        output,
        "--recent",
        "2019-01-01:2019-01-31",
        "--seed",
        "winter",
    ]
    assert main(["run", "retention_test_groups", "--data", shop.save(), *options]) == 0

    assignments_df = TableArea(spark, f"{output}/trials").tables()["trial_assignments"]
    shop.order(
        "2019-02-10",
        10,
        person=assignments_df.filter("arm = 'test'").first().customer_unique_id,
    )
    trial_args = ["--trial", f"{output}/trials", "--period", "2019-02-01:2019-04-30"]
    result_dir = str(tmp_path / "saved")
    assert (
        main(
            [
                "readout",
                "--data",
                shop.save(),
                *trial_args,
                "--save-parquet",
                result_dir,
            ]
        )
        == 0
    )
    assert rows(spark.read.parquet(result_dir), "test_rate", "control_rate") == [(1, 0)]


def test_options_override_default_thresholds(spark, shop, output):
    shop.sellers(s1="AA")
    shop.order("2017-01-10", 10, scores=[2])
    options = ["--data", shop.save(), "--seller-reviews", "1", "--save-parquet", output]
    assert main(["run", "worst_sellers", *options]) == 0
    assert rows(spark.read.parquet(output), "seller_id") == [("s1",)]


def test_fail_if_condition_sets_exit_code(data):
    assert main(["run", "dq_key_uniqueness", *data, "--fail-if", "NOT passed"]) == 0
    assert (
        main(["run", "dq_status_values", *data, "--fail-if", "missed_by_filters"]) == 1
    )


def test_failed_check_returns_exit_code_one(shop, caplog):
    shop.add("raw_sellers", None)
    assert main(["run", "dim_seller", "--data", shop.save()]) == 1
    assert "seller_id must be unique and not null" in caplog.text


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "review_coverage", "--category", "light"], "does not take --category"),
        (["sql", "SELECT profit FROM fact_orders"], "`profit` cannot be resolved"),
        (["load", "--output-dir", "unused"], "Path does not exist"),
        (["run", "top_sellers", "--period", "2017"], "give two days"),
        (
            ["measure", "review_gap", "--category", "light"],
            "category cannot reach review_gap",
        ),
    ],
)
def test_invalid_usage_exits_with_error_message(data, capsys, arguments, message):
    with pytest.raises(SystemExit) as exc_info:
        main([*arguments, *data])
    assert exc_info.value.code == 2
    assert message in capsys.readouterr().err
