"""Test loading CSV exports and unvalidated text. Edge-case and corrupt values are synthetic."""

from decimal import Decimal
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tallyhouse.plans import load
from tallyhouse.quality.reconciliation import ReconciliationError
from tallyhouse.sources.csv_exports import CsvLayout, read_export, write_export
from tallyhouse.sources.raw import read_raw
from tallyhouse.sources.schemas import EXPORT_SCHEMAS
from tallyhouse.sources.tables import TableArea
from tests.comparison import rows, snapshot

EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "  padded\t",
    "007",
    "null",
    "\\N",
    '"',
    '""',
    '"quoted"',
    'a "b", c',
    ",",
    "\\",
    '\\"',
    "ends with \\",
    "\n",
    "two\nlines",
    "\r",
    "dos\r\nlines",
    "trailing\r",
    "#comment",
    "\x00",
    "\x00start",
    "\ufeffmark",
    "\u2028\u0085",
    "ação 📦",
    "long " * 20_000,
]
SCHEMA = "name string, amount decimal(12,2)"
ID = "0123456789abcdef" * 2


def write_export_file(tmp_path, text):
    path = tmp_path / "export.csv"
    path.write_bytes(text.encode())
    return str(path)


def test_csv_round_trip_preserves_edge_case_strings_in_any_column(spark, output):
    schema = "first string, last string"
    df = spark.createDataFrame(
        [(a, b) for a in EDGE_CASE_STRINGS for b in EDGE_CASE_STRINGS], schema
    )
    write_export(df, output)
    assert rows(read_export(spark, output, schema)) == rows(df)


@pytest.mark.parametrize(
    "text",
    [
        "amount,name\n1,a\n",
        "name,amount\na\n",
        "name,amount\na,1,surplus\n",
        "name,amount\na,ten\n",
        'name,amount\na,"12,50"\n',
        "name,amount\na,12345678901\n",
        "name,amount\na,12.345\n",
        "name,amount\na,0.004\n",
    ],
)
def test_read_fails_on_schema_mismatch(spark, tmp_path, text):
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_export(spark, write_export_file(tmp_path, text), SCHEMA).collect()


def test_custom_layout_resolves_columns_by_name(spark, tmp_path):
    path = write_export_file(
        tmp_path, '\ufeffamount,unused,name\r\n1.50,x,"a\r\nb"\r\n,x,c\r\n'
    )
    df = read_export(spark, path, SCHEMA, CsvLayout(extra_columns=True))
    assert rows(df) == [("a\r\nb", Decimal("1.50")), ("c", None)]


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_infers_line_ending_from_header_and_preserves_quoted_newlines(
    spark, tmp_path, end
):
    path = write_export_file(
        tmp_path, end.join(['"name","amount"', '"a\r\nb",1', '"c\nd",', ""])
    )
    assert rows(read_export(spark, path, SCHEMA)) == [("a\r\nb", 1), ("c\nd", None)]


def test_load_is_idempotent_and_keeps_tables_on_row_count_mismatch(
    spark, messy, tmp_path, output
):
    source_tables = read_raw(spark, messy)
    exports_dir = str(tmp_path / "exports")
    for name in EXPORT_SCHEMAS:
        write_export(source_tables[name], f"{exports_dir}/{name}.csv")
    expected = {name: rows(source_tables[name]) for name in EXPORT_SCHEMAS}
    raw_area = TableArea(spark, output).area(load.RAW)

    for _ in range(2):
        load.load_csv_exports(spark, exports_dir, output)
    assert snapshot(raw_area) == expected

    late_file = Path(exports_dir, "raw_translation.csv", "late.csv")
    late_file.write_text(
        "product_category_name,product_category_name_english\nnovo,new\n"
    )
    with pytest.raises(ReconciliationError, match="raw_sellers: loaded 27 rows of 28"):
        load.load_csv_exports(spark, exports_dir, output, {"raw_sellers": 28})
    assert (
        rows(read_raw(spark, raw_area.root)["raw_translation"])
        == expected["raw_translation"]
    )


def test_text_load_classifies_every_line_and_appends_only_new_lines(shop, output):
    lines = [
        "\ufeffheader",
        f'"{ID}",007,{ID},{ID},"9.9",\r',
        f"{ID},1,{ID},{ID},,1",
        f"{ID},1,{ID},{ID},-0.00,1",
        f"{ID};1;{ID};{ID};5;1",
        f"{ID},1,{ID},{ID},5, 1",
        "",
    ]
    for line_no, line in enumerate(lines, 1):
        shop.add("item_export_lines", "a.csv", line_no, line)
    shop.run(load.load_item_export_text, output)
    shop.rows["item_export_lines"] *= 2
    shop.add("item_export_lines", "b.csv", 2, lines[1])

    result = shop.run(load.load_item_export_text, output)
    assert rows(
        result, "file_name", "line_no", "outcome", "order_item_id", "price"
    ) == [
        ("a.csv", 2, "loaded", 7, Decimal("9.90")),
        ("a.csv", 3, "missing_price", 1, None),
        ("a.csv", 4, "non_positive_price", 1, 0),
        ("a.csv", 5, "malformed", None, None),
        ("a.csv", 6, "malformed", None, None),
        ("a.csv", 7, "malformed", None, None),
        ("b.csv", 2, "loaded", 7, Decimal("9.90")),
    ]
    quarantine_df = (
        TableArea(shop.spark, output).area(load.RAW).tables()[load.QUARANTINED_LINES]
    )
    assert rows(quarantine_df, "line_no", "line") == list(enumerate(lines, 1))[2:]


@pytest.mark.parametrize(
    "moment",
    ["2017", "2017-03-01 10:00:00+03:00", "2017-03-01 10:00:00.1234567", "2017-02-30"],
)
def test_rejects_invalid_timestamps_instead_of_coercing(spark, tmp_path, moment):
    df = read_export(
        spark, write_export_file(tmp_path, f"at\n{moment}\n"), "at timestamp_ntz"
    )
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="at must be timestamp_ntz"
    ):
        df.collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_splittable_export_is_read_into_multiple_partitions(
    spark, tmp_path, configure, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    records = ["name,amount", *['"a, ""b""",1.500', '"",', ",-2"] * 200, ""]
    path = write_export_file(tmp_path, line_end.join(records))
    split_df = read_export(spark, path, SCHEMA, splittable=True)
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 4
    assert rows(split_df) == rows(read_export(spark, path, SCHEMA))
