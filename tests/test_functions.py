import time
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from ledgerlake.functions.dates import month_label, parse_iso_date, zone_free
from ledgerlake.functions.hashing import content_hash, row_hash_columns
from ledgerlake.functions.names import normalise_column_name, normalise_columns
from ledgerlake.functions.ordering import greatest_row


def test_hash_depends_on_content_alone(spark):
    row = spark.range(1).selectExpr("'x' AS b", "2 AS a", "current_date() AS _seen", "1 AS note")
    moved = row.select("note", "_seen", "a", "b").withColumn("_seen", F.lit(None)).withColumn("note", F.lit(2))

    def digest(df, exclude):
        return df.select(content_hash(row_hash_columns(df.columns, exclude))).first()[0]

    assert digest(row, ["note"]) == digest(moved, ["note"])
    assert digest(row, None) != digest(moved, None)


def test_hash_tells_null_from_value_and_positions(spark):
    df = spark.createDataFrame([("a", None), (None, "a"), (None, None), ("a", None)], "x string, y string")
    hashes = [r[0] for r in df.select(content_hash(["x", "y"])).collect()]
    assert hashes[0] == hashes[3]
    assert len({hashes[0], hashes[1], hashes[2]}) == 3


@pytest.mark.parametrize(
    "raw,expected",
    [
        ("ACCOUNT_ID", "account_id"),
        ("EXTRACTED_AT", "extracted_at"),
        ("AccountId", "account_id"),
        ("HTTPStatus", "httpstatus"),
        ("  open date ", "open_date"),
        ("_row_hash", "row_hash"),
        ("already_normal", "already_normal"),
    ],
)
def test_normalise_column_name(raw, expected):
    assert normalise_column_name(raw) == expected


def test_normalise_columns_rejects_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "row_hash int, _row_hash int")
    with pytest.raises(ValueError):
        normalise_columns(df)


def test_date_rule(spark):
    values = [
        ("2024-02-29", date(2024, 2, 29)),
        (" 2024-01-05 ", date(2024, 1, 5)),
        ("2024-01-05T13:45:00", date(2024, 1, 5)),
        ("2024-01-05 13:45", date(2024, 1, 5)),
        ("2024-02-30", None),
        ("05/01/2024", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in values], "s string")
    got = [r[0] for r in df.select(parse_iso_date(F.col("s"))).collect()]
    assert got == [e for _, e in values]


def test_month_label_marks_missing_dates(spark):
    df = spark.createDataFrame([(date(2024, 7, 3),), (None,)], "d date")
    assert [r[0] for r in df.select(month_label("d")).collect()] == ["2024-07", "NaT"]


def test_greatest_row_orders_nulls_lowest_and_nan_highest(spark):
    rows = [("k", None, 1.0), ("k", "a", float("nan")), ("k", "a", 2.0), ("j", None, None), ("j", None, 3.0)]
    df = spark.createDataFrame(rows, "k string, s string, d double")
    got = {r["k"]: tuple(r["m"]) for r in df.groupBy("k").agg(greatest_row(["s", "d"]).alias("m")).collect()}
    assert got["j"] == (None, 3.0)
    assert got["k"][0] == "a" and got["k"][1] != got["k"][1]  # NaN


def test_zone_free_literals_do_not_depend_on_the_drivers_zone(spark, monkeypatch):
    at = datetime(2025, 1, 1, 6, 0, 0, 5)
    try:
        monkeypatch.setenv("TZ", "America/New_York")
        time.tzset()
        assert spark.range(1).select(zone_free(at).cast("string")).first()[0] == "2025-01-01 06:00:00.000005"
    finally:
        monkeypatch.undo()
        time.tzset()
