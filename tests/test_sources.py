"""CSV ingest, column normalisation, schema enforcement and versioned publishing."""

import datetime as dt

import pytest

from shelfwise import config
from shelfwise.operators import reports
from shelfwise.operators.cleaning import clean_inventory
from shelfwise.sources.feed import csv_schema, enforce_schema, ingest_csv, normalize_columns
from shelfwise.sources.tables import Lake
from tests.feed_rows import feed_df

# A made-up two-row delivery file for the test.
CSV = (
    ",".join(config.CSV_HEADER_NAMES)
    + "\n2024-03-05,ST-000001,P00001,Toys,North,10,5,6,5.5,10.25,10,\"Sunny, warm\",1,9.99,Spring\n"
    + "2024-03-06, ST-000002 ,P00002,toys,mid atlantic,0,0,0,,3,,,0,,Summer\n"
)


def test_csv_ingest_normalise_and_enforce(spark, tmp_path):
    path = tmp_path / "delivery.csv"
    path.write_text(CSV)
    raw = enforce_schema(normalize_columns(ingest_csv(spark, str(path), csv_schema())))
    assert raw.columns == config.FEED_COLUMNS
    rows = raw.orderBy("Date").collect()
    assert rows[0]["Weather_Condition"] == "Sunny, warm" and rows[0]["Price"] == 10.25
    assert rows[1]["Store_ID"] == " ST-000002 " and rows[1]["Demand_Forecast"] is None
    clean = clean_inventory(raw).orderBy("sale_date").collect()
    assert [c["region"] for c in clean] == ["North", "Mid Atlantic"]
    assert clean[1]["inventory_status"] == "Stockout" and clean[1]["revenue"] is None

    inferred = normalize_columns(ingest_csv(spark, str(path)))
    with pytest.raises(ValueError, match="wrong type"):
        enforce_schema(inferred.withColumn("Price", inferred["Price"].cast("string")))
    with pytest.raises(ValueError, match="missing: Seasonality"):
        enforce_schema(inferred.drop("Seasonality"))


def test_publish_replaces_by_new_version(spark):
    lake = Lake(spark)
    first = lake.publish(feed_df(spark, [{}, {}]), "bronze", "publish_check")
    second = lake.publish(feed_df(spark, [{"Units_Sold": 9}]), "bronze", "publish_check")
    assert first.inputFiles()[0].rsplit("/", 1)[0] != second.inputFiles()[0].rsplit("/", 1)[0]
    current = lake.scan("bronze", "publish_check").collect()
    assert [r["Units_Sold"] for r in current] == [9]
    assert first.count() == 2


def test_category_week_matrix(spark):
    feed = feed_df(
        spark,
        [
            {"Category": "Toys", "Units_Sold": 5, "Inventory_Level": 15, "Date": dt.date(2024, 3, 4)},
            {"Category": "Toys", "Units_Sold": 10, "Inventory_Level": 10, "Date": dt.date(2024, 3, 10)},
            {"Category": "Grocery", "Units_Sold": 1, "Inventory_Level": 3, "Date": dt.date(2024, 3, 11)},
        ],
    )
    rows = {r["sales_week"]: r for r in reports.category_week_matrix(clean_inventory(feed)).collect()}
    assert rows[dt.date(2024, 3, 4)]["Toys"] == 37.5 and rows[dt.date(2024, 3, 4)]["Grocery"] is None
    assert rows[dt.date(2024, 3, 11)]["Grocery"] == 25.0
