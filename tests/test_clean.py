from datetime import datetime

from ledgerlake.operators.clean import clean_table
from ledgerlake.operators.history import VersionedHistory
from ledgerlake.plans.refresh import Platform
from ledgerlake.sources.layers import LayerStore
from ledgerlake.specs import CUSTOMER_ACCOUNTS, RISK_FLAGS


def test_clean_accounts_follow_the_latest_extract_of_each_key(spark):
    rows = [
        (datetime(2024, 5, 1), [("K1", "C9", " Zoë ", "loan", "2019-02-29", "closed", 0.0, -5.5, "EUR", "BR007")]),
        (datetime(2024, 5, 2), [("K2", None, "Ben", None, " 2020-02-29 ", "Active", 10.0, None, None, "BR001")]),
        (datetime(2024, 5, 3), [("K1", "C9", None, "loan", "2020-03-01T08:00", "closed", None, 7.0, "EUR", None)]),
    ]
    platform = Platform(LayerStore.fresh(spark, "test-clean"))
    for at, extract in rows:
        platform.ingest("customer_accounts", spark.createDataFrame(extract, CUSTOMER_ACCOUNTS.ddl), at)
    platform.clean("customer_accounts", datetime(2024, 5, 4))
    clean = {r["account_id"]: r for r in platform.silver("customer_accounts").collect()}
    assert set(clean) == {"K1", "K2"}
    assert (clean["K1"]["customer_name"], clean["K1"]["credit_limit"], clean["K1"]["balance"]) == ("unknown", 0.0, 7.0)
    assert str(clean["K1"]["open_date"]) == "2020-03-01" and str(clean["K2"]["open_date"]) == "2020-02-29"
    assert (clean["K2"]["customer_id"], clean["K2"]["balance"], clean["K2"]["status"]) == ("unknown", 0.0, "Active")
    assert {r["_processed_at"] for r in clean.values()} == {datetime(2024, 5, 4)}


def test_flags_resolved_and_text_kept(spark):
    flags = spark.createDataFrame(
        [
            ("F1", None, "aml_review", "2024-13-01", " HIGH", 1, "2024-02-01", ""),
            ("F2", "C2", "aml_review", "2024-01-05T10:00:00", "low", None, None, None),
            ("F3", "C3", "aml_review", "03/01/2024", "low", 0, None, "note"),
        ],
        RISK_FLAGS.ddl,
    )
    history = VersionedHistory(LayerStore.fresh(spark, "test-clean"), RISK_FLAGS)
    history.ingest(flags, datetime(2025, 1, 1))
    clean = {r["flag_id"]: r for r in clean_table(history.current(), RISK_FLAGS, datetime(2025, 1, 1)).collect()}
    assert clean["F1"]["resolved"] is True and clean["F1"]["customer_id"] == "unknown"
    assert clean["F1"]["severity"] == " HIGH" and clean["F1"]["notes"] == ""
    assert clean["F1"]["flag_date"] is None
    assert clean["F2"]["resolved"] is False and clean["F2"]["notes"] == "unknown"
    assert str(clean["F2"]["flag_date"]) == "2024-01-05"
    assert clean["F3"]["flag_date"] is None and clean["F3"]["resolved"] is False
