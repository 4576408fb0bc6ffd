"""Company header, captions and typed storage on small made-up settings rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from ledger_aging.operators import headers
from ledger_aging.sources.loaders import store_typed

# Company settings below are made up for the test.
COMPANY = ("ACME PRINT", "Acme Trading Ltd", "1 Harbour Road", "USD", "REG-1", "GST-2", "555-0100", "555-0101",
           "ar@example.test")


def test_profile_prefers_the_print_header(spark):
    company = spark.createDataFrame([COMPANY], headers.COMPANY_SCHEMA)
    (row,) = headers.company_profile(company).collect()
    assert row.comp_name == "ACME PRINT" and row.comp_reg_no == "REG-1" and row.gst_reg_no == "GST-2"
    company = spark.createDataFrame([(None,) + COMPANY[1:]], headers.COMPANY_SCHEMA)
    assert headers.company_profile(company).collect()[0].comp_name == "Acme Trading Ltd"


def test_empty_settings_give_nulls_and_two_rows_fail(spark):
    empty = spark.createDataFrame([], headers.COMPANY_SCHEMA)
    (row,) = headers.company_profile(empty).collect()
    assert row.comp_name is None
    two = spark.createDataFrame([COMPANY, COMPANY], headers.COMPANY_SCHEMA)
    with pytest.raises(Exception):
        headers.company_profile(two).collect()


def test_printable_reports_repeat_header_on_every_row(spark):
    company = spark.createDataFrame([COMPANY], headers.COMPANY_SCHEMA)
    logo = spark.createDataFrame([(bytearray(b"\x89PNG"),)], headers.LOGO_SCHEMA)
    report = spark.createDataFrame([("I1", "W1"), ("I2", "W1")], "item_code string, whs_code string")
    out = headers.printable_stock_aging(report, company, logo).collect()
    assert [r.comp_name for r in out] == ["ACME PRINT", "ACME PRINT"]
    assert out[0].header5 == "120-365 Days" and bytes(out[0].logo_image) == b"\x89PNG"
    stmt = headers.printable_statement(report, company, spark.createDataFrame([], headers.LOGO_SCHEMA)).collect()
    assert stmt[0].header_current == "Current" and stmt[0].logo_image is None


def test_store_typed_binds_by_position(spark, tmp_path):
    df = spark.createDataFrame([("I1", 1.5, dt.date(2024, 1, 1))], "a string, b double, c date")
    schema = T.StructType([
        T.StructField("item_code", T.StringType()),
        T.StructField("qty", T.DecimalType(21, 6)),
        T.StructField("doc_date", T.DateType()),
    ])
    (row,) = store_typed(df, schema, str(tmp_path / "t")).collect()
    assert row.item_code == "I1" and row.qty == Decimal("1.500000")
    with pytest.raises(ValueError):
        store_typed(df.select("a"), schema, str(tmp_path / "u"))


def test_contacts_fall_back_field_by_field(spark):
    # Invented customers.
    partner = "card_code string, card_name string, card_type string, group_num int, phone1 string, phone2 string, fax string, contact_person string, currency string"
    partners = spark.createDataFrame([
        ("C1", "A", "C", 1, "1", "2", "3", "Ann", "##"), ("C2", "B", "C", 2, None, "2", None, None, "USD"),
        ("C3", "C", "C", -1, "", "2", " ", None, "EUR"), ("C4", "D", "C", 1, None, None, None, None, "EUR"), ("S1", "E", "S", 1, "1", "2", "3", "X", "USD"),
    ], partner)
    terms = spark.createDataFrame([(1, "30 days"), (2, None)], "group_num int, payment_terms string")
    got = headers.customer_contacts({"partners": partners, "payment_terms": terms}).sort("card_code").collect()
    assert [tuple(r)[2:] for r in got] == [
        ("1", "3", "Ann", "##", "30 days"), ("2", "", "", "USD", None), ("", " ", "", "EUR", None), ("", "", "", "EUR", "30 days")
    ]
