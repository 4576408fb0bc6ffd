"""Printed-report headers: the company settings row, captions and logo on every report row.

The settings table holds one row; a profile built from it is a single row by
construction (an empty table gives NULLs, several rows are an error), so attaching
it to a report is a projection with literal values, not a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledger_aging.operators.receivables import STATEMENT_CAPTIONS, with_statement_captions
from ledger_aging.operators.stock import STOCK_CAPTIONS, with_stock_captions

COMPANY_SCHEMA = T.StructType([
    T.StructField("print_header", T.StringType()),
    T.StructField("company_name", T.StringType()),
    T.StructField("company_address", T.StringType()),
    T.StructField("local_currency", T.StringType()),
    T.StructField("tax_id", T.StringType()),
    T.StructField("tax_id2", T.StringType()),
    T.StructField("phone1", T.StringType()),
    T.StructField("fax", T.StringType()),
    T.StructField("e_mail", T.StringType()),
])
LOGO_SCHEMA = T.StructType([T.StructField("logo_image", T.BinaryType())])

PROFILE_COLUMNS = [
    "comp_name", "comp_add", "local_currency", "comp_reg_no", "gst_reg_no", "comp_tel", "comp_fax", "e_mail",
]


def company_profile(company: DataFrame, *more: Column) -> DataFrame:
    """One row of company settings; the printed name is the print header, else the company name.

    No settings row gives one row of NULLs; more than one row raises an error when evaluated.
    ``more`` adds aggregates of the settings.
    """
    too_many = F.count(F.lit(1)) > 1
    name = F.first(F.coalesce(F.col("print_header"), F.col("company_name")))
    return company.agg(
        # The check sits in a column every caller keeps, so it is never pruned away.
        F.when(too_many, F.raise_error(F.lit("company settings must hold one row")).cast("string"))
        .otherwise(name)
        .alias("comp_name"),
        F.first("company_address").alias("comp_add"),
        F.first("local_currency").alias("local_currency"),
        F.first("tax_id").alias("comp_reg_no"),
        F.first("tax_id2").alias("gst_reg_no"),
        F.first("phone1").alias("comp_tel"),
        F.first("fax").alias("comp_fax"),
        F.first("e_mail").alias("e_mail"),
        *more,
    )


def first_logo(print_settings: DataFrame) -> DataFrame:
    """Any one logo of the print settings (the smallest by bytes, for a stable choice); NULL if none."""
    return print_settings.agg(F.min("logo_image").alias("logo_image"))


def attach_company_header(report: DataFrame, profile: DataFrame, logo: DataFrame | None = None) -> DataFrame:
    """Repeat the company fields (and logo) on every report row.

    The profile is one row, so its values are read once and added as literals.
    """
    (values,) = profile.collect()
    out = report.withColumns(
        {c: F.lit(values[c]).cast(profile.schema[c].dataType) for c in profile.columns}
    )
    if logo is not None:
        (row,) = logo.collect()
        out = out.withColumn("logo_image", F.lit(row["logo_image"]).cast(T.BinaryType()))
    return out


def printable_statement(statement: DataFrame, company: DataFrame, print_settings: DataFrame) -> DataFrame:
    """A statement ready for the print layout: captions, company header and logo on every row."""
    profile = company_profile(company)
    out = with_statement_captions(statement, STATEMENT_CAPTIONS)
    return attach_company_header(out, profile, first_logo(print_settings))


def printable_stock_aging(report: DataFrame, company: DataFrame, print_settings: DataFrame) -> DataFrame:
    """A stock aging report ready for the print layout: captions, company header and logo."""
    profile = company_profile(company).select("comp_name", "comp_reg_no", "gst_reg_no")
    out = with_stock_captions(report, STOCK_CAPTIONS)
    return attach_company_header(out, profile, first_logo(print_settings))


def statement_header(tables) -> DataFrame:
    """The one row of company settings and logo that every printed page repeats."""
    company = tables["company"].withColumnsRenamed({"tax_id_num": "tax_id", "tax_id_num2": "tax_id2"})
    names = ["comp_add", "comp_tel", "comp_fax", "comp_reg_no", "gst_reg_no", "e_mail"]
    header = company_profile(company, F.first("logo_image").alias("logo_image"))
    return header.select(F.col("comp_name").alias("company_name"), *names, "logo_image")


def customer_contacts(tables) -> DataFrame:
    """Telephone (first, else second), fax, contact person, currency and payment terms of every customer."""
    terms = tables["payment_terms"].groupBy("group_num").agg(F.max("payment_terms").alias("payment_terms"))
    blank = F.lit("")
    return tables["partners"].where(F.col("card_type") == "C").join(terms, "group_num", "left").select(
        "card_code", "card_name", F.coalesce("phone1", "phone2", blank).alias("telephone"),
        F.coalesce("fax", blank).alias("fax"), F.coalesce("contact_person", blank).alias("contact_person"),
        "currency", "payment_terms",
    )
