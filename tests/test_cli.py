"""The command-line runner writes a report as Parquet."""

import pytest

from ledger_aging.__main__ import _typed_params, available_reports, main
from ledger_aging.plans import reports


def test_runner_writes_a_report(spark, data_root, tmp_path):
    out = str(tmp_path / "report")
    main(["stock_aging_by_warehouse", "--tables", f"{data_root}/sf0.001", "--out", out,
          "--param", "aging_date=2024-03-31"])
    written = spark.read.parquet(out)
    assert "whs_code" in written.columns and written.count() > 0
    assert "statement_of_account" in available_reports()
    with pytest.raises(Exception):
        main(["stock_aging_by_warehouse", "--tables", f"{data_root}/sf0.001", "--out", out])


def test_parameters_keep_codes_as_text():
    assert _typed_params(reports.customer_statement, {"bp_code": "10001"}) == {"bp_code": "10001"}
    assert _typed_params(reports.top_overdue_customers, {"k": "5"}) == {"k": 5}
    with pytest.raises(SystemExit):
        _typed_params(reports.stock_aging, {"no_such": "1"})
