"""Default parameters of the ready-to-run jobs.

A report date in the middle of the ledger's history leaves both older stock and
later (not yet dated) postings in the data, which is what the reports must handle.
"""

REPORT_DATE = "2024-06-30"
# The busiest customer account, used by the single-customer statement job.
SINGLE_CUSTOMER = "C00000000"
YEAR_END = "2023-12-31"
# First days of the first and last month of the month-end trend reports.
FROM_MONTH = "2024-01-01"
TO_MONTH = "2024-06-01"
# Month ends stored by the snapshot jobs.
SNAPSHOT_DATES = ("2024-03-31", "2024-06-30")
LOCAL_CURRENCY = "USD"
