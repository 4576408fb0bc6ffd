"""Report operators: DataFrame functions over the ERP ledgers."""
