"""Ready-to-run jobs over a folder of ERP tables."""
