"""Writers: the fact table, keyed report tables, CSV and JSON exports."""
