"""Reference SQL (DuckDB dialect) for the upload queries that need no charset decoding."""

ASSIGN_ROW_IDS = """
SELECT file_name, line_no, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS BIGINT) AS id
FROM purchase_csv_lines WHERE line_no > 1
"""
