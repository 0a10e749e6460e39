"""Column expressions: every function takes and returns a ``Column`` and runs in the JVM."""

from tillscope.functions.bands import AGE_BANDS, age_band
from tillscope.functions.csvtext import csv_field, csv_line, split_csv_line
from tillscope.functions.money import day_key, money_text, round_money

__all__ = [
    "AGE_BANDS", "age_band",
     "csv_field", "csv_line", "split_csv_line",
    "day_key", "money_text", "round_money",
]
