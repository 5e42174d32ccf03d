"""Scalar expressions: lenient parsers, text normalisers, dates, money and JSON."""

from larder.functions.dates import event_time_text, month_label, month_start
from larder.functions.json import json_field, row_to_json, select_text_fields
from larder.functions.money import money, money_avg, money_sum, percentage
from larder.functions.parsing import (
    date_text,
    decimal_text,
    event_instant,
    flag_bool,
    flag_int,
    instant_date,
    instant_text,
    int_text,
    number_text,
)
from larder.functions.text import is_missing_text, lowercase, title_case

__all__ = [
    "date_text",
    "decimal_text",
    "event_instant",
    "event_time_text",
    "flag_bool",
    "flag_int",
    "instant_date",
    "instant_text",
    "int_text",
    "is_missing_text",
    "json_field",
    "lowercase",
    "money",
    "money_avg",
    "money_sum",
    "month_label",
    "month_start",
    "number_text",
    "percentage",
    "row_to_json",
    "select_text_fields",
    "title_case",
]
