"""Column expressions: exact rounding, elapsed seconds, time buckets, key text."""

from meterlake.functions.expressions import (
    cents_half_away,
    double_key_text,
    hour_start,
    int_div,
    iso_day_of_week,
    iso_year_week,
    mean_half_away,
    month_start,
    ratio_half_away,
    to_money,
    whole_seconds_between,
)

__all__ = [
    "cents_half_away",
    "double_key_text",
    "hour_start",
    "int_div",
    "iso_day_of_week",
    "iso_year_week",
    "mean_half_away",
    "month_start",
    "ratio_half_away",
    "to_money",
    "whole_seconds_between",
]
