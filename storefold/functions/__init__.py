"""Column helpers shared by the operators: local time, money, text."""

from storefold.functions.timez import (
    LOCAL_OFFSET_HOURS,
    hours_crossed,
    iso_instant,
    local_date,
    local_hour,
    local_month,
    local_minute_of_day,
    utc_instant,
)
from storefold.functions.money import money_text, round_half_up, to_money, try_num
from storefold.functions.text import email_norm, norm_text, phone_norm

__all__ = [
    "LOCAL_OFFSET_HOURS",
    "email_norm",
    "hours_crossed",
    "iso_instant",
    "local_date",
    "local_hour",
    "local_minute_of_day",
    "local_month",
    "money_text",
    "norm_text",
    "phone_norm",
    "round_half_up",
    "to_money",
    "try_num",
    "utc_instant",
]
