"""Column expressions used by the operators; all are built-in Spark SQL
functions, so they stay inside whole-stage code generation."""

from rechargeflow.functions.json_log import LOG_FIELDS, decoded_log, is_single_object
from rechargeflow.functions.money import fee_amount, is_decimal_text, money_text
from rechargeflow.functions.service import same_service
from rechargeflow.functions.times import (
    compact_time,
    local_minute_label,
    local_day,
    minute_label_to_epoch_minute,
    epoch_minute_label,
)

__all__ = [
    "LOG_FIELDS",
    "decoded_log",
    "is_single_object",
    "fee_amount",
    "is_decimal_text",
    "money_text",
    "same_service",
    "compact_time",
    "local_minute_label",
    "local_day",
    "minute_label_to_epoch_minute",
    "epoch_minute_label",
]
