"""Column expressions shared by the operators."""

from tidemark.functions.net import ipv4_number, is_dotted_ipv4
from tidemark.functions.text import utf16_length, utf8_is_valid, utf8_text
from tidemark.functions.timeparse import (
    LOG_TIME_PATTERN,
    epoch_millis,
    parse_log_time,
    window_end_micros,
)

__all__ = [
    "LOG_TIME_PATTERN", "epoch_millis", "ipv4_number", "is_dotted_ipv4",
    "parse_log_time", "utf16_length", "utf8_is_valid", "utf8_text",
    "window_end_micros",
]
