"""Column-level helpers built from Spark's native functions (no Python UDFs)."""

from teleflow.functions.text import (
    decode_utf8, is_long_text, parse_long, split_on_space, trim_control,
)
from teleflow.functions.times import epoch_ms_to_timestamp, floor_to, format_epoch_ms

__all__ = [
    "decode_utf8", "is_long_text", "parse_long", "split_on_space", "trim_control",
    "epoch_ms_to_timestamp", "floor_to", "format_epoch_ms",
]
