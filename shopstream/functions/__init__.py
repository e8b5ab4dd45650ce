"""Column expressions shared by the operators and streams."""

from shopstream.functions.cdc import columns_to_map, image_has, image_value
from shopstream.functions.json import (is_json_object, json_field, parse_log_body,
                                       stamp_ingest_time, to_json_record, variant_is_text,
                                       variant_text)
from shopstream.functions.text import (decimal_amount, mask_phone,
                                       snake_to_camel, trimmed_whole_number, whole_number)
from shopstream.functions.time import (as_date, business_date, day_range_ntz, log_time_parts,
                                       order_time_parts, parse_wall_clock, previous_day,
                                       utc_date, utc_day_range_ms, utc_hour,
                                       utc_hour_minute, wall_clock)

__all__ = [
    "as_date", "business_date", "columns_to_map", "day_range_ntz",
    "decimal_amount", "image_has", "image_value", "is_json_object", "json_field",
    "log_time_parts", "mask_phone", "order_time_parts", "parse_log_body", "parse_wall_clock",
    "previous_day", "snake_to_camel", "stamp_ingest_time", "to_json_record",
    "trimmed_whole_number", "utc_date", "utc_day_range_ms", "utc_hour",
    "utc_hour_minute", "variant_is_text", "variant_text", "wall_clock", "whole_number",
]
