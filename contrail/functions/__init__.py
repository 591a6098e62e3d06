"""Column expressions shared by the models. All are JVM-side built-ins."""

from contrail.functions.text import (
    clean_flight_number, is_blank, normalize_code, normalize_status, title_case_words,
)
from contrail.functions.time import (
    dow_sunday_zero, epoch_micros, epoch_minutes, minutes_between, parse_iso_date,
    parse_local_time, parse_utc_time, shift_minutes, truncate_ntz, whole_minutes_between,
)
from contrail.functions.hashing import sha256_of_parts
from contrail.functions.numbers import fit_decimal, great_circle_km

__all__ = [
    "clean_flight_number", "is_blank", "normalize_code", "normalize_status", "title_case_words",
    "dow_sunday_zero", "epoch_micros", "epoch_minutes", "minutes_between", "parse_iso_date",
    "parse_local_time", "parse_utc_time", "shift_minutes", "truncate_ntz",
    "whole_minutes_between", "sha256_of_parts", "fit_decimal", "great_circle_km",
]
