"""Scalar column helpers: trimming, integer parsing, rounding, ID and email rules."""

from registrar.functions.columns import (
    EMAIL_SUFFIX,
    decimal_lit,
    email_matches,
    fails,
    first_rule,
    id_dept,
    id_serial_text,
    id_year_text,
    int_text,
    issued_email,
    key_text,
    mean_double,
    passes,
    round_half_away,
    session_year_text,
    trimmed,
    unparsable,
)

__all__ = [
    "EMAIL_SUFFIX", "decimal_lit", "email_matches", "fails", "first_rule", "id_dept",
    "id_serial_text", "id_year_text", "int_text", "issued_email", "key_text", "mean_double",
    "passes", "round_half_away", "session_year_text", "trimmed", "unparsable",
]
