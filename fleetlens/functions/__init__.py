"""Column helpers shared by the reports: exact decimal rounding, guarded
integer division, zoneless time arithmetic, hex text, statement quoting and
XML field access.  All are built from ``pyspark.sql.functions`` so they stay
inside whole-stage code generation."""

from fleetlens.functions.columns import (
    dedupe_rows, div0, div_half_up, epoch_micros, idiv, first_by_order, hex0x, minutes_between, quote_literal,
    quote_name, ratio_or_zero, round_to_minute, top_n, trunc_minute,
)

__all__ = [
    "dedupe_rows", "div0", "div_half_up", "epoch_micros", "idiv", "first_by_order", "hex0x", "minutes_between",
    "quote_literal", "quote_name", "ratio_or_zero", "round_to_minute", "top_n", "trunc_minute",
]
