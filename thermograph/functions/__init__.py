"""Column expressions shared by the operators and queries."""

from thermograph.functions.columns import (
    after_date,
    exact_decimal,
    ordered_struct,
    parse_iso_date,
    year_label_to_date,
)

__all__ = ["after_date", "exact_decimal", "ordered_struct", "parse_iso_date", "year_label_to_date"]
