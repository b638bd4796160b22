"""Column-level building blocks: every function returns a Spark ``Column``
made of built-in expressions, so it stays inside whole-stage codegen."""

from tripmart.functions.numeric import exact_mean, exact_sum, percentiles, ratio
from tripmart.functions.parsing import parse_csv_line, parse_int_key, split_csv_fields
from tripmart.functions.timefns import event_date, minutes_between, month_bounds, month_label

__all__ = [
    "event_date",
    "exact_mean",
    "exact_sum",
    "minutes_between",
    "month_bounds",
    "month_label",
    "parse_csv_line",
    "parse_int_key",
    "percentiles",
    "ratio",
    "split_csv_fields",
]
