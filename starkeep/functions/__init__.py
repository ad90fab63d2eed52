"""Column-level helpers: typed literals, cleansing, validity, dates and narrowing.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from starkeep.functions.columns import (
    any_differs,
    date_names,
    fill_text_defaults,
    narrow_types,
    open_validity,
    shift_days,
    stamp_load_time,
    text_length,
    ts_lit,
    update_where,
)

__all__ = [
    "any_differs",
    "date_names",
    "fill_text_defaults",
    "narrow_types",
    "open_validity",
    "shift_days",
    "stamp_load_time",
    "text_length",
    "ts_lit",
    "update_where",
]
