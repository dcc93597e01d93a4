"""Column expressions used by the operators; all run inside the JVM."""

from formshift.functions.values import (
    clean_cell,
    finite_or_null,
    is_numeric_type,
    key_matches,
    null_if_missing,
    number_text,
    value_text,
    zero_pad,
)
from formshift.functions.choices import default_choices, split_choices
from formshift.functions.compare import field_differs
from formshift.functions.forms import tag_form

__all__ = [
    "clean_cell",
    "default_choices",
    "field_differs",
    "finite_or_null",
    "is_numeric_type",
    "key_matches",
    "null_if_missing",
    "number_text",
    "split_choices",
    "tag_form",
    "value_text",
    "zero_pad",
]
