"""Column expressions built only from Spark's own functions, so they stay in the JVM."""

from tenantfold.functions.keys import offset_from_max, row_hash, shift_embedded_id, shift_key
from tenantfold.functions.lists import (
    affix_tokens,
    list_contains,
    literal_split,
    shift_path_ids,
    template_tokens,
)
from tenantfold.functions.tickets import parse_ticket_time

__all__ = [
    "affix_tokens",
    "list_contains",
    "literal_split",
    "offset_from_max",
    "parse_ticket_time",
    "row_hash",
    "shift_embedded_id",
    "shift_key",
    "shift_path_ids",
    "template_tokens",
]
