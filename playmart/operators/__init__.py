"""Generic DataFrame operators: keyed de-duplication, keyed inserts, row identity, history pruning."""

from playmart.operators.identity import assign_identity
from playmart.operators.keyed import (
    anti_join_null_safe,
    delete_by_id,
    keep_first,
    keep_last,
    key_violations,
    null_safe_condition,
    require_unique_keys,
)

__all__ = [
    "anti_join_null_safe",
    "assign_identity",
    "delete_by_id",
    "keep_first",
    "keep_last",
    "key_violations",
    "null_safe_condition",
    "require_unique_keys",
]
