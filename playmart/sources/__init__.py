"""Sources: raw line tables, JSON file trees, and typed record parsing."""

from playmart.sources.lines import read_json_tree
from playmart.sources.records import (
    first_record_per_file,
    missing_keys,
    parse_logs,
    parse_songs,
    require_fields,
)

__all__ = [
    "first_record_per_file",
    "missing_keys",
    "parse_logs",
    "parse_songs",
    "read_json_tree",
    "require_fields",
]
