"""Reference SQL (DuckDB dialect) stating what several jobs return.

``star_views.sql`` defines the star schema over the raw line tables as CTEs;
each statement here is appended to it.  Tests run both and compare results.
"""

from __future__ import annotations

from pathlib import Path

STAR_VIEWS_SQL = (Path(__file__).with_name("star_views.sql")).read_text()


def over_star_views(statement: str) -> str:
    """A full query: the star-schema CTEs followed by ``statement``.

    ``statement`` is a SELECT, or starts with ',' to add CTEs of its own.
    """
    return STAR_VIEWS_SQL.rstrip() + "\n" + statement.strip() + "\n"
