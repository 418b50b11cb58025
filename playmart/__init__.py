"""playmart: a music-streaming warehouse built as Spark DataFrame jobs.

Raw JSON lines of a song catalogue and a listening log go in; a star schema
(``songplays`` fact with ``songs``, ``artists``, ``users`` and ``time``
dimensions) and the reports built on it come out.  Every transform takes and
returns DataFrames so Catalyst plans the whole job; I/O stays at the edges
(``sources``, ``warehouse``).
"""

__all__ = ["schemas", "session", "tables", "warehouse"]
