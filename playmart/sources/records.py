"""Typed records parsed from JSON lines, with their lineage.

Parsing uses fixed schemas: a non-empty line that is not a JSON object of the
expected types fails the job, text stays text (a title "007" is not a number),
and an absent key reads as NULL.  Because a parsed struct cannot tell an
absent key from a JSON null, song records also carry ``present_keys``.

Each line is parsed once: the record is produced by a generator, so later
filters on its fields are not inlined back into extra parses of the line.
Spark's parser stops at the end of the first value, so a line is read as the
first element of an array that ends in a mark; text after the object would
break the array or hide the mark.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playmart.functions.conform import int_or_null
from playmart.operators.keyed import keep_first
from playmart.schemas import ARTIST_KEYS, LOG_SCHEMA, PLAY_PAGE, SONG_KEYS, SONG_SCHEMA, TABLES

MARK = f"end-{uuid.uuid4().hex}"  # drawn anew for each session, so no input can hold it
MISFIT = "misfit"  # set where a line could not be read as the schema says


def _non_empty(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("line") != "")


def is_json_object(line: Column) -> Column:
    """True where the whole text is one JSON object.

    Spark's parser stops at the end of the first value, so the text is read
    inside an array and inside an object: what follows the value breaks one of them.
    """
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), line, F.lit("]"))) == 1, F.lit(False))
    inside = F.json_object_keys(F.concat(F.lit('{"line":'), line, F.lit("}")))
    return line.rlike(r"^[ \t\r\n]*\{") & alone & (F.coalesce(F.size(inside), F.lit(0)) == 1)


def _marked(lines: DataFrame, schema: T.StructType, *more: Column) -> DataFrame:
    """file_path, line_no, ``more``, and each non-empty line as an array (named MARK) of its record and the mark.

    MISFIT is set where the text is no JSON or a value has another type than the schema's.
    """
    element = T.StructType([*schema.fields, T.StructField(MARK, T.IntegerType())])
    whole = T.StructType([T.StructField(MARK, T.ArrayType(element)), T.StructField(MISFIT, T.StringType())])
    text = F.concat(F.lit(f'{{"{MARK}":['), F.col("line"), F.lit(f',{{"{MARK}":1}}]}}'))
    parsed = F.from_json(text, whole, {"columnNameOfCorruptRecord": MISFIT})
    return _non_empty(lines).select("file_path", "line_no", *more, F.inline(F.array(parsed)))


def _is_one_object() -> Column:
    """True where the array that _marked read holds one record and the mark."""
    rows = F.col(MARK)
    whole = (F.size(rows) == 2) & (F.get(rows, F.lit(1)).getField(MARK) == 1) & F.get(rows, F.lit(0)).isNotNull()
    return F.coalesce(whole, F.lit(False))


def _records(marked: DataFrame, schema: T.StructType, *more: str) -> DataFrame:
    """The records; a line that is not one JSON object of these types fails the query, whatever is selected later."""
    problem = F.concat(F.lit("not a JSON object of the expected types: "), F.concat_ws(":", "file_path", "line_no"))
    record = F.when(_is_one_object() & F.col(MISFIT).isNull(), F.get(MARK, F.lit(0))).otherwise(F.raise_error(problem))
    rows = marked.select("file_path", "line_no", *more, F.inline(F.array(record)))
    return rows.select("file_path", "line_no", *schema.names, *more)


def parse_songs(lines: DataFrame) -> DataFrame:
    """Every non-empty catalogue line as a typed song record plus ``present_keys``."""
    keys = F.json_object_keys("line").alias("present_keys")
    return _records(_marked(lines, SONG_SCHEMA, keys), SONG_SCHEMA, "present_keys")


def parse_logs(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every non-empty log line as a typed event, in the fixed log schema, with the further columns ``keep``."""
    return _records(_marked(lines, LOG_SCHEMA, *map(F.col, keep)), LOG_SCHEMA, *keep)


def lines_with_user(lines: DataFrame) -> DataFrame:
    """All log lines, also empty ones, as they are, with the ``userId`` of each."""
    user = T.StructType([T.StructField("userId", T.StringType())])
    whole = lines.select("file_path", "line_no", F.when(F.col("line") == "", "{}").otherwise(F.col("line")).alias("line"), F.col("line").alias("given"))
    found = _records(_marked(whole, user, F.col("given")), user, "given")
    return found.withColumnRenamed("given", "line")


def _column_length(table: str, column: str) -> int:
    """The n of a column declared as VARCHAR(n)."""
    return int(dict(TABLES[table]["columns"])[column].removeprefix("VARCHAR(").removesuffix(")"))


def _triaged(marked: DataFrame, schema: T.StructType, bad_value: Column, *more: str) -> DataFrame:
    """Records with their line and the reason why it can't be loaded, null for a good one."""
    record = F.get(MARK, F.lit(0))
    rows = marked.select(
        "file_path", "line_no", "line", *more, MISFIT, _is_one_object().alias("_object"), *[record.getField(c).alias(c) for c in schema.names]
    )
    reason = F.when(~F.col("_object"), "not_json").when(F.col(MISFIT).isNotNull() | F.coalesce(bad_value, F.lit(False)), "bad_value")
    return rows.withColumn("reason", reason).drop(MISFIT, "_object")


def triage_songs(lines: DataFrame) -> DataFrame:
    """``parse_songs`` that sets bad lines aside instead of failing.

    Adds line and reason: ``not_json``, or ``bad_value`` for a value of another
    type than the schema's, or a song_id or artist_id that is given but null or
    too long.  A record that lacks keys is not bad.
    """
    bad = F.lit(False)
    for key in ("song_id", "artist_id"):
        unfit = F.col(key).isNull() | (F.length(key) > _column_length("songs", key))
        bad = bad | (F.array_contains("present_keys", key) & unfit)
    keys = F.json_object_keys("line").alias("present_keys")
    return _triaged(_marked(lines, SONG_SCHEMA, F.col("line"), keys), SONG_SCHEMA, bad, "present_keys")


def triage_logs(lines: DataFrame) -> DataFrame:
    """``parse_logs`` that sets bad lines aside instead of failing.

    Adds line and reason: ``not_json``, or ``bad_value`` for a value of another
    type than the schema's, or a play without a decimal userId or a ts, or with a
    level too long for the warehouse.
    """
    unfit = int_or_null("userId").isNull() | F.col("ts").isNull() | (F.length("level") > _column_length("users", "level"))
    return _triaged(_marked(lines, LOG_SCHEMA, F.col("line")), LOG_SCHEMA, (F.col("page") == PLAY_PAGE) & unfit)


def first_record_per_file(df: DataFrame) -> DataFrame:
    """The row with the smallest ``line_no`` of each file (empty lines never count)."""
    if "line" in df.columns:
        df = _non_empty(df)
    return keep_first(df, ["file_path"], ["line_no"])


def missing_keys(present: Column | str, required: list[str]) -> Column:
    """The keys of ``required`` absent from ``present``, in ``required`` order."""
    present = F.col(present) if isinstance(present, str) else present
    wanted = F.array(*[F.lit(k) for k in required])
    return F.filter(wanted, lambda k: ~F.array_contains(present, k))


def require_fields(records: DataFrame) -> DataFrame:
    """Add the song and artist key gates to parsed song records.

    ``accepted_song``: every song key is present (a JSON null passes).
    ``accepted_artist``: every song key and every artist key is present.
    ``missing_keys``: the absent keys, song keys first, in a fixed order.
    """
    song_gap = F.array_size(missing_keys("present_keys", SONG_KEYS)) == 0
    artist_gap = F.array_size(missing_keys("present_keys", ARTIST_KEYS)) == 0
    return records.withColumns(
        {
            "accepted_song": song_gap,
            "accepted_artist": song_gap & artist_gap,
            "missing_keys": missing_keys("present_keys", SONG_KEYS + ARTIST_KEYS),
        }
    )
