"""Text expressions: word splitting and the text form of click records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.time import epoch_ms_text


def null_text(col: Column) -> Column:
    """A value as text, the four letters ``null`` for a null."""
    return F.coalesce(col.cast("string"), F.lit("null"))


def event_text(user: Column, url: Column, ts: Column) -> Column:
    """``Event{user='U', url='R', timestamp=T}``: the text form of a click
    written by the file and topic sinks. Nothing is escaped."""
    return F.concat(F.lit("Event{user='"), null_text(user), F.lit("', url='"),
                    null_text(url), F.lit("', timestamp="), epoch_ms_text(ts),
                    F.lit("}"))


def line_words(line: Column) -> Column:
    """Words of one line, cut at every single space (U+0020).

    Trailing empty pieces are dropped, other empty pieces (doubled or leading
    spaces) are the empty word. An empty line is one empty word; a line of
    spaces only has none. ``rtrim`` removes trailing U+0020 only.
    """
    kept = F.rtrim(line)
    return F.when((F.length(line) > 0) & (F.length(kept) == 0),
                  F.array().cast("array<string>")).otherwise(F.split(kept, " ", -1))


def text_lines(text: Column) -> Column:
    """Lines of a text, cut at line feeds."""
    return F.split(text, "\n", -1)
