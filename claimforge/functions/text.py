"""Text helpers for uploaded files: byte-order marks, line breaks, CSV fields."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Any line break: CRLF counts as one break, a lone LF or CR as one each.
ANY_BREAK = r"\r\n|\n|\r"


def strip_bom(col: Column) -> Column:
    """Drop one leading byte-order mark U+FEFF."""
    return F.regexp_replace(col, "^\\x{FEFF}", "")


def lines_any_break(col: Column) -> Column:
    """Array of the lines of a text, splitting at CRLF, LF or CR."""
    return F.split(col, ANY_BREAK)


def detected_break(col: Column) -> Column:
    """The file's own line break: CRLF if present, else LF if present, else CR."""
    return (F.when(col.contains("\r\n"), F.lit("\r\n"))
            .when(col.contains("\n"), F.lit("\n"))
            .otherwise(F.lit("\r")))


def csv_fields(line: Column) -> Column:
    """Split one CSV line into its fields.

    Commas inside double quotes do not split; a quoted field loses its quotes
    and a doubled quote inside it stands for one. Empty fields become NULL.
    Every second piece between quotes lies inside them, so the line is cut at
    quotes first. A line holds no line feed, which can therefore mark the other commas.
    """
    pieces = F.transform(F.split(line, '"'), lambda piece, i: F.when(
        i % 2 == 0, F.replace(piece, F.lit(","), F.lit("\n"))).otherwise(piece))
    raw = F.split(F.array_join(pieces, '"'), "\n")

    def unquote(f: Column) -> Column:
        inner = F.substring(f, F.lit(2), F.length(f) - 2)
        quoted = ((F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
                  & ~F.replace(inner, F.lit('""'), F.lit("")).contains('"'))
        value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
        return F.when(value == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def count_of(col: Column, needle: str) -> Column:
    """Occurrences of a literal substring in a text."""
    return ((F.length(col) - F.length(F.replace(col, F.lit(needle), F.lit(""))))
            / F.lit(len(needle))).cast("int")
