"""Uploaded delimited files: id lists, contact lists, line profiles.

Each uploaded file is one row holding its whole text. Splitting, trimming,
header handling and CSV field parsing are array expressions evaluated on the
row itself, so no step needs a shuffle: the only exchange is the one a
caller asks for (counting, ordering, numbering).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from claimforge.functions.text import (count_of, csv_fields, detected_break, lines_any_break,
                                       strip_bom)

ID_LIST_PREFIX = "claim_ids_"
CONTACT_PREFIX = "contacts_"
CONTACT_FIELDS = ["name", "email", "phone", "address"]
MAX_FIELD_CHARS = 255
HEAD_CHARS = 500


def files_named(files: DataFrame, prefix: str) -> DataFrame:
    """Upload rows whose file name starts with ``prefix``."""
    return files.filter(F.col("file_name").startswith(prefix))


def raw_contents(files: DataFrame) -> DataFrame:
    """One row per file with its whole text and its length in code points."""
    return files.select("file_name", "received_at", "content",
                        F.length("content").cast("int").alias("chars"))


def line_ending_profile(files: DataFrame, text_col: str = "content") -> DataFrame:
    """Per file: length, CRLF, LF and CR counts, the first 500 characters and the style."""
    c = F.col(text_col)
    crlf, lf, cr = count_of(c, "\r\n"), count_of(c, "\n"), count_of(c, "\r")
    return files.select(
        "file_name", "received_at", F.length(c).cast("int").alias("length"),
        crlf.alias("crlf"), lf.alias("lf"), cr.alias("cr"),
        F.substring(c, 1, HEAD_CHARS).alias("head"),
        F.when(crlf > 0, "CRLF").when(lf > 0, "LF").when(cr > 0, "CR").otherwise("NONE")
        .alias("style"))


def split_lines(files: DataFrame, text_col: str = "content", header: bool = True) -> DataFrame:
    """Lines split at each file's own detected break, first piece skipped by position.

    Other break characters stay inside the lines; lines are trimmed of spaces
    and empty ones dropped. ``line_number`` is the piece number from 1.
    """
    c = F.col(text_col)
    brk = detected_break(c)
    pieces = (F.when(brk == "\r\n", F.split(c, "\r\n"))
              .when(brk == "\n", F.split(c, "\n"))
              .otherwise(F.split(c, "\r")))
    out = (files.select("file_name", "received_at", F.posexplode(pieces).alias("pos", "raw"))
           .select("file_name", "received_at", (F.col("pos") + 1).cast("int").alias("line_number"),
                   F.trim("raw").alias("line")))
    if header:
        out = out.filter(F.col("line_number") > 1)
    return out.filter(F.col("line") != "")


def load_id_list(files: DataFrame, text_col: str = "content") -> DataFrame:
    """Single-column claim-number lists: trimmed, no blanks, no header lines.

    Lines split at CRLF, LF or CR after dropping a byte-order mark; spaces
    (not tabs) are trimmed; the first non-empty line is the file's header and
    every line equal to it ignoring case is dropped. Repeats are kept.
    """
    lines = F.filter(F.transform(lines_any_break(strip_bom(F.col(text_col))),
                                 lambda x: F.trim(x)),
                     lambda x: x != "")
    with_header = files.select("file_name", "received_at", lines.alias("lines"))
    header = F.lower(F.try_element_at("lines", F.lit(1)))
    return (with_header.select("file_name", "received_at",
                               F.explode(F.filter("lines", lambda x: F.lower(x) != header))
                               .alias("claim_ud")))


def _good(fields: Column) -> Column:
    return (F.size(fields) == len(CONTACT_FIELDS)) & F.forall(
        fields, lambda f: f.isNull() | (F.length(f) <= MAX_FIELD_CHARS))


def parsed_contacts(files: DataFrame, text_col: str = "content") -> DataFrame:
    """Contact files with their parsed ``records``: the table every other step works on.

    A record has its ``line_number``, and either its ``fields``, if it is well formed, or its
    ``line``. The header and empty lines are no records. ``digest`` tells apart files of one
    name and time. Each record is parsed once, on the row of its file.
    """
    lines = lines_any_break(strip_bom(F.col(text_col)))
    parsed = F.transform(lines, lambda line, i: F.struct(
        (i + 1).cast("int").alias("line_number"), line.alias("line"), csv_fields(line).alias("fields")))
    body = F.filter(parsed, lambda r: (r["line_number"] > 1) & (r["line"] != ""))
    records = F.transform(body, lambda r: F.struct(
        r["line_number"].alias("line_number"), F.when(_good(r["fields"]), r["fields"]).alias("fields"),
        F.when(~_good(r["fields"]), r["line"]).alias("line")))
    return files.select("file_name", "received_at", F.sha2(text_col, 256).alias("digest"),
                        records.alias("records"))


def load_contacts(parsed: DataFrame) -> DataFrame:
    """Positional load of parsed contact files: the well-formed four-field records."""
    good = F.filter("records", lambda r: r["fields"].isNotNull())
    return (parsed.select("file_name", "received_at", F.explode(good).alias("r"))
            .select("file_name", "received_at", "r.line_number",
                    *[F.col("r.fields")[i].alias(n) for i, n in enumerate(CONTACT_FIELDS)]))


def _rejected() -> Column:
    return F.filter("records", lambda r: r["line"].isNotNull())


def contact_rejects(parsed: DataFrame) -> DataFrame:
    """Bad contact records with file, line number and line text."""
    return (parsed.select("file_name", "received_at", F.explode(_rejected()).alias("r"))
            .select("file_name", "received_at", "r.line_number", "r.line"))


def loadable_files(parsed: DataFrame, max_errors: int = 10) -> DataFrame:
    """Parsed files with at most ``max_errors`` bad records; the others contribute no rows."""
    return parsed.filter(F.size(_rejected()) <= max_errors)


def contact_file_status(parsed: DataFrame, max_errors: int = 10) -> DataFrame:
    """Per contact file: loaded records (0 when failed), rejects and status.

    Exact repeats of an upload row report once. Files that differ in content are reported
    each, even with the same name and time.
    """
    rejected = F.size(_rejected()).cast("long")
    failed = F.col("rejected") > max_errors
    return (parsed.select("file_name", "received_at", "digest", rejected.alias("rejected"),
                          F.size("records").cast("long").alias("records"))
            .distinct()
            .select("file_name", "received_at",
                    F.when(failed, 0).otherwise(F.col("records") - F.col("rejected")).alias("loaded"),
                    "rejected", F.when(failed, "failed").otherwise("loaded").alias("status")))
