"""XML command bodies built with column expressions.

Each command is one small XML document: a root element with a fixed list of
child elements. Values are escaped, so parsing a body returns the exact text.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def xml_escape(col: Column) -> Column:
    """Escape the five XML special characters of a text column."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&apos;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def xml_document(root: str, children: list[tuple[str, Column | None]],
                 namespace: str | None = None) -> Column:
    """``<?xml?>`` declaration, ``root`` element and one child per entry.

    A child whose value is None is written as an empty element.
    """
    ns = f' xmlns="{namespace}"' if namespace else ""
    parts: list[Column] = [F.lit(f'<?xml version="1.0" encoding="utf-8"?><{root}{ns}>')]
    for tag, value in children:
        if value is None:
            parts.append(F.lit(f"<{tag} />"))
        else:
            parts.append(F.lit(f"<{tag}>"))
            parts.append(xml_escape(value.cast("string")))
            parts.append(F.lit(f"</{tag}>"))
    parts.append(F.lit(f"</{root}>"))
    return F.concat(*parts)
