"""Parse CSV text stored in a column, where Spark's CSV source cannot read it.

A cell is quoted only if it starts with a quote. Within a quoted cell, quotes are escaped by
doubling, and commas and line breaks are literal text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\n]*+'
# Only quotes affect which newline ends a record, so consume the text between them in one step.
_RECORD = rf'(?!\r?(?:\n|\z))(?:[^"\n]++|(?<![^,\n])"{_QUOTED_TEXT}"?|")++'


def strip_byte_order_mark(text: Column) -> Column:
    """Remove the leading byte order mark (BOM), if present."""
    return F.when(text.startswith("﻿"), F.substr(text, F.lit(2))).otherwise(text)


def strip_carriage_return(line: Column) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def split_records(text: Column) -> Column:
    """Split a file's contents into records, skipping empty lines."""
    return F.regexp_extract_all(strip_byte_order_mark(text), F.lit(_RECORD), 0)


def split_cells(record: Column) -> Column:
    """Split a record into cells, preserving their quotes."""
    cells = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1)
    return F.when(record.contains('"'), cells).otherwise(F.split(record, ","))


def unquoted(cell: Column) -> Column:
    """Strip a quoted cell's enclosing quotes and unescape its doubled quotes."""
    content = F.regexp_replace(cell, rf'^"({_QUOTED_TEXT})"?', "$1")
    return F.when(
        cell.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(cell)


def has_extra_cells(record: Column, max_cells: Column) -> Column:
    """Check whether a record exceeds ``max_cells``. Counting commas first avoids most splits."""
    comma_count = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return (comma_count >= max_cells) & (F.size(split_cells(record)) > max_cells)


def has_malformed_quotes(record: Column) -> Column:
    """Check whether any quoted cell is unterminated or has text after its closing quote."""
    cell_pattern = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'
    return record.contains('"') & ~record.rlike(
        rf"^{cell_pattern}(?:,{cell_pattern})*+\z"
    )
