"""Column expressions for text work that must agree with Python semantics.

Java regular expressions differ from Python's: ``(?U)`` gives Unicode ``\\w``
and ``\\s``, and ``(?d)`` makes only LF a line terminator for ``.``.  Python's
``str.strip()`` also removes the separators U+001C to U+001F.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() defines it, as a regex class (Java, with (?U)).
PY_SPACE = r"[\s\x1c-\x1f]"
# The same characters listed, for Spark's character-set trim (none lies above U+3000).
PY_SPACE_CHARS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def py_strip(col: Column) -> Column:
    """Python's ``str.strip()`` with no arguments."""
    return F.trim(col, F.lit(PY_SPACE_CHARS))


def py_lstrip(col: Column) -> Column:
    return F.ltrim(col, F.lit(PY_SPACE_CHARS))


def py_rstrip(col: Column) -> Column:
    return F.rtrim(col, F.lit(PY_SPACE_CHARS))


def indent_of(col: Column) -> Column:
    """Leading white space of a line (as ``len(line) - len(line.lstrip())``)."""
    return F.substring(col, 1, F.length(col) - F.length(py_lstrip(col)))


def decode_text(raw: Column) -> tuple[Column, Column]:
    """UTF-8 when valid, else Latin-1; returns (text, encoding)."""
    utf8 = raw.cast("string")
    valid = F.call_function("is_valid_utf8", utf8)
    text = F.when(valid, utf8).otherwise(F.decode(raw, "ISO-8859-1"))
    encoding = F.when(raw.isNull(), F.lit(None)).when(valid, F.lit("utf-8")).otherwise(F.lit("latin-1"))
    return text, encoding


def normalize_newlines(text: Column) -> Column:
    """Drop one leading byte-order mark, then fold CRLF and lone CR to LF."""
    return F.regexp_replace(F.regexp_replace(text, r"^\x{FEFF}", ""), "\r\n?", "\n")


def lf_count(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))


def line_count(text: Column) -> Column:
    """Lines as Python's ``text.split('\\n')`` counts them: LF count plus one."""
    return (lf_count(text) + 1).cast("bigint")


def lines_of(text: Column) -> Column:
    """``text.split('\\n')`` as an array (keeps trailing empty strings)."""
    return F.split(text, "\n", -1)


def row_digest(df) -> Column:
    """SHA-256 of a whole row: distinct rows by this digest, without shuffling their text."""
    # JSON writes timestamps in milliseconds, so they go in as microseconds.
    values = [F.unix_micros(c).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return F.sha2(F.to_json(F.struct(*values)), 256)


def sha256_hex(col: Column) -> Column:
    return F.sha2(col, 256)


def prefix_dir(path: Column) -> Column:
    """Folder part of a '/'-separated path including the final '/', or ''."""
    return F.regexp_extract(path, r"^(.*/)", 1)
