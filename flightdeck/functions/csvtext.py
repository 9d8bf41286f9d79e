"""CSV records as Spark column expressions.

A raw on-time line is one CSV record: fields separated by commas, a field may
be wrapped in double quotes, and inside quotes a doubled quote stands for one
quote. These helpers tokenise and rewrite such lines with one JVM regular
expression pass per line, so parsing stays on the JVM instead of in a Python
UDF. Possessive quantifiers keep the Java regex engine from recursing on long
fields. Tokenise once in its own projection (``raw_fields``) and build on the
tokens, so the expression is not evaluated again for every use.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: a quoted run with doubled inner quotes, or unquoted text without
# commas or quotes.
FIELD = r'"(?:[^"]++|"")*+"|[^,"]*+'
# Each field preceded by its separator; a comma is put in front of the line so
# that every match consumes one and empty fields are never skipped.
SEPARATED_FIELD = rf",({FIELD})"


def raw_fields(line: Column) -> Column:
    """The fields of a well-formed line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(SEPARATED_FIELD), 1)


def unquote(field: Column) -> Column:
    """Strip the quotes of a quoted field and undouble its inner quotes."""
    return F.when(
        field.startswith('"'),
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def is_record_of(line: Column, raw: Column) -> Column:
    """True when the fields found in a line (``raw_fields``) make up the whole
    line again: the line is then one well-formed record. A malformed line has
    text the field pattern skips, so it joins back shorter."""
    return F.array_join(raw, ",") == line


def pick_fields(line: Column, positions: Iterable[int]) -> Column:
    """The values of a record's fields at ``positions`` (counted from 0), in
    ascending order, quotes removed.

    A record that is too short for all of them gives fewer values, a malformed
    line gives none. One match checks the line and cuts it down to the picked
    fields, so the others are never made into strings of their own."""
    field = f",(?:{FIELD})"
    picked = sorted(set(positions))
    wanted = ""
    for before, position in reversed(list(zip([-1, *picked], picked))):
        wanted = f"(?:(?:{field}){{{position - before - 1}}}+({field}){wanted})?+"
    # A malformed line keeps the semicolon in front, so that no field is found from its start on.
    record = rf"\A;{wanted}(?:{field})*+\z"
    groups = "".join(f"${i}" for i in range(1, len(picked) + 1))
    short = F.regexp_replace(F.concat(F.lit(";,"), line), F.lit(record), F.lit(groups))
    return F.transform(F.regexp_extract_all(short, F.lit(rf"\G{SEPARATED_FIELD}"), 1), unquote)


def quote_if_needed(value: Column) -> Column:
    """A field written with minimal quoting: quoted only when it holds a comma,
    a quote, CR or LF, with inner quotes doubled."""
    return F.when(
        value.rlike('[,"\r\n]'),
        F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(value)


def rewrite_tokens(line: Column, raw: Column) -> Column:
    """``line`` re-written with minimal quoting from its ``raw_fields``; a
    malformed line is returned unchanged."""
    return F.when(
        is_record_of(line, raw),
        F.array_join(F.transform(F.transform(raw, unquote), quote_if_needed), ","),
    ).otherwise(line)
