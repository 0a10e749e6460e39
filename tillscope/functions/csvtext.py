"""CSV line splitting and rendering as column expressions.

Splitting works on one decoded line: it breaks at every comma that has an
even number of double quotes after it (a comma outside quotes), then strips
the enclosing quotes of quoted fields and turns each doubled quote into one.
Rendering quotes a field only when it holds a comma, a double quote, CR or LF.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A comma followed by an even number of double quotes up to the end of the line.
_OUTSIDE_QUOTES_COMMA = r',(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)'
# A quote after a code point that is no character, and so never part of a text.
_ADDED_QUOTE = '\uffff"'
_NEEDS_QUOTES = '[,"\r\n]'


def split_raw_fields(line: Column) -> Column:
    """Field texts of a CSV line as found, quotes still on; a blank line is one empty field.

    The count and order of fields are final; :func:`unquote` turns one raw
    field into its text. Splitting is a code-generated ``split``, so it is
    cheap enough to use for counting fields on every line.
    """
    quotes = F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))
    # An unclosed quote runs to the end of the line: close it for the split, marked so that unquote can undo it.
    closed = F.when(quotes % 2 == 1, F.concat(line, F.lit(_ADDED_QUOTE))).otherwise(line)
    # Without quotes every comma counts, and none needs a look at the rest of the line.
    return F.when(~F.contains(line, F.lit('"')), F.split(line, ",", -1)).otherwise(F.split(closed, _OUTSIDE_QUOTES_COMMA, -1))


def unquote(field: Column) -> Column:
    """A raw field's text: enclosing double quotes removed and doubled quotes made single."""
    return F.when(
        field.endswith(_ADDED_QUOTE), F.substring(field, F.lit(1), F.length(field) - len(_ADDED_QUOTE)),
    ).when(
        (F.length(field) >= 2) & field.startswith('"') & field.endswith('"'),
        F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(field)


def split_csv_line(line: Column) -> Column:
    """Fields of a CSV line as ``array<string>``; a blank line is one empty field."""
    return F.transform(split_raw_fields(line), unquote)


def csv_field(value: Column) -> Column:
    """One CSV field: quoted, with inner quotes doubled, only when it needs quotes."""
    return F.when(
        value.rlike(_NEEDS_QUOTES),
        F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')),
    ).otherwise(value)


def csv_line(*values: Column) -> Column:
    """A CSV line from text columns; NULL renders as an empty field."""
    return F.concat_ws(",", *[F.coalesce(csv_field(v), F.lit("")) for v in values])


def csv_line_from_array(fields: Column) -> Column:
    """A CSV line from an ``array<string>`` of field texts."""
    return F.array_join(F.transform(fields, lambda x: F.coalesce(csv_field(x), F.lit(""))), ",")
