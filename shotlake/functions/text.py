"""String expressions: CSV parsing, strict integer parsing and n-grams.

Spark's CSV reader binds columns by position and requires files. These expressions parse CSV content
stored in a string column, where each value may have a different column order.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

# Patterns for an RFC 4180 field and non-empty record. Quoting only opens at the start of a field.
# Possessive quantifiers keep matching linear in time and avoid stack growth.
_QUOTED = r'"(?:[^"]++|"")*+"?+'
CSV_FIELD = rf"(?:{_QUOTED})?+[^,]*+"
CSV_RECORD = rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED}|")++'


def split_csv_records(csv_text: Column) -> Column:
    """Split CSV text into records, header first. Empty lines are skipped; quoted fields may span lines."""
    return regexp_extract_all(csv_text, lit(CSV_RECORD), 0)


def csv_fields(record: Column) -> Column:
    """Split a record into unquoted fields, using a plain split in the common case with no quotes."""
    raw_fields = regexp_extract_all(concat(lit(","), record), lit(f",({CSV_FIELD})"), 1)
    return when(record.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(record, ",")
    )


def parse_csv_header(csv_text: Column) -> Column:
    """Return the CSV column names, or an empty array if the text is null or has no records."""
    header = regexp_extract(csv_text, CSV_RECORD, 0)
    return when(header != "", csv_fields(header)).otherwise(array())


def parse_integer(text: Column, data_type: str, truncate: bool = False) -> Column:
    """Parse digits with an optional minus sign, returning null on other input or on ``data_type`` overflow.

    With ``truncate``, a fractional part is accepted and discarded, so ``-12.7`` becomes -12.
    """
    pattern = r"^-?[0-9]++(?:\.[0-9]++)?\z" if truncate else r"^-?[0-9]++\z"
    return when(text.rlike(pattern), substring_index(text, ".", 1).try_cast(data_type))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def ngrams(text: Column, size: int) -> Column:
    """Return the distinct character n-grams of length ``size``."""
    return array_distinct(regexp_extract_all(text, lit(rf"(?s)(?=(.{{{size}}}))."), 1))


def _unquote(field: Column) -> Column:
    content, suffix = (
        regexp_extract(field, r'(?s)^"((?:[^"]++|"")*+)"?(.*)', group)
        for group in (1, 2)
    )
    return when(
        field.startswith('"'), concat(replace(content, lit('""'), lit('"')), suffix)
    ).otherwise(field)
