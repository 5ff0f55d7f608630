"""String matching and splitting of delimited records."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from caskline.functions.columns import Expression, as_column

# The content of a quoted field, in which quotes are escaped by doubling.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
# An opening quote, the content and an optional closing quote.
_QUOTED_FIELD_PATTERN = f'"({_QUOTED_CONTENT_PATTERN})"?'


def contains_text(
    text: Expression, substring: str, *, ignore_case: bool = False
) -> Column:
    """Check whether the text contains ``substring``. Null gives false, so the negated filter keeps null rows."""
    column = as_column(text)
    is_match = (
        column.rlike(f"(?i){re.escape(substring)}")
        if ignore_case
        else column.contains(substring)
    )
    return F.ifnull(is_match, F.lit(False))


def is_one_of(text: Expression, values: Sequence[str]) -> Column:
    """Check whether the text is in ``values``. Null gives false, so the negated filter keeps null rows."""
    return F.ifnull(as_column(text).isin(*values), F.lit(False))


def split_tab_separated(line: Expression) -> Column:
    """Split a tab-separated line into any number of fields, following CSV quoting rules."""
    text = as_column(line)
    return F.when(
        text.contains('"'), F.transform(split_raw_fields(text, "\t"), unquote_field)
    ).otherwise(F.split(text, "\t"))


def split_raw_fields(record: Column, separator: str) -> Column:
    """Split a record into fields, keeping their quotes. A quote in an unquoted field, as in ``12" pipe``, is literal."""
    sep_regex = re.escape(separator)
    fields = F.regexp_extract_all(
        F.concat(F.lit(separator), record),
        F.lit(f"{sep_regex}((?:{_QUOTED_FIELD_PATTERN})?[^{sep_regex}]*+)"),
        1,
    )
    return F.when(record.contains('"'), fields).otherwise(F.split(record, sep_regex))


def unquote_field(field: Column) -> Column:
    """Strip the enclosing quotes from a field returned by ``split_raw_fields`` and unescape doubled quotes."""
    content = F.replace(
        F.regexp_extract(field, f"^{_QUOTED_FIELD_PATTERN}", 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_replace(field, f"^{_QUOTED_FIELD_PATTERN}", "")
    return F.when(field.startswith('"'), F.concat(content, suffix)).otherwise(field)


def ends_inside_quotes(line: Column, separator: str) -> Column:
    """Check whether the first line of a record ends inside an unclosed quoted field."""
    sep_regex = re.escape(separator)
    field_regex = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{sep_regex}]*+'
    return line.contains('"') & ~line.rlike(
        rf"^{field_regex}(?:{sep_regex}{field_regex})*+\z"
    )


def has_runaway_quote(record: Column, separator: str) -> Column:
    """Check whether any multiline field is improperly quoted, as happens when a closing quote is missing."""
    return F.exists(
        split_raw_fields(record, separator),
        lambda field: field.rlike(r"[\r\n]")
        & ~field.rlike(rf'^"{_QUOTED_CONTENT_PATTERN}"\z'),
    )
