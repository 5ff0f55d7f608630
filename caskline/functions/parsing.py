"""Parse codes, amounts and dates from the string columns that back-office systems export.

Each function takes a column name. Malformed values become null and never raise an error. Every cast
is guarded by a regex, because a failed cast incurs the cost of an exception per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from caskline.functions.columns import quote_identifier

MONEY_TYPE = "decimal(18,6)"

_CODE_PATTERN = r"^ *\d{1,18}(?:\.0+)? *\z"
_INTEGER_PATTERN = r"^ *[+-]?\d{1,19}(?:\.0+)? *\z"
_AMOUNT_PATTERN = r"^[ $,]*+[+-]?[$,.]*+\d[\d$,.]*+[ $,]*+\z"
_US_DATE_PATTERN = r"^ *\d{1,2}/\d{1,2}/(?!0000)\d\d(?:\d\d)? *\z"
_ISO_DATE_PATTERN = r"^ *(?!0000)\d{4}-\d\d-\d\d *\z"
# Nearly all dates are in this century and have no spaces. They take a fast path that costs half as much.
_COMMON_DATE_PATTERN = r"^\d{1,2}/\d{1,2}/[0-5]\d\z"
_TWO_DIGIT_YEAR_PIVOT = "69"
_MAX_ENUMERATED_YEARS = 4


def is_blank(name: str) -> Column:
    """Check whether the string is null or empty. Whitespace does not count as blank."""
    return F.expr(f"{quote_identifier(name)} IS NULL OR {quote_identifier(name)} = ''")


def parse_code(name: str) -> Column:
    """Parse a product or invoice code: ``101``, `` 101 ``, ``00101`` and ``101.0`` all give 101."""
    return _parse_bigint(name, _CODE_PATTERN)


def parse_integer(name: str) -> Column:
    """Parse a signed integer, including spreadsheet formatting such as ``-12.0``."""
    return _parse_bigint(name, _INTEGER_PATTERN)


def parse_money(name: str) -> Column:
    """Parse an amount such as ``-$1,234.50`` to six decimal places. ``($5.00)`` and ``1e3`` give null."""
    col_sql = quote_identifier(name)
    number = f"replace(replace({col_sql}, '$'), ',')"
    return F.expr(
        f"IF({col_sql} RLIKE r'{_AMOUNT_PATTERN}', try_cast({number} AS {MONEY_TYPE}), NULL)"
    )


def parse_date(name: str) -> Column:
    """Parse a date in M/D/YY, M/D/YYYY or YYYY-MM-DD format. Two-digit years map to 1969 through 2068."""
    col_sql = quote_identifier(name)
    year = f"substring_index(rtrim({col_sql}), '/', -1)"
    full_year = f"lpad({year}, 4, IF({year} >= '{_TWO_DIGIT_YEAR_PIVOT}', '19', '20'))"
    month_day = f"replace(substring_index({col_sql}, '/', 2), '/', '-')"
    return F.expr(f"""try_cast(CASE
                WHEN {col_sql} RLIKE r'{_COMMON_DATE_PATTERN}' THEN concat('20', substr({col_sql}, -2), '-', {month_day})
                WHEN {col_sql} RLIKE r'{_US_DATE_PATTERN}' THEN concat({full_year}, '-', ltrim({month_day}))
                WHEN {col_sql} RLIKE r'{_ISO_DATE_PATTERN}' THEN {col_sql}
            END AS DATE)""")


def may_be_in_years(name: str, first_year: int, last_year: int) -> Column:
    """Build a pre-filter for date strings in a year range, with no false negatives and few false positives.

    It is far cheaper than ``parse_date``. Short ranges use prefix and suffix matches, so Parquet can skip row groups.
    """
    col_sql = quote_identifier(name)
    if last_year - first_year < _MAX_ENUMERATED_YEARS:
        years = [f"{year:04d}" for year in range(first_year, last_year + 1)]
        patterns = [
            pattern
            for year in years
            for pattern in (f"%/{year[2:]}", f"%/{year}", f"{year}-%")
        ]
        return F.expr(
            " OR ".join(f"{col_sql} LIKE '{pattern}'" for pattern in [*patterns, "% %"])
        )
    if 2000 < first_year <= 2100:
        return F.expr(
            f"substr({col_sql}, -3) NOT BETWEEN '/00' AND '/{first_year - 2001:02d}'"
        )
    return F.lit(True)


def _parse_bigint(name: str, pattern: str) -> Column:
    col_sql = quote_identifier(name)
    return F.expr(
        f"IF({col_sql} RLIKE r'{pattern}', try_cast(substring_index({col_sql}, '.', 1) AS BIGINT), NULL)"
    )
