"""Column expressions that split CSV lines into fields and parse numeric values.

Spark's CSV reader applies one header to all files and parses malformed lines on a best-effort basis. Delivered files
vary in schema, and malformed records must be reported, so lines are parsed with these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, whether quoted or not.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "NULL",
    "null",
    "None",
    "#N/A",
    "<NA>",
)

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+'
_COMPLETE_RECORD = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_DECIMAL = r"\A([+-]?)(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]++))?\z"
_SHORT_DECIMAL = r"\A-?[0-9]{1,30}+\.?[0-9]{0,30}+\z"
_PLAIN_INTEGER = r"\A[+-]?[0-9]++(?:\.0*+)?\z"
_BIGINT_DIGITS = 19


def split_fields(line: Column) -> Column:
    """Split a line into unquoted fields, or return null if it has an unclosed quote.

    A quote opens quoted text only at the start of a field. Inside quoted text, ``""`` is an escaped quote.
    """
    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"))
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_COMPLETE_RECORD), F.transform(raw_fields, _unquote)
    )


def has_unclosed_quote(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & ~line.rlike(_COMPLETE_RECORD)


def continues_quoted_field(line: Column) -> Column:
    """Return whether a line can continue a quoted field: it leaves the quote open or closes it at a field boundary."""
    return line.rlike(rf'\A{_QUOTED_TEXT}(?:"?\z|",)')


def null_if_missing(field: Column) -> Column:
    return F.when(~field.isin(*MISSING_TOKENS), field)


def parse_double(field: Column) -> Column:
    """Parse a decimal number as a double, returning null on invalid input or overflow."""
    number = field.try_cast("double")
    is_finite = field.rlike(_SHORT_DECIMAL) | (
        field.rlike(_DECIMAL) & (F.abs(number) < float("inf"))
    )
    return F.when((field != "") & is_finite, number)


def parse_bigint(field: Column) -> Column:
    """Parse an integer such as ``142``, ``142.0`` or ``1.42e2`` as a bigint, returning null on invalid input.

    The digits are never cast to double, which preserves 64-bit precision and detects any nonzero fractional part.
    """
    integer_part = F.substring_index(field, ".", 1).try_cast("bigint")
    return F.when(field.rlike(_PLAIN_INTEGER), integer_part).when(
        field.rlike(_DECIMAL), _apply_exponent(field)
    )


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'(?s)\A"({_QUOTED_TEXT})"(.*)'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return F.when(
        field.startswith('"'),
        F.concat(unescaped, F.regexp_extract(field, quoted_pattern, 2)),
    ).otherwise(field)


def _apply_exponent(field: Column) -> Column:
    """Apply a decimal number's exponent to its digits, returning null if the result is fractional or overflows."""
    sign, integer_part, fractional_part, exponent = (
        F.regexp_extract(field, _DECIMAL, group) for group in (1, 2, 3, 4)
    )
    digits = F.ltrim(F.concat(integer_part, fractional_part), F.lit("0"))
    significant_digits = F.rtrim(digits, F.lit("0"))
    integer_length = (
        F.length(digits)
        - F.length(fractional_part)
        + F.coalesce(exponent.try_cast("double"), F.lit(0.0))
    )
    scaled = F.concat(
        sign, F.rpad(significant_digits, integer_length.cast("int"), "0")
    ).try_cast("bigint")
    return F.when(digits == "", 0).when(
        integer_length.between(F.length(significant_digits), _BIGINT_DIGITS), scaled
    )
