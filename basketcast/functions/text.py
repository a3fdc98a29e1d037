"""Label normalisation and row-to-string serialisation."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    format_string,
    lit,
    lower,
    nullif,
    regexp_replace,
    when,
)
from pyspark.sql.types import BooleanType, FractionalType, StructField, StructType

from basketcast.functions.numeric import as_column, finite_or_null

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

# For each categorical column, regexes that map spelling variants to a canonical level.
LABEL_PATTERNS = {
    "time_of_day": {"m.*": "morning", "a.*": "afternoon", "e.*": "evening"},
    "payment_method": {"cred.*": "credit", r"pay[\s_]?pal": "paypal", "bank.*": "bank"},
    "referral_source": {
        "s[0o].*cial.*media": "social_media",
        "search.*engine": "search_engine",
    },
}

# Placeholder for null levels in reports. Normalised levels are lower-case, so cannot collide.
MISSING_LEVEL = "MISSING"


def normalize_label(value: Column) -> Column:
    """Lower-case a label and trim whitespace. The string 'nan' becomes null."""
    text = btrim(lower(value.cast("string")), lit(WHITE_SPACE))
    return nullif(text, lit("nan"))


def canonicalize_label(label: Column, rules: Mapping[str, str]) -> Column:
    """Map a normalised label to the level of the first fully matching pattern, if any."""
    # (?U) makes \s Unicode-aware, and (?d) makes a dot match everything except a line feed.
    matches = [
        when(label.rlike(rf"(?Ud)\A(?:{pattern})\z"), level)
        for pattern, level in rules.items()
    ]
    return coalesce(*matches, label)


def concat_row_values(schema: StructType) -> Column:
    """Concatenate a row's values without a separator, rendering missing values as 'nan'."""
    return concat(*[coalesce(_cell_to_string(field), lit("nan")) for field in schema])


def _cell_to_string(field: StructField) -> Column:
    column = as_column(field.name)
    if isinstance(field.dataType, BooleanType):
        return when(column, "True").when(~column, "False")
    if isinstance(field.dataType, FractionalType):
        number = finite_or_null(column)
        formatted = when(number.isNotNull(), format_string("%.6f", number))
        return regexp_replace(formatted, r"0{1,5}\z", "")
    return column.cast("string")
