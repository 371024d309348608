"""Column expressions for cleaning and formatting manually entered text."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, concat, expr, lit, lower, upper

# Null placeholders written by spreadsheets and export tools. Values must match exactly.
NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NULL_TOKENS_SQL = ", ".join(f"'{token}'" for token in NULL_TOKENS)
_MAX_NULL_TOKEN_LENGTH = max(map(len, NULL_TOKENS))


def blank_to_null(name: str) -> Column:
    """Replace null tokens in the named column with null. The length check skips the lookup for most values."""
    return expr(
        f"if(octet_length(`{name}`) <= {_MAX_NULL_TOKEN_LENGTH} AND `{name}` IN ({_NULL_TOKENS_SQL}), NULL, `{name}`)"
    )


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` alone would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_code(text: Column | str) -> Column:
    """Normalise an ID or class name to its canonical form: trimmed and upper case."""
    return upper(strip(text))


def normalize_email(text: Column | str) -> Column:
    """Normalise an email address to the staff directory format: trimmed and lower case."""
    return lower(strip(text))


def render_template(template: str, **values: Column | int) -> Column:
    """Replace each ``{name}`` placeholder with its entry in ``values``, falling back to the column of that name."""
    parts = []
    for literal_text, field_name, _, _ in Formatter().parse(template):
        parts.append(lit(literal_text))
        if field_name:
            parts.append(lit(values.get(field_name, col(field_name))).cast("string"))
    return concat(*parts)


def is_real_email(email: Column) -> Column:
    """Return whether a normalised email address is neither empty nor the ``unknown`` placeholder."""
    return ~email.isin("", "unknown")
