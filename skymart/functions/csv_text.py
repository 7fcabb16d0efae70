"""Expressions for parsing CSV lines with RFC 4180 quoting.

Spark's CSV reader assumes one column order for all files, silently repairs malformed quoting and supports a single
null token. The monthly files need more, so their lines are split with these expressions. Fields are unquoted lazily:
a job that selects 25 of 120 columns decodes only those.
"""

from skymart.model import MISSING_TOKENS

# Matches unquoted fields up to and including the next field's opening quote.
_OPENING_QUOTE_PATTERN = r'[^"]*+(?<![^,])"'
# Matches well-formed text from the start of the line, or the previous match, to the next comma inside quotes.
_QUOTED_COMMA_PATTERN = rf'\G((?:\A{_OPENING_QUOTE_PATTERN}|(?!\A))(?:[^",]*+"(?:"|,{_OPENING_QUOTE_PATTERN}))*+[^",]*+),'
# Replaces a quoted comma. It cannot occur in a well-formed field, because embedded quotes are always doubled.
COMMA_PLACEHOLDER = ';";'
NUMBER_PATTERN = r'\A"?[+-]?\d+(?:\.\d+)?"?\z'


def tokenise_line(line: str) -> str:
    """Split a line into tokens to pass to ``extract_fields``.

    A single regex pass escapes quoted commas and stops at the first quoting error. A sentinel quoted comma is appended
    to the line, so the last token shows whether the pass reached the end.
    """
    escaped = f"""regexp_replace(concat(nullif({line}, ''), ',",'), r'{_QUOTED_COMMA_PATTERN}', '$1{COMMA_PLACEHOLDER}')"""
    return f"split({escaped}, ',')"


def extract_fields(tokens: str) -> str:
    """Return the still-quoted fields that the functions below expect, or null if the line is empty or malformed."""
    return f"IF(element_at({tokens}, -1) <> '', slice({tokens}, 1, size({tokens}) - 1), NULL)"


def unquote(field: str) -> str:
    inner = f"substring({field}, 2, length({field}) - 2)"
    return f"""IF(startswith({field}, '"'), replace(replace({inner}, '{COMMA_PLACEHOLDER}', ','), '""', '"'), {field})"""


def _is_missing_token(field: str) -> str:
    literals = ", ".join(f"""'{token}', '"{token}"'""" for token in MISSING_TOKENS)
    return f"{field} IN ({literals})"


def is_missing(field: str) -> str:
    """Check whether the field is null, empty or a missing-value token, quoted or not."""
    return f"coalesce({field} = '' OR {_is_missing_token(field)}, true)"


def text_value(field: str) -> str:
    return f"IF({_is_missing_token(field)}, NULL, {unquote(field)})"


def is_number(field: str) -> str:
    """Check whether the field is numeric: an optional sign, digits and an optional fractional part."""
    return f"{field} RLIKE r'{NUMBER_PATTERN}'"


def number_value(field: str) -> str:
    return f"""IF({is_number(field)}, double(replace({field}, '"')), NULL)"""
