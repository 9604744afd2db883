"""Text helpers: shapes of numeric fields and white-space trimming."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# These are parts of larger patterns; ``whole`` matches one against a whole value.

# Optional sign, digits with an optional point (or a point and digits), then
# an optional exponent. No blanks, NaN or infinity.
DECIMAL_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Optional minus sign and decimal digits only.
INTEGER_PATTERN = r"-?[0-9]+"

# Decimal digits only.
UNSIGNED_PATTERN = r"[0-9]+"


def whole(pattern: str) -> str:
    r"""``pattern`` for the entire string; ``$`` would also match before a final line end."""
    return rf"\A(?:{pattern})\z"


def trim_white_space(col: Column) -> Column:
    """Remove white space (spaces, tabs, line breaks) at both ends of a string."""
    return F.regexp_replace(col, r"\A\s+|\s+\z", "")
