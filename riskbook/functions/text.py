"""Text normalisation for category columns delivered by upstream feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, written as a regex class that both Java
# and RE2 accept.
UNICODE_SPACE_CLASS = (
    r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def trim_unicode(c: Column) -> Column:
    """Trim Unicode white space (including no-break space) from both ends."""
    return F.regexp_replace(
        c, "^" + UNICODE_SPACE_CLASS + "+|" + UNICODE_SPACE_CLASS + "+$", "")


def normalise_category(c: Column) -> Column:
    """Trim, lower-case, and write '-' and ' ' as '_' ("Credit-Card " → "credit_card")."""
    return F.translate(F.lower(trim_unicode(c)), "- ", "__")


def normalise_label(c: Column) -> Column:
    """Trim and lower-case only (channel names keep inner spaces)."""
    return F.lower(trim_unicode(c))
