"""Clean free-text fields in catalogue records: headings, years and prices."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark has no built-in function for Unicode decomposition, but it bundles ICU for collation support.
_UNICODE_NORMALIZER = "com.ibm.icu.text.Normalizer"


def case_insensitive_pattern(text: str) -> str:
    """Build a case-insensitive regex that matches ``text`` literally."""
    return f"(?iu:{re.escape(text)})"


def strip_accents(text: Column) -> Column:
    """Apply canonical decomposition (NFD) and remove combining marks."""
    decomposed = F.java_method(
        F.lit(_UNICODE_NORMALIZER), F.lit("decompose"), text, F.lit(False)
    )
    has_non_ascii = F.octet_length(text) > F.length(text)
    return F.when(has_non_ascii, F.regexp_replace(decomposed, r"\p{M}", "")).otherwise(
        text
    )


def normalise_heading(text: Column, *, keep_first_comma: bool = False) -> Column:
    """Normalise a heading for matching: lowercase it, strip accents and collapse punctuation to single spaces.

    With ``keep_first_comma``, the comma in an inverted name (``Austen, Jane``) is preserved unless it ends the text.
    """
    cleaned = F.translate(F.lower(strip_accents(text)), "'[]", "")
    parts = F.split(cleaned, r",(?!\z)", 2 if keep_first_comma else 1)
    return F.trim(
        F.array_join(
            F.transform(
                parts, lambda part: F.regexp_replace(part, r"[^\p{L}\p{N}]+", " ")
            ),
            ",",
        )
    )


def year_digits(text: Column) -> Column:
    """Extract the first four digits of a date such as ``c1999, 2001``; fewer or none for ``[19--]`` or ``n.d.``."""
    return F.substring(F.regexp_replace(text, "[^0-9]", ""), 1, 4)


def parse_price(text: Column) -> Column:
    """Parse the digits and dots in a price as a decimal, or return null unless they form a number below a million."""
    return F.regexp_replace(text, "[^0-9.]", "").try_cast("decimal(8,2)")
