"""Extract ISBNs from free-text fields and normalise them to 13 characters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Converting ISBN-10 to ISBN-13 adds this prefix and recomputes the check digit over 12 digits, weighted 1, 3, 1, 3, ...
BOOK_PREFIX = "978"
_CHECK_DIGIT_WEIGHTS = (1, 3) * 6

# Matches an ISBN at the start of each ';'-separated entry, after hyphens and whitespace have been removed.
_LEADING_ISBN = r"(?:^|;)([0-9]{12}[0-9x]|[0-9]{9}[0-9x])"
_PLACEHOLDERS = "'0000000000000', '000000000000x'"


def clean_isbns(column: str) -> Column:
    """Extract the distinct ISBNs from an array column in first-seen order, or an empty array if there are none.

    Qualifiers such as ``(pbk.)`` and all-zero placeholders are dropped. Input check digits are not validated, since
    a misprinted ISBN is still the number on the book.
    """
    normalised_sql = (
        rf"translate(regexp_replace(concat_ws(';', {column}), r'[-\s]', ''), 'X', 'x')"
    )
    matches_sql = f"filter(regexp_extract_all({normalised_sql}, '{_LEADING_ISBN}'), isbn -> isbn NOT IN ({_PLACEHOLDERS}))"
    return F.expr(
        f"array_distinct(transform({matches_sql}, isbn -> if(length(isbn) = 13, isbn, {_isbn10_to_isbn13_sql('isbn')})))"
    )


def _isbn10_to_isbn13_sql(isbn10: str) -> str:
    prefix_sum = sum(
        weight * int(digit) for weight, digit in zip(_CHECK_DIGIT_WEIGHTS, BOOK_PREFIX)
    )
    body_sum = " + ".join(
        f"{weight} * int(substr({isbn10}, {pos}, 1))"
        for pos, weight in enumerate(_CHECK_DIGIT_WEIGHTS[len(BOOK_PREFIX) :], 1)
    )
    return f"concat('{BOOK_PREFIX}', substr({isbn10}, 1, 9), pmod(-({prefix_sum} + {body_sum}), 10))"
