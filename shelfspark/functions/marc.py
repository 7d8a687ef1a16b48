"""Parse MARCXML catalogue records.

Parse a record once with :func:`marc_fields`, store the result in a column, and extract subfields from that column.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_RECORD_SCHEMA = "datafield array<struct<_tag: string, subfield: array<struct<_code: string, _VALUE: string>>>>"
_XML_OPTIONS = {"ignoreNamespace": "true", "ignoreSurroundingSpaces": "false"}
_CDATA = r"<!\[CDATA\[.*?\]\]>"
# Matches comments and processing instructions. Group 1 captures CDATA sections so their contents can be preserved.
_CDATA_OR_IGNORED_MARKUP = rf"(?s)({_CDATA})|<!--.*?-->|<\?(?!(?i:xml)\s).*?\?>"
# Matches optional declarations and a single root element, followed only by whitespace.
_SINGLE_ROOT_PATTERN = rf"(?s)\A(?:[^<]++|<[?!])*+<([^\s/>]++)(?:[^<]++|<(?!!|/\1\s*>)|{_CDATA})*+</\1\s*>[ \t\r\n]*\z"
_SUBFIELD_END = r"</(?:[\w.-]+:)?subfield\s*>"


def marc_fields(xml_column: str) -> Column:
    """Parse the data fields of the record in ``xml_column``, returning null if it is missing or malformed.

    Spark's XML reader drops whitespace-only text and text preceding a comment, and ignores content after the record.
    To work around this, we strip comments and processing instructions, reject trailing content, and append a sentinel
    to every subfield. The subfield extractors remove the sentinel.
    """
    raw = F.col(xml_column)
    cleaned = F.when(
        raw.contains("<!--") | raw.contains("<?"),
        F.regexp_replace(raw, _CDATA_OR_IGNORED_MARKUP, "$1"),
    ).otherwise(raw)
    record = F.regexp_extract(cleaned, _SINGLE_ROOT_PATTERN, 0)
    return F.from_xml(
        F.regexp_replace(record, _SUBFIELD_END, "|$0"), _RECORD_SCHEMA, _XML_OPTIONS
    )["datafield"]


def all_subfields(fields: str, tags: Sequence[str], code: str) -> Column:
    """Return the values of subfield ``code`` from all fields matching ``tags``, in document order."""
    return F.expr(_subfield_values_sql(_filter_by_tags_sql(fields, tags), code))


def first_subfield(fields: str, tags: Sequence[str], code: str) -> Column:
    """Return the first subfield ``code`` of the first field matching ``tags``, or null if that field has none."""
    return F.expr(
        f"get({_subfield_values_sql(f'slice({_filter_by_tags_sql(fields, tags)}, 1, 1)', code)}, 0)"
    )


def _filter_by_tags_sql(fields: str, tags: Sequence[str]) -> str:
    return f"filter({fields}, field -> field._tag IN ({', '.join(map(_quote_literal, tags))}))"


def _subfield_values_sql(fields: str, code: str) -> str:
    return f"""transform(
        filter(flatten(filter({fields}.subfield, subs -> subs IS NOT NULL)), sub -> sub._code = {_quote_literal(code)}),
        sub -> coalesce(substr(sub._VALUE, 1, length(sub._VALUE) - 1), ''))"""


def _quote_literal(tag_or_code: str) -> str:
    if not tag_or_code.isalnum():
        raise ValueError(f"{tag_or_code!r} is not a MARC tag or subfield code")
    return f"'{tag_or_code}'"
