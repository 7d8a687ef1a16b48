"""Tests for column expressions and date periods."""

import random
import re
import unicodedata
from datetime import date
from decimal import Decimal
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.dates import Period, parse_run_date
from shelfspark.functions.isbn import clean_isbns
from shelfspark.functions.marc import all_subfields, first_subfield, marc_fields
from shelfspark.functions.numbers import AlertThresholds, cents, percentage
from shelfspark.functions.text import normalise_heading, parse_price, year_digits
from tests.support import at, collect_in_order, marc


def evaluate(spark: SparkSession, inputs: list, *expressions: Column) -> list:
    """Load the inputs into column ``x``, replace it with each expression in turn and collect the results."""
    df = spark.createDataFrame(pa.table({"x": inputs}))
    for expression in expressions:
        df = df.select(expression.alias("x"))
    return [value for (value,) in collect_in_order(df)]


def assert_cases(spark: SparkSession, cases: list[tuple], *expressions: Column) -> None:
    inputs = [value for value, _ in cases]
    assert list(zip(inputs, evaluate(spark, inputs, *expressions))) == cases


def test_isbns_are_cleaned_converted_to_isbn13_and_deduplicated(spark):
    cases = [
        (
            ["0-306-40615-2", "9780306406157 (pbk.)", "080442957X", "n/a"],
            ["9780306406157", "9780804429573"],
        ),
        (["978 0 306\t40615 X;0306406152", None], ["978030640615x", "9780306406157"]),
        (["03064061529", "ISBN 0306406152", "030640615"], ["9780306406157"]),
        (["0000000000000", "000000000000X"], []),
        (["０３０６４０６１５２"], []),
        ([], []),
        (None, []),
    ]
    assert_cases(spark, cases, clean_isbns("x"))
    assert_cases(spark, cases, clean_isbns("x"), clean_isbns("x"))


def test_price_text_is_parsed_to_cents(spark):
    cases = [
        ("$12.99", 1299),
        ("1.005", 101),
        ("-3.00", 300),
        (".75", 75),
        ("5.", 500),
        ("999999.994", 99999999),
        ("0" * 50 + "1." + "4" * 50, 144),
        ("999999.995", None),
        ("9" * 50, None),
        ("$9.99 ($12.99 Can.)", None),
        (".", None),
        ("gift", None),
        (None, None),
    ]
    assert_cases(spark, cases, cents(parse_price(F.col("x"))))


def test_year_digits_extracts_first_four_digits(spark):
    assert_cases(
        spark,
        [("c1999, 2001", "1999"), ("[19--]", "19"), ("n.d.", ""), (None, None)],
        year_digits(F.col("x")),
    )


def test_normalise_heading_keeps_first_comma_unless_trailing(spark):
    cases = [
        ("Austen, Jane, 1775", "austen, jane 1775"),
        ("2nd ed.,", "2nd ed"),
        ("[Rev.,]", "rev"),
        (None, None),
    ]
    assert_cases(spark, cases, normalise_heading(F.col("x"), keep_first_comma=True))


def test_normalise_heading_matches_python_reference(spark):
    def normalise_in_python(text: str) -> str:
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", text)
            if not unicodedata.category(c).startswith("M")
        )
        cleaned = re.sub(r"['\[\]]", "", unaccented.lower())
        return " ".join(
            "".join(
                c if unicodedata.category(c)[0] in "LN" else " " for c in cleaned
            ).split()
        )

    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aZ9 ,.'[]-\néÅØßİЙж柭𠆯한ﬁ²©é", k=12)) for _ in range(300)
    ]
    assert evaluate(spark, texts, normalise_heading(F.col("x"))) == [
        normalise_in_python(text) for text in texts
    ]


def test_all_subfields_preserves_exact_text(spark):
    # The malformed records are synthetic test data.
    field = "<m:datafield tag='245'><m:subfield code='a'>x</m:subfield></m:datafield>"
    namespaced_record = f"<m:record xmlns:m='u'>{field}</m:record>"
    cases = [
        (
            marc(("245", "a one ", "bno"), ("246", "ano"), ("245",), ("245", "atwo")),
            [" one ", "two"],
        ),
        (marc(("245", "a ", "a", "a007", "aa|")), [" ", "", "007", "a|"]),
        (
            marc(("245", "aR&amp;D &#233;&#x41;<!-- note --><![CDATA[<b>x</b>]]>")),
            ["R&D éA<b>x</b>"],
        ),
        (
            '<record><datafield tag="245"><subfield code="a"/></datafield></record>\n',
            [""],
        ),
        (namespaced_record, ["x"]),
        (marc(("100", "ax")), []),
        (marc(("245", "ax"))[:-4], None),
        (marc(("245", "ax")) + "junk", None),
        (marc(("245", "ax")) * 2, None),
        (marc(("245", "ax")) + "</record>", None),
        (marc(("245", "ax")) + "<x>", None),
        (marc(("245", "ax")) + "junk>", None),
        (marc(("245", "ax")) + "<?xml version='1.0'?>", None),
        (marc(("245", "aa<?p i?>b")), ["ab"]),
        (
            f"<?xml version='1.0'?><!-- <a> -->{marc(('245', 'ax'))} <!-- </record> --><?p i?>\n",
            ["x"],
        ),
        (marc(("245", "a<![CDATA[</record><?p?>]]>")), ["</record><?p?>"]),
        (marc(*[("500", "anote")] * 20_000, ("245", "ax")), ["x"]),
        (marc(("245", "aR & D")), None),
        ("", None),
        (None, None),
    ]
    assert_cases(spark, cases, marc_fields("x"), all_subfields("x", ["245"], "a"))


def test_first_subfield_reads_only_first_matching_field(spark):
    cases = [
        (marc(("440", "v1", "v2"), ("490", "v3")), "1"),
        (marc(("490", "aSeries"), ("490", "v3")), None),
        (marc(("490",), ("490", "v3")), None),
    ]
    assert_cases(
        spark, cases, marc_fields("x"), first_subfield("x", ["490", "440"], "v")
    )


def test_marc_parsing_matches_elementtree_on_sample_records(spark, data_root):
    def parse_titles(xml: str | None) -> list[str]:
        try:
            subfields = ElementTree.fromstring(xml or "").iterfind(
                "{*}datafield[@tag='245']/{*}subfield[@code='a']"
            )
        except ElementTree.ParseError:
            return []
        return [subfield.text or "" for subfield in subfields]

    records = pq.read_table(data_root / "sf0.01" / "bib_records.parquet")[
        "marc"
    ].to_pylist()
    # The truncated copies of the first record are synthetic test data.
    records += [records[0][:length] for length in range(0, len(records[0]), 7)]
    actual = evaluate(
        spark, records, marc_fields("x"), all_subfields("x", ["245"], "a")
    )
    assert [texts or [] for texts in actual] == [parse_titles(xml) for xml in records]


def test_percentage_rounds_half_up_without_precision_loss(spark):
    large_count = 10**18 - 1
    cases = [
        ([1, 800], Decimal("0.13")),
        ([201, 20000], Decimal("1.01")),
        ([large_count, 8 * large_count], Decimal("12.50")),
    ]
    assert_cases(
        spark, [*cases, ([1, 0], None), ([None, 5], None)], percentage("x[0]", "x[1]")
    )


def test_alert_thresholds_map_counts_to_severity(spark):
    assert evaluate(
        spark, [11, 12, 19, 20], AlertThresholds(12, 20).reached_by("x")
    ) == [0, 1, 1, 2]
    assert evaluate(
        spark, [12, 13, 20, 21], AlertThresholds(12, 20).exceeded_by("x")
    ) == [0, 1, 1, 2]


def test_period_covers_whole_days(spark):
    times = [
        "2022-12-31 23:59:59",
        "2023-01-01",
        "2023-02-28 23:59:59.999999",
        "2023-03-01",
        "2024-05-05 12:00",
    ]
    covered = evaluate(
        spark,
        [at(time) for time in times],
        Period.parse("2023-01..2023-02,2024-05-05").covers("x"),
    )
    assert covered == [False, True, True, False, True]


def test_period_parses_years_months_and_days():
    assert Period.parse("2023") == Period.between(date(2023, 1, 1), date(2023, 12, 31))
    assert Period.parse("2023-12-24..2024-02") == Period.between(
        date(2023, 12, 24), date(2024, 2, 29)
    )


@pytest.mark.parametrize(
    "text", ["", "2023..", "2023-13", "2023-02-30", "2024..2023", "yesterday"]
)
def test_rejects_invalid_periods(text):
    with pytest.raises(ValueError):
        Period.parse(text)


@pytest.mark.parametrize(
    "text", ["", "2018-02-20", "20180230", "2018022", "2018W081", None]
)
def test_rejects_invalid_run_dates(text):
    with pytest.raises(ValueError, match="yyyyMMdd"):
        parse_run_date(text)
