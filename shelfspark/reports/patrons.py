"""Patron list and count reports. In this module, "library" means the patron's home library."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.dates import Period
from shelfspark.operators.copies import UNCATALOGUED_VOLUME, all_copies
from shelfspark.operators.loans import live_loans, live_loans_in_period
from shelfspark.operators.patrons import EXPLODE_CARDS_SQL, all_patrons
from shelfspark.operators.skew import JoinChain
from shelfspark.operators.tables import (
    Ids,
    Names,
    filter_by_libraries,
    filter_by_values,
    summarise,
    with_code_name,
)
from shelfspark.operators.titles import with_item
from shelfspark.reports.categories import category_counts
from shelfspark.sources.catalog import Catalog

_NAME_COLUMNS = ("family_name", "first_given_name")
_MONEY_TYPE = "decimal(18,2)"


def inactive_card_counts(catalog: Catalog, libraries: Ids = None) -> DataFrame:
    """Count inactive cards and their holders per library, including patrons who also have an active card."""
    patrons = _filter_patrons(catalog, libraries).selectExpr(
        "library", "size(filter(cards, c -> NOT c.active)) AS inactive"
    )
    return summarise(
        patrons.filter("inactive > 0"),
        "library",
        card_count="sum(inactive)",
        patron_count="count(*)",
    )


def patron_mailing_list(catalog: Catalog, libraries: Ids = None) -> DataFrame:
    """Return the names and postal addresses of patrons with an active card. Missing addresses are null."""
    active_patrons = _filter_patrons(catalog, libraries).filter(
        "array_contains(cards.active, true)"
    )
    return active_patrons.selectExpr(
        *_NAME_COLUMNS, "inline_outer(addresses)"
    ).distinct()


def open_loans(
    catalog: Catalog, due_period: Period, libraries: Ids = None, groups: Ids = None
) -> DataFrame:
    """Return open loans due in the period, with patron, card and item details for following up on overdue items."""
    loans = (
        live_loans(catalog)
        .filter("checkin_time IS NULL")
        .filter(due_period.covers("due_date"))
    )
    borrowers = with_code_name(
        _filter_patrons(catalog, libraries, groups), catalog, "patron_group", "left"
    )
    enriched = with_item(
        JoinChain(loans, by="loan_id").join(borrowers, "patron_id", "inner"), catalog
    )
    columns = (
        "patron_group",
        *_NAME_COLUMNS,
        EXPLODE_CARDS_SQL,
        "title",
        "label",
        "copy_barcode",
        "date(due_date) AS due_date",
    )
    return enriched.rows.selectExpr(*columns).distinct()


def open_precat_loans(
    catalog: Catalog, period: Period, lending_libraries: Ids = None
) -> DataFrame:
    """Return open loans of uncatalogued items that started in the period, with borrower details."""
    loans = live_loans_in_period(catalog, period, "xact_start").filter(
        "checkin_time IS NULL"
    )
    library_loans = filter_by_libraries(loans, catalog, "circ_lib", lending_libraries)
    uncatalogued = all_copies(catalog).filter(f"volume_id = {UNCATALOGUED_VOLUME}")
    items = uncatalogued.select("copy_id", "dummy_title", "dummy_author")
    borrowers = all_patrons(catalog).select("patron_id", *_NAME_COLUMNS, "cards")
    joined = (
        JoinChain(library_loans, by="loan_id")
        .join(items, "copy_id", "inner")
        .join(borrowers, "patron_id")
        .rows
    )
    columns = (
        "date(due_date) AS due_date",
        *_NAME_COLUMNS,
        EXPLODE_CARDS_SQL,
        "dummy_title",
        "dummy_author",
    )
    return joined.selectExpr(*columns).distinct()


def patron_balances(
    catalog: Catalog, libraries: Ids = None, groups: Ids = None
) -> DataFrame:
    """Return each patron's total open balance, repeated for each of their cards. Credit balances are included."""
    patrons = with_code_name(
        _filter_patrons(catalog, libraries, groups), catalog, "patron_group", "left"
    )
    amounts_sql = "array_compact(open_balances)"
    total_sql = f"aggregate({amounts_sql}, CAST(0 AS {_MONEY_TYPE}), (owed, amount) -> CAST(owed + amount AS {_MONEY_TYPE}))"
    balances = patrons.filter("size(open_balances) > 0").selectExpr(
        "*", f"if(size({amounts_sql}) > 0, {total_sql}, NULL) AS owed"
    )
    keys = ("patron_group", *_NAME_COLUMNS, "card_barcode")
    return summarise(
        balances.selectExpr("*", EXPLODE_CARDS_SQL),
        *keys,
        balance_owed=f"CAST(sum(owed) AS {_MONEY_TYPE})",
    )


def patron_counts_by_group(
    catalog: Catalog, period: Period, libraries: Ids = None, groups: Ids = None
) -> DataFrame:
    """Count patrons registered in the period, per library and patron group."""
    patrons = _filter_patrons(catalog, libraries, groups).filter(
        period.covers("create_date")
    )
    patrons_with_group = with_code_name(patrons, catalog, "patron_group")
    return summarise(
        patrons_with_group, "library", "patron_group", patron_count="count(*)"
    )


def patron_counts_by_stat_cat(
    catalog: Catalog, libraries: Ids = None, categories: Names = None
) -> DataFrame:
    """Count patrons per library and statistical category entry."""
    return category_counts(
        catalog, _filter_patrons(catalog, libraries), "patron_stat_entry", categories
    )


def patrons_added(catalog: Catalog, period: Period, libraries: Ids = None) -> DataFrame:
    """Count patrons registered in the period who have an active card, per library and postcode.

    ``pair_count`` counts (active card, address) pairs with that postcode, while ``patron_count`` counts each patron
    once. ``library_cards`` is the total number of active cards held by the library's new patrons.
    """
    new_patrons = (
        _filter_patrons(catalog, libraries)
        .filter(period.covers("create_date"))
        .filter("array_contains(cards.active, true)")
        .selectExpr(
            "library",
            "size(filter(cards, card -> card.active)) AS cards",
            "if(size(addresses) > 0, addresses.post_code, array(NULL)) AS post_codes",
        )
    )
    by_postcode = summarise(
        new_patrons.selectExpr("*", "explode(array_distinct(post_codes)) AS post_code"),
        "library",
        "post_code",
        pair_count="sum(cards * size(filter(post_codes, code -> code <=> post_code)))",
        patron_count="count(*)",
    )
    totals = summarise(
        new_patrons, "library", library_cards="sum(cards)"
    ).withColumnRenamed("library", "total_of")
    return by_postcode.join(totals, F.expr("library <=> total_of")).drop("total_of")


def _filter_patrons(catalog: Catalog, libraries: Ids, groups: Ids = None) -> DataFrame:
    return filter_by_libraries(
        filter_by_values(all_patrons(catalog), patron_group_id=groups),
        catalog,
        "home_ou",
        libraries,
    )
