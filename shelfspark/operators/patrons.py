"""Operators for patrons and their library cards."""

from pyspark.sql import DataFrame

from shelfspark.operators.tables import summarise
from shelfspark.sources.catalog import Catalog

# Produces one row per card, active or not. Patrons with no cards get one row with a null barcode.
EXPLODE_CARDS_SQL = "explode_outer(cards.barcode) AS card_barcode"


def all_patrons(catalog: Catalog) -> DataFrame:
    """Return the patrons table with standardised key column names."""
    return catalog.patrons.withColumnsRenamed(
        {"id": "patron_id", "profile": "patron_group_id"}
    )


def active_patron_counts(catalog: Catalog) -> DataFrame:
    """Count active, non-deleted patrons per home library."""
    return summarise(
        catalog.patrons.filter("active AND NOT deleted"),
        "home_ou",
        user_count="count(*)",
    )
