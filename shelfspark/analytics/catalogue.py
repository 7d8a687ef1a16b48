"""Catalogue data quality checks: referential integrity and duplicate records."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.isbn import clean_isbns
from shelfspark.operators.graph import connected_components
from shelfspark.operators.skew import lookup_join, salted_join
from shelfspark.operators.tables import summarise, union_all
from shelfspark.sources.catalog import Catalog


class ForeignKey(NamedTuple):
    """A column that should reference an id of ``target`` in rows matching ``condition``."""

    table: str
    column: str
    target: str
    condition: str = "true"


AUDITED_FOREIGN_KEYS = (
    ForeignKey("call_numbers", "record", "title"),
    ForeignKey("call_numbers", "owning_lib", "unit"),
    ForeignKey("copies", "call_number", "volume"),
    ForeignKey("copies", "circ_lib", "unit"),
    ForeignKey("copies", "location", "location"),
    ForeignKey("copies", "status", "status"),
    ForeignKey("circulations", "target_copy", "copy"),
    ForeignKey("circulations", "usr", "patron"),
    ForeignKey("circulations", "parent_circ", "loan"),
    ForeignKey("hold_requests", "requestor", "patron"),
    ForeignKey("hold_requests", "target", "title", "hold_type = 'T'"),
    ForeignKey("hold_requests", "target", "volume", "hold_type = 'V'"),
    ForeignKey("hold_requests", "target", "copy", "hold_type IN ('C', 'F', 'R')"),
    ForeignKey("hold_requests", "target", "piece", "hold_type = 'P'"),
    ForeignKey("hold_requests", "target", "edition group", "hold_type = 'M'"),
)


def broken_links(catalog: Catalog) -> DataFrame:
    """Find orphaned foreign keys, which drop or blank rows in feeds and reports. Soft-deleted rows are included."""
    target_ids = {
        "unit": catalog.units.select("id"),
        "location": catalog.codes("location").select("id"),
        "status": catalog.codes("status").select("id"),
        "title": catalog.bib_records.select("id"),
        "volume": catalog.call_numbers.select("id"),
        "copy": catalog.copies.select("id"),
        "patron": catalog.patrons.select("id"),
        "loan": catalog.circulations.select("id"),
        "piece": catalog.copies.select("piece").distinct(),
        "edition group": catalog.bib_records.select("metarecord").distinct(),
    }

    def find_orphans(fk: ForeignKey) -> DataFrame:
        child_rows = catalog.table(fk.table).filter(
            f"{fk.column} IS NOT NULL AND {fk.condition}"
        )
        fk_values = child_rows.selectExpr("id AS row_id", f"{fk.column} AS missing_id")
        return lookup_join(
            fk_values,
            target_ids[fk.target].toDF("missing_id"),
            "missing_id",
            "left_anti",
        ).selectExpr(
            f"'{fk.table}' AS table_name",
            f"'{fk.column}' AS column_name",
            "row_id",
            "missing_id",
        )

    return union_all(map(find_orphans, AUDITED_FOREIGN_KEYS))


def isbn_title_clusters(catalog: Catalog) -> DataFrame:
    """Cluster non-deleted titles that share an ISBN, directly or transitively, using the lowest id as the cluster id.

    Each title is linked only to the lowest id with the same ISBN, so the edge count is linear rather than quadratic
    in the number of records per ISBN.
    """
    titles = catalog.bib_records.filter("NOT deleted").withColumnRenamed("id", "bib_id")
    isbns = titles.select(
        "bib_id", F.explode(clean_isbns("simple_record.isbn")).alias("isbn")
    )
    shared_isbns = summarise(
        isbns, "isbn", low="min(bib_id)", titles="count(*)"
    ).filter("titles > 1")
    matches = salted_join(isbns, shared_isbns, "isbn", "inner", by="bib_id")
    edges = matches.filter("bib_id > low").selectExpr("bib_id AS high", "low")
    members = connected_components(edges).selectExpr(
        "node AS bib_id", "component AS cluster_id"
    )
    cluster_sizes = summarise(members, "cluster_id", cluster_size="count(*) + 1")
    roots = cluster_sizes.selectExpr("*", "cluster_id AS bib_id")
    duplicates = salted_join(
        members, cluster_sizes, "cluster_id", by="bib_id"
    ).unionByName(roots)
    return titles.join(duplicates, "bib_id", "left").selectExpr(
        "bib_id",
        "coalesce(cluster_id, bib_id) AS cluster_id",
        "coalesce(cluster_size, 1) AS cluster_size",
    )
