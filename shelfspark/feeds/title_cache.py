"""Incremental cache of an organisation's titles feed, so each run parses only new and edited records.

Each cache version consists of a *base* table, shared across versions, and a delta of rows changed since the base was
written. A refresh writes only the delta, until it grows large enough that compacting into a new base makes reads cheaper.

By default, stale titles are found by a full comparison of cached and circulating titles. If the cache is up to date
for an earlier snapshot, the candidates are limited to titles affected by later change sets or by org units and shelving
locations that have started lending. Only those titles are then shuffled.
"""

import hashlib
import json
from collections.abc import Collection, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.dates import timestamp_literal
from shelfspark.operators.copies import DEFAULT_EXCLUDED_MODIFIERS
from shelfspark.operators.scope import Scope
from shelfspark.operators.sieve import bloom_filter_join
from shelfspark.operators.tables import empty_table, union_all
from shelfspark.operators.titles import circulating_titles, title_metadata
from shelfspark.sources.catalog import Catalog
from shelfspark.sources.changes import ChangeSet
from shelfspark.storage import files
from shelfspark.storage.scratch import (
    materialise,
    materialise_with_metrics,
    write_with_metrics,
)
from shelfspark.storage.sizes import broadcast_if_small
from shelfspark.storage.versions import is_complete, find_latest_version, new_version

CACHE_SCHEMA = """
    biblio_id bigint, eans string, material_type string, title string, author string, series string, pub_date string,
    publisher_supplier string, price string, last_update timestamp_ntz"""
# Compact into a new base once the accumulated changes exceed this fraction of the current base's row count.
CHANGES_PER_BASE = 0.2
# Fall back to a full comparison when the cache is more than this many change sets behind.
MAX_CHANGE_SETS = 31

_SOURCE_TABLES = {"bib_records", "call_numbers", "copies"}
_MARKER_SCHEMA = "biblio_id bigint, named_by string, place bigint"


class _Manifest(NamedTuple):
    """Cache version metadata: the version containing the base, the base's row count, and the change count since."""

    base: str = ""
    titles: int = 0
    changes: int = 0


def read_title_cache(spark: SparkSession, scope: Scope, folder: str) -> DataFrame:
    """Read the organisation's cached titles as of the last completed refresh. Empty before the first refresh."""
    _, base, changes = _stored(spark, _cache_path(scope, folder))
    return _apply_changes(base, changes)


def refresh_title_cache(
    catalog: Catalog,
    scope: Scope,
    folder: str,
    now: datetime,
    excluded_modifiers: Collection[str] = DEFAULT_EXCLUDED_MODIFIERS,
    change_set: ChangeSet | None = None,
) -> DataFrame:
    """Refresh the organisation's cache and return its rows with the ``outcome`` of this refresh.

    Deleted titles are evicted. Circulating titles that are then missing are ``added``, titles edited since their
    ``last_update`` are ``refreshed``, and both get ``last_update = now``. All others are ``kept`` without parsing their
    record, even if they no longer have copies. The result is written as a new version, so an interrupted refresh
    leaves the previous one in use. No version is written if nothing changed.

    ``change_set`` is an optimisation and does not affect the result. It is ignored unless it and its stored
    predecessors form a chain from a snapshot the cache is up to date for to the catalog's snapshot.
    """
    spark = catalog.spark
    cache_path = _cache_path(scope, folder)
    manifest, base, changes = _stored(spark, cache_path)
    cached = _apply_changes(base, changes)
    source, cached_to_check = catalog, cached
    if (
        change_set
        and (
            candidates := _find_refresh_candidates(
                catalog, scope, cache_path, excluded_modifiers, change_set
            )
        )
        is not None
    ):
        source = _filter_catalog_by_titles(catalog, candidates)
        cached_to_check = _join_on_biblio_id(cached, candidates, "left_semi")
    # Materialise the ids so their size is known: a day's changes can be broadcast without shuffling the large records.
    stale, counts = materialise_with_metrics(
        _find_stale_titles(
            source,
            cached_to_check,
            circulating_titles(source, scope, excluded_modifiers),
        ),
        "titles-due",
        titles="count(*)",
        certain=f"count_if(outcome = 'removed' OR last_update IS DISTINCT FROM {timestamp_literal(now)})",
    )
    should_compact = (
        manifest.changes + counts["titles"] > CHANGES_PER_BASE * manifest.titles
    )
    upsert_ids = stale.filter("outcome <> 'removed'").selectExpr("biblio_id AS bib_id")
    upserts = title_metadata(
        catalog, upsert_ids, few=2 * counts["titles"] < manifest.titles
    ).selectExpr(
        "bib_id AS biblio_id",
        "* EXCEPT (bib_id)",
        f"{timestamp_literal(now)} AS last_update",
    )
    # Stale titles can already have this run's timestamp only on a rerun, when their values are probably unchanged too.
    if counts["certain"] or (
        counts["titles"]
        and not upserts.exceptAll(
            _join_on_biblio_id(cached, stale, "left_semi")
        ).isEmpty()
    ):
        updates = upserts.unionByName(
            stale.filter("outcome = 'removed'").select("biblio_id"),
            allowMissingColumns=True,
        )
        changes = (
            updates
            if changes is None
            else _join_on_biblio_id(changes, stale, "left_anti").unionByName(updates)
        )
        with new_version(spark, cache_path) as version:
            if should_compact:
                titles = _join_on_biblio_id(cached, stale, "left_anti").unionByName(
                    upserts
                )
                count = write_with_metrics(
                    titles, f"{version}/titles", titles="count(*)"
                )["titles"]
                manifest = _Manifest(version.rpartition("/")[2], count)
            else:
                changes.write.parquet(f"{version}/changes")
                manifest = manifest._replace(
                    changes=manifest.changes + counts["titles"]
                )
            files.create_text_file(
                spark, f"{version}/manifest.json", json.dumps(manifest._asdict())
            )
        cached = read_title_cache(spark, scope, folder)
    if catalog.location and is_complete(spark, catalog.location):
        _write_marker(
            catalog,
            scope,
            _marker_path(spark, cache_path, catalog.location, excluded_modifiers),
            stale,
            now,
        )
    outcomes = broadcast_if_small(stale.select("biblio_id", "outcome"))
    return cached.join(outcomes, "biblio_id", "left").fillna({"outcome": "kept"})


def _find_stale_titles(
    catalog: Catalog, cached: DataFrame, circulating: DataFrame
) -> DataFrame:
    """Return the ``biblio_id``, ``outcome`` and current ``last_update`` of each title to add, refresh or remove."""
    circulating_ids = circulating.selectExpr("bib_id AS biblio_id", "true AS wanted")
    records = catalog.bib_records.selectExpr("id AS biblio_id", "deleted", "edit_date")
    outcome_expr = """CASE WHEN last_update IS NULL OR deleted THEN if(wanted, 'added', 'removed')
        WHEN last_update < edit_date THEN 'refreshed' END AS outcome"""
    cached_records = cached.select("biblio_id", "last_update").join(
        records, "biblio_id", "left"
    )
    outcomes = cached_records.join(circulating_ids, "biblio_id", "full").selectExpr(
        "biblio_id", outcome_expr, "last_update"
    )
    return outcomes.filter("outcome IS NOT NULL")


def _marker_path(
    spark: SparkSession, home: str, snapshot: str, excluded_modifiers: Collection[str]
) -> str:
    """Return the path of the marker table that flags the latest cache version as up to date for ``snapshot``."""
    version = (find_latest_version(spark, home) or "").rpartition("/")[2]
    marker_key = json.dumps(
        [version, files.qualify_path(spark, snapshot), sorted(excluded_modifiers)]
    )
    return f"{home}/current/{hashlib.sha256(marker_key.encode()).hexdigest()}"


def _write_marker(
    catalog: Catalog, scope: Scope, marker_path: str, due: DataFrame, now: datetime
) -> None:
    """Write a marker listing the lending locations and the titles that remain stale (deleted or edited after ``now``)."""
    if files.exists(catalog.spark, marker_path):
        return
    still_stale = catalog.bib_records.filter(
        f"deleted OR edit_date > {timestamp_literal(now)}"
    ).selectExpr("id AS biblio_id")
    marker = _join_on_biblio_id(still_stale, due, "left_semi").unionByName(
        _get_lending_locations(catalog, scope), allowMissingColumns=True
    )
    with files.working_folder(
        catalog.spark, marker_path.rpartition("/")[0]
    ) as staging_dir:
        marker.write.parquet(f"{staging_dir}/titles")
        files.publish(catalog.spark, f"{staging_dir}/titles", marker_path)


def _get_lending_locations(catalog: Catalog, scope: Scope) -> DataFrame:
    """Return the ids of lending org units and shelving locations; ``named_by`` is the join column in ``copies``."""
    units = scope.restrict(catalog.org_units, "id")
    shelves = catalog.lookups.filter("kind = 'location' AND circulate")
    locations = {"circ_lib": units, "location": shelves}
    return union_all(
        df.selectExpr(f"'{column}' AS named_by", "id AS place")
        for column, df in locations.items()
    )


def _find_refresh_candidates(
    catalog: Catalog,
    scope: Scope,
    home: str,
    excluded_modifiers: Collection[str],
    latest: ChangeSet,
) -> DataFrame | None:
    """Return titles that may have gone stale since the cache was last up to date, or ``None`` if all must be checked."""
    spark, pending_change_sets = catalog.spark, []
    if (
        not catalog.location
        or files.qualify_path(spark, catalog.location) != latest.new
    ):
        return None
    for change_set in latest.history(MAX_CHANGE_SETS):
        if not _SOURCE_TABLES <= change_set.counts.keys():
            break
        pending_change_sets.append(change_set)
        if files.exists(
            spark,
            marker_path := _marker_path(
                spark, home, change_set.old, excluded_modifiers
            ),
        ):
            return _find_affected_titles(
                catalog,
                scope,
                spark.read.schema(_MARKER_SCHEMA).parquet(marker_path),
                pending_change_sets,
            )
    return None


def _find_affected_titles(
    catalog: Catalog, scope: Scope, marker: DataFrame, change_sets: Sequence[ChangeSet]
) -> DataFrame:
    """Materialise the ids of titles that remained stale, have a changed row, or have a copy at a new lending location.

    Locations that have stopped lending are ignored, because a title stays cached when it no longer has copies.
    """

    def get_changed_keys(table: str, column: str) -> DataFrame:
        return union_all(
            change_set.rows(table).select(column) for change_set in change_sets
        )

    volume_ids = get_changed_keys("copies", "call_number")
    new_locations = _get_lending_locations(catalog, scope).join(
        marker, ["named_by", "place"], "left_anti"
    )
    for (column,) in new_locations.select("named_by").distinct().collect():
        location_ids = new_locations.filter(f"named_by = '{column}'").selectExpr(
            f"place AS {column}"
        )
        volume_ids = volume_ids.union(
            bloom_filter_join(catalog.copies, location_ids, column, "left_semi").select(
                "call_number"
            )
        )
    volumes = materialise(volume_ids.toDF("id").distinct(), "volumes-touched")
    affected_ids = [
        marker.select("biblio_id"),
        get_changed_keys("bib_records", "id"),
        get_changed_keys("call_numbers", "record"),
        bloom_filter_join(catalog.call_numbers, volumes, "id", "left_semi").select(
            "record"
        ),
    ]
    return materialise(
        union_all(ids.toDF("biblio_id") for ids in affected_ids).dropna().distinct(),
        "titles-touched",
    )


def _filter_catalog_by_titles(catalog: Catalog, titles: DataFrame) -> Catalog:
    """Return the catalog with its records, volumes and copies filtered to the given titles."""
    records = bloom_filter_join(
        catalog.bib_records, titles.toDF("id"), "id", "left_semi"
    )
    volumes = materialise(
        bloom_filter_join(
            catalog.call_numbers, titles.toDF("record"), "record", "left_semi"
        ),
        "volumes",
    )
    copies = bloom_filter_join(
        catalog.copies,
        volumes.selectExpr("id AS call_number"),
        "call_number",
        "left_semi",
    )
    return catalog.with_tables(bib_records=records, call_numbers=volumes, copies=copies)


def _stored(
    spark: SparkSession, home: str
) -> tuple[_Manifest, DataFrame, DataFrame | None]:
    """Load the latest complete version's manifest, base and changes. A version with no manifest is read as a base."""
    version = find_latest_version(spark, home)
    read_parquet = spark.read.schema(CACHE_SCHEMA).parquet
    if version is None:
        return _Manifest(), empty_table(spark, CACHE_SCHEMA), None
    if not files.exists(spark, f"{version}/manifest.json"):
        return _Manifest(), read_parquet(version), None
    manifest = _Manifest(
        **json.loads(files.read_text(spark, f"{version}/manifest.json"))
    )
    return (
        manifest,
        read_parquet(f"{home}/{manifest.base}/titles"),
        read_parquet(f"{version}/changes") if manifest.changes else None,
    )


def _apply_changes(base: DataFrame, changes: DataFrame | None) -> DataFrame:
    """Merge the changes into the base. A change with a null ``last_update`` is a tombstone for a removed title."""
    if changes is None:
        return base
    return _join_on_biblio_id(base, changes, "left_anti").unionByName(
        changes.filter("last_update IS NOT NULL")
    )


def _join_on_biblio_id(titles: DataFrame, other: DataFrame, how: str) -> DataFrame:
    return bloom_filter_join(titles, other.select("biblio_id"), "biblio_id", how)


def _cache_path(scope: Scope, folder: str) -> str:
    return f"{folder}/unit-{scope.root}"
