"""Explicit schemas for all input tables. Schema inference is never used.

Timestamps are wall-clock times without a time zone. Small child tables are nested as arrays in the parent row, oldest
entry first. All non-key columns are nullable, and any foreign key may reference a row that no longer exists.
"""

_ADDRESS_FIELDS = (
    "street1: string, street2: string, city: string, state: string, post_code: string"
)
_STAT_CATS_TYPE = "array<struct<category: string, entry: string>>"

LIBRARY_TABLES = {
    # The hierarchy of consortia, systems and branches.
    "org_units": f"""
        id bigint, parent_ou bigint, ou_type string, can_have_vols boolean, shortname string, name string,
        addresses array<struct<address_type: string, {_ADDRESS_FIELDS}>>""",
    # Small lookup tables (locations, statuses, workstations, funds and so on), keyed by kind and id.
    "lookups": """
        id bigint, kind string, name string, owning_lib bigint, circulate boolean, holdable boolean, category string,
        active boolean, max_children bigint""",
    # Titles, each with its MARCXML record and the summary record that the public catalogue displays.
    "bib_records": """
        id bigint, marc string, active boolean, deleted boolean, edit_date timestamp_ntz, tcn_source string,
        tcn_value string, metarecord bigint, item_type string, item_lang string,
        attrs array<struct<attr: string, value: string>>,
        simple_record struct<title: string, author: string, publisher: string, pubdate: string, isbn: array<string>>""",
    # Volumes: a title's call number at one library.
    "call_numbers": """
        id bigint, record bigint, owning_lib bigint, label string, prefix bigint, suffix bigint, deleted boolean,
        edit_date timestamp_ntz""",
    # Physical items.
    "copies": f"""
        id bigint, call_number bigint, barcode string, circ_lib bigint, location bigint, status bigint,
        circ_modifier string, circulate boolean, holdable boolean, deleted boolean, price decimal(8,2),
        floating bigint, create_date timestamp_ntz, edit_date timestamp_ntz, dummy_title string, dummy_author string,
        piece bigint, legacy_circ_count bigint, notes array<struct<title: string, value: string>>,
        stat_cats {_STAT_CATS_TYPE}""",
    "patrons": f"""
        id bigint, home_ou bigint, profile bigint, active boolean, deleted boolean, create_date timestamp_ntz,
        family_name string, first_given_name string, day_phone string, evening_phone string, email string,
        cards array<struct<barcode: string, active: boolean>>, addresses array<struct<{_ADDRESS_FIELDS}>>,
        stat_cats {_STAT_CATS_TYPE}, open_balances array<decimal(8,2)>""",
    # Loans. Aged loans are archived and no longer linked to a patron; the rest are live.
    "circulations": """
        id bigint, aged boolean, target_copy bigint, usr bigint, circ_lib bigint, workstation bigint,
        checkin_lib bigint, parent_circ bigint, xact_start timestamp_ntz, xact_finish timestamp_ntz,
        due_date timestamp_ntz, checkin_time timestamp_ntz, phone_renewal boolean, desk_renewal boolean,
        opac_renewal boolean""",
    # Holds. target is a polymorphic foreign key: hold_type determines what it references.
    "hold_requests": """
        id bigint, hold_type string, target bigint, current_copy bigint, requestor bigint, pickup_lib bigint,
        request_lib bigint, fulfillment_lib bigint, request_time timestamp_ntz, capture_time timestamp_ntz,
        fulfillment_time timestamp_ntz, cancel_time timestamp_ntz, frozen boolean""",
    # One row per copy ordered.
    "acq_details": """
        id bigint, lineitem_id bigint, purchase_order bigint, ordering_agency bigint, state string, bib_id bigint,
        owning_lib bigint, copy_id bigint, fund bigint""",
    # In-house uses, uncatalogued loans, transits and background jobs, keyed by kind and id.
    "action_events": """
        id bigint, kind string, event_time timestamp_ntz, org_unit bigint, dest bigint, copy_id bigint,
        hold_transit boolean, type_id bigint, state string, error_output bigint""",
}

SERVER_TABLES = {
    # Lines of the hourly log files; seq is a line's position in the archive.
    "log_lines": "seq bigint, family string, log_path string, line string",
    # Raw CPU, memory and process samples per host. May contain duplicates.
    "host_samples": "host string, ts timestamp_ntz, proc_stat string, meminfo string, processes array<string>",
}

SCHEMAS = LIBRARY_TABLES | SERVER_TABLES


def get_key_columns(table: str) -> tuple[str, ...]:
    """Return the primary key columns of a library table."""
    return ("kind", "id") if table in ("lookups", "action_events") else ("id",)
