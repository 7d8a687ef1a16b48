"""Standard staff reports.

All reports follow the same conventions:

- A list filter set to ``None`` matches all values. Library filters do not include descendant org units.
- Rows are grouped by display name, so libraries, shelving locations or workstations with the same name are merged.
- List reports deduplicate their rows.
- Soft-deleted records are included unless a report says otherwise. Only live loans are included.
"""
