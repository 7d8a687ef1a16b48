"""DataFrame operators shared by feeds, reports and analyses.

All operators use the same join key names: ``copy_id``, ``volume_id``, ``bib_id`` (a title) and ``patron_id``.
"""
