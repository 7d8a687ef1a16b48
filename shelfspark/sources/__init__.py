"""File and database readers for the library tables and server logs."""
