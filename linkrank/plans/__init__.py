"""End-to-end jobs and the catalogue of table-level queries."""
