"""Data quality reports for the sources and star schema, and a quality gate for releases."""
