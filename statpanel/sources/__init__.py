"""Readers: input tables with explicit schemas, CSV extracts, HTML pages,
statement texts and ragged sheet rows."""
