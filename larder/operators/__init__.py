"""Relational building blocks: filters, lineage, joins, aggregates, windows, maintenance, quality."""
