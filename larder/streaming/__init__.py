"""Incremental layers: landed lines to bronze, bronze to silver, silver to gold."""
