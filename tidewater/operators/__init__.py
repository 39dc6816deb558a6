"""Relational building blocks: filters, ordering, aggregates, linkage, tables and sketches."""
