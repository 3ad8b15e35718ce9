"""Reusable DataFrame operators: joins, measures, layouts, sequences, graphs."""
