"""Readers for the raw match tables, delimited text, and the bucketed store."""

from starlayout.sources.match_tables import MatchTables, read_match_tables, read_table
from starlayout.sources.bucketed import BucketedStore, match_store
from starlayout.sources.csv import read_csv, write_csv

__all__ = [
    "MatchTables",
    "read_match_tables",
    "read_table",
    "BucketedStore",
    "match_store",
    "read_csv",
    "write_csv",
]
