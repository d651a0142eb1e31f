"""Brute-force Python reference implementations of the queries, sharing no code with the library.

An `@exact` function returns a query's expected rows. A `@judged` function validates the actual rows
instead, for queries where approximation or randomness allows more than one correct result.
"""

from functools import cache

import pyarrow.parquet as pq

EXACT_REFERENCES = {}
RESULT_VALIDATORS = {}


class Tables:
    """Loads and caches the tables of a data folder as lists of dictionaries."""

    def __init__(self, folder):
        self.folder = folder

    @cache
    def __getitem__(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()


def exact(function):
    EXACT_REFERENCES[function.__name__] = cache(lambda tables: list(function(tables)))
    return EXACT_REFERENCES[function.__name__]


def judged(function):
    RESULT_VALIDATORS[function.__name__] = function
    return function


def group_rows(rows, *columns):
    """Group rows by `columns`, keyed by a single value for one column or a tuple for several."""
    groups = {}
    for row in rows:
        key = tuple(row[name] for name in columns)
        groups.setdefault(key if len(columns) > 1 else key[0], []).append(row)
    return groups


def select_columns(row, columns):
    return {name: row[name] for name in columns.split()}


def non_null_values(rows, name):
    return [row[name] for row in rows if row[name] is not None]
