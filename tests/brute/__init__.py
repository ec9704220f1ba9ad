"""Brute-force reference implementations of the queries, in plain Python and sharing no code with the library.

Each public function here is named after a query and takes the input ``Tables``.
"""

from tests.brute import files, logs, quality, trips


def expected_rows(query_name, tables):
    """Return the expected rows for ``query_name``."""
    return list(
        next(
            getattr(module, query_name)
            for module in (files, logs, quality, trips)
            if hasattr(module, query_name)
        )(tables)
    )
