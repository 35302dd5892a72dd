"""Reference SQL (DuckDB dialect) kept beside the code it states, as ``*.sql`` files.

Each file is named for what it computes and reads the stored tables as views under their
own names.  The test suite runs the Spark query and the SQL on the same tables and
compares the rows.
"""

from __future__ import annotations

import os

_ROOT = os.path.dirname(os.path.abspath(__file__))


def sql_files() -> dict[str, str]:
    """name -> path of every reference SQL file in the package."""
    out = {}
    for dirpath, _dirs, files in os.walk(_ROOT):
        for f in files:
            if f.endswith(".sql"):
                out[f[:-4]] = os.path.join(dirpath, f)
    return dict(sorted(out.items()))


def load_all() -> dict[str, str]:
    result = {}
    for name, path in sql_files().items():
        with open(path, encoding="utf-8") as fh:
            result[name] = fh.read()
    return result
