"""DuckDB statements that state what some queries return, for testing them.

Each file is named for the query it describes and reads the tables as views
named after them.
"""

from __future__ import annotations

from importlib import resources


# Shared common table expressions a statement can include by name.
SHARED = ("archive_evaluated",)


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The SQL text of ``<name>.sql`` in this folder, shared parts filled in."""
    text = _read(name)
    for part in SHARED:
        token = "{" + part + "}"
        if token in text:
            text = text.replace(token, _read(part))
    return text
