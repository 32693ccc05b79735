"""Each exact query stated a second time, as plain DuckDB SQL that the tests compare it with.

A statement reads the source tables by their names, and may read other statements by their file names.
"""

import re
from importlib.resources import files


def statement_names() -> set[str]:
    return {
        file.name.removesuffix(".sql")
        for file in files(__name__).iterdir()
        if file.name.endswith(".sql")
    }


def statement(name: str) -> str:
    """A statement, complete with those that it builds on."""
    return with_dependency_ctes(f"SELECT * FROM {name}")


def with_dependency_ctes(query: str) -> str:
    """Put the statements that a query reads in front of it, as common table expressions."""
    known, needed = statement_names(), {}

    def include(text: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", text):
            if name in known and name not in needed:
                body = (files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
                include(body)
                needed[name] = f"{name} AS (\n{body})"

    include(query)
    return (
        "WITH "
        + ",\n".join([*needed.values(), f"result AS (\n{query}\n)"])
        + "\nSELECT * FROM result"
    )
