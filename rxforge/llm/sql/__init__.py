"""DuckDB reference implementations of the corpus queries, where expressible in plain SQL."""

from pathlib import Path


def load_statement(name: str) -> str:
    return (Path(__file__).parent / f"{name}.sql").read_text(encoding="utf-8")
