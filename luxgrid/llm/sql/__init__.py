"""DuckDB statements that state what some of the jobs return, over views named after the tables."""

from pathlib import Path

_HERE = Path(__file__).parent

NEAREST_EMBEDDINGS_SQL = (_HERE / "nearest_embeddings.sql").read_text(encoding="utf-8")
