"""Reference SQL that states what a job returns, for checking it with DuckDB.

Each ``sql/<job>.sql`` file is one DuckDB query over the stored tables
(registered as views under their table names). ``{play_lines}`` inside a
file stands for the shared common table expressions in
``sql/_play_lines.sql`` (good lines, ratings within the split, hash buckets)
and ``{content_rows}`` for those in ``sql/_content_rows.sql`` (clustered
rows and the content-filling lookups), ``{song_vectors}`` for one vector
per song and all song pairs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    text = (SQL_DIR / f"{name}.sql").read_text()
    for part in ("play_lines", "content_rows", "song_vectors"):
        token = "{" + part + "}"
        if token in text:
            text = text.replace(token, (SQL_DIR / f"_{part}.sql").read_text().strip())
    return text


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
