"""Reference SQL (DuckDB) for the jobs, used by the tests as brute-force oracles.

Each query's SQL is the shared store prelude (cleaning, calendar, spine and
every feature as a range join) followed by that query's final SELECT. The
SQL reads the raw tables registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def store_query(final_select: str) -> str:
    """The store prelude followed by ``final_select``."""
    return _read("store_prelude") + "\n" + final_select


def _blocks(name: str) -> dict[str, str]:
    out = {}
    for block in _read(name).split("-- name: ")[1:]:
        query, _, body = block.partition("\n")
        out[query.strip()] = body.strip()
    return out


def reference_sql() -> dict[str, str]:
    """Reference SQL per job name."""
    out = {name: store_query(body) for name, body in _blocks("store_queries").items()}
    model = _read("model_prelude")
    for name, body in _blocks("model_queries").items():
        out[name] = store_query(model + "\n" + body)
    return out
