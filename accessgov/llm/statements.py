"""Reference queries in plain DuckDB SQL that reproduce all or part of some jobs' output. Not designed to scale."""

from importlib.resources import files


def _load_sql(name: str) -> str:
    return files(__package__).joinpath(f"sql/{name}.sql").read_text()


NEAREST_VECTORS = _load_sql("nearest_vectors")
ARCHIVED_PAGES = _load_sql("archived_pages")
RULED_URLS = _load_sql("ruled_urls")
MIX_TARGETS = _load_sql("mix_targets")
