"""DuckDB SQL reference queries for the corpus jobs that produce exact results.

The tests validate the jobs against these queries, which are not meant to run at scale. They read
the stored tables through views of the same names.
"""

from importlib.resources import files


def _load_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


ARCHIVED_PAGES = _load_sql("archived_pages")
DUPLICATE_GROUPS = _load_sql("duplicate_groups")

# These two return only the columns that do not depend on job-specific rules or templates.
LICENSE_MENTIONS = _load_sql("license_mentions")
TEXT_METRICS = _load_sql("text_measures")
