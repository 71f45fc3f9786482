"""Path expressions for the file tree, the raw zone and event files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw-zone layout: a source path ``data/<rest>`` lands at ``raw/<rest>``.
SOURCE_DATA_PREFIX = "data/"
RAW_ZONE_PREFIX = "raw/"


def target_path(path: Column, data_prefix: str = SOURCE_DATA_PREFIX,
                raw_prefix: str = RAW_ZONE_PREFIX) -> Column:
    """Raw-zone path of a source path: one leading ``data/`` removed, ``raw/`` prepended.

    Only a leading prefix is removed, so ``data/metadata/x.json`` lands at
    ``raw/metadata/x.json``.
    """
    stripped = F.when(path.startswith(data_prefix), F.substring(path, len(data_prefix) + 1, 1 << 30)) \
        .otherwise(path)
    return F.concat(F.lit(raw_prefix), stripped)


def source_url(path: Column, base_uri: str) -> Column:
    """Location of a listed file at the source: ``<base_uri>/<path>``."""
    return F.concat(F.lit(base_uri.rstrip("/") + "/"), path)


def file_name(path: Column) -> Column:
    """Last ``/``-separated segment of a path."""
    return F.element_at(F.split(path, "/"), -1)


def file_stem(path: Column) -> Column:
    """File name without its last extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*$", "")


def match_id_from_path(path: Column) -> Column:
    """Match id of an event file ``.../<match_id>.json``: its integer stem."""
    return file_stem(path).try_cast("bigint")


def parent_folder(path: Column) -> Column:
    """Path up to its last ``/`` (empty text for top-level entries)."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def is_selected_json(type_col: Column, path: Column, prefix: str = "data") -> Column:
    """Listing entries the sync takes: blobs under a plain text prefix ending in ``.json``.

    The prefix test is a plain, case-sensitive string prefix, so with prefix
    ``data`` the entry ``database/x.json`` is selected too; ``.JSON`` is not.
    """
    return (type_col == F.lit("blob")) & path.startswith(prefix) & path.endswith(".json")
