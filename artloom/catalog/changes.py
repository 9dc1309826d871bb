"""Detect changes between two catalog exports that affect downloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.catalog.selection import IIIF_URL_SUFFIX, METADATA_DEFAULTS, plan_download
from artloom.catalog.tables import Catalog


def diff_catalogs(old: Catalog, new: Catalog) -> DataFrame:
    """Return one row per changed fetchable image, with its old and new URL, artist and title.

    ``change`` is the first match among added, removed, moved (URL changed) and redescribed (metadata changed).
    """

    def build_snapshot(catalog: Catalog, side: str) -> DataFrame:
        base_url = F.expr(f"left(url, length(url) - {len(IIIF_URL_SUFFIX)}) AS iiifurl")
        return plan_download(catalog).select(
            "uuid", F.struct(base_url, *METADATA_DEFAULTS).alias(side)
        )

    changed = (
        build_snapshot(old, "old")
        .join(build_snapshot(new, "new"), "uuid", "full")
        .filter("NOT old <=> new")
    )
    return changed.selectExpr(
        "uuid",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
            WHEN old.iiifurl != new.iiifurl THEN 'moved' ELSE 'redescribed' END AS change""",
        *(
            f"{side}.{name} AS {side}_{name}"
            for name in ("iiifurl", "artist", "title")
            for side in ("old", "new")
        ),
    )
