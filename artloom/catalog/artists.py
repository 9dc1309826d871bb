"""Artist search, ranking and credit lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from artloom.catalog.tables import artist_links
from artloom.functions.numbers import coalesce_zero
from artloom.functions.text import matches_any, coalesce_text
from artloom.operators.components import connected_components
from artloom.operators.ranking import with_row_number, top_rows
from artloom.operators.skew import skew_join
from artloom.operators.summaries import with_group_stats
from artloom.sources.scratch import checkpoint

UNKNOWN_PLACEHOLDER = "?"
LINKS_PER_BUCKET = 1 << 20


def filter_by_name(
    constituents: DataFrame, patterns: Sequence[str], literal: bool = False
) -> DataFrame:
    """Return constituents whose name matches any of ``patterns`` (case-insensitive), or all if none are given."""
    return constituents.filter(matches_any("preferreddisplayname", patterns, literal))


def count_matched_names(
    constituents: DataFrame, patterns: Sequence[str], literal: bool = False
) -> DataFrame:
    """Count the ``constituents`` for each distinct ``name`` that matches the patterns."""
    names = (
        filter_by_name(constituents, patterns, literal)
        .selectExpr("preferreddisplayname AS name")
        .dropna()
    )
    return names.groupBy("name").agg(F.count("*").alias("constituents"))


def filter_collection_artists(constituents: DataFrame) -> DataFrame:
    """Return the constituents flagged as collection artists."""
    return constituents.filter("artistofngaobject = 1")


def works_count(links: DataFrame) -> DataFrame:
    """Count the artist credits per constituent, including duplicate links."""
    credits = artist_links(links).filter("constituentid IS NOT NULL")
    return credits.groupBy("constituentid").agg(F.count("*").alias("works_count"))


def find_artists(
    constituents: DataFrame, terms: Sequence[str], literal: bool = False
) -> DataFrame:
    """Return one row per search ``term`` and matching collection artist. An empty term matches every artist."""
    term_matches = [
        F.when(
            matches_any("preferreddisplayname", [term] if term else [], literal), term
        )
        for term in dict.fromkeys(terms)
    ]
    return filter_collection_artists(constituents).select(
        F.explode(F.array_compact(F.array(*term_matches).cast("array<string>"))).alias(
            "term"
        ),
        "constituentid",
        F.col("preferreddisplayname").alias("name"),
        coalesce_text("displaydate", UNKNOWN_PLACEHOLDER).alias("dates"),
        coalesce_text("nationality", UNKNOWN_PLACEHOLDER).alias("nationality"),
    )


def search_artists(
    constituents: DataFrame,
    links: DataFrame,
    terms: Sequence[str],
    literal: bool = False,
) -> DataFrame:
    """Return the ``find_artists`` results with each artist's ``works_count`` and ``rank`` by that count per term."""
    matches = find_artists(constituents, terms, literal)
    with_counts = matches.join(works_count(links), "constituentid", "left")
    with_counts = with_counts.select(
        *matches.columns, coalesce_zero("works_count").alias("works_count")
    )
    return with_row_number(
        with_counts, [F.desc("works_count"), "constituentid"], "rank", within=["term"]
    )


def get_top_artists(
    constituents: DataFrame, links: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the constituents with the most artist credits, whether or not they are flagged as artists."""
    with_counts = constituents.join(works_count(links), "constituentid")
    return top_rows(
        with_counts, [F.desc("works_count"), "constituentid"], limit
    ).select(
        "rank",
        "constituentid",
        F.col("preferreddisplayname").alias("name"),
        coalesce_text("displaydate", UNKNOWN_PLACEHOLDER).alias("dates"),
        "works_count",
    )


def join_artist_names(links: DataFrame, constituents: DataFrame) -> DataFrame:
    """The artist links to existing constituents, with their ``preferreddisplayname``, which may be null."""
    return skew_join(
        artist_links(links),
        constituents.select("constituentid", "preferreddisplayname"),
        "constituentid",
    )


def build_artist_credits(links: DataFrame, constituents: DataFrame) -> DataFrame:
    """Build each work's credit line (artist names in link order, including duplicates) and count its names.

    Names are first sorted and concatenated in fixed-size buckets of the unique ``link_order``. This bounds the group
    size and spreads a heavily linked work across tasks. The final aggregation only merges the partial strings.
    """
    named_links = join_artist_names(links, constituents).filter(
        "objectid IS NOT NULL AND preferreddisplayname IS NOT NULL"
    )
    partial_credits = named_links.groupBy(
        "objectid", F.expr(f"link_order DIV {LINKS_PER_BUCKET} AS piece")
    ).agg(
        F.expr(
            "listagg(preferreddisplayname, ', ') WITHIN GROUP (ORDER BY link_order) AS names"
        ),
        F.expr("count(*) AS n_names"),
    )
    return partial_credits.groupBy("objectid").agg(
        F.expr("listagg(names, ', ') WITHIN GROUP (ORDER BY piece) AS artist"),
        F.expr("sum(n_names) AS n_names"),
    )


def find_artist_components(links: DataFrame) -> DataFrame:
    """Return the id and size of each artist's connected component in the graph of joint credits.

    Each artist of a work is connected to that work's artist with the smallest id. This yields the same components as
    connecting every pair, with only one edge per link.
    """
    credits = artist_links(links).select("objectid", "constituentid").dropna()
    edges = with_group_stats(credits, ["objectid"], F.min("constituentid").alias("b"))
    components = checkpoint(
        connected_components(edges.withColumnRenamed("constituentid", "a"))
    )
    components_with_size = with_group_stats(
        components, ["component"], F.count("*").alias("members")
    )
    artists = credits.selectExpr("constituentid AS node").distinct()
    return artists.join(components_with_size, "node", "left").selectExpr(
        "node AS constituentid",
        "coalesce(component, node) AS circle_id",
        "coalesce(members, 1) AS circle_size",
    )
