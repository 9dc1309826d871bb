"""Apply URL allow and block rules across redirects and canonical links, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from artloom.operators.components import connected_components
from artloom.operators.skew import skew_join
from artloom.sources.tables import materialize

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_TRACKING_PARAMETER = r"^(utm_[a-z]+|gclid|fbclid)(=|$)"
# Comments and scripts also match, with an empty capture group, so that tags inside them are skipped.
_LINK_OR_META = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*))"
)
_CANONICAL = r"""(?is)^link(?=\s).*\srel\s*=\s*["']?canonical\b"""
_REFRESH = r"""(?is)^meta(?=\s).*\shttp-equiv\s*=\s*["']?refresh\b"""
_HREF = r"""(?i)\shref\s*=\s*["']?\s*([^"'\s]+)"""
_REFRESH_TARGET = r"""(?i)[;,]\s*url\s*=\s*["']?([^"'\s]+)"""


def create_rules_df(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create the rules DataFrame for ``filter_urls`` from a short list of (action, host, path) tuples."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    rows = rows.cast("array<struct<action: string, host: string, path: string>>")
    return spark.range(1, numPartitions=1).select(F.inline(rows))


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return each page's ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_by``.

    A rule (``action``, ``host``, ``path``) matches URLs on its host or any subdomain whose path starts with the rule's
    path. The longest matching rule determines the verdict, ``allow`` or ``block``.

    URLs are aliases if they are transitively linked by canonical links or refresh tags in ``html``, or by the
    ``source`` and ``target`` of ``redirects``. Scheme, fragment and tracking parameters are ignored.
    ``alias_group`` is the smallest alias. A page with no matching rule is blocked if any alias is blocked, crawled or
    not, and ``blocked_by`` is the smallest such alias; otherwise it is allowed. A page's own allow rule always
    overrides a blocked alias.

    A URL that is null or lacks ``://`` has an empty host and path, no rule and no alias, and is allowed. Null or
    empty HTML has no links, and long HTML is not truncated. Ties in rule length go to the longer host, then to
    allow. Rules without a host or a known action are ignored, and a null path matches every path. Every input row
    produces an output row, and empty input produces empty output. Other columns are ignored.
    """
    page_links = pages.select(
        "page_id", "url", _extract_alias_targets(F.col("html")).alias("targets")
    )
    page_links = materialize(page_links, "page-links")
    links = page_links.select(
        F.col("url").alias("source"), F.explode("targets").alias("target")
    )
    if redirects is not None:
        links = links.union(redirects.select("source", "target"))
    links = links.withColumn("target", _resolve_url(F.col("source"), F.col("target")))
    edges = links.select(
        _normalize_url(F.col("source")).alias("a"),
        _normalize_url(F.col("target")).alias("b"),
    )

    aliases = connected_components(edges).toDF("alias", "alias_group")
    aliases = materialize(
        aliases.withColumn("url", F.concat(F.lit("://"), "alias")), "url-aliases"
    )
    blocked = _match_rules(aliases, rules).filter("action = 'block'")
    blocked = blocked.groupBy("alias_group").agg(F.min("alias").alias("blocked_by"))
    alias_groups = skew_join(aliases.drop("url"), blocked, "alias_group", "left")

    pages_with_rules = _match_rules(
        page_links.select("page_id", "url"), rules
    ).withColumn("alias", _normalize_url(F.col("url")))
    return skew_join(pages_with_rules, alias_groups, "alias", "left").selectExpr(
        "page_id",
        "host",
        "path",
        "rule",
        "coalesce(action, if(blocked_by IS NULL, 'allow', 'block')) AS verdict",
        "coalesce(alias_group, alias) AS alias_group",
        "if(action IS NULL, blocked_by, NULL) AS blocked_by",
    )


def _match_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the ``host`` and ``path`` of ``url``, and the best-matching ``rule`` and its ``action``.

    The rules table may contain millions of rows.
    """
    rules = rules.filter("action IN ('allow', 'block') AND host != ''").select(
        _ascii_lower(F.col("host")).alias("domain"),
        F.coalesce("path", F.lit("")).alias("prefix"),
        "action",
    )
    df = df.withColumns(
        {"host": _extract_host(F.col("url")), "path": _path(F.col("url"))}
    )
    domains = "transform(sequence(1, size(split(host, '[.]'))), labels -> substring_index(host, '.', -labels))"
    precedence = "struct(length(domain || prefix), length(domain), action = 'allow', domain || prefix AS rule, action)"
    best_matches = (
        df.select("host", "path", F.explode(F.expr(domains)).alias("domain"))
        .join(rules, "domain")
        .filter(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.expr(f"max({precedence}) AS winner"))
        .select("host", "path", "winner.rule", "winner.action")
    )
    return skew_join(df, best_matches, ["host", "path"], "left")


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _extract_host(url: Column) -> Column:
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 1))


def _path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_AND_PATH, 2)


def _normalize_url(url: Column) -> Column:
    """Normalize a URL to its host, path and non-tracking query parameters. Return null if it has no host."""
    parameters = F.split(F.regexp_extract(url, r"://[^?#]*\?([^#]*)", 1), "&")
    query = F.array_join(
        F.filter(
            parameters, lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER)
        ),
        "&",
    )
    host_and_path = F.concat(
        _extract_host(url), F.coalesce(F.nullif(_path(url), F.lit("")), F.lit("/"))
    )
    return F.when(
        _extract_host(url) != "",
        F.concat_ws("?", host_and_path, F.nullif(query, F.lit(""))),
    )


def _extract_alias_targets(html: Column) -> Column:
    def extract_target(tag: Column) -> Column:
        url = F.when(tag.rlike(_CANONICAL), F.regexp_extract(tag, _HREF, 1))
        url = url.when(tag.rlike(_REFRESH), F.regexp_extract(tag, _REFRESH_TARGET, 1))
        return F.replace(url, F.lit("&amp;"), F.lit("&"))

    targets = F.transform(
        F.regexp_extract_all(html, F.lit(_LINK_OR_META), 1), extract_target
    )
    return F.array_distinct(F.filter(targets, lambda url: url != ""))


def _resolve_url(base: Column, reference: Column) -> Column:
    """Resolve ``reference`` against the ``base`` URL (RFC 3986, section 5.2)."""
    reference_path, suffix = F.regexp_extract(
        reference, r"^[^?#]*", 0
    ), F.regexp_replace(reference, r"^[^?#]*", "")
    path = (
        F.when(reference_path == "", _path(base))
        .when(reference_path.startswith("/"), reference_path)
        .otherwise(
            F.concat(
                F.regexp_replace(_path(base), "/[^/]*$", ""), F.lit("/"), reference_path
            )
        )
    )
    segments = F.aggregate(
        F.split(F.substr(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), F.lit(2)), "/"),
        F.lit([]).cast("array<string>"),
        lambda acc, segment: F.when(segment == ".", acc)
        .when(segment == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.concat(acc, F.array(segment))),
    )
    return (
        F.when(reference.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), reference)
        .when(reference.startswith("//"), F.concat(F.lit(":"), reference))
        .when(reference.startswith("#"), base)
        .otherwise(
            F.concat(
                F.lit("://"),
                _extract_host(base),
                F.lit("/"),
                F.array_join(segments, "/"),
                suffix,
            )
        )
    )
