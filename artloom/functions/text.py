"""Text expressions for whitespace, name patterns, labels and prompt templates."""

from collections.abc import Iterable, Sequence
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def sql_text(text: str) -> str:
    """Return ``text`` as a SQL literal, hex-encoded so it is safe regardless of content or parser settings."""
    return f"string(X'{text.encode().hex()}')"


def string_array(values: Iterable[str]) -> Column:
    """Build a literal of type ``array<string>``, even if ``values`` is empty."""
    return F.expr(f"CAST(array({', '.join(map(sql_text, values))}) AS array<string>)")


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. SQL's ``trim`` only removes spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def matches_any(
    text: Column | str, patterns: Sequence[str], literal: bool = False
) -> Column:
    """Check whether ``text`` contains a match for any of the Java regexes, using Unicode case-insensitive matching.

    Null text matches no pattern, but an empty pattern list matches every row. If ``literal`` is true, the patterns
    are treated as plain text.
    """
    if not patterns:
        return F.lit(True)
    if literal:
        patterns = [
            r"\Q" + pattern.replace(r"\E", r"\E\\E\Q") + r"\E" for pattern in patterns
        ]
    return F.rlike(
        text, F.lit("(?iu)" + "|".join(f"(?:{pattern})" for pattern in patterns))
    )


def coalesce_text(text: Column | str, placeholder: str) -> Column:
    return F.coalesce(text, F.lit(placeholder))


def file_stem(path: Column | str) -> Column:
    """Return the file name without its directory or final extension."""
    return F.regexp_replace(F.substring_index(path, "/", -1), r"\.[^.]*\z", "")


def short_name(name: Column | str) -> Column:
    """Shorten a name of three or more words to its last word for chart labels. Shorter names are unchanged."""
    words = F.regexp_extract_all(name, F.lit(r"\P{IsWhite_Space}+"), 0)
    return F.coalesce(F.when(F.size(words) > 2, F.element_at(words, -1)), name)


def to_safe_filename(name: Column | str) -> Column:
    """Replace spaces with underscores and remove commas, for use in file names."""
    return F.translate(name, " ,", "_")


def capitalize(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))


def fill_template(template: str) -> Column:
    """Replace each ``{name}`` in ``template`` with that column's value. Braces in the values are left unchanged."""
    parts = [F.lit("")]
    for text, field_name, _, _ in Formatter().parse(template):
        parts.append(F.lit(text))
        if field_name is not None:
            parts.append(F.col(field_name))
    return F.concat(*parts)
