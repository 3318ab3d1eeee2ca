"""Text column functions: word capitalisation, tokenising, splitting into named parts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate normalised words: anything but Unicode letters, digits and '_'.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
# Raw tokens: every single space or line break ends a token.
SPACE_OR_NEWLINE = r"[ \n]"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_words(c: str | Column) -> Column:
    """Upper-case the first character of every space-separated word; keep the rest as is.

    Unlike ``initcap`` the other letters and the spacing are untouched.
    """
    words = F.split(_c(c), " ", -1)
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))),
        " ",
    )


def upper_prefix(c: str | Column, n: int = 2) -> Column:
    """Upper-cased first ``n`` characters; NULL or empty text gives NULL."""
    return F.substring(F.upper(F.nullif(_c(c), F.lit(""))), 1, n)


def _normalizer(method: str, c: Column) -> Column:
    """``compose`` or ``decompose`` of ICU, the Unicode library that comes with Spark; NULL becomes empty.

    Spark may move the call out of a condition around it, and ICU fails on NULL.
    """
    return F.reflect(F.lit("com.ibm.icu.text.Normalizer"), F.lit(method), F.coalesce(c, F.lit("")), F.lit(False))


def without_accents(c: str | Column) -> Column:
    """The text with accents and other marks taken off its letters; letters of their own, such as ø, stay."""
    bare = F.regexp_replace(_normalizer("decompose", _c(c)), r"\p{Mn}", "")
    return F.when(_c(c).isNotNull(), _normalizer("compose", bare))


def raw_tokens(c: str | Column) -> Column:
    """Tokens between single spaces and line breaks; empty tokens are kept."""
    return F.split(_c(c), SPACE_OR_NEWLINE, -1)


def normalized_tokens(c: str | Column) -> Column:
    """Lower-cased tokens split on runs of non-word characters; empty tokens dropped."""
    return F.filter(F.split(F.lower(_c(c)), NON_WORD_RUN, -1), lambda t: t != "")


def split_to_columns(c: str | Column, sep: str, names: Sequence[str]) -> list[Column]:
    """Named parts of a delimited text; a missing part is NULL (never an index error)."""
    parts = F.split(_c(c), sep, -1)
    return [F.get(parts, i).alias(n) for i, n in enumerate(names)]


def last_part(c: str | Column, sep: str) -> Column:
    """The text after the last separator (the whole text when there is none)."""
    return F.element_at(F.split(_c(c), sep, -1), -1)


def prefix_before(c: str | Column, sep: str) -> Column:
    """The text up to the first ``sep`` (all of it when ``sep`` is absent)."""
    return F.substring_index(_c(c), sep, 1)


def last_values(entries: Column) -> Column:
    """A map from an array of (name, value) in which a repeated name has its last value."""
    placed = F.array_sort(F.transform(entries, lambda e, i: F.struct(e["name"].alias("name"), i.alias("i"), e["value"].alias("value"))))
    last = F.filter(placed, lambda e, i: ~F.get(placed, i + 1)["name"].eqNullSafe(e["name"]))
    return F.map_from_entries(F.transform(last, lambda e: F.struct(e["name"], e["value"])))


def url_parts(url: str | Column) -> Column:
    """``scheme``, ``host``, ``path`` and ``params`` of an address as written, without its ``#`` part.

    Without ``://`` the scheme and the host are NULL and the path is the whole address.  A parameter that repeats has
    its last value.  A NULL address has NULL parts.
    """
    whole = F.substring_index(F.col(url) if isinstance(url, str) else url, "#", 1)
    address = F.substring_index(whole, "?", 1)
    scheme = F.when(F.contains(address, F.lit("://")), F.substring_index(address, "://", 1))
    rest = F.substr(address, F.length(scheme) + 4)
    host = F.substring_index(rest, "/", 1)
    pieces = F.filter(F.split(F.substr(whole, F.length(address) + 2), "&"), lambda p: p != "")
    name = lambda p: F.substring_index(p, "=", 1)
    named = F.transform(pieces, lambda p: F.struct(name(p).alias("name"), F.substr(p, F.length(name(p)) + 2).alias("value")))
    path = F.when(scheme.isNull(), address).otherwise(F.substr(rest, F.length(host) + 1))
    return F.struct(scheme.alias("scheme"), host.alias("host"), path.alias("path"), last_values(named).alias("params"))
