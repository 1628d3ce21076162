"""Extract a web page's host, declared language and visible text. All functions return null for null input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
_LANGUAGE_ATTRIBUTE = r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z][a-z0-9-]*)"""
_LANGUAGE_HEADER = r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z][a-z0-9-]*)"""
_INVISIBLE = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w+;"
)


def url_host(url: Column) -> Column:
    """Extract the lowercase host name from an absolute URL."""
    return F.lower(_extract_group(url, _HOST))


def declared_language(html: Column) -> Column:
    """Extract the root element's ``lang`` attribute, falling back to the ``Content-Language`` meta tag."""
    return F.coalesce(
        _extract_group(html, _LANGUAGE_ATTRIBUTE),
        _extract_group(html, _LANGUAGE_HEADER),
    )


def visible_text(html: Column) -> Column:
    """Replace each tag, comment, script, style sheet and character reference with a space."""
    return F.regexp_replace(html, _INVISIBLE, " ")


def _extract_group(text: Column, pattern: str) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))
