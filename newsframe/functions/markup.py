"""Column expressions for XML and HTML text: entity decoding, tag stripping,
CDATA unwrapping and paragraph extraction.

Everything here builds Catalyst expressions (regular expressions and
higher-order array functions), so the work stays inside the JVM and inside
whole-stage code generation; no Python runs on the executors.
"""

from __future__ import annotations

from html.entities import name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five entities predefined by XML 1.0.
XML_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}

# Named HTML entities, generated from the HTML 4 table in the standard library
# (252 names) plus ``apos``.
HTML_ENTITIES = {name: chr(code) for name, code in name2codepoint.items()}
HTML_ENTITIES["apos"] = "'"

_ENTITY_PIECES = r"(&#[0-9]+;|&#[xX][0-9a-fA-F]+;|&[A-Za-z][A-Za-z0-9]{0,31};|&|[^&]+)"


def _entity_map(entities: dict[str, str]) -> Column:
    args = []
    for name, value in sorted(entities.items()):
        args.append(F.lit(f"&{name};"))
        args.append(F.lit(value))
    return F.create_map(*args)


def _code_point_text(code: Column) -> Column:
    """The character of a Unicode code point, or NULL when it is not a valid scalar value."""
    valid = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return F.when(
        valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32")
    )


def decode_entities(col: Column, entities: dict[str, str] = HTML_ENTITIES) -> Column:
    """Decode named and numeric character references; unknown ones stay as written."""
    lookup = _entity_map(entities)

    def piece(p: Column) -> Column:
        dec = F.regexp_extract(p, r"^&#0*([0-9]+);$", 1).try_cast("long")
        hexa = F.conv(F.regexp_extract(p, r"^&#[xX]0*([0-9a-fA-F]+);$", 1), 16, 10).try_cast("long")
        return (
            F.when(~p.startswith("&") | (F.length(p) < 3), p)
            .when(p.rlike(r"^&#[0-9]+;$"), F.coalesce(_code_point_text(dec), p))
            .when(p.rlike(r"^&#[xX][0-9a-fA-F]+;$"), F.coalesce(_code_point_text(hexa), p))
            .otherwise(F.coalesce(F.element_at(lookup, p), p))
        )

    decoded = F.array_join(F.transform(F.regexp_extract_all(col, F.lit(_ENTITY_PIECES), 1), piece), "")
    return F.when(col.contains("&"), decoded).otherwise(col)


def strip_tags(col: Column) -> Column:
    """Remove markup: everything from ``<`` to the next ``>``."""
    return F.regexp_replace(col, r"<[^>]*>", "")


def remove_non_content(col: Column) -> Column:
    """Drop script and style elements with their content, and HTML comments."""
    return F.regexp_replace(
        col, r"(?is)<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)|<!--.*?(?:-->|$)", ""
    )


def xml_text(raw: Column, trim: bool = True) -> Column:
    """Text of an XML element's content: CDATA sections are taken literally, the
    rest has its markup removed and its predefined entities decoded."""
    parts = F.split(raw, r"<!\[CDATA\[|\]\]>")
    text = F.array_join(
        F.transform(
            parts,
            lambda p, i: F.when(i % 2 == 1, p).otherwise(decode_entities(strip_tags(p), XML_ENTITIES)),
        ),
        "",
    )
    if trim:
        text = F.regexp_replace(text, r"^[ \t\r\n]+|[ \t\r\n]+$", "")
    return text


# Block-level tags whose start implicitly closes an open paragraph, and inline
# tags whose end does not; any other end tag closes the paragraph's parent.
_BLOCK_START = (
    "address|article|aside|blockquote|details|div|dl|fieldset|figcaption|figure|footer|form|"
    "h[1-6]|header|hgroup|hr|main|menu|nav|ol|pre|section|table|ul|li|body|html"
)
_INLINE = "a|abbr|b|bdi|bdo|cite|code|em|font|i|kbd|mark|q|s|samp|small|span|strong|sub|sup|time|u|var|br|img"
_PARAGRAPH = (
    r"(?is)<p(?:\s[^>]*)?>(.*?)"
    r"(?=</p\s*>|<p(?:\s[^>]*)?>|<(?:" + _BLOCK_START + r")(?:[\s/>])"
    r"|</(?!(?:" + _INLINE + r")\s*>)[a-z][a-z0-9]*\s*>|$)"
)
_FIRST_ARTICLE = r"(?is)<article(?:\s[^>]*)?>(.*?)(?:</article\s*>|$)"


def paragraph_text(html: Column, sep: str = "") -> Column:
    """Body text of an HTML page.

    Paragraphs of the first ``article`` element, or of the whole page when it has
    none, each with tags removed, joined by ``sep`` and entity-decoded. An
    unclosed paragraph ends at the next paragraph, block start or parent end,
    so each piece of text is emitted once.
    """
    clean = remove_non_content(html)
    scope = F.when(
        clean.rlike(r"(?i)<article[\s>]"), F.regexp_extract(clean, _FIRST_ARTICLE, 1)
    ).otherwise(clean)
    paragraphs = F.transform(F.regexp_extract_all(scope, F.lit(_PARAGRAPH), 1), strip_tags)
    return decode_entities(F.array_join(paragraphs, sep))
