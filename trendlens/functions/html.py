"""Article extraction from raw HTML with built-in Spark expressions.

The rules, applied to each page:

1. remove ``<script>`` and ``<style>`` elements and ``<!-- -->`` comments with
   their contents (leftmost first, so a comment inside a script goes with it);
2. title = text of the first ``<h1>`` element, or ``No Title Found``;
3. content = texts of all ``<p>`` elements in order, joined by newlines; a
   paragraph ends at its ``</p>``, at the next ``<p>``, or at the end of the
   element that contains it;
4. text = tags removed, then entities decoded in one pass (named entities of
   HTML5 and decimal or hex character references), so ``&amp;lt;`` becomes
   ``&lt;`` and not ``<``. No trimming.

A page is split at its tags, and one pass from left to right keeps the names of the
elements that are open, so it is known which closing tag ends a paragraph from outside. A
``<`` that starts no tag is text, and a ``>`` inside a quoted attribute ends none.

Everything is regular expressions and higher-order array functions, so the
work stays inside the JVM and scales with the number of pages.
"""

from __future__ import annotations

import html.entities
import json

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_TITLE = "No Title Found"

# The rest of a tag after its name. Quotes count only behind an equals sign, as in browsers.
_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_DROP_BLOCKS = r"(?is)<!--.*?-->|<(script|style)(?=[\s/>])" + _REST + r".*?</\1\s*>"
_TAG = r"(?s)<(?:/?[a-zA-Z][^\s/>]*+" + _REST + r"|[!?][^>]*+>)"
_NAME = r"\A<(/?[a-zA-Z][^\s/>]*)"
# Elements that have no content and no closing tag.
_VOID = ["area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"]
_ENTITY = r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]{0,31});"

# Named character references with their terminating semicolon, from Python's
# standard HTML5 table (name -> replacement text).
_NAMED = {name[:-1]: text for name, text in html.entities.html5.items() if name.endswith(";")}
_NAMED_JSON = json.dumps(_NAMED, ensure_ascii=True)


def _named_entities() -> Column:
    # A literal JSON map parsed once; Catalyst folds it into a map constant.
    return F.from_json(F.lit(_NAMED_JSON), "map<string,string>")


def _code_point_text(code: Column) -> Column:
    """One character for a Unicode scalar value; U+FFFD when out of range."""
    valid = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    as_utf32 = F.unhex(F.lpad(F.hex(code), 8, "0"))
    return F.when(valid, F.decode(as_utf32, "UTF-32")).otherwise(F.lit("�"))


def _decode_entity(ref: Column, named: Column) -> Column:
    digits = F.regexp_extract(ref, r"\A#[xX]?0*([0-9a-fA-F]*)\z", 1)
    # Eight digits are beyond the last code point in either base.
    number = F.when(F.length(digits) > 7, F.lit(0)).when(digits == "", F.lit(0)).otherwise(
        F.when(ref.rlike(r"\A#[xX]"), F.conv(digits, 16, 10)).otherwise(digits).try_cast("int"))
    code = F.when(ref.startswith("#"), number)
    return F.when(code.isNotNull(), _code_point_text(code)).otherwise(
        F.coalesce(F.element_at(named, ref), F.concat(F.lit("&"), ref, F.lit(";"))))


def decode_entities(text: Column) -> Column:
    """Decode HTML character references in one left-to-right pass."""
    pieces = F.split(text, _ENTITY, -1)
    refs = F.regexp_extract_all(text, F.lit(_ENTITY), 1)
    named = _named_entities()
    decoded = F.transform(refs, lambda r: _decode_entity(r, named))
    padded = F.concat(decoded, F.array(F.lit("")))
    return F.array_join(F.zip_with(pieces, padded, lambda p, d: F.concat(p, d)), "")


def strip_blocks(page: Column) -> Column:
    """The page without scripts, styles and comments."""
    return F.regexp_replace(page, _DROP_BLOCKS, "")


def element_texts(clean: Column, element: str) -> Column:
    """Texts of all elements of that name, in order; the next one ends the one before."""
    names = F.transform(F.regexp_extract_all(clean, F.lit(_TAG), 0), lambda t: F.lower(F.regexp_extract(t, _NAME, 1)))
    tags = F.transform(names, lambda name, i: F.struct(name.alias("name"), (i + 1).alias("i")))
    # open: names of the open elements; at: where among them the wanted one stands, 0 without one;
    # spans: first and last piece of text of each one found
    start = F.struct(F.array().cast("array<string>").alias("open"), F.lit(0).alias("at"), F.lit(0).alias("first"),
                     F.array().cast("array<struct<first:int,last:int>>").alias("spans"))

    def state(opened: Column, at: Column, first: Column, spans: Column) -> Column:
        return F.struct(opened.alias("open"), at.cast("int").alias("at"), first.cast("int").alias("first"), spans.alias("spans"))

    def ended(s: Column, i: Column) -> Column:
        return F.concat(s.spans, F.array(F.struct(s.first.alias("first"), (i - 1).cast("int").alias("last"))))

    def step(s: Column, tag: Column) -> Column:
        name, i = tag["name"], tag["i"]
        above = F.when(s.at > 0, F.slice(s.open, F.lit(1), s.at - 1)).otherwise(s.open)
        back = F.array_position(F.reverse(s.open), F.substring(name, 2, 1 << 20))
        place = F.size(s.open) - back + 1        # the innermost open element that a closing tag ends
        closes = (s.at > 0) & (s.at >= place)
        return (F.when((name == "") | name.isin(_VOID) | (name.startswith("/") & (back == 0)), s)
                .when(name == element, state(F.concat(above, F.array(name)), F.size(above) + 1, i, F.when(s.at > 0, ended(s, i)).otherwise(s.spans)))
                .when(name.startswith("/"), state(F.slice(s.open, F.lit(1), F.greatest(place - 1, F.lit(0)).cast("int")),
                                                  F.when(closes, 0).otherwise(s.at), s.first, F.when(closes, ended(s, i)).otherwise(s.spans)))
                .otherwise(state(F.concat(s.open, F.array(name)), s.at, s.first, s.spans)))

    spans = F.aggregate(tags, start, step, lambda s: F.when(s.at > 0, ended(s, F.size(tags) + 1)).otherwise(s.spans))
    # the page's pieces are the one element of an array, so that they are split once and not for each span
    texts = F.transform(F.array(F.split(clean, _TAG, -1)), lambda pieces: F.transform(
        spans, lambda p: decode_entities(F.array_join(F.slice(pieces, p["first"] + 1, p["last"] - p["first"] + 1), ""))))
    return F.get(texts, F.lit(0))


def article_title(clean: Column) -> Column:
    return F.coalesce(F.get(element_texts(clean, "h1"), F.lit(0)), F.lit(NO_TITLE))


def article_content(clean: Column) -> Column:
    return F.array_join(element_texts(clean, "p"), "\n")
