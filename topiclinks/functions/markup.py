"""Wikitext cleaning and tokenising as built-in column expressions.

Everything is a chain of ``regexp_replace`` / ``regexp_extract_all`` calls and
higher-order array functions, so it runs on the JVM with no Python in the loop.
Nested templates, tables and links are not regular; they are removed
innermost-first, until none is left.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Link prefixes whose links vanish with their content (category tags and media).
DROPPED_LINK_PREFIXES = ("category", "file", "image")

# Standard MediaWiki namespace names; an article title starting with one of these
# followed by ':' is not a content article.
NAMESPACE_PREFIXES = ("Talk", "User", "User talk", "Wikipedia", "Project", "File", "Image", "MediaWiki",
                      "Template", "Help", "Category", "Portal", "Draft", "Module", "Special", "Media", "Book",
                      "WikiProject", "TimedText")

# All named HTML entities, without the ampersand; a non-breaking space becomes a plain one.
NAMED_ENTITIES = {name: char for name, char in html5.items() if name.endswith(";")} | {"nbsp;": " "}

_NS = "|".join(DROPPED_LINK_PREFIXES)
_COMMENT = r"(?s)<!--.*?-->"
_REF_EMPTY = r"(?is)<ref\b[^>]*/>"
_REF = r"(?is)<ref\b[^>]*>.*?</ref\s*>"
_MATH = r"(?is)<math\b[^>]*>.*?</math\s*>"
# The innermost template or template parameter: no double braces inside, but maybe single ones.
_INSIDE = r"[^{}]*+(?:(?:\{[^{}]*+\}|\{(?!\{)|\}(?!\}))[^{}]*+)*+"
_TEMPLATE = r"\{\{\{" + _INSIDE + r"\}\}\}|\{\{" + _INSIDE + r"\}\}"
_TABLE = r"(?s)\{\|(?:(?!\{\||\|\}).)*\|\}"
_PIPED_LINK = r"\[\[(?!\s*(?i:" + _NS + r")\s*:)[^\[\]|]*\|([^\[\]]*)\]\]"
_PLAIN_LINK = r"\[\[(?!\s*(?i:" + _NS + r")\s*:)([^\[\]|]*)\]\]"
_DROPPED_LINK = r"\[\[\s*(?i:" + _NS + r")\s*:[^\[\]]*\]\]"
_EXTERNAL_LINK = r"\[(?i:https?|ftp)://[^\s\]]*\s*([^\]]*)\]"
_BARE_URL = r"(?i)\b(?:https?|ftp)://[^\s<>\[\]{}|]*"
_TAG = r"<[^<>]*>"
_QUOTES = r"'{2,}"
_HEADING = r"(?md)^[ \t]*=+[ \t]*(.*?)[ \t]*=+[ \t]*$"
# Numeric and named entities, runs of other characters, and a lone '&'.
_ENTITY_PIECES = r"(?s)&#(?:[0-9]{1,7}|[xX][0-9a-fA-F]{1,6});|&[A-Za-z][A-Za-z0-9]*;|[^&]+|&"


def _code_point_char(ref: Column) -> Column:
    """The character of a numeric entity body (``233`` or ``xE9``); null when not a valid code point."""
    code = F.when(F.lower(F.substring(ref, 1, 1)) == "x",
                  F.conv(F.substring(ref, 2, 8), 16, 10).cast("long")).otherwise(ref.cast("long"))
    valid = (code > 0) & (code <= 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    return F.when(valid, F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))


def decode_entities(text: Column) -> Column:
    """Decode numeric (``&#233;``, ``&#xE9;``) and named HTML entities, once.

    The text is cut into entities and the runs between them and each piece
    is decoded on its own, so the (possibly long) input expression is evaluated once.
    """
    pieces = F.regexp_extract_all(text, F.lit(_ENTITY_PIECES), 0)
    # A constant map, built once while the query is planned.
    names = F.str_to_map(F.lit("\x01".join(f"{name}\x02{char}" for name, char in NAMED_ENTITIES.items())), F.lit("\x01"), F.lit("\x02"))

    def one(p):
        numeric = p.startswith("&#") & p.endswith(";") & (F.char_length(p) > 3)
        body = F.substring(p, F.lit(3), F.char_length(p) - 3)
        named = p.startswith("&") & p.endswith(";")
        return (F.when(numeric, F.coalesce(_code_point_char(body), p))
                .when(named, F.coalesce(F.try_element_at(names, F.substring(p, F.lit(2), F.char_length(p))), p)).otherwise(p))

    return F.array_join(F.transform(pieces, one), "")


def _until_stable(text: Column, opening: str, step) -> Column:
    """Apply ``step``, which removes innermost pairs of marks, until it finds none.

    A text has at most one level for each ``opening`` mark, and is done once it has no such mark. Later rounds cost next to nothing.
    """
    def again(state: Column, _: Column) -> Column:
        after = F.transform(F.array(step(state["text"])), lambda t: F.struct(t.alias("text"), ((t == state["text"]) | ~F.contains(t, F.lit(opening))).alias("stable")))
        return F.when(state["stable"], state).otherwise(F.get(after, 0))

    def rounds(t: Column) -> Column:
        start = F.struct(t.alias("text"), (~F.contains(t, F.lit(opening))).alias("stable"))
        return F.aggregate(F.sequence(F.lit(1), F.regexp_count(t, F.lit(rf"\Q{opening}\E")) + 1), start, again, lambda state: state["text"])

    # The one-element array keeps the expression behind ``text`` from being copied into every use.
    return F.get(F.transform(F.array(text), rounds), 0)


def strip_markup(text: Column) -> Column:
    """Wikitext to readable text.

    Comments, references, math, templates (nested), tables (nested), category and
    file links and URLs vanish with their content; ``[[target|label]]`` becomes
    ``label`` and ``[[target]]`` becomes ``target``; external links keep their
    label; other tags vanish but keep their inner text; bold/italic quote marks and
    heading ``=`` marks vanish; HTML entities are decoded.
    """
    t = F.regexp_replace(text, _COMMENT, "")
    t = F.regexp_replace(t, _REF_EMPTY, "")
    t = F.regexp_replace(t, _REF, "")
    t = F.regexp_replace(t, _MATH, "")
    # Templates go first: what is left of one, as in ``{{x|}}``, could look like the end of a table.
    t = _until_stable(t, "{{", lambda x: F.regexp_replace(x, _TEMPLATE, ""))
    t = _until_stable(t, "{|", lambda x: F.regexp_replace(x, _TABLE, ""))
    t = _until_stable(t, "[[", lambda x: F.regexp_replace(
        F.regexp_replace(F.regexp_replace(x, _PIPED_LINK, "$1"), _PLAIN_LINK, "$1"), _DROPPED_LINK, ""))
    t = F.regexp_replace(t, _EXTERNAL_LINK, "$1")
    t = F.regexp_replace(t, _BARE_URL, "")
    t = F.regexp_replace(t, _TAG, "")
    t = F.regexp_replace(t, _QUOTES, "")
    t = F.regexp_replace(t, _HEADING, "$1")
    return decode_entities(t)


def tokenize(text: Column, min_len: int = 2, max_len: int = 15) -> Column:
    """Lower-cased maximal runs of letters and underscores, ``min_len``..``max_len`` long, not starting with ``_``.

    Digits, punctuation and white space separate tokens; accents stay; repeats stay.
    """
    runs = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}_]+"), 0)
    return F.filter(runs, lambda w: (F.char_length(w) >= min_len) & (F.char_length(w) <= max_len)
                    & ~w.startswith("_"))


def letter_runs(text: Column) -> Column:
    """Lower-cased maximal runs of letters, the unit in which cleaned texts are compared."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), 0)


def is_redirect_text(text: Column) -> Column:
    """Text that starts, after leading white space, with ``#redirect`` in any case."""
    return text.rlike(r"(?i)^\s*#redirect")


def has_namespace_prefix(title: Column, prefixes=NAMESPACE_PREFIXES) -> Column:
    """Title that starts with ``<namespace>:`` for one of ``prefixes``."""
    cond = F.lit(False)
    for p in prefixes:
        cond = cond | title.startswith(p + ":")
    return cond
