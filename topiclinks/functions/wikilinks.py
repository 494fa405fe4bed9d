"""Links and categories in raw wikitext, as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMMENT = r"(?s)<!--.*?-->"
_LINK = r"\[\[([^\[\]|]*(?:\|[^\[\]|]*)?)\]\]"
_CATEGORY = r"\[\[\s*(?i:category)\s*:([^\[\]|]*)(?:\|[^\[\]]*)?\]\]"


def tidy(text: Column) -> Column:
    """Underscores and runs of white space as one space each, none at the ends."""
    return F.trim(F.regexp_replace(text, r"(?U)[\s_]+", " "))


def _first_upper(text: Column) -> Column:
    return F.concat(F.upper(F.substring(text, 1, 1)), F.substring(text, F.lit(2), F.char_length(text)))


def page_title(target: Column) -> Column:
    """The title that a link target names: without its section, tidied, the first letter in upper case."""
    return _first_upper(tidy(F.substring_index(target, "#", 1)))


def links(text: Column) -> Column:
    """``title, wording`` of every ``[[target]]`` and ``[[target|label]]`` outside comments, in lower case what a reader sees."""
    inside = F.regexp_extract_all(F.regexp_replace(text, _COMMENT, ""), F.lit(_LINK), 1)
    return F.transform(inside, lambda x: F.struct(page_title(F.substring_index(x, "|", 1)).alias("title"),
                                                  F.lower(tidy(F.substring_index(x, "|", -1))).alias("wording")))


def categories(text: Column) -> Column:
    """The distinct names of the categories that a text puts its page in."""
    names = F.regexp_extract_all(F.regexp_replace(text, _COMMENT, ""), F.lit(_CATEGORY), 1)
    return F.array_distinct(F.filter(F.transform(names, lambda x: _first_upper(tidy(x))), lambda x: x != ""))
