"""Extract anchor tags and their attributes from fetched HTML.

Every regex quantifier is possessive or lazy over single characters, so a page of any
length is scanned in one pass and without deep recursion.
"""

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridledger.functions.columns import ColumnOrName
from gridledger.functions.text import first_match

_TAG_BODY = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
# Comments, scripts, other tags' attributes and truncated anchors are matched only to skip their contents.
_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    r"|script(?=[\s/>]).*?(?:</script(?=[\s/>])|\z)"
    rf"|a(?=[\s/])(?:({_TAG_BODY})>|.*+)"
    rf"|[a-z][^<>=]*+(?==){_TAG_BODY})"
)
_ATTRIBUTE = r"""[^\s/][^\s/=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|\S*+))?+"""
_VALUE = r"""(?:\s*+=\s*+["']?+)?+((?<=")[^"]*+|(?<=')[^']*+|(?<=[=\s])\S*+|)"""
# A name without a semicolon is not an entity when followed by "=", as in "?a=1&copy=2".
_ENTITY = r"^&(#\d++;?|#[xX]\p{XDigit}++;?|[A-Za-z][A-Za-z0-9]*+(?:;|(?!=)))"
_NAMED_ENTITIES = json.dumps(html5, ensure_ascii=False, separators=(",", ":"))


def extract_anchor_tags(html: ColumnOrName) -> Column:
    """Return the attribute text of each ``a`` element outside comments and scripts, in document order."""
    return F.array_remove(
        F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(_MARKUP), 1), ""
    )


def extract_attribute(tag: ColumnOrName, name: str) -> Column:
    """Return the value of the tag's first attribute with the given name, in any quoting style, or null if absent."""
    name_pattern = rf"{name}(?![^\s/=])"
    return first_match(
        tag,
        rf"(?i)^(?:[\s/]*+(?!{name_pattern}){_ATTRIBUTE})*+[\s/]*+{name_pattern}{_VALUE}",
        1,
    )


def decode_entities(value: Column) -> Column:
    """Decode named and numeric HTML entities in an attribute value."""
    decoded = F.array_join(
        F.transform(F.split(value, "(?=&)"), _decode_leading_entity), ""
    )
    return (
        F.when(~value.contains("&"), value)
        .when(value.rlike("&(?!amp;)"), decoded)
        .otherwise(F.replace(value, F.lit("&amp;"), F.lit("&")))
    )


def _decode_leading_entity(piece: Column) -> Column:
    entity = first_match(piece, _ENTITY, 1)
    named_character = F.from_json(F.lit(_NAMED_ENTITIES), "map<string,string>")[entity]
    character = F.when(
        entity.startswith("#"), _decode_numeric_entity(entity)
    ).otherwise(named_character)
    return F.coalesce(F.concat(character, F.regexp_replace(piece, _ENTITY, "")), piece)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = first_match(entity, r"^#0*(\d{1,7});?\z", 1)
    hexadecimal = first_match(entity, r"^#[xX]0*(\p{XDigit}{1,6});?\z", 1)
    code_point = F.coalesce(decimal, F.conv(hexadecimal, 16, 10)).cast("int")
    is_valid = code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF)
    return F.when(is_valid, F.format_string("%c", code_point)).otherwise(
        "\N{REPLACEMENT CHARACTER}"
    )
