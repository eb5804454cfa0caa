"""Normalization of manually entered text."""

from collections.abc import Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    coalesce,
    equal_null,
    length,
    lit,
    octet_length,
    regexp_replace,
    trim,
    upper,
    when,
)

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = "".join(
    map(chr, [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)
WHITESPACE_RUN = r"[ \t\n\f\r]+"
COMBINING_MARKS = r"\p{InCombiningDiacriticalMarks}+"


def clean_text(text: Column | str) -> Column:
    """Trim leading and trailing space separators, including non-breaking spaces."""
    # ASCII text can only be padded with plain spaces, and trimming those is many times cheaper.
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, trim(text)).otherwise(btrim(text, lit(SPACE_SEPARATORS)))


def collapse_whitespace(text: Column | str) -> Column:
    """Replace each run of spaces, tabs and line breaks with a single space."""
    return regexp_replace(text, WHITESPACE_RUN, " ")


def clean_label(text: Column | str) -> Column:
    """Trim and uppercase, keeping inner spaces and accents."""
    return upper(clean_text(text))


def clean_place(text: Column | str) -> Column:
    """Collapse whitespace, then trim and uppercase: ``' são  paulo'`` becomes ``'SÃO PAULO'``."""
    return clean_label(collapse_whitespace(text))


def clean_unit(text: Column | str) -> Column:
    """Normalize a unit label: ``'R$/litro'`` and ``'r$  / litro'`` become ``'R$ / LITRO'``."""
    return regexp_replace(collapse_whitespace(clean_label(text)), " ?/ ?", " / ")


def digits_only(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9. Null becomes an empty string."""
    return regexp_replace(coalesce(text, lit("")), "[^0-9]+", "")


def strip_accents(text: Column | str) -> Column:
    """Remove accents: ``'AÇÚ'`` becomes ``'ACU'``.

    Spark has no Unicode decomposition, so that step uses an Arrow UDF. Apply this to distinct values.
    """

    @arrow_udf("string")
    def decompose(values: pa.Array) -> pa.Array:
        return pc.utf8_normalize(values, "NFD")

    return regexp_replace(decompose(text), COMBINING_MARKS, "")


def is_filled(text: Column | str) -> Column:
    """Return whether the text is non-null and non-empty. The result is never null."""
    return coalesce(octet_length(text), lit(0)) > 0


def map_to_category(
    value: Column | str, categories: Mapping[str, str], default: str
) -> Column:
    """Look up the value in ``categories``, returning ``default`` for null and unmapped values."""
    cases = (
        when(equal_null(value, lit(key)), category)
        for key, category in categories.items()
    )
    return coalesce(*cases, lit(default))
