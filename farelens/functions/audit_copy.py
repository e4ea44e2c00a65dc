"""Reading the JSON audit copy that each stored fare keeps of its offer.

A copy is one JSON object, in which the collector may have written a bare NaN.
It is parsed once, into variants, so that a text can be told from a number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bare NaN outside of text, with everything before it since the last one. Texts are skipped whole.
_BARE_NAN = r'\G((?:[^"N]++|"(?:[^"\\]|\\.)*+"|N(?!aN))*+)NaN'
_STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}
_NUMERIC_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def _without_nan(raw_offer: Column) -> Column:
    return F.regexp_replace(raw_offer, _BARE_NAN, "$1null")


def parsed_copy(raw_offer: Column, *fields: str) -> Column:
    """The copy's ``fields`` as variants in ``doc``, and ``whole``, which is missing if something is left over behind the text's own end.

    Put the result in a column of its own before fields are read from it, so
    that the text is parsed once.
    """
    schema = f"doc struct<{', '.join(f'{f}: variant' for f in fields)}>, whole boolean"
    return F.from_json(F.concat(F.lit('{"doc":'), _without_nan(raw_offer), F.lit(',"whole":true}')), schema, _STRICT_JSON)


def is_object(copy: Column, raw_offer: Column) -> Column:
    """Whether the text was one JSON object.

    A text that goes on with fields of its own after the object would fit in the
    larger object that it is read in. So where an object ends before a comma,
    the text must also be readable as the only entry of a list.
    """
    listed = F.from_json(F.concat(F.lit("["), _without_nan(raw_offer), F.lit("]")), "array<variant>", _STRICT_JSON)
    single = F.when(raw_offer.rlike(r"\}\s*,"), F.coalesce(F.size(listed) == 1, F.lit(False))).otherwise(True)
    return copy["doc"].isNotNull() & F.coalesce(copy["whole"], F.lit(False)) & single


def _read(copy: Column, field: str, kind: str) -> Column:
    return F.call_function("try_variant_get", copy["doc"][field], F.lit("$"), F.lit(kind))


def text_field(copy: Column, field: str) -> Column:
    """The field if it is a text, else NULL."""
    return F.when(F.call_function("schema_of_variant", copy["doc"][field]) == "STRING", _read(copy, field, "string"))


def number_field(copy: Column, field: str) -> Column:
    """The field if it is a number, else NULL."""
    kind = F.call_function("schema_of_variant", copy["doc"][field])
    numeric = F.coalesce(F.exists(F.array(*[kind.startswith(t) for t in _NUMERIC_VARIANTS]), lambda b: b), F.lit(False))
    return F.when(numeric, _read(copy, field, "double"))
