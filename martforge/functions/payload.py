"""Reading fields of staged JSON product payloads.

A payload is meant to be a flat JSON object with ``product_name``, ``price``, ``stock``
and ``category``. Every field is read as text (JSON numbers keep their digits, strings
lose their quotes), and a repeated key keeps its last occurrence. Text that is not a JSON
object reads as null. Whole numbers are then accepted only as optional
minus sign plus digits within the target integer range, so fractions, exponents,
booleans, nested values and out-of-range numbers all read as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD_FIELDS = ("product_name", "price", "stock", "category")
#: Marks the object that is put behind a payload to see that the payload ends where it should.
LAST = "_last"
PAYLOAD_SCHEMA = T.ArrayType(T.StructType([T.StructField(name, T.StringType(), True) for name in (*PAYLOAD_FIELDS, LAST)]))
WHOLE_NUMBER = r"^-?[0-9]+\z"


def parse_payload(raw: Column) -> Column:
    """Parse a payload into a struct of text fields, null unless the text is one JSON object.

    The parser stops at the end of a value and ignores what follows. So the payload is read as
    the first of two array elements: text or further objects behind it break or shift the second.
    """
    both = F.from_json(F.concat(F.lit("["), raw, F.lit(f',{{"{LAST}":"yes"}}]')), PAYLOAD_SCHEMA,
                       {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    return F.when((F.size(both) == 2) & (F.get(both, F.lit(1))[LAST] == "yes"), F.get(both, F.lit(0)))


def is_object(parsed: Column) -> Column:
    """True when the payload parsed as a JSON object."""
    return parsed.isNotNull()


def field_text(parsed: Column, name: str) -> Column:
    """Text of a top-level field; null when absent, JSON null, or not an object."""
    return F.when(is_object(parsed), parsed[name])


def whole_number(text: Column, bits: int = 64) -> Column:
    """The text as a whole number of ``bits`` bits, or null when it is not one."""
    target = "bigint" if bits == 64 else "int"
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(target))
