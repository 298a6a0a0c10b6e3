"""Reading texts that must be one JSON value and nothing else.

Spark's JSON functions stop after the first value and ignore what follows. Here the
text becomes the first element of an array whose second and last one carries a digest of
the text. Only a text that is one complete value, white space around it aside, leaves the
digest in that place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_END = "_end"


def whole_json(text: Column, schema: T.StructType | T.ArrayType) -> Column:
    """The text's JSON value read by ``schema``, an object or an array; null unless it is one value of that kind.

    Objects, and those in an array, get one more field, which is null. They are parsed once;
    arrays of plain values are parsed twice.
    """
    mark = F.md5(text.cast("binary"))
    marked = T.StructField(_END, T.StringType())
    if isinstance(schema, T.ArrayType) and not isinstance(schema.elementType, T.StructType):
        read = F.from_json(F.concat(F.lit('{"value":'), text, F.lit("}")), T.StructType([T.StructField("value", schema)]))
        return F.when(F.try_variant_get(_with_mark(text, mark), "$[1]", "string") == mark, read["value"])
    if isinstance(schema, T.ArrayType):
        kind = T.ArrayType(T.StructType([*schema.elementType.fields, marked]))
        read = F.from_json(F.concat(F.lit("["), text, F.lit(',[{"_end":"'), mark, F.lit('"}]]')), T.ArrayType(kind))
        end = lambda parts: F.get(F.get(parts, F.lit(1)), F.lit(0))[_END]
    else:
        kind = T.StructType([*schema.fields, marked])
        read = F.from_json(F.concat(F.lit("["), text, F.lit(',{"_end":"'), mark, F.lit('"}]')), T.ArrayType(kind))
        end = lambda parts: F.get(parts, F.lit(1))[_END]
    # An expression that is used several times may be evaluated as often; a lambda's argument is evaluated once.
    value = lambda parts: F.when((F.size(parts) == 2) & (end(parts) == mark), F.get(parts, F.lit(0)))
    return F.get(F.transform(F.array(read), value), F.lit(0))


def _with_mark(text: Column, mark: Column) -> Column:
    """An array of the text's value and the digest, if the text is one value."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))


def is_json_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else; false for null."""
    mark = F.md5(text.cast("binary"))
    parsed = _with_mark(text, mark)
    first = F.schema_of_variant(F.try_variant_get(parsed, "$[0]", "variant"))
    second = F.try_variant_get(parsed, "$[1]", "string")
    return F.coalesce(first.startswith("OBJECT") & (second == mark), F.lit(False))
