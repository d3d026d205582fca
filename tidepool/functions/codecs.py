"""Decoding and encoding of message payloads with JVM-side expressions.

JSON is parsed once into Spark's ``VARIANT`` type, which keeps the JSON type of
every value, so a field can be taken only when it has the expected JSON type
(a quoted number is not a number). Delimited text is split without trimming and
numbers must be plain ASCII digits with an optional minus sign.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+\z"
_INTEGRAL = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_variant(text: str | Column) -> Column:
    """JSON text to a variant; null when the text is not exactly one valid JSON value.

    The parser stops after the first value, so the text is read as the first element of an array
    that ends in the text's own digest: no text can bring that end itself, and anything after the
    value makes the array invalid or longer.
    """
    end = F.md5(_c(text).cast("binary"))
    whole = F.try_parse_json(F.concat(F.lit("["), _c(text), F.lit(',"'), end, F.lit('"]')))
    exact = (F.try_variant_get(whole, "$[1]", "string") == end) & F.try_variant_get(whole, "$[2]", "variant").isNull()
    return F.when(exact, F.try_variant_get(whole, "$[0]", "variant"))


def json_kind(v: Column, path: str = "$") -> Column:
    """The JSON type at ``path`` of a variant: ``OBJECT<...>``, ``ARRAY<...>``, ``STRING``,
    ``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``BOOLEAN``, ``VOID`` (JSON null), or null
    when the path is missing."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_object(v: Column) -> Column:
    return F.coalesce(json_kind(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_kind(v).startswith("ARRAY"), F.lit(False))


def json_string(v: Column, field: str) -> Column:
    """A field's value if it is a JSON string, else null."""
    path = f"$.{field}"
    return F.when(json_kind(v, path) == "STRING", F.try_variant_get(v, path, "string"))


def json_number(v: Column, field: str, dtype: str = "double") -> Column:
    """A field's value if it is a JSON number (integer, decimal or exponent form)."""
    path = f"$.{field}"
    kind = json_kind(v, path)
    numeric = kind.isin(*_INTEGRAL, "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(v, path, dtype))


def json_integer(v: Column, field: str, dtype: str = "bigint") -> Column:
    """A field's value if it is a JSON integer (no fraction or exponent) that fits ``dtype``."""
    path = f"$.{field}"
    return F.when(json_kind(v, path).isin(*_INTEGRAL), F.try_variant_get(v, path, dtype))


def strict_int(text: Column, dtype: str = "bigint") -> Column:
    """Text as an integer only if it is ASCII digits with an optional minus sign and fits."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))


def split_exact(text: str | Column, sep: str = ",") -> Column:
    """Split at every separator; no trimming, empty fields kept."""
    return F.split(_c(text), sep, -1)


def encode_json(fields: dict[str, Column]) -> Column:
    """A compact JSON object with fields in the given order; null fields are left out
    and non-ASCII text is written as is."""
    return F.to_json(F.struct(*[c.alias(n) for n, c in fields.items()]))


def encode_csv(fields: list[Column]) -> Column:
    """Fields as one CSV line (quoted where needed)."""
    return F.to_csv(F.struct(*fields))


def transcode(text: str | Column, from_format: str, to_format: str, schema: str) -> Column:
    """Re-encode a CSV or JSON payload in the other format through a declared schema."""
    t = _c(text)
    parsed = F.from_csv(t, schema) if from_format == "csv" else F.from_json(t, schema)
    return F.to_json(parsed) if to_format == "json" else F.to_csv(parsed)


def render_message(template: str, *columns: str | Column) -> Column:
    """A message from a ``printf``-style template (``%s``, ``%d``, ``%.2f`` ...)."""
    return F.format_string(template, *[_c(c) for c in columns])
