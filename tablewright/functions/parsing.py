"""Column expressions that turn dirty text into typed values without raising.

All of these stay inside Spark's generated code: regular expressions, ``try_cast`` and
``try_to_date`` instead of Python UDFs, so they hold up under ANSI mode and at scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns for the quantity and number rules; ``$`` would also match before a final line break.
SIGNED_DIGITS = r"^[+-]?[0-9]+\z"
DIGITS_POINT_DIGITS = r"^[0-9]+\.[0-9]+\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_int(c: str | Column, type_name: str = "int") -> Column:
    """Integer from text: after trimming spaces, an optional sign and digits within range.

    Anything else (``"2.0"``, ``"two"``, ``""``, ``"1_0"``, overflow) gives NULL.
    """
    t = F.trim(_col(c))
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast(type_name))


def is_valid_int(c: str | Column) -> Column:
    """True when :func:`strict_int` gives a value; never NULL."""
    return strict_int(c).isNotNull()


def first_date(c: str | Column, *formats: str) -> Column:
    """The first format that reads the text as a real calendar date, else NULL."""
    col = _col(c)
    return F.coalesce(*[F.try_to_date(col, f) for f in formats])


def purchase_date(c: str | Column) -> Column:
    """Shop dates: ISO ``yyyy-MM-dd`` first, then ``dd/MM/yyyy``."""
    return first_date(c, "yyyy-MM-dd", "dd/MM/yyyy")


def short_year_date(c: str | Column) -> Column:
    """``dd-MM-yy`` dates in the 2000s (``yy`` = 23 is 2023)."""
    return F.try_to_date(_col(c), "dd-MM-yy")


def text_class(c: str | Column, rules: list[tuple[str, str]], blank_label: str | None = None,
               fallback: str | None = None) -> Column:
    """Label trimmed text by the first matching ``(label, regex)`` rule.

    NULL input gives NULL; empty text after trimming gives ``blank_label`` when set;
    text matching no rule gives ``fallback``.
    """
    t = F.trim(_col(c))
    expr = F.when(_col(c).isNull(), F.lit(None).cast("string"))
    if blank_label is not None:
        expr = expr.when(t == "", F.lit(blank_label))
    for label, pattern in rules:
        expr = expr.when(t.rlike(pattern), F.lit(label))
    return expr.otherwise(F.lit(fallback).cast("string"))


# Quantity classes, tried in this order: whole numbers, decimals, empty text, anything else.
QUANTITY_RULES = [("integer", SIGNED_DIGITS), ("decimal", DIGITS_POINT_DIGITS)]


def quantity_class(c: str | Column) -> Column:
    """'integer', 'decimal', 'blank' or 'text' for a raw quantity; NULL stays NULL."""
    return text_class(c, QUANTITY_RULES, blank_label="blank", fallback="text")


def normalized_code(c: str | Column) -> Column:
    """Codes compared after trimming spaces and upper-casing."""
    return F.upper(F.trim(_col(c)))


def money(c: str | Column, precision: int = 18) -> Column:
    """A double amount as an exact two-decimal value (half-up rounding)."""
    return _col(c).cast(f"decimal({precision},2)")


def whole_json_object(text: str | Column) -> Column:
    """Strict JSON text as a variant if it is one complete object, else NULL."""
    # As the only entry of an array, the object can have nothing after it but white space.
    parsed = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit("]")))
    first = F.try_variant_get(parsed, "$[0]", "variant")
    alone = F.schema_of_variant(first).startswith("OBJECT") & F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(alone, first)


def json_field(json_object: Column, path: str, type_name: str) -> Column:
    """A text (``string``) or integer (``int``, ``bigint``) field; NULL if absent or of another JSON type."""
    kind = F.schema_of_variant(F.try_variant_get(json_object, path, "variant"))
    wanted = "STRING" if type_name == "string" else "BIGINT"
    return F.when(kind == wanted, F.try_variant_get(json_object, path, type_name))


def json_object_fields(text: str | Column, schema: str) -> Column:
    """Parse JSON object text into a struct; anything but a complete object gives NULL.

    ``from_json`` in permissive mode returns NULL for truncated or malformed text and
    keeps the other fields when one field has the wrong JSON type.
    """
    return F.from_json(_col(text), schema, {"mode": "PERMISSIVE"})


# Packing a (long, int) pair into one ordered number: the int takes the low 33 bits.
_PAIR_SHIFT = 1 << 33
_INT_OFFSET = 1 << 31


def pack_long_int(major: str | Column, minor: str | Column) -> Column:
    """One ``decimal(38,0)`` that orders like the pair ``(major, minor)``.

    ``max`` of it can run in a hash aggregate (a struct maximum needs a sort-based one),
    and :func:`unpack_long_int` recovers both parts exactly.
    """
    hi = _col(major).cast("decimal(38,0)") * F.lit(_PAIR_SHIFT)
    return hi + (_col(minor).cast("decimal(38,0)") + F.lit(_INT_OFFSET))


def unpack_long_int(packed: str | Column) -> tuple[Column, Column]:
    """``(major long, minor int)`` from :func:`pack_long_int`."""
    p = _col(packed)
    major = F.floor(p / F.lit(_PAIR_SHIFT))
    minor = p - major * F.lit(_PAIR_SHIFT) - F.lit(_INT_OFFSET)
    return major.cast("long"), minor.cast("int")
