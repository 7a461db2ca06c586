"""Coercion of loosely typed values (numbers, booleans, dates, times, bytes).

Sources send numbers as text, booleans as words, and times in several
formats. Each function takes a text Column (as read by
:func:`rivulet.functions.json.get_text`) and returns a typed Column. Null in
gives null out. All are built-in expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Truth words of the sources' boolean rule (compared after trim and lower-case).
TRUE_WORDS = ["true", "t", "yes", "y", "1"]
FALSE_WORDS = ["false", "f", "no", "n", "0", ""]

# Date forms tried in order: regular expression and the matching pattern.
DATE_FORMS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{2}-\d{2}-\d{4}$", "dd-MM-yyyy"),
    (r"^\d{4}/\d{2}/\d{2}$", "yyyy/MM/dd"),
]

def try_cast(c: Column, type_name: str) -> Column:
    """Cast that gives null instead of failing (ANSI mode is on)."""
    return c.try_cast(type_name)


_NUMBER_TEXT = r"^\s*[-+]?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\s*$"


def is_number_text(text: Column) -> Column:
    """True when the text reads as a decimal number (plain or exponent form)."""
    return text.rlike(_NUMBER_TEXT)


def to_double(text: Column) -> Column:
    """Double from a number or numeric text; null when it does not read as one."""
    return F.when(is_number_text(text), try_cast(F.trim(text), "double"))


def to_long(text: Column) -> Column:
    """Integer from a number or numeric text, truncated toward zero.

    ``"3.7"`` and ``3.9`` give 3; exponent forms are read as decimals first.
    Empty text, words and null give null (the lenient form).
    """
    as_decimal = try_cast(F.trim(text), "decimal(38,18)")
    return F.when(is_number_text(text), try_cast(as_decimal, "bigint"))


def to_whole_long(text: Column) -> Column:
    """Integer only when the number is whole (``"3"``, ``3.0``); else null."""
    d = try_cast(F.trim(text), "decimal(38,18)")
    whole = is_number_text(text) & (d == F.floor(d))
    return F.when(whole, try_cast(d, "bigint"))


def to_boolean(text: Column) -> Column:
    """Boolean by the sources' truth rule.

    After trim and lower-case, ``true t yes y 1`` are true and
    ``false f no n 0`` and ``""`` are false; any other non-empty text is true.
    """
    t = F.lower(F.trim(text))
    return F.when(t.isNull(), F.lit(None).cast("boolean")).when(
        t.isin(FALSE_WORDS), F.lit(False)).otherwise(F.lit(True))


def to_date_any(text: Column) -> Column:
    """Date from the first matching form.

    Forms: ``YYYY-MM-DD``, ``MM/DD/YYYY``, ``DD-MM-YYYY``, ``YYYY/MM/DD``, an
    ISO date-time (its date part) and ``YYYYMMDD``. Impossible days are null.
    """
    t = F.trim(text)
    branches = None
    for regex, pattern in DATE_FORMS:
        cond = t.rlike(regex)
        val = F.try_to_date(t, pattern)
        branches = F.when(cond, val) if branches is None else branches.when(cond, val)
    iso = t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}")
    branches = branches.when(iso, F.try_to_date(F.substring(t, 1, 10), "yyyy-MM-dd"))
    compact = t.rlike(r"^\d{8}$")
    return branches.when(compact, F.try_to_date(t, "yyyyMMdd"))


def to_date_compact(text: Column) -> Column:
    """Date from ``YYYYMMDD`` text (as used by imaging tags); else null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^\d{8}$"), F.try_to_date(t, "yyyyMMdd"))


def to_timestamp_any(text: Column, epoch: str = "seconds") -> Column:
    """UTC timestamp from ISO-8601 (``Z``, offset, fraction), ``Y-m-d H:M:S`` or epoch.

    Text without a zone is read as UTC (the jobs pin the session to UTC).
    Numeric text is an epoch value: ``epoch`` is ``"seconds"``,
    ``"millis"``, or ``"auto"`` (milliseconds when at least 1e11).
    """
    t = F.trim(text)
    numeric = t.rlike(r"^[-+]?\d+(\.\d+)?$")
    n = try_cast(t, "decimal(38,6)")
    if epoch == "millis":
        from_epoch = F.timestamp_micros(try_cast(n * 1000, "bigint"))
    elif epoch == "auto":
        from_epoch = F.when(F.abs(n) >= 100000000000, F.timestamp_micros(try_cast(n * 1000, "bigint"))) \
            .otherwise(F.timestamp_micros(try_cast(n * 1000000, "bigint")))
    else:
        from_epoch = F.timestamp_micros(try_cast(n * 1000000, "bigint"))
    iso = t.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?\s*(Z|[+-]\d{2}:?\d{2})?$")
    return F.when(numeric, from_epoch).when(iso, F.try_to_timestamp(t))


def to_timestamp_iso_z(text: Column) -> Column:
    """UTC timestamp only from ISO-8601 text ending in ``Z`` (fraction optional)."""
    t = F.trim(text)
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?Z$")
    return F.when(ok, F.try_to_timestamp(t))


def to_binary_any(text: Column) -> Column:
    """Bytes from base64, else hex, else the UTF-8 bytes of the text.

    Base64 is tried only when the length is a multiple of four and the text
    is strictly valid padded base64, so hex such as ``48656c6c6f`` is not
    misread. Hex needs an even length and only hex digits.
    """
    t = text
    b64 = (F.length(t) % 4 == 0) & t.rlike(r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$")
    hexa = (F.length(t) % 2 == 0) & t.rlike(r"^[0-9a-fA-F]*$")
    return (F.when(t.isNull(), F.lit(None).cast("binary"))
            .when(b64, F.try_to_binary(t, F.lit("base64")))
            .when(hexa, F.try_to_binary(t, F.lit("hex")))
            .otherwise(F.encode(t, "UTF-8")))


def bytes_from_list(values: Column) -> Column:
    """Bytes from an array of integers 0-255; null if any element is out of range."""
    ok = F.forall(values, lambda x: x.isNotNull() & (x >= 0) & (x <= 255))
    hexed = F.array_join(F.transform(values, lambda x: F.lpad(F.hex(x), 2, "0")), "")
    return F.when(ok, F.unhex(hexed))


def to_long_array(v: Column) -> Column:
    """``array<bigint>`` from a variant: an array is typed per element, a scalar is wrapped.

    Elements that cannot be typed are null inside the array; null gives null.
    """
    from rivulet.functions.json import elements, variant_text

    arr = elements(v)
    is_null = v.isNull() | F.is_variant_null(v)
    as_list = F.transform(arr, lambda e: to_long(variant_text(e)))
    return F.when(is_null, F.lit(None).cast("array<bigint>")) \
        .when(arr.isNotNull(), as_list) \
        .otherwise(F.array(to_long(variant_text(v))))


def variant_or_null_text(v: Column) -> Column:
    """Text of a variant value (strings unquoted), null for a missing value or JSON null."""
    return F.when(v.isNotNull() & ~F.is_variant_null(v), v.try_cast("string"))
