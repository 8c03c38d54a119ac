"""Decoding ``k1=v1,k2=v2`` complaint messages and typing their fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Field names a complaint message may carry, in output order.
MESSAGE_FIELDS = (
    "id", "name", "value", "cnpj_if", "categoria", "ano", "trimestre", "canal", "registrada_em", "descricao",
)

_DIGITS = r"\A[0-9]+\z"
_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"
_YEAR = r"\A[0-9]{4}\z"
_DATETIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def message_text(value: Column) -> Column:
    """The message as text; NULL when the bytes are NULL, empty or not valid UTF-8."""
    text = value.cast("string")
    return F.when(value.isNotNull() & (F.length(value) > 0) & F.is_valid_utf8(text), text)


def kv_field(text: Column, key: str) -> Column:
    """Field of ``key`` in a ``k=v,...`` text.

    Pieces are separated by ','; a piece's key is the text before its first
    '='; the first piece with the key wins; no piece or an empty field gives
    NULL.  Nothing is unescaped, so '583,99' is cut at the comma.
    """
    pattern = r"(?:\A|,)\Q" + key + r"\E=([^,]*)"
    return F.nullif(F.regexp_extract(text, pattern, 1), F.lit(""))


def decoded_fields(value: Column, fields=MESSAGE_FIELDS, escape: bool = False) -> list[Column]:
    """One text column per field name, decoded from the message bytes.

    Each field is one anchored regular-expression search that stops at the
    key's first piece, which stays cheap when Catalyst repeats a field inside
    pushed-down filters.  With ``escape`` the fields are URL-decoded,
    inverting ``encode_message(escape=True)``.
    """
    text = message_text(value)
    return [(F.url_decode(kv_field(text, name)) if escape else kv_field(text, name)).alias(name) for name in fields]


def with_decoded_fields(df: DataFrame, fields=MESSAGE_FIELDS, keep=(), value: str = "value",
                        escape: bool = False) -> DataFrame:
    """``keep`` columns of ``df`` plus one decoded text column per field."""
    return df.select(*keep, *decoded_fields(F.col(value), fields, escape))


def encode_message(columns: dict[str, Column], escape: bool = False) -> Column:
    """UTF-8 bytes of ``k1=v1,k2=v2,...`` in the given order; NULL is written as an empty value.

    Without ``escape`` nothing is escaped (a comma inside a value splits it on
    decoding); with ``escape`` every value is URL-encoded so decoding is exact.
    """
    pairs = []
    for name, value in columns.items():
        text = F.coalesce(value.cast("string"), F.lit(""))
        if escape:
            text = F.url_encode(text)
        pairs.append(F.concat(F.lit(f"{name}="), text))
    return F.encode(F.concat_ws(",", *pairs), "UTF-8")


def is_ascii_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(_DIGITS), F.lit(False))


def id_as_bigint(c: Column) -> Column:
    """All-ASCII-digit text within the bigint range as a bigint, else NULL."""
    return F.when(is_ascii_digits(c), c.try_cast("bigint"))


def amount_as_double(c: Column) -> Column:
    """Digits with an optional '.digits' part as a double, else NULL."""
    return F.when(F.coalesce(c.rlike(_DECIMAL), F.lit(False)), c.try_cast("double"))


def year_as_int(c: Column) -> Column:
    return F.when(F.coalesce(c.rlike(_YEAR), F.lit(False)), c.try_cast("int"))


def is_valid_datetime(c: Column) -> Column:
    return registered_at(c).isNotNull()


def registered_at(c: Column) -> Column:
    """A valid 'yyyy-MM-dd HH:mm:ss' text as a UTC timestamp, whatever the session time zone."""
    shaped = F.coalesce(c.rlike(_DATETIME), F.lit(False))
    return F.when(shaped, F.try_to_timestamp(F.concat(c, F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z")))


def split_positional(value: Column, n: int = 3, sep: str = ",") -> list[Column]:
    """Text split on ``sep`` and the first ``n`` pieces as written (missing ones NULL)."""
    pieces = F.split(value.cast("string"), sep, -1)
    return [F.get(pieces, i) for i in range(n)]
