"""Decoding of JSON click messages and the derived page column.

A click message is a JSON object ``{"id": ..., "url": ..., "time": ..., "ts": ...}``.
It is a *valid click* when

* the value is valid UTF-8 and parses as JSON,
* ``id`` is a JSON string, or a JSON integer (kept as its decimal text),
* ``url`` is a JSON string,
* ``ts`` is a JSON integer, or a JSON string of decimal digits, that fits in 64 bits.

``time`` is optional and kept only when it is a JSON string.  Extra fields are ignored.

The message is parsed once into a VARIANT (``try_parse_json``), and each field's JSON
type is read with ``schema_of_variant``; this tells ``7`` from ``"7"`` and ``12`` from
``12.0``, which a string-typed JSON schema cannot.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names schema_of_variant reports for the JSON values a click accepts.
_INTEGER = "BIGINT"
_STRING = "STRING"
_LONG_INTEGER = r"^DECIMAL\((19|[23][0-9]),0\)$"  # integers beyond 64 bits
DIGITS = r"^[0-9]+\z"


def message_text(value: Column) -> Column:
    """The message bytes as text; null when null or not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_message(value: Column) -> Column:
    """VARIANT of a binary or string message; null when it is not exactly one JSON value.

    Spark's parser passes over whatever follows a complete value.  So the message is parsed as an array's first
    element, and its length as the second: that one is missing or comes later if anything follows the message's value.
    """
    text = message_text(value)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.length(text).cast("string"), F.lit("]")))
    alone = (F.try_variant_get(pair, "$[1]", "bigint") == F.length(text)) & F.variant_get(pair, "$[2]", "variant").isNull()
    return F.when(alone, F.variant_get(pair, "$[0]", "variant"))


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def json_id(v: Column) -> Column:
    """``id`` as text when it is a JSON string or integer, else null."""
    kind = _type(v, "id")
    return F.when(kind.isin(_STRING, _INTEGER) | kind.rlike(_LONG_INTEGER), F.variant_get(v, "$.id", "string"))


def json_url(v: Column) -> Column:
    """``url`` when it is a JSON string, else null."""
    return F.when(_type(v, "url") == _STRING, F.variant_get(v, "$.url", "string"))


def json_time(v: Column) -> Column:
    """``time`` when it is a JSON string, else null."""
    return F.when(_type(v, "time") == _STRING, F.variant_get(v, "$.time", "string"))


def json_ts(v: Column) -> Column:
    """``ts`` as a long when it is a JSON integer or a string of decimal digits."""
    t = _type(v, "ts")
    as_text = F.variant_get(v, "$.ts", "string")
    return (
        F.when(t == _INTEGER, F.variant_get(v, "$.ts", "bigint"))
        .when((t == _STRING) & as_text.rlike(DIGITS), as_text.try_cast("bigint"))
    )


def raw_click(v: Column, with_time: bool = True) -> Column:
    """Struct ``<id, url, time, ts>`` of a parsed message, each field null when missing or mistyped.

    ``with_time=False`` leaves ``time`` out, saving its extraction where it is not used.
    """
    fields = [json_id(v).alias("id"), json_url(v).alias("url")]
    if with_time:
        fields.append(json_time(v).alias("time"))
    return F.struct(*fields, json_ts(v).alias("ts"))


def is_click(c: Column) -> Column:
    """Whether a :func:`raw_click` struct is a valid click (id, url and ts all present)."""
    return c.getField("id").isNotNull() & c.getField("url").isNotNull() & c.getField("ts").isNotNull()


def only_clicks(c: Column) -> Column:
    """A generator column: one row holding ``c`` when it is a valid click, none otherwise.

    Used as ``select(..., F.explode(only_clicks(c)))`` in place of a filter: a filter
    would be pushed below the projection that parses the message and make every
    message be parsed twice, while a generator keeps the parse in one place.
    """
    return F.when(is_click(c), F.array(c))


def decode_click(value: Column) -> Column:
    """Struct ``<id, url, time, ts>`` of a message; all fields null unless it is a valid click.

    Convenient for one-off use; jobs over many rows project :func:`parse_message`
    and :func:`raw_click` in separate steps (see :mod:`tidemark.operators.records`)
    so that each message is parsed once.
    """
    c = raw_click(parse_message(value))
    return F.when(is_click(c), c).otherwise(F.struct(*[F.lit(None).cast(t).alias(n) for n, t in _FIELDS]))


_FIELDS = [("id", "string"), ("url", "string"), ("time", "string"), ("ts", "bigint")]


def reject_reason(value: Column, v: Column | None = None) -> Column:
    """Why a message is not a valid click, checked in order; null for a valid click.

    ``null`` (no value), ``not_json`` (not a UTF-8 JSON object), then ``id``, ``url``
    and ``ts`` for the first field that is missing or of the wrong type.  ``v`` is
    the already parsed message, when there is one.
    """
    v = parse_message(value) if v is None else v
    is_object = F.schema_of_variant(v).startswith("OBJECT")
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(v.isNull() | ~is_object, F.lit("not_json"))
        .when(json_id(v).isNull(), F.lit("id"))
        .when(json_url(v).isNull(), F.lit("url"))
        .when(json_ts(v).isNull(), F.lit("ts"))
    )


def page(url: Column) -> Column:
    """The URL up to, not including, its first ``?``; ``/prod?id=1`` gives ``/prod``.

    Fragments stay (``/a#f``), ``?a`` and ``?`` give the empty string, null stays null.
    """
    return F.substring_index(url, "?", 1)


def query_parts(url: Column) -> Column:
    """The URL's query string, after its first ``?``, split at ``&``; null without a ``?``."""
    query = F.when(F.instr(url, "?") > 0, F.substring(url, F.instr(url, "?") + 1, 1 << 30))
    return F.split(query, "&", -1)


def parameter(url: Column, name: str) -> Column:
    """What follows ``name=`` in the first part of the query string that begins so, else null."""
    first = F.get(F.filter(query_parts(url), lambda part: part.startswith(f"{name}=")), 0)
    return F.substring(first, len(name) + 2, 1 << 30)


def is_product_page(url: Column) -> Column:
    return page(url).isin("/prod", "prod")


def form_text(value: Column) -> Column:
    """A form value as text: ``+`` is a space and ``%XX`` a byte of UTF-8.

    A value with a broken escape, or whose bytes are not UTF-8, stays as it is.
    """
    parts = F.split(F.translate(value, "+", " "), "%", -1)
    coded = F.transform(
        parts, lambda part, nth: F.when(nth == 0, F.hex(part)).otherwise(F.concat(F.substring(part, 1, 2), F.hex(F.substring(part, 3, 1 << 30))))
    )
    text = F.when(~value.rlike("%(?![0-9A-Fa-f]{2})"), F.unhex(F.array_join(coded, ""))).cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(value)


def product_id(url: Column) -> Column:
    """Product number of a product-page URL, else null.

    The page must be exactly ``/prod`` or ``prod`` and the query string (after the
    first ``?``, split at ``&``) must hold a parameter ``id`` of 1 to 18 digits.
    The first such parameter wins.
    """
    params = query_parts(url)
    ids = F.filter(params, lambda p: p.rlike(r"^id=[0-9]{1,18}\z"))
    first = F.get(ids, 0)
    return F.when(is_product_page(url), F.substring(first, 4, 18).cast("bigint"))


def viewed_product(url: Column) -> Column:
    """Like :func:`product_id`, but null if the first parameter named ``id`` is no product number."""
    return F.when(parameter(url, "id").rlike(r"^[0-9]{1,18}\z"), product_id(url))


def encode_click(cid: Column, url: Column, time: Column, ts: Column) -> Column:
    """Compact JSON text of a click with keys id, time, ts, url; a null time is left out.

    ``to_json`` keeps struct field order, writes no spaces, leaves ``/`` and
    non-ASCII characters as they are and omits null fields.
    """
    return F.to_json(F.struct(cid.alias("id"), time.alias("time"), ts.alias("ts"), url.alias("url")))
