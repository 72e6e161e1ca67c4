"""JSON envelope expressions for landed rate snapshots and catalogs.

A snapshot body is parsed once into a compact struct: envelope fields as text,
and ``rates`` as an array of ``(pos, currency_code, kind, rate)`` in document
order, repeated keys included.  ``kind`` records each value's JSON type class:

* ``number`` -- a JSON number;
* ``null``   -- JSON null;
* ``text``   -- a quoted string that is wholly a decimal number;
* ``bad``    -- anything else (other text, booleans, lists, objects).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ratehouse import schemas
from ratehouse.functions.columns import DECIMAL_TEXT_PATTERN

_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _value_kind(entry: Column) -> Column:
    return (F.when(entry["type"].isin(*_NUMBER_TYPES) | entry["type"].startswith("DECIMAL"), F.lit("number"))
            .when(entry["type"] == "VOID", F.lit("null"))
            .when((entry["type"] == "STRING") & entry["text"].rlike(DECIMAL_TEXT_PATTERN), F.lit("text"))
            .otherwise(F.lit("bad")))


def rate_entries(rates_map: Column) -> Column:
    """``map<string, variant>`` -> ``array<struct<pos, currency_code, kind, rate>>``.

    Three passes, so that each value's type, text and kind are worked out once.
    Numbers go through their decimal text so the double is correctly rounded.
    """
    values = F.transform(F.map_entries(rates_map), lambda e: F.struct(
        e["key"].alias("code"), F.schema_of_variant(e["value"]).alias("type"),
        F.try_variant_get(e["value"], "$", "string").alias("text")))
    kinds = F.transform(values, lambda e: F.struct(e["code"], _value_kind(e).alias("kind"), e["text"]))
    return F.transform(kinds, lambda e, i: F.struct(
        i.cast("int").alias("pos"), e["code"].alias("currency_code"), e["kind"],
        F.when(e["kind"].isin("number", "text"), e["text"].try_cast("double")).alias("rate")))


def _plain_entries(rates_map: Column) -> Column:
    """``map<string, double>`` in the layout of ``rate_entries``; adding zero takes the sign off -0.0."""
    return F.transform(F.map_entries(rates_map), lambda e, i: F.struct(
        i.cast("int").alias("pos"), e["key"].alias("currency_code"), F.lit("number").alias("kind"),
        (e["value"] + F.lit(0.0)).alias("rate")))


def _objects(body: Column, value: T.DataType) -> Column:
    """The objects of a body, with rates of type ``value``.

    The body is parsed as the only element of a list, so text after the object
    makes the list malformed or longer than one.
    """
    fields = [T.StructField("rates", T.MapType(T.StringType(), value)) if f.name == "rates" else f
              for f in schemas.SNAPSHOT_ENVELOPE]
    return F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(T.StructType(fields)))


def parsed_body(body: Column) -> Column:
    """Keys and objects of a body, to be evaluated once and read by ``snapshot_envelope``; rates are read as numbers."""
    return F.struct(F.json_object_keys(body).alias("keys"), _objects(body, T.DoubleType()).alias("objects"))


def snapshot_envelope(parsed: Column, body: Column) -> Column:
    """Struct of the top-level fields of a snapshot body, given with its ``parsed_body``.

    Fields: ``is_object`` (the body is a JSON object and nothing else),
    ``has_rates`` and ``has_date`` (the keys are present, even with a null
    value), ``base``, ``date_text``, ``timestamp`` (as double) and ``rates``
    (NULL when the key is absent or its value is not an object).

    Nearly all bodies hold nothing but numbers as rates.  Only the others are parsed
    again to tell the type of each value, which takes ten times as long.
    """
    keys, objects = parsed["keys"], parsed["objects"]
    env = F.get(objects, F.lit(0))
    is_object = keys.isNotNull() & F.coalesce(F.size(objects) == 1, F.lit(False))
    has_rates = F.coalesce(F.array_contains(keys, "rates"), F.lit(False))
    # A value that is no number leaves no map (or an earlier one), a null, or an infinite or undefined number.
    once = F.size(F.filter(keys, lambda k: k == "rates")) == 1
    plain = once & F.forall(F.map_values(env["rates"]), lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    typed = F.get(_objects(body, T.VariantType()), F.lit(0))["rates"]
    return F.struct(
        is_object.alias("is_object"),
        has_rates.alias("has_rates"),
        F.coalesce(F.array_contains(keys, "date"), F.lit(False)).alias("has_date"),
        env["base"].alias("base"),
        env["date"].alias("date_text"),
        env["timestamp"].try_cast("double").alias("timestamp"),
        F.when(is_object & plain, _plain_entries(env["rates"]))
        .when(is_object & has_rates, rate_entries(typed)).alias("rates"),
    )


def distinct_rate_entries(entries: Column) -> Column:
    """One entry per distinct code: first position, value and kind of the last occurrence.

    Repeated keys are rare, so the quadratic pass only runs for an array that
    actually repeats a code; otherwise the array passes through unchanged.
    """
    codes = F.transform(entries, lambda e: e["currency_code"])
    distinct_codes = F.array_distinct(codes)

    def one(code):
        last = F.element_at(F.filter(entries, lambda e: e["currency_code"] == code), -1)
        return F.struct((F.array_position(codes, code) - 1).cast("int").alias("pos"),
                        code.alias("currency_code"),
                        last["kind"].alias("kind"),
                        last["rate"].alias("rate"))
    return F.when(F.size(distinct_codes) == F.size(entries), entries) \
        .otherwise(F.transform(distinct_codes, one))


def _only_object(body: Column, schema: T.StructType) -> Column:
    """The JSON object that a body consists of; NULL for anything else, such as text after an object."""
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), T.ArrayType(schema))
    return F.when(F.json_object_keys(body).isNotNull() & (F.size(listed) == 1), F.get(listed, F.lit(0)))


def is_json_object(body: Column) -> Column:
    """Whether a body is one JSON object and nothing else."""
    return _only_object(body, T.StructType([T.StructField("response", T.StringType())])).isNotNull()


def catalog_records(body: Column) -> Column:
    """``array<struct>`` of the ``response`` list; NULL when there is no list or the body is not one JSON object."""
    return _only_object(body, schemas.CATALOG_DOCUMENT)["response"]
