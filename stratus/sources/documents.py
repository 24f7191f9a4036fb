"""Parse and validate landed JSON documents.

A landed document is one row `(file_key, load_id, landed_at, body)`; the city exists
only in the key. Documents are parsed with `from_json` against a declared schema,
and each gets a `reason` that is NULL when it is usable. Invalid documents are kept
apart with their reason instead of failing the job.

Rows repeated with equal `(file_key, load_id)` are copies. Deduplicating the raw rows
would shuffle every body, so each parsed document instead carries a `doc_id`, and
copies are resolved later on much smaller rows (per-file days or per-file summaries).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stratus.functions.columns import HOURLY_VARIABLES, batch_from_key, city_from_key, is_json_key, one_json_value
from stratus.sources.tables import spread_rows

_ARR_D = T.ArrayType(T.DoubleType())

WEATHER_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("hourly_units", T.MapType(T.StringType(), T.StringType())),
        T.StructField(
            "hourly",
            T.StructType(
                [T.StructField("time", T.ArrayType(T.StringType()))]
                + [T.StructField(v, _ARR_D) for v in HOURLY_VARIABLES]
            ),
        ),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

POI_FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField(
            "geometry",
            T.StructType([T.StructField("type", T.StringType()), T.StructField("coordinates", _ARR_D)]),
        ),
        T.StructField(
            "properties",
            T.StructType(
                [
                    T.StructField("xid", T.StringType()),
                    T.StructField("name", T.StringType()),
                    # Read as text and cast later, so a number written as a string
                    # ("3") does not void the whole search document.
                    T.StructField("dist", T.StringType()),
                    T.StructField("rate", T.StringType()),
                    T.StructField("osm", T.StringType()),
                    T.StructField("kinds", T.StringType()),
                    T.StructField("wikidata", T.StringType()),
                ]
            ),
        ),
    ]
)

POI_DOCUMENT_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("features", T.ArrayType(POI_FEATURE_SCHEMA)),
        T.StructField("_corrupt_record", T.StringType()),
    ]
)

_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"}
# An hourly time as the weather service writes it: yyyy-MM-ddTHH:mm.
_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"


def _is_json_object(body: Column, parsed: Column) -> Column:
    """True when the body is a JSON object.

    The parser stops at the end of the first value, so the text is also tested for being
    one value. After a clean parse that settles it; other bodies are scanned for keys, to
    tell a type mismatch inside an object from text that is no object.
    """
    clean = parsed.isNotNull() & parsed["_corrupt_record"].isNull()
    return one_json_value(body) & (clean | F.json_object_keys(body).isNotNull())


def parse_time(t: Column) -> Column:
    """'yyyy-MM-ddTHH:mm' to TIMESTAMP_NTZ, as written (no zone shift).

    NULL unless the text has exactly that shape and names a real date and time.
    """
    return F.when(t.rlike(_TIME_SHAPE), t.try_cast("timestamp_ntz"))


def parse_weather_documents(raw: DataFrame) -> DataFrame:
    """One row per landed weather row, with its validity.

    Output: file_key, load_id, landed_at, city, batch, doc_id, reason, latitude,
    longitude, hourly_units, times (array<timestamp_ntz>) and the four measure arrays.
    `reason` is the first that applies of 'not_json_key', 'unparsable',
    'missing_hourly', 'unequal_lengths', 'bad_time'; NULL for a valid document.
    Keys not ending in '.json' are never parsed.
    """
    key_ok = is_json_key("file_key")
    # Numbered before rows are dealt anew, so that a repeated task finds the same numbers.
    docs = spread_rows(raw.withColumn("doc_id", F.monotonically_increasing_id())).select(
        "file_key",
        "load_id",
        "landed_at",
        "body",
        "doc_id",
        F.when(key_ok, F.from_json("body", WEATHER_DOCUMENT_SCHEMA, _JSON_OPTS)).alias("doc"),
    )
    h = F.col("doc.hourly")
    arrays = [h["time"]] + [h[v] for v in HOURLY_VARIABLES]
    n = F.size(h["time"])
    times = F.transform(h["time"], parse_time)
    reason = (
        F.when(~key_ok, F.lit("not_json_key"))
        .when(~_is_json_object(F.col("body"), F.col("doc")), F.lit("unparsable"))
        .when(reduce(lambda a, b: a | b, [h.isNull()] + [a.isNull() for a in arrays]), F.lit("missing_hourly"))
        .when(F.exists(F.array(*[F.size(a) for a in arrays[1:]]), lambda s: s != n), F.lit("unequal_lengths"))
        .when(F.exists(times, lambda t: t.isNull()), F.lit("bad_time"))
    )
    parsed = F.struct(
        reason.alias("reason"),
        F.col("doc.latitude").alias("latitude"),
        F.col("doc.longitude").alias("longitude"),
        F.col("doc.hourly_units").alias("hourly_units"),
        F.when(reason.isNull(), times).alias("times"),
        *[h[v].alias(v) for v in HOURLY_VARIABLES],
    )
    return docs.select(
        "file_key",
        "load_id",
        "landed_at",
        city_from_key("file_key").alias("city"),
        batch_from_key("file_key").alias("batch"),
        "doc_id",
        _materialized(parsed),
    )


def _materialized(parsed: Column) -> Column:
    """Emit a struct's fields through a one-row generator.

    Catalyst never pushes a filter on a generator's output beneath it, so however a
    caller filters the parsed columns, each document is parsed and validated exactly
    once; without this, a pushed-down predicate would inline one JSON parse per field
    it touches.
    """
    return F.inline(F.array(parsed))


def quarantined(docs: DataFrame, cols=("file_key", "load_id", "reason")) -> DataFrame:
    """The invalid rows of parsed documents, copies once, with their reason.

    Copies are collapsed first and the predicate applied to the collapsed rows, so
    Catalyst cannot inline the validity test into a second evaluation below it.
    """
    return docs.select(*cols).dropDuplicates(["file_key", "load_id"]).where(F.col("reason").isNotNull())


def weather_quarantine(raw: DataFrame) -> DataFrame:
    """Weather files the silver build skips: (file_key, load_id, reason), copies once."""
    return quarantined(parse_weather_documents(raw))


def _sound_features(body: Column) -> Column:
    """The objects of a 'features' array that also holds other things, which void it as a whole."""
    texts = F.from_json(F.get_json_object(body, "$.features"), "array<string>")
    objects = F.filter(texts, lambda t: F.json_object_keys(t).isNotNull())
    return F.transform(objects, lambda t: F.from_json(t, POI_FEATURE_SCHEMA))


def parse_poi_documents(raw: DataFrame) -> DataFrame:
    """One row per landed POI search, with its validity.

    Output: file_key, load_id, landed_at, city, doc_id, reason, features.
    `reason` is 'not_json_key', 'unparsable' or 'no_features' (no 'features' array,
    as in an error object); NULL for a valid document. An empty list is valid.
    """
    key_ok = is_json_key("file_key")
    # Numbered before rows are dealt anew, so that a repeated task finds the same numbers.
    docs = spread_rows(raw.withColumn("doc_id", F.monotonically_increasing_id())).select(
        "file_key",
        "load_id",
        "landed_at",
        "body",
        "doc_id",
        F.when(key_ok, F.from_json("body", POI_DOCUMENT_SCHEMA, _JSON_OPTS)).alias("doc"),
    )
    is_object = _is_json_object(F.col("body"), F.col("doc"))
    features = F.coalesce("doc.features", F.when(key_ok & is_object, _sound_features(F.col("body"))))
    reason = (
        F.when(~key_ok, F.lit("not_json_key"))
        .when(~is_object, F.lit("unparsable"))
        .when(features.isNull(), F.lit("no_features"))
    )
    return docs.select(
        "file_key",
        "load_id",
        "landed_at",
        city_from_key("file_key").alias("city"),
        "doc_id",
        _materialized(F.struct(reason.alias("reason"), features.alias("features"))),
    )


def poi_quarantine(raw: DataFrame) -> DataFrame:
    """POI files that cannot be flattened: (file_key, load_id, city, reason), copies once."""
    return quarantined(parse_poi_documents(raw), ("file_key", "load_id", "city", "reason"))


_UNITS_SCHEMA = T.StructType([T.StructField("hourly_units", T.MapType(T.StringType(), T.StringType()))])


def hourly_units(raw: DataFrame) -> DataFrame:
    """Distinct (field, unit) pairs of the 'hourly_units' objects of landed '.json' rows.

    Only that object is extracted, so the rest of each document is skipped unparsed.
    Units are kept exactly as written; the empty string stays empty.
    """
    units = F.when(is_json_key("file_key") & one_json_value("body"), F.from_json("body", _UNITS_SCHEMA, {"mode": "PERMISSIVE"}))
    return (
        spread_rows(raw)
        .select(F.explode(units["hourly_units"]).alias("field", "unit"))
        .distinct()
    )
