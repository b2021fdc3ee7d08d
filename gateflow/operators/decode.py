"""Decoding live feed messages into vessel positions, as table or stream transforms.

A message is ``(topic, payload, received_at)``. The vessel id is the second segment of
the topic; the payload is JSON. Payloads are parsed into Spark's ``VARIANT`` type, which
keeps each value's JSON type, so a quoted number, a boolean and a real number can be
told apart without a Python parser. Everything here is built-in expressions and runs
unchanged on a batch DataFrame or a streaming one (no shuffle, no state).

Rules, in the order the audit reports them:

* ``other_topic``: topic not of the form ``vessels-v2/<segment>/location``
* ``bad_id``: the second topic segment is not an integer
* ``bad_payload``: the payload is not a JSON object
* ``no_coordinates``: neither top-level ``lat`` and ``lon`` (both present and non-null)
  nor a two-element ``geometry.coordinates`` array ``[lon, lat]``; sources never mix
* ``bad_coordinate``: a chosen coordinate is neither a JSON number nor decimal text
* ``bad_time``: the chosen time falls outside years 1 to 9999
* ``outside_box``: outside the latitude/longitude box, edges inclusive
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gateflow.functions.timecols import MAX_EPOCH_SECONDS, MIN_EPOCH_SECONDS
from gateflow.operators.common import fence

LOCATION_TOPIC = r"^vessels-v2/[^/]*/location\z"
ID_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Epoch values strictly above this are milliseconds, others seconds.
MILLISECONDS_ABOVE = 1e12

OUTCOMES = ("other_topic", "bad_id", "bad_payload", "no_coordinates",
            "bad_coordinate", "bad_time", "outside_box", "kept")


@dataclass(frozen=True)
class Box:
    """A latitude/longitude box, all four edges inclusive."""

    lat_min: float = 59.2
    lat_max: float = 60.5
    lon_min: float = 22.0
    lon_max: float = 28.5

    def contains(self, lat: Column | str = "latitude", lon: Column | str = "longitude") -> Column:
        lat = F.col(lat) if isinstance(lat, str) else lat
        lon = F.col(lon) if isinstance(lon, str) else lon
        return lat.between(self.lat_min, self.lat_max) & lon.between(self.lon_min, self.lon_max)


DEFAULT_BOX = Box()


NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _is_number_type(t: Column) -> Column:
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def _typed(d: DataFrame, name: str, value: Column) -> DataFrame:
    """Add variant column ``name`` and its JSON type ``name_t`` as separate steps.

    Naming each intermediate value keeps every expression small: Spark evaluates it
    once and later steps refer to it, instead of repeating the whole expression tree.
    """
    return d.withColumn(name, value).withColumn(f"{name}_t", F.schema_of_variant(F.col(name)))


def _number_of(name: str) -> Column:
    return F.when(_is_number_type(F.col(f"{name}_t")), F.try_variant_get(F.col(name), "$", "double"))


def _coordinate_of(name: str) -> Column:
    v, t = F.col(name), F.col(f"{name}_t")
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(_is_number_type(t), F.try_variant_get(v, "$", "double"))
        .when((t == "STRING") & text.rlike(DECIMAL_TEXT), F.trim(text).try_cast("double"))
    )


def _falsy_of(name: str) -> Column:
    v, t = F.col(name), F.col(f"{name}_t")
    return (
        v.isNull() | F.is_variant_null(v)
        | (_is_number_type(t) & (F.try_variant_get(v, "$", "double") == 0))
        | ((t == "BOOLEAN") & ~F.coalesce(F.try_variant_get(v, "$", "boolean"), F.lit(True)))
        | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
        | (t.startswith("ARRAY") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0))
        | (t == "OBJECT<>")
    )


def _present(name: str) -> Column:
    """The JSON key exists and its value is not JSON null."""
    return F.col(name).isNotNull() & ~F.is_variant_null(F.col(name))


def with_payload(messages: DataFrame) -> DataFrame:
    """Messages with ``mmsi`` from the topic and the parsed payload ``_v`` (type ``_v_t``)."""
    # of repeated keys in a payload the last one counts; Spark reads this setting when the
    # query runs, and rejects such payloads without it
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser ignores text after a value. Inside a list and inside an object such text
    # is an error, whichever bracket it may hold itself.
    listed = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]")))
    nested = F.try_parse_json(F.concat(F.lit('{"v":'), "payload", F.lit("}")))
    d = _typed(messages.select("topic", "payload", "received_at"), "_v",
               F.when(listed.isNotNull(), F.variant_get(nested, "$.v", "variant")))
    segment = F.get(F.split(F.col("topic"), "/"), 1)
    return d.withColumn("mmsi", F.when(segment.rlike(ID_PATTERN), segment.try_cast("long")))


def is_object() -> Column:
    """Whether the parsed payload is a JSON object."""
    return F.coalesce(F.col("_v_t").startswith("OBJECT"), F.lit(False))


def with_event_time(d: DataFrame, name: str, value: Column) -> DataFrame:
    """Add ``name``: the instant of the variant ``value``, rounded down to the second.

    Numbers are seconds, or milliseconds above ``MILLISECONDS_ABOVE``; anything else gives
    the receipt time, and a number outside years 1 to 9999 null.
    """
    d = _typed(d, "_t", value)
    d = d.withColumn("_t_num", _number_of("_t"))
    secs = F.when(F.col("_t_num") > F.lit(MILLISECONDS_ABOVE), F.col("_t_num") / 1000.0) \
        .otherwise(F.col("_t_num"))
    d = d.withColumn("_secs", secs)
    in_range = (F.col("_secs") >= F.lit(float(MIN_EPOCH_SECONDS))) \
        & (F.col("_secs") < F.lit(float(MAX_EPOCH_SECONDS + 1)))
    return d.withColumn(
        name,
        F.when(F.col("_t_num").isNull(), F.date_trunc("second", F.col("received_at")))
        .when(in_range, F.timestamp_seconds(F.floor("_secs"))),
    )


def decode_fields(messages: DataFrame) -> DataFrame:
    """All messages with decoded fields and their audit outcome before the box test.

    Adds ``mmsi``, ``latitude``, ``longitude``, ``sog``, ``cog``, ``observed_at`` and
    ``_stage``: the first failing rule among those that do not depend on the box, or
    null when the message yields a position.
    """
    d = with_payload(messages)
    d = _typed(d, "_lat_v", F.variant_get("_v", "$.lat", "variant"))
    d = _typed(d, "_lon_v", F.variant_get("_v", "$.lon", "variant"))
    d = d.withColumn("_coords", F.try_variant_get("_v", "$.geometry.coordinates", "array<variant>"))
    d = d.withColumn("_top", _present("_lat_v") & _present("_lon_v"))
    d = d.withColumn("_geo", F.col("_coords").isNotNull() & (F.size("_coords") == 2))
    d = _typed(d, "_lat_s", F.when(F.col("_top"), F.col("_lat_v"))
               .when(F.col("_geo"), F.get(F.col("_coords"), 1)))
    d = _typed(d, "_lon_s", F.when(F.col("_top"), F.col("_lon_v"))
               .when(F.col("_geo"), F.get(F.col("_coords"), 0)))
    d = d.withColumn("latitude", _coordinate_of("_lat_s")).withColumn("longitude", _coordinate_of("_lon_s"))
    d = _typed(d, "_sog", F.variant_get("_v", "$.sog", "variant"))
    d = _typed(d, "_cog", F.variant_get("_v", "$.cog", "variant"))
    d = d.withColumn("sog", _number_of("_sog")).withColumn("cog", _number_of("_cog"))

    d = _typed(d, "_t_ext", F.variant_get("_v", "$.timestampExternal", "variant"))
    d = _typed(d, "_t_sec", F.variant_get("_v", "$.time", "variant"))
    d = with_event_time(d, "observed_at", F.when(~_falsy_of("_t_ext"), F.col("_t_ext"))
                        .otherwise(F.col("_t_sec")))
    stage = (
        F.when(F.col("mmsi").isNull(), F.lit("bad_id"))
        .when(~is_object(), F.lit("bad_payload"))
        .when(~(F.col("_top") | F.col("_geo")), F.lit("no_coordinates"))
        .when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("bad_coordinate"))
        .when(F.col("observed_at").isNull(), F.lit("bad_time"))
    )
    d = d.withColumn("_stage", stage)
    return fence(d, ["topic", "payload", "received_at", "mmsi", "latitude", "longitude",
                      "sog", "cog", "observed_at", "_stage"])




def _decodable(df: DataFrame) -> Column:
    return F.col("_stage").isNull() | (F.col("_stage") == "bad_time")


def decode_location_messages(messages: DataFrame) -> DataFrame:
    """Positions of messages with an integer id, an object payload and usable coordinates."""
    d = decode_fields(messages)
    return d.where(_decodable(d)).select(
        "topic", "received_at", "mmsi", "latitude", "longitude", "sog", "cog"
    )


def normalize_event_time(messages: DataFrame) -> DataFrame:
    """Decoded messages with ``observed_at``; times outside years 1–9999 are dropped."""
    d = decode_fields(messages)
    return d.where(F.col("_stage").isNull()).select("topic", "received_at", "mmsi", "observed_at")


def timed_positions(messages: DataFrame) -> DataFrame:
    """Decoded, timed positions in the six position columns plus ``received_at``."""
    d = decode_fields(messages)
    return d.where(F.col("_stage").isNull()).select(
        "observed_at", "mmsi", "latitude", "longitude", "sog", "cog", "received_at"
    )


def bbox_filter(positions: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Positions inside the box, every edge inclusive."""
    return positions.where(box.contains())


def landed_positions(messages: DataFrame, box: Box = DEFAULT_BOX,
                     keep_received_at: bool = False) -> DataFrame:
    """Location-topic messages decoded, timed and kept inside the box (stream-safe)."""
    d = decode_fields(messages.where(F.col("topic").rlike(LOCATION_TOPIC)))
    kept = d.where(F.col("_stage").isNull() & box.contains())
    cols = ["observed_at", "mmsi", "latitude", "longitude", "sog", "cog"]
    if keep_received_at:
        cols.append("received_at")
    return kept.select(*cols)


def message_outcomes(messages: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Each message with the first rule that drops it, or ``kept``."""
    d = decode_fields(messages)
    outcome = (
        F.when(~F.col("topic").rlike(LOCATION_TOPIC), F.lit("other_topic"))
        .when(F.col("_stage").isNotNull(), F.col("_stage"))
        .when(~box.contains(), F.lit("outside_box"))
        .otherwise(F.lit("kept"))
    )
    return d.withColumn("outcome", outcome)


def message_decode_audit(messages: DataFrame, box: Box = DEFAULT_BOX) -> DataFrame:
    """Message counts per outcome, all eight outcomes present (0 allowed)."""
    counts = message_outcomes(messages, box).groupBy("outcome").agg(
        F.count(F.lit(1)).alias("messages")
    )
    spark = messages.sparkSession
    labels = spark.createDataFrame([(o, i) for i, o in enumerate(OUTCOMES)],
                                   "outcome string, _pos int")
    return (
        F.broadcast(labels).join(counts, "outcome", "left")
        .select("outcome", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"), "_pos")
        .orderBy("_pos").drop("_pos")
    )


# --- static vessel reports -------------------------------------------------------

METADATA_TOPIC = r"^vessels-v2/[^/]*/metadata\z"


def static_reports(messages: DataFrame) -> DataFrame:
    """Static vessel reports from the feed's metadata topics, one row per usable message.

    A message needs an integer id, an object payload and a time within years 1 to 9999.
    Lengths are the sums of the distances from the antenna to both ends and both sides;
    draught is sent in tenths of a metre. A value of another JSON type than expected is
    null. No shuffle and no state, so it runs on tables and streams alike.
    """
    d = with_payload(messages.where(F.col("topic").rlike(METADATA_TOPIC)))
    d = with_event_time(d, "reported_at", F.variant_get("_v", "$.timestamp", "variant"))
    numbers = ["shipType", "refA", "refB", "refC", "refD", "draught"]
    for key in [*numbers, "name", "destination"]:
        d = _typed(d, f"_{key}", F.variant_get("_v", f"$.{key}", "variant"))

    def text(key: str) -> Column:
        return F.when(F.col(f"_{key}_t") == "STRING", F.try_variant_get(f"_{key}", "$", "string"))

    whole = F.col("_shipType_t").isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    a, b, c, e, draught = (_number_of(f"_{key}") for key in numbers[1:])
    found = fence(d.select(
        "mmsi", "reported_at", text("name").alias("name"),
        F.when(whole, F.try_variant_get("_shipType", "$", "int")).alias("ship_type"),
        (a + b).alias("length_m"), (c + e).alias("beam_m"), (draught / 10).alias("draught_m"),
        text("destination").alias("destination"), is_object().alias("_object")))
    return found.where("_object and mmsi is not null and reported_at is not null").drop("_object")
