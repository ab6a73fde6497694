"""Parsing and validation of detection payloads carried as JSON text.

A payload is valid when it is a JSON object whose five detection fields are present and non-null,
the four id and time fields being JSON integers within 64 bits and ``item_name`` a JSON string.
Other fields are ignored. The text is parsed once into a VARIANT, as the first element of an array
with an end mark behind it, since the parser ignores what follows a complete value; its type information tells a
JSON integer (BIGINT) from a string, a fraction or an integer beyond 64 bits (DECIMAL).

A VARIANT cannot hold an object that repeats a key. Such payloads, and broken ones that open like an
object, are read once more as a map of fields, so a repeated key among other fields does no harm.

The parse is laid out as successive projections: the parsed value, then each field, then the
field types, then the verdict. Spark keeps a projection separate when merging it would repeat a
costly expression, so every payload is parsed exactly once; a one-row generator over the verdict
keeps later filters from pulling the parse back into the scan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Detection fields in a payload and their SQL types.
PAYLOAD_FIELDS = [
    ("geographical_location_oid", "bigint"),
    ("video_camera_oid", "bigint"),
    ("detection_oid", "bigint"),
    ("item_name", "string"),
    ("timestamp_detected", "bigint"),
]

# Variant type names that each SQL type accepts.
_VARIANT_TYPE = {"bigint": "BIGINT", "string": "STRING"}

# Rejection reasons, in the order they are tested; 'valid' marks an accepted payload.
REASONS = ["null_payload", "not_json", "missing_field", "bad_type"]
VALID = "valid"

_P = "__sl_payload_"
_END = "#end"
# Options under which from_json takes no more than standard JSON.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_payload(
    df: DataFrame, payload: str = "payload", stand_ins: Mapping[str, str] | None = None
) -> DataFrame:
    """``df`` plus the five detection fields (NULL unless valid), ``reason`` and ``is_valid``.

    ``stand_ins`` names, for a detection field that is absent or null, another field to take instead.
    """
    names = [n for n, _ in PAYLOAD_FIELDS]
    closed = F.concat(F.lit("["), F.col(payload), F.lit(f',"{_END}"]'))
    parsed = df.withColumn(f"{_P}v", F.try_parse_json(closed))
    v = F.col(f"{_P}v")
    opens = F.col(payload).rlike(r"^[ \t\r\n]*\{")
    marked = F.concat(F.lit("["), F.col(payload), F.lit(f',{{"{_END}":0}}]'))
    entries = F.from_json(marked, "array<map<string,variant>>", _STRICT)
    parsed = parsed.withColumn(f"{_P}m", F.when(v.isNull() & opens, entries))
    m = F.col(f"{_P}m")

    def field(name: str) -> Column:
        return F.coalesce(F.try_variant_get(v, f"$[0].{name}", "variant"), F.get(m, F.lit(0))[name])

    def value(name: str) -> Column:
        own, other = field(name), (stand_ins or {}).get(name)
        return own if other is None else F.when(own.isNull() | F.is_variant_null(own), field(other)).otherwise(own)

    whole = F.coalesce((F.size(m) == 2) & F.get(m, F.lit(1))[_END].isNotNull(), F.lit(False))
    fields = parsed.select(
        "*",
        # Text that parsed as one JSON value is an object exactly when it opens with a brace.
        whole.alias(f"{_P}whole"),
        (
            F.coalesce(F.try_variant_get(v, "$[1]", "string") == _END, F.lit(False))
            & F.try_variant_get(v, "$[2]", "variant").isNull()
            & opens
        ).alias(f"{_P}object"),
        *[value(n).alias(f"{_P}f_{n}") for n in names],
    )
    typed = fields.select(
        "*",
        *[F.schema_of_variant(F.col(f"{_P}f_{n}")).alias(f"{_P}t_{n}") for n in names],
        *[F.is_variant_null(F.col(f"{_P}f_{n}")).alias(f"{_P}null_{n}") for n in names],
    )
    missing = F.lit(False)
    bad_type = F.lit(False)
    for n, sql_type in PAYLOAD_FIELDS:
        missing = missing | F.col(f"{_P}f_{n}").isNull() | F.col(f"{_P}null_{n}")
        bad_type = bad_type | (F.col(f"{_P}t_{n}") != F.lit(_VARIANT_TYPE[sql_type]))
    is_object = F.col(f"{_P}object") | F.col(f"{_P}whole")
    reason = (
        F.when(F.col(payload).isNull(), F.lit("null_payload"))
        .when(~is_object, F.lit("not_json"))
        .when(missing, F.lit("missing_field"))
        .when(bad_type, F.lit("bad_type"))
        .otherwise(F.lit(VALID))
    )
    judged = typed.withColumn("reason", reason)
    valid = F.col("reason") == F.lit(VALID)
    out = judged.select(
        "*",
        *[
            F.when(valid, F.try_variant_get(F.col(f"{_P}f_{n}"), "$", t)).alias(n)
            for n, t in PAYLOAD_FIELDS
        ],
        valid.alias("is_valid"),
    )
    kept = [c for c in df.columns if c not in names]
    verdict = F.struct(*[F.col(c) for c in [*names, "reason", "is_valid"]])
    # The parsed fields come out of a generator: a filter on them (is_valid, detection_oid, ...)
    # stays above it instead of being rewritten into the scan with the whole parse inlined
    # again. Filters on the message columns still reach the scan.
    return out.select(*kept, F.inline(F.array(verdict)))
