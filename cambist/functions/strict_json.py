"""Strict JSON parsing built on Spark's VARIANT type.

Spark's JSON readers are too permissive for validation: they accept single quotes and trailing
text, coerce numbers to strings to fit a schema and keep both values of a duplicate key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cambist.functions.values import ColumnOrName, column

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"

# Spark also accepts INF and +Infinity when NaN is allowed. Match them outside string literals.
_NONSTANDARD_INFINITY_PATTERN = (
    r'\A(?:[^"I+]++|"(?:[^"\\]++|\\.)*+"|I(?!NF)|\+(?!I))*+[I+]'
)

# These limits apply even to valid JSON. The parser is recursive, so deeper nesting could overflow
# the stack; parsing a number takes quadratic time; and the key length limit is not configurable.
# Input over _TEXT_LIMIT is still parsed unless it is too large for a single VARIANT.
_DEPTH_LIMIT = 1_000
_NUMBER_LIMIT = 50_000
_KEY_LIMIT = 50_000
_TEXT_LIMIT = 20_000_000
_PARSER_LIMITS = {
    "maxNestingDepth": _DEPTH_LIMIT,
    "maxNumLen": _NUMBER_LIMIT,
    "maxStringLen": 2**31 - 1,
}
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"?'


def with_parsed_json(
    df: DataFrame,
    text: ColumnOrName,
    output_col: str,
    data_type: str = "variant",
    allow_nan: bool = False,
) -> DataFrame:
    """Parse ``text`` into ``output_col``, which is null unless the input is exactly one JSON value.

    Any part that cannot be cast to ``data_type`` is null. A VARIANT preserves its JSON type for
    later checks; it is SQL null for a missing field, but not for a JSON null.

    Duplicate keys resolve to the last value. Spark supports this only through a session config,
    which this function enables. ``allow_nan`` accepts unquoted NaN, Infinity and -Infinity.
    """
    df.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")
    text = column(text)

    # The parser ignores anything after the first value. To detect trailing content, parse
    # "[<text>,<hash of text>]": the sentinel hash is the second element only if there is none.
    sentinel = F.xxhash64(text)
    parsed_array = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")),
        "array<variant>",
        {
            "allowSingleQuotes": False,
            "allowNonNumericNumbers": allow_nan,
            **_PARSER_LIMITS,
        },
    )
    if allow_nan:
        has_inf_substring = text.contains("INF") | text.contains("+Infinity")
        parsed_array = F.when(
            ~(has_inf_substring & text.rlike(_NONSTANDARD_INFINITY_PATTERN)),
            parsed_array,
        )

    def extract_value(values: Column) -> Column:
        is_single_value = (F.size(values) == 2) & (
            F.get(values, 1).try_cast("bigint") == sentinel
        )
        return F.when(is_single_value, F.get(values, 0).try_cast(data_type))

    # The generator blocks predicate pushdown, so the text is parsed once however it is used.
    return df.withColumn(
        output_col, F.explode(F.transform(F.array(parsed_array), extract_value))
    )


def exceeds_parser_limits(text: ColumnOrName) -> Column:
    """Check whether input rejected by :func:`with_parsed_json` exceeds a parser limit.

    It may still be valid JSON, so callers quarantine it with a separate reason, not as malformed.
    """
    text = column(text)
    strings = F.regexp_extract_all(text, F.lit(rf"{_JSON_STRING_PATTERN}(?:\s*+:)?"), 0)
    has_long_key = F.exists(
        strings, lambda s: s.endswith(":") & (F.length(s) > _KEY_LIMIT)
    )
    without_strings = F.regexp_replace(text, _JSON_STRING_PATTERN, " ")
    brackets = F.regexp_extract_all(without_strings, F.lit(r"[\[\]{}]"), 0)

    def update_depth(depth: Column, bracket: Column) -> Column:
        delta = (
            F.when(depth >= _DEPTH_LIMIT, 0)
            .when(bracket.isin("[", "{"), 1)
            .otherwise(-1)
        )
        return depth + delta

    return (F.length(text) >= _DEPTH_LIMIT) & (
        (F.octet_length(text) > _TEXT_LIMIT)
        | has_long_key
        | without_strings.rlike(f"(?<![0-9.eE+-])[0-9.eE+-]{{{_NUMBER_LIMIT}}}")
        | (F.aggregate(brackets, F.lit(0), update_depth) >= _DEPTH_LIMIT)
    )


def json_string(value: ColumnOrName) -> Column:
    """Return the string value of a VARIANT, or null if it is not a JSON string."""
    return F.when(F.schema_of_variant(value) == "STRING", column(value).cast("string"))


def is_json_object(value: ColumnOrName) -> Column:
    """Check whether a VARIANT is a JSON object. Only objects can be cast to a struct."""
    return column(value).try_cast("struct<any: variant>").isNotNull()


def is_json_number_or_null(value: ColumnOrName) -> Column:
    """Check whether a VARIANT is a JSON number or JSON null. Quoted numbers do not count."""
    type_name = F.substring_index(F.schema_of_variant(value), "(", 1)
    return type_name.isin("DECIMAL", "BIGINT", "DOUBLE", "VOID")


def to_json_string(text: ColumnOrName) -> Column:
    """Serialize text as a quoted, escaped JSON string, or ``null`` for null input."""
    return F.btrim(F.to_json(F.array(text)), F.lit("[]"))


def to_json_number(number: ColumnOrName) -> Column:
    """Serialize a double as JSON that round-trips exactly. NaN is written unquoted."""
    serialized = F.replace(
        column(number).cast("string"), F.lit("Infinity"), F.lit("1e999")
    )
    return F.coalesce(serialized, F.lit("null"))
