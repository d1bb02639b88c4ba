"""Decoding of one JSON log line into the six fields the KPIs read.

A line is usable only when it is exactly one JSON object, apart from white
space around it. Spark's JSON reader stops after the first complete value and
ignores what follows, so the line is parsed inside brackets: ``[<line>]``
must be an array holding exactly one object. Anything after the object other
than a closing bracket then breaks the array. A line such as ``{..}] [`` can
still close the array early; only lines that contain ``}`` followed by ``]``
get a second, strict parse inside an object wrapper, which rejects them.

Key names match case-sensitively; a JSON string gives its unescaped text, a
JSON number its text, a missing key or JSON null gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

# (output column, JSON key) of the fields the KPI job reads.
LOG_FIELDS = (
    ("service_name", "serviceName"),
    ("request_id", "requestId"),
    ("receive_notify_time", "receiveNotifyTime"),
    ("result_code", "bussinessRst"),
    ("charge_fee", "chargefee"),
    ("province_code", "provinceCode"),
)

# Fields that some producers send as JSON numbers.
NUMBER_FIELDS = ("result_code", "charge_fee", "province_code")

_RECORD = StructType([StructField(key, StringType()) for _, key in LOG_FIELDS])
_WRAPPED = ArrayType(_RECORD)
_STRICT = StructType([StructField("v", StringType())])

# Strict JSON: no single quotes, no NaN/Infinity literals, no comments.
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowNumericLeadingZeros": "false",
}


def parse_wrapped(value: Column) -> Column:
    """The one JSON parse of a line: ``[<line>]`` as an array of the six fields."""
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), _WRAPPED, JSON_OPTIONS)


def is_single_object(value: Column, wrapped: Column | None = None) -> Column:
    """True when ``value`` is exactly one JSON object (white space around it allowed).

    ``wrapped`` is the result of :func:`parse_wrapped` when it is already computed.
    """
    if wrapped is None:
        wrapped = parse_wrapped(value)
    one = F.coalesce((F.size(wrapped) == 1) & wrapped.getItem(0).isNotNull(), F.lit(False))
    strict = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), _STRICT, JSON_OPTIONS)
    closes_early = value.contains("]") & value.rlike(r"\}\s*\]")
    return (
        value.isNotNull()
        & one
        & F.when(closes_early, F.coalesce(strict.getField("v").isNotNull(), F.lit(False))).otherwise(
            F.lit(True)
        )
    )


_NUMBER = r"\s*(-?[0-9][0-9.eE+\-]*)"


def _own_number(value: Column, key: str) -> Column:
    """The number that the line's own ``key`` holds, however deep other objects with that key are nested.

    Without strings, the brackets before a key tell how deep it lies. The last one counts if the line repeats it.
    """
    plain = F.regexp_replace(value, r"\\.", "_")
    plain = F.regexp_replace(plain, rf'("{key}"(?=\s*:))|"[^"]*+"', "$1")

    def bracket_count(text: Column, brackets: str) -> Column:
        return F.length(text) - F.length(F.translate(text, brackets, ""))

    def read_on(before: Column, part: Column) -> Column:
        number = F.when(before["depth"] == 1, F.regexp_extract(part, "^" + _NUMBER, 1)).otherwise(before["number"])
        return F.struct((before["depth"] + bracket_count(part, "{[") - bracket_count(part, "}]")).alias("depth"), number.alias("number"))

    start = F.struct(F.lit(0).alias("depth"), F.lit("").alias("number"))
    return F.aggregate(F.split(plain, rf'"{key}"\s*:'), start, read_on, lambda end: end["number"])


def _number_as_written(value: Column, key: str, parsed: Column) -> Column:
    """Spark renders a JSON float through a double (``257.90`` becomes ``257.9``).

    For values that look like floats, take the number token as written in the
    line when it denotes the same number; otherwise keep the parsed text.
    """
    name = '"' + key + r'"\s*:'
    again = value.rlike("(?s)" + name + ".*" + name)
    token = F.when(again, _own_number(value, key)).otherwise(F.regexp_extract(value, name + _NUMBER, 1))
    same = (token != "") & (token.try_cast("double") == parsed.try_cast("double"))
    return F.when(parsed.rlike(r"\A-?[0-9]+(\.|[eE])[0-9.eE+\-]*\z") & same, token).otherwise(parsed)


def decoded_log(value: Column, wrapped: Column | None = None, ok: Column | None = None) -> Column:
    """A struct of ``corrupt`` and the six decoded fields; NULL fields for corrupt lines.

    Pass the already-computed ``wrapped`` parse (see :func:`parse_wrapped`)
    and ``ok`` flag (see :func:`is_single_object`) so that neither is
    evaluated once per field.
    """
    if wrapped is None:
        wrapped = parse_wrapped(value)
    if ok is None:
        ok = is_single_object(value, wrapped)
    rec = wrapped.getItem(0)
    fields = []
    for name, key in LOG_FIELDS:
        col = rec.getField(key)
        if name in NUMBER_FIELDS:
            col = _number_as_written(value, key, col)
        fields.append(F.when(ok, col).alias(name))
    return F.struct((~ok).alias("corrupt"), *fields)
