"""Schema-on-read parsing of archived clickstream messages.

A raw line is one JSON object. Jobs read a handful of fields from it; the rest
of the message travels in ``line`` unchanged. Parsing is a single ``from_json``
with a declared schema that holds only the fields a job asks for.

Corruption follows one rule everywhere: a line is corrupt unless it is exactly
one JSON object whose ``context``, ``context.user``, ``context.clientInfo`` and
``pageInfo`` are objects when present. Those four containers are therefore
declared as structs (a type mismatch marks the row corrupt); every other field,
including nested containers such as ``context.site`` or ``entity``, is declared
as a string so that Spark keeps its raw JSON text and a malformed subtree never
marks the whole message corrupt. Such subtrees are parsed again on demand with
:func:`sub_parse`.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_COL = "_corrupt_record"

# Spark accepts single-quoted pseudo-JSON by default; the archive format does not.
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": CORRUPT_COL,
                "mode": "PERMISSIVE"}

# Containers whose wrong JSON type makes a message corrupt.
STRICT_CONTAINERS = ("context", "context.user", "context.clientInfo", "pageInfo")

# Marker of a booking confirmation page, case-sensitive.
CONFIRMATION = "Confirmation"


@dataclass(frozen=True)
class Field:
    """A named message field: JSON path of its raw text and a typing expression."""

    path: str
    cast: str | None = None  # Spark SQL type for try_cast of the raw text


# Named fields jobs can ask for. Every leaf is read as text; typed fields are
# cast from that text, so a number written as numeric text is accepted.
FIELDS: dict[str, Field] = {
    "guid": Field("context.user.guid"),
    "tuid": Field("context.user.tuid"),
    "registered": Field("context.user.registered"),
    "user_type": Field("context.user.userType"),
    "ua": Field("context.clientInfo.ua"),
    "user_agent": Field("context.clientInfo.userAgent"),
    "ip": Field("context.clientInfo.ipAddress"),
    "os": Field("context.clientInfo.os"),
    "bot_raw": Field("context.clientInfo.requestMadeByBot"),
    "coords_raw": Field("context.clientInfo.coords"),
    "site_raw": Field("context.site"),
    "session_id": Field("context.sessionId"),
    "channel_type": Field("context.channelType"),
    "marketing_channel": Field("context.marketingChannelType"),
    "tests_raw": Field("context.tests"),
    "ts_ms": Field("utcTimestamp", "bigint"),
    "page_name": Field("pageInfo.pageName"),
    "domain": Field("domain"),
    "action": Field("action"),
    "entity_raw": Field("entity"),
}

CORE_FIELDS = ("guid", "ts_ms", "page_name", "ip")


def _insert(tree: dict, parts: list[str], name: str) -> None:
    head, rest = parts[0], parts[1:]
    if not rest:
        tree.setdefault(head, name)
        return
    node = tree.setdefault(head, {})
    if isinstance(node, str):  # a container already asked for as raw text
        return
    _insert(node, rest, name)


def _to_struct(tree: dict, prefix: str = "") -> T.StructType:
    fields = []
    for key, node in tree.items():
        path = f"{prefix}{key}"
        if isinstance(node, dict):
            fields.append(T.StructField(key, _to_struct(node, path + "."), True))
        else:
            fields.append(T.StructField(key, T.StringType(), True))
    return T.StructType(fields)


def message_schema(fields: Iterable[str]) -> T.StructType:
    """The minimal parse schema holding ``fields``.

    The strict containers are always present as (possibly empty) structs so
    that their type is checked whatever a job reads.
    """
    tree: dict = {"context": {"user": {}, "clientInfo": {}}, "pageInfo": {}}
    for name in fields:
        _insert(tree, FIELDS[name].path.split("."), name)
    schema = _to_struct(tree)
    # An empty struct is still type-checked by the parser; keep it.
    return schema


def _leaf(parsed: Column, path: str) -> Column:
    col = parsed
    for part in path.split("."):
        col = col.getField(part)
    return col


def parse_messages(df: DataFrame, fields: Iterable[str] = CORE_FIELDS, line_col: str = "line",
                   keep_corrupt: bool = True) -> DataFrame:
    """Add the requested message fields and ``is_corrupt`` to ``df``.

    Corrupt rows carry nulls in every parsed field. With ``keep_corrupt=False``
    they are dropped, which is what most jobs want ("lines that are one JSON
    object").
    """
    fields = list(dict.fromkeys(fields))
    tmp = "__msg"
    # The parser stops behind the first value of a text. Between two seals in a list, anything beside one object is seen
    # too. A seal holds a hash of the line, so that no line can contain its own.
    item = T.StructType([*message_schema(fields).fields, T.StructField("seal", T.StringType())])
    schema = T.StructType([T.StructField("all", T.ArrayType(item)), T.StructField(CORRUPT_COL, T.StringType())])
    seal = F.xxhash64(line_col).cast("string")
    sealed = F.concat(F.lit('{"seal":"'), seal, F.lit('"}'))
    wrapped = F.concat(F.lit('{"all":['), sealed, F.lit(","), F.col(line_col), F.lit(","), sealed, F.lit("]}"))
    out = df.withColumn(tmp, F.from_json(wrapped, schema, JSON_OPTIONS))
    parts = F.col(f"{tmp}.all")
    single = ((F.size(parts) == 3) & (F.get(parts, F.lit(0)).seal == seal) & (F.get(parts, F.lit(2)).seal == seal)
              & F.col(f"{tmp}.{CORRUPT_COL}").isNull())
    out = out.withColumn(tmp, F.when(single, F.get(parts, F.lit(1))))
    out = out.withColumn("is_corrupt", F.col(tmp).isNull())
    for name in fields:
        spec = FIELDS[name]
        value = _leaf(F.col(tmp), spec.path)
        if spec.cast:
            value = value.try_cast(spec.cast)
        out = out.withColumn(name, F.when(~F.col("is_corrupt"), value))
    out = out.drop(tmp)
    if not keep_corrupt:
        out = out.where(~F.col("is_corrupt"))
    return out


def may_hold(*literals: str, line_col: str = "line") -> Column:
    """Whether a string in a JSON text can contain one of the ``literals``, made of letters and digits.

    It then stands in the text as it is, or with characters escaped by number. This costs a fraction
    of parsing, so that most lines without the literals need not be parsed.
    """
    line = F.col(line_col)
    return reduce(lambda found, literal: found | line.contains(literal), literals, line.contains("\\u"))


def sub_parse(raw: Column, schema: str | T.DataType) -> Column:
    """Parse a raw JSON subtree kept as text; a malformed subtree gives null fields."""
    return F.from_json(raw, schema, {"allowSingleQuotes": "false"})


def site_id(site_raw: Column) -> Column:
    """``context.site.siteId`` as bigint from the raw ``context.site`` text."""
    return sub_parse(site_raw, "siteId string").getField("siteId").try_cast("bigint")


def is_bot(bot_raw: Column) -> Column:
    """``requestMadeByBot`` as a boolean; null unless the JSON value is a boolean."""
    return F.when(bot_raw == "true", F.lit(True)).when(bot_raw == "false", F.lit(False))


def country(coords_raw: Column) -> Column:
    """``context.clientInfo.coords.country`` from the raw coords text."""
    return sub_parse(coords_raw, "country string").getField("country")


def tests(tests_raw: Column) -> Column:
    """``context.tests`` as ``array<struct<test_id bigint, bucket bigint>>``."""
    arr = sub_parse(tests_raw, "array<struct<testId:string,bucketValue:string>>")
    return F.transform(arr, lambda t: F.struct(
        t.getField("testId").try_cast("bigint").alias("test_id"),
        t.getField("bucketValue").try_cast("bigint").alias("bucket")))


def is_confirmation(page_name: Column, marker: str = CONFIRMATION) -> Column:
    """Booking confirmation page test: case-sensitive substring; null page is false."""
    return F.coalesce(page_name.contains(marker), F.lit(False))


def in_calendar(ts_ms: Column) -> Column:
    """An epoch-millisecond value if it lies in the years 1 to 9999, else null: client clocks send any number."""
    return F.when(ts_ms.between(-62_135_596_800_000, 253_402_300_799_999), ts_ms)


def utc_day(ts_ms: Column) -> Column:
    """UTC calendar date of an epoch-millisecond value, independent of session zone; null outside the calendar."""
    return F.date_from_unix_date(F.floor(in_calendar(ts_ms) / F.lit(86_400_000)).cast("int"))


def utc_hour(ts_ms: Column) -> Column:
    """Start of the UTC hour of an epoch-millisecond value, as a timestamp; null outside the calendar."""
    return F.timestamp_seconds(F.floor(in_calendar(ts_ms) / F.lit(3_600_000)) * F.lit(3600))


def utc_month(ts_ms: Column) -> Column:
    """First day of the UTC month of an epoch-millisecond value."""
    return F.trunc(utc_day(ts_ms), "month")


def monday_of(day: Column) -> Column:
    """The Monday on or before a date (dayofweek: Sunday=1 .. Saturday=7)."""
    return F.date_sub(day, (F.dayofweek(day) + F.lit(5)) % F.lit(7))


# DuckDB statement fragment (a WITH-list item sequence) that states the same
# parsing rule in SQL, used to cross-check jobs against an independent engine.
# ``ui_parsed`` flags exact-one-object lines; ``msgs`` adds the core fields.
MESSAGES_CTE_SQL = """
ui_parsed AS (
  SELECT *,
    CASE WHEN json_valid(line) THEN
      json_type(line) = 'OBJECT'
      AND coalesce(json_type(line, '$.context'), 'NULL') IN ('OBJECT', 'NULL')
      AND coalesce(json_type(line, '$.context.user'), 'NULL') IN ('OBJECT', 'NULL')
      AND coalesce(json_type(line, '$.context.clientInfo'), 'NULL') IN ('OBJECT', 'NULL')
      AND coalesce(json_type(line, '$.pageInfo'), 'NULL') IN ('OBJECT', 'NULL')
    ELSE false END AS is_object
  FROM ui_messages
),
msgs AS (
  SELECT *,
    CASE WHEN is_object THEN json_extract_string(line, '$.context.user.guid') END AS guid,
    CASE WHEN is_object THEN TRY_CAST(json_extract_string(line, '$.utcTimestamp') AS BIGINT) END AS ts_ms,
    CASE WHEN is_object THEN json_extract_string(line, '$.pageInfo.pageName') END AS page_name,
    CASE WHEN is_object THEN json_extract_string(line, '$.context.clientInfo.ipAddress') END AS ip
  FROM ui_parsed
)"""

# DuckDB fragment: distinct valid cohort keys as ``cohort_keys(guid)``.
COHORT_KEYS_CTE_SQL = r"""
cohort_keys AS (
  SELECT DISTINCT trim(line, ' ' || chr(9) || chr(13) || chr(10)) AS guid
  FROM cohort_lines
  WHERE regexp_full_match(trim(line, ' ' || chr(9) || chr(13) || chr(10)),
        '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')
)"""
