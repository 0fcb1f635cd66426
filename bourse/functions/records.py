"""JSON monthly records: strict decoding and wire encoding.

A record is one JSON object per line (or per message value).  Decoding goes
through Spark's VARIANT type so that each field is checked against its JSON
type: an integer field needs a JSON integer, a double field any JSON number
and a text field a JSON string.  A missing key, a JSON null or a value of the
wrong type nulls that field alone; text that is not exactly one JSON object
nulls the whole record.  ``from_json`` alone would turn a number into text
for a string field, which is why the type is checked here.

The text is parsed once per row: the parsed VARIANT comes out of a generator,
which Catalyst neither inlines into later expressions nor moves filters below.

Spark's parser stops at the end of the first JSON value.  The text is therefore
parsed as the first element of an array that this module closes itself, so
text after the object makes the array malformed or too long.

Of a key that an object holds more than once, the last value counts, as in
most JSON readers.  Spark does so under a session setting, which
``with_json_doc`` switches on; it bears on VARIANT parsing alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from bourse.schemas import MONTHLY_COLUMNS, RECORD_SCHEMA, WIRE_NAME

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
DOC = "_doc"
IS_OBJECT = "_is_object"


_END = "end of record"


def parse_json_text(text: Column) -> Column:
    """Text and an end mark as a VARIANT array; NULL for invalid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))


def is_json_object(parsed: Column) -> Column:
    """True when a parsed VARIANT holds a JSON object; NULL for unparsable text."""
    return F.schema_of_variant(parsed).startswith("OBJECT<")


def with_json_doc(df: DataFrame, text: Column) -> DataFrame:
    """Add the parsed text (``_doc``) and whether it is one JSON object (``_is_object``)."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    parsed = df.select("*", F.explode(F.array(parse_json_text(text))).alias("_parsed"))
    alone = (F.try_variant_get("_parsed", "$[1]", "string") == _END) & F.variant_get(
        "_parsed", "$[2]", "variant"
    ).isNull()
    document = F.when(alone, F.variant_get("_parsed", "$[0]", "variant"))
    return parsed.select(*df.columns, document.alias(DOC)).select(
        "*", F.coalesce(is_json_object(F.col(DOC)), F.lit(False)).alias(IS_OBJECT)
    )


def _json_path(name: str) -> str:
    return "$['" + name.replace("'", "\\'") + "']"


def _type_ok(kind: Column, data_type) -> Column:
    if isinstance(data_type, StringType):
        return kind == "STRING"
    if isinstance(data_type, IntegerType):
        return kind.isin(*_INTEGRAL)
    if isinstance(data_type, DoubleType):
        return kind.isin(*_INTEGRAL, "FLOAT", "DOUBLE") | kind.startswith("DECIMAL(")
    raise TypeError(f"unsupported record field type {data_type}")


def raw_field(doc: Column, name: str) -> Column:
    """The VARIANT value of key ``name`` (NULL if missing)."""
    return F.variant_get(doc, _json_path(name), "variant")


def typed_value(raw: Column, data_type) -> Column:
    """A raw field value, NULL unless its JSON type fits ``data_type``."""
    return F.when(
        _type_ok(F.schema_of_variant(raw), data_type),
        F.try_variant_get(raw, "$", data_type.simpleString()),
    )


def typed_field(doc: Column, name: str, data_type) -> Column:
    """One field of a parsed JSON object, NULL unless its JSON type fits ``data_type``."""
    return typed_value(raw_field(doc, name), data_type)


def with_raw_fields(df: DataFrame, names: list[str]) -> DataFrame:
    """Add each key's raw VARIANT value as ``_raw_<name>``, extracted once per row."""
    doc = F.col(DOC)
    return df.select("*", *[raw_field(doc, n).alias(f"_raw_{n}") for n in names])


def schema_fields(schema: StructType = RECORD_SCHEMA) -> list[Column]:
    """Columns for every field of ``schema`` read from ``_raw_*``, named as in the schema."""
    obj = F.col(IS_OBJECT)
    return [
        F.when(obj, typed_value(F.col(f"_raw_{f.name}"), f.dataType)).alias(f.name)
        for f in schema.fields
    ]


RECORD_KEYS = RECORD_SCHEMA.fieldNames() + ["company_name"]


def record_fields() -> list[Column]:
    """The twelve monthly-record columns read from ``_raw_*``, batch spelling.

    ``company_name`` is the first JSON string among the wire spelling
    ``comapany_name`` and ``company_name``.
    """
    obj = F.col(IS_OBJECT)
    cols = []
    for f in RECORD_SCHEMA.fields:
        if f.name == WIRE_NAME:
            value = F.coalesce(
                typed_value(F.col(f"_raw_{WIRE_NAME}"), StringType()),
                typed_value(F.col("_raw_company_name"), StringType()),
            )
            name = "company_name"
        else:
            value = typed_value(F.col(f"_raw_{f.name}"), f.dataType)
            name = f.name
        cols.append(F.when(obj, value).alias(name))
    return cols


def decode_records(df: DataFrame, text: Column, keep: list[str] | None = None,
                   objects_only: bool = False) -> DataFrame:
    """``keep`` columns plus the twelve record columns decoded from ``text``.

    With ``objects_only`` rows whose text is not one JSON object are dropped;
    otherwise they give all-NULL records.
    """
    parsed = with_json_doc(df, text)
    if objects_only:
        parsed = parsed.where(F.col(IS_OBJECT))
    return with_raw_fields(parsed, RECORD_KEYS).select(*(keep or []), *record_fields())


def decode_with_schema(df: DataFrame, text: Column, schema: StructType,
                       keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus every field of ``schema`` decoded from ``text``."""
    parsed = with_raw_fields(with_json_doc(df, text), schema.fieldNames())
    return parsed.select(*(keep or []), *schema_fields(schema))


def encode_record(name_column: str = "company_name") -> Column:
    """One JSON object per row with the wire field names, NULL fields left out.

    Doubles are written in Spark's shortest round-trip form, so decoding gives
    back bit-identical values.
    """
    fields = [
        F.col(name_column if c == "company_name" else c).alias(
            WIRE_NAME if c == "company_name" else c
        )
        for c in MONTHLY_COLUMNS
    ]
    return F.to_json(F.struct(*fields))
