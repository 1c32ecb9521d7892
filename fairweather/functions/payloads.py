"""Expressions that parse the full contents of a JSON or CSV file using an explicit schema."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    concat,
    from_csv,
    from_json,
    get,
    json_object_keys,
    lit,
    regexp_extract_all,
    sort_array,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StructField, StructType

from fairweather.functions import ColumnOrName
from fairweather.schemas import STRING, make_struct

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}

_END_SENTINEL = "_end_of_envelope"

# Quotes inside a field are escaped by doubling. Spark's parser has a second escape character whose default
# drops NUL characters, so it is set to a Unicode noncharacter instead.
CSV_QUOTE_OPTIONS = {"escape": '"', "charToEscapeQuoteEscaping": "\uffff"}

# A CSV record is a sequence of quoted strings and unquoted characters other than line breaks.
_CSV_RECORD_PATTERN = r'(?:"[^"]*+"|[^"\r\n]++)++'


def _parse_single_object(text: ColumnOrName, schema: StructType) -> Column:
    # from_json stops after the first value and ignores trailing text. To detect that, wrap the text in an
    # array followed by a sentinel, which is the second element only if the text is exactly one value.
    envelope = concat(lit('{"items":['), text, lit(',{"' + _END_SENTINEL + '":1}]}'))
    item_schema = StructType([*schema, StructField(_END_SENTINEL, STRING)])
    parsed = from_json(
        envelope,
        make_struct(items=ArrayType(item_schema), flaw=STRING),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(result: Column) -> Column:
        payload, sentinel = (get(result["items"], index) for index in (0, 1))
        return when(
            result["flaw"].isNull() & sentinel[_END_SENTINEL].isNotNull(),
            payload.dropFields(_END_SENTINEL),
        )

    return get(transform(array(parsed), unwrap), 0)


def parse_json_object(
    text: ColumnOrName, schema: StructType, strict_types: bool = False
) -> Column:
    """Parse the text into a struct, returning null unless it is exactly one well-formed JSON object.

    A field with a type mismatch is read as null. With ``strict_types``, a mismatch makes the whole result null.
    """
    strict_result = _parse_single_object(text, schema)
    if strict_types:
        return strict_result
    is_well_formed = _parse_single_object(
        text, make_struct(any_member=STRING)
    ).isNotNull()
    return coalesce(strict_result, when(is_well_formed, from_json(text, schema)))


def sorted_json_keys(text: ColumnOrName) -> Column:
    """Return the distinct top-level keys of a JSON object as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(json_object_keys(text))), ",")


def to_json_with_nulls(value: Column) -> Column:
    """Serialize a struct to JSON, including null fields."""
    return to_json(value, {"ignoreNullFields": "false"})


def csv_records(text: ColumnOrName) -> Column:
    """Split CSV text into records, including the header. Line breaks inside quotes do not end a record."""
    return regexp_extract_all(text, lit(_CSV_RECORD_PATTERN), 0)


def parse_csv_record(record: ColumnOrName, column_names: list[str]) -> Column:
    """Parse a CSV record into a struct of untrimmed strings.

    Quotes are escaped by doubling, and only empty fields are read as null.
    """
    return from_csv(
        record,
        ", ".join(f"`{name}` string" for name in column_names),
        CSV_QUOTE_OPTIONS | {"lineSep": "\n"},
    )
