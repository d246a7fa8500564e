"""JSON serialisation and parsing of recording announcement messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lanewise.schemas import BOOLEAN, MESSAGE, STRING, record

_ENVELOPE_SCHEMA = record(messages=ArrayType(MESSAGE), complete=BOOLEAN, error=STRING)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def encode_message() -> Column:
    """Serialise the six message columns as a UTF-8 JSON object."""
    return F.to_json(F.struct(*MESSAGE.names)).cast("binary")


def parse_envelope(payload: Column) -> Column:
    """Parse a record's payload inside a JSON envelope to detect whether it is exactly one JSON value.

    `from_json` stops at the end of the first value and ignores trailing content. Inside an
    envelope, trailing content causes a syntax error or leaves the `complete` flag unset instead.
    """
    text = F.try_validate_utf8(payload.cast("string"))
    return F.from_json(
        F.concat(F.lit('{"messages":['), text, F.lit('],"complete":true}')),
        _ENVELOPE_SCHEMA,
        _STRICT_JSON_OPTIONS,
    )


def extract_message(envelope: Column) -> Column:
    """Extract the message from a parsed envelope; null unless the payload was a single JSON object."""
    is_valid = (
        envelope["complete"]
        & envelope["error"].isNull()
        & (F.size(envelope["messages"]) == 1)
    )
    return F.when(is_valid, F.get(envelope["messages"], 0))
