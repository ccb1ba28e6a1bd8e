"""Column expressions for CSV parsing: record boundaries, field splitting and value validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, LongType, StringType, TimestampType

# The only formats accepted for typed values in an export. Spark's casts are more lenient:
# they would accept "yes" as a boolean and "2021" as a timestamp.
INTEGER_PATTERN = r"\A-?[0-9]+\z"
TIMESTAMP_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
TRUE, FALSE = "True", "False"

# Possessive quantifiers keep matching linear and avoid stack overflows on long records.
_QUOTED_SPAN = r'"[^"]*+"'
_FIRST_RECORD = rf'\A\uFEFF?((?:{_QUOTED_SPAN}|[^"\r\n]++)*+)'
_QUOTED_START = rf"(?:{_QUOTED_SPAN})*+"
_FIELD_AND_COMMA = rf"({_QUOTED_START}[^,]*+),"

# Matches a line that starts a record and ends inside a quoted field.
UNCLOSED_QUOTE_PATTERN = rf'(?:{_QUOTED_START}(?!")[^,]*+,)*+{_QUOTED_START}"[^"]*+'


def parse_value(text: Column, data_type: DataType) -> Column:
    """Parse a field as ``data_type``, returning null if it is null or invalid."""
    match data_type:
        case StringType():
            return text
        case LongType():
            return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
        case BooleanType():
            return F.when(text.isin(TRUE, FALSE), text == TRUE)
        case TimestampType():
            utc_string = F.concat(text, F.lit("Z"))
            return F.when(text.rlike(TIMESTAMP_PATTERN), utc_string.try_cast(data_type))
    raise TypeError(f"CSV exports cannot hold {data_type.simpleString()}")


def extract_first_record(content: Column | str) -> Column:
    """Extract a file's first raw record, excluding the byte order mark and line ending."""
    return F.regexp_extract(content, _FIRST_RECORD, 1)


def split_raw_fields(record: Column) -> Column:
    """Split a raw record into fields, preserving quotes and escapes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA), 1
    )


def split_fields(record: Column) -> Column:
    """Split a raw record into unquoted fields. Empty fields become empty strings."""
    return F.transform(split_raw_fields(record), unquote)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. Fields not enclosed in quotes are returned unchanged."""
    inner_text = F.substring(field, 2, F.length(field) - 2)
    unescaped = F.replace(inner_text, F.lit('""'), F.lit('"'))
    return F.when(field.like('"%"'), unescaped).otherwise(field)
