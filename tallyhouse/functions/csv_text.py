"""Column expressions that parse CSV text into records and fields.

Spark's CSV reader applies one header to every file in a scan and hides per-file errors, so files with
their own headers are parsed with these expressions instead. A field that starts with a double quote
may contain separators, line breaks and doubled quotes; any other quote is treated as a literal. Lines
end in LF or CRLF. The patterns never backtrack, so they run in linear time.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.text import BYTE_ORDER_MARK

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_LINE_END = r"(?:\r?\n|\z)"
_BLANK_LINES = r"(?: *+\r?\n)*+(?! *+\z)"


@dataclass(frozen=True)
class Dialect:
    """The encoding and separator of a CSV file. ``encoding`` must be UTF-8 or a single-byte encoding."""

    encoding: str = "utf-8"
    separator: str = ","

    def decode(self, content: Column) -> Column:
        """Decode bytes to a string, returning null if any byte is invalid in this encoding."""
        if self.encoding == "utf-8":
            return decode_utf8(content)
        high_bytes = bytes(range(128, 256))
        decoded_chars = high_bytes.decode(self.encoding, errors="replace")
        text = F.translate(
            F.decode(content, "ISO-8859-1"), high_bytes.decode("latin-1"), decoded_chars
        )
        return F.when(~text.contains("\N{REPLACEMENT CHARACTER}"), text)


DEFAULT_DIALECT = Dialect()


def decode_utf8(content: Column) -> Column:
    """Decode UTF-8 bytes and strip any leading byte-order mark. Return null for invalid UTF-8."""
    text = F.try_validate_utf8(content.cast("string"))
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def split_records(text: Column, separator: str = ",") -> Column:
    """Split CSV text into records without line endings, skipping empty and space-only lines.

    Return null if the text has an unclosed quote.
    """
    pattern = rf"\G{_BLANK_LINES}({_record_pattern(separator)}){_LINE_END}"
    return F.when(
        ~has_unclosed_quote(text, separator),
        F.regexp_extract_all(text, F.lit(pattern), 1),
    )


def split_fields(record: Column, separator: str = ",") -> Column:
    """Split a record into fields and unquote them."""
    pattern = rf"\G({_field_pattern(separator)}){separator}"
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(separator)), F.lit(pattern), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, separator)
    )


def has_unclosed_quote(text: Column, separator: str = ",") -> Column:
    return text.contains('"') & ~text.rlike(
        rf"\A(?:{_record_pattern(separator)}{_LINE_END})*+\z"
    )


def _record_pattern(separator: str) -> str:
    return rf"{_field_pattern(separator)}(?:{separator}{_field_pattern(separator)})*+"


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_INSIDE_QUOTES}"|(?!"))(?:[^{separator}\r\n]++|\r(?!\n))*+'


def _unquote(field: Column) -> Column:
    quoted = F.regexp_extract(field, rf'\A"({_INSIDE_QUOTES})', 1)
    suffix = F.substr(field, F.length(quoted) + 3)
    return F.when(
        field.startswith('"'),
        F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), suffix),
    ).otherwise(field)
