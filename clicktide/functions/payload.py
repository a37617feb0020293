"""The wire format of a click: epoch milliseconds, IP, user, ad, province and city, tab-separated.

Fields are not quoted, escaped or trimmed, and any after the sixth are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicktide.schemas import CLICK_KEY, CLICK_TEXT_COLUMNS

SEPARATOR = "\t"
TIME_DIGITS = 13
EPOCH_MS_PATTERN = f"[0-9]{{1,{TIME_DIGITS}}}"

# Matches a UTC timestamp such as 2025-01-02T23:04:05.678 that spans the entire first field.
_ISO_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T(?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2}\.[0-9]{3}(?=\t)"


def _split_fields(payload: Column) -> Column:
    return F.split(payload, SEPARATOR, len(CLICK_KEY) + 1)


def is_click(payload: Column) -> Column:
    """Check whether the payload is a well-formed click. Null evaluates to false."""
    return payload.isNotNull() & payload.rlike(
        rf"\A{EPOCH_MS_PATTERN}(?:\t[^\t]++){{{len(CLICK_TEXT_COLUMNS)}}}"
    )


def click_fields(payload: Column) -> dict[str, Column]:
    """Parse the six typed fields, keyed by name. They are valid only where ``is_click`` is true."""
    values = _split_fields(payload)
    fields = {name: F.get(values, index) for index, name in enumerate(CLICK_KEY)}
    return {**fields, "click_ms": fields["click_ms"].try_cast("bigint")}


def rejection_reason(payload: Column) -> Column:
    """Return the payload's first validation error, or null if it is well formed."""
    fields = F.slice(_split_fields(payload), 1, len(CLICK_KEY))
    raw_timestamp = F.get(fields, 0)
    return (
        F.when(is_click(payload), F.lit(None))
        .when(payload.isNull() | (F.size(fields) < len(CLICK_KEY)), "missing_field")
        .when(F.array_contains(fields, ""), "empty_field")
        .when(raw_timestamp.rlike("[^0-9]"), "bad_timestamp")
        .otherwise("timestamp_out_of_range")
    )


def repair_payload(payload: Column) -> Column:
    """Convert comma delimiters to tabs and an ISO timestamp to epoch milliseconds."""
    is_comma_delimited = payload.rlike(
        rf"\A[^\t,]*+(?:,[^\t,]*+){{{len(CLICK_TEXT_COLUMNS)}}}\z"
    )
    payload = F.when(
        is_comma_delimited, F.translate(payload, ",", SEPARATOR)
    ).otherwise(payload)
    iso_timestamp = F.regexp_substr(payload, F.lit(_ISO_TIME))
    epoch_ms = F.unix_millis(
        F.concat(iso_timestamp, F.lit("Z")).try_cast("timestamp")
    ).cast("string")
    return F.coalesce(
        F.concat(epoch_ms, F.substr(payload, F.length(iso_timestamp) + 1)), payload
    )


def encode_click() -> Column:
    """Serialize the six click columns into a tab-separated payload."""
    return F.concat_ws(SEPARATOR, *CLICK_KEY)


def encoding_failure_reason() -> Column:
    """Return the reason a row cannot round-trip through the wire format, or null if it can."""
    text_fields = F.array(*CLICK_TEXT_COLUMNS)
    concatenated = F.concat(*CLICK_TEXT_COLUMNS)
    return (
        F.when(F.isnull("click_ms") | concatenated.isNull(), "missing_field")
        .when(F.array_contains(text_fields, ""), "empty_field")
        .when(concatenated.rlike(r"[\t\r\n]"), "separator_in_field")
        .when(
            ~F.col("click_ms").between(0, 10**TIME_DIGITS - 1), "timestamp_out_of_range"
        )
    )
