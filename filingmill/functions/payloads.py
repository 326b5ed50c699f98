"""Strict parsing of HTTP responses and their JSON payloads."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def request_failed(status_code: Column) -> Column:
    """Check whether a request returned a 4xx or 5xx status, or timed out (null status)."""
    return status_code.isNull() | status_code.between(400, 599)


def json_object(
    body: Column, schema: StructType, required: Sequence[str] = ()
) -> Column:
    """Parse ``body`` with ``schema``. Return null unless it is exactly one valid JSON object with the ``required`` keys.

    Spark's JSON parsers stop after the first value and ignore trailing content. To detect it, the body is wrapped in
    an array whose second element is the body's checksum, which trailing content cannot spoof.
    """
    checksum = F.xxhash64(body)
    envelope = F.try_parse_json(
        F.concat(F.lit("["), body, F.lit(","), checksum.cast("string"), F.lit("]"))
    )

    def extract_payload(parsed: Column) -> Column:
        checksum_matches = F.try_variant_get(parsed, "$[1]", "bigint") == checksum
        return F.when(
            checksum_matches, F.try_variant_get(parsed, "$[0]", schema.simpleString())
        )

    def has_required_fields(fields: Column) -> Column:
        return reduce(
            operator.and_,
            (fields[key].isNotNull() for key in required),
            fields.isNotNull(),
        )

    # Use higher-order functions so the JSON is parsed once rather than once per reference.
    return F.get(
        F.filter(F.transform(F.array(envelope), extract_payload), has_required_fields),
        0,
    )


def json_string(value: Column) -> Column:
    """Return a JSON value if it is a string, otherwise null."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column) -> Column:
    """Return a JSON value if it is an integer that fits in 64 bits, otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def json_elements(value: Column) -> Column:
    """Return the elements of a JSON value if it is an array, otherwise null."""
    return value.try_cast("array<variant>")
