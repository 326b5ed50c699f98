"""Parse roster polls, falling back to a default roster for failed or invalid responses.

``polls`` has ``payload_id``, ``fetched_at``, ``status_code`` and ``body``; rows with the same ID are duplicates.
``default_roster`` is a small table of ``seat_id``, ``craft`` and ``person_name``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from filingmill.functions.payloads import (
    json_elements,
    json_integer,
    json_object,
    json_string,
    request_failed,
)
from filingmill.session import allow_duplicate_json_keys
from filingmill.sources.tables import SnapshotTable
from filingmill.sources.warehouse import Warehouse

# Both keys are required. They are read as variants so that a null or mistyped value still counts as present.
ROSTER_SCHEMA = StructType().add("number", VariantType()).add("people", VariantType())
STORED_SCHEMA = (
    "payload_id bigint, fetched_at timestamp_ntz, used_fallback boolean, head_count bigint, n_people bigint, "
    "people array<struct<person_name: string, craft: string>>"
)

# Default greeting appended to each message.
GREETING = "Hello! :)"


@dataclass(frozen=True)
class RosterRun:
    """The outputs of the roster job."""

    messages: DataFrame
    head_counts: DataFrame


def parse_roster(polls: DataFrame) -> DataFrame:
    """Add ``roster``, which is null if the request failed or the body is not a JSON object with both keys.

    Parsing a body with duplicate keys requires a session configured with ``session.JSON_SETTINGS``.
    """
    roster = json_object(F.col("body"), ROSTER_SCHEMA, required=ROSTER_SCHEMA.names)
    return polls.withColumn(
        "roster", F.when(~request_failed(F.col("status_code")), roster)
    )


def parse_polls(polls: DataFrame, default_roster: DataFrame) -> DataFrame:
    """Deduplicate polls and extract the reported ``head_count``, the ``people`` array and its size ``n_people``.

    If either key is missing, all three come from the default roster and ``used_fallback`` is true. Bodies are parsed
    before the shuffle, so only the columns that a caller uses are shuffled.
    """
    roster = F.col("roster")
    used_fallback = F.col("used_fallback")
    elements = json_elements(roster["people"])
    parsed = parse_roster(polls).select(
        "payload_id",
        "fetched_at",
        roster.isNull().alias("used_fallback"),
        json_integer(roster["number"]).alias("head_count"),
        F.array_size(elements).cast("bigint").alias("n_people"),
        F.transform(elements, _parse_person).alias("people"),
    )
    seats = F.sort_array(
        F.collect_list(
            F.struct("seat_id", F.struct("person_name", "craft").alias("person"))
        )
    )
    n_seats = default_roster.agg(F.count("*")).scalar()
    defaults = {
        "head_count": n_seats,
        "n_people": n_seats,
        "people": default_roster.agg(seats["person"]).scalar(),
    }
    return parsed.dropDuplicates(["payload_id"]).withColumns(
        {
            name: F.when(used_fallback, default).otherwise(F.col(name))
            for name, default in defaults.items()
        }
    )


def messages(rosters: DataFrame, greeting: str = GREETING) -> DataFrame:
    """Explode ``parse_polls`` output into one row per person. ``message`` is null if the name or craft is null."""
    persons = rosters.select(
        "payload_id", "used_fallback", F.posexplode("people").alias("index", "person")
    )
    name = F.col("person.person_name")
    craft = F.col("person.craft")
    message = F.concat(
        name,
        F.lit(" is currently in space flying on the "),
        craft,
        F.lit(f"! {greeting}"),
    )
    position = (F.col("index") + 1).alias("position")
    return persons.select(
        "payload_id", position, name, craft, message.alias("message"), "used_fallback"
    )


def rosters_table(warehouse: Warehouse) -> SnapshotTable:
    """Return the snapshot table holding the ``parse_polls`` output of the latest run."""
    return warehouse.snapshot_table("rosters", STORED_SCHEMA)


def run(
    polls: DataFrame,
    default_roster: DataFrame,
    warehouse: Warehouse,
    greeting: str = GREETING,
) -> RosterRun:
    """Parse the polls once and store them. Return the messages, plus the head counts for downstream jobs."""
    allow_duplicate_json_keys(warehouse.spark)
    rosters = rosters_table(warehouse).replace(parse_polls(polls, default_roster))
    return RosterRun(
        messages(rosters, greeting),
        rosters.select("payload_id", "fetched_at", "head_count"),
    )


def _parse_person(element: Column) -> Column:
    name, craft = (
        json_string(F.try_variant_get(element, path, "variant"))
        for path in ("$.name", "$.craft")
    )
    return F.struct(name.alias("person_name"), craft.alias("craft"))
