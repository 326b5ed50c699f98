"""Test the roster job's configuration and side output. All people and spacecraft are fictional."""

from filingmill.roster import polls
from filingmill.schema import POLL_SCHEMA, ROSTER_MEMBER_SCHEMA
from filingmill.session import JSON_SETTINGS, settings
from filingmill.sources.frames import local_frame
from tests.support import NOW


def test_run_uses_custom_greeting_and_default_roster_and_returns_head_counts(
    spark, warehouse
):
    bodies = [
        '{"number": 5, "people": [{"name": "Ann", "craft": "Ark"}, {"name": "Bo"}]}',
        '{"number": 5}',
    ]
    polls_df = local_frame(
        spark,
        [(payload_id, NOW, 200, body) for payload_id, body in enumerate(bodies)] * 2,
        POLL_SCHEMA,
    )
    result = polls.run(
        polls_df,
        local_frame(spark, [(1, "Barge", "Cy")], ROSTER_MEMBER_SCHEMA),
        warehouse,
        greeting="Ahoy",
    )

    assert [
        row.message
        for row in result.messages.orderBy("payload_id", "position").collect()
    ] == [
        "Ann is currently in space flying on the Ark! Ahoy",
        None,
        "Cy is currently in space flying on the Barge! Ahoy",
    ]
    assert sorted(result.head_counts.collect()) == [(0, NOW, 5), (1, NOW, 1)]
    assert polls.rosters_table(warehouse).read().count() == 2


def test_poll_uses_fallback_only_when_json_parser_limits_are_exceeded(spark):
    within_limits = ["9" * 1000, "[" * 990 + "]" * 990, f'"{"x" * 10**6}"']
    over_limits = ["9" * 1200, "[" * 1100 + "]" * 1100, f'"{"x" * 21 * 10**6}"']
    rows = [
        (n, NOW, 200, f'{{"number": 0, "people": [], "x": {value}}}')
        for n, value in enumerate(within_limits + over_limits)
    ]
    parsed_df = polls.parse_polls(
        local_frame(spark, rows, POLL_SCHEMA),
        local_frame(spark, [], ROSTER_MEMBER_SCHEMA),
    )
    assert [row.used_fallback for row in parsed_df.orderBy("payload_id").collect()] == [
        False
    ] * 3 + [True] * 3


def test_parse_polls_does_not_modify_session_config(spark):
    with settings(spark, dict.fromkeys(JSON_SETTINGS, "false")):
        polls.parse_polls(
            local_frame(spark, [], POLL_SCHEMA),
            local_frame(spark, [], ROSTER_MEMBER_SCHEMA),
        )
        assert all(spark.conf.get(key) == "false" for key in JSON_SETTINGS)
