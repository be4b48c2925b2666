"""Appending event files and telling objects from texts, on small files made up here."""

from __future__ import annotations

import pytest

from touchline.operators import frames

EVENT = '{"event": {"id": "%s", "event_type_id": 1, "event_type_name": "PASS"}, "min": 1, "sec": 2}'


def test_too_few_player_slots_are_an_error(spark):
    player = "named_struct('id', 'a', 'team_id', 't', 'x', 1D, 'y', 1D, 'visible', true)"
    table = spark.sql(f"select 2 as player_count, array({player}, {player}) as players")
    with pytest.raises(Exception, match="more than 1 players"):
        frames.player_slots(table, 1).collect()
