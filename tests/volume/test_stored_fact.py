"""Tests for fact table writes with a catalogue too large to broadcast. All rows are synthetic."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql.functions import col

from playmart.operators.coding import Codebook
from playmart.plans import star
from playmart.plans.build import StarBuild
from playmart.schemas import SONGPLAY, quarantine_of
from playmart.session import materialize, create_local_df
from tests.compare import assert_same_rows
from tests.rows import make_catalogue_df, make_event, make_events_df, song
from tests.test_plans import NO_BROADCAST
from tests.volume.spies import spy_on


def test_long_play_strings_are_encoded_before_join(
    spark, warehouse, configure, monkeypatch
):
    configure(NO_BROADCAST)
    title = "t" * 300
    location = "p" * 300
    user_agent = "a" * 300
    events_df = make_events_df(
        spark, make_event(song=title, location=location, useragent=user_agent)
    )
    catalogue_df = materialize(
        make_catalogue_df(spark, song(title=title)), as_table=True
    )
    join_input_sizes = spy_on(
        monkeypatch, star, "lookup", lambda plays_df, *_: len(str(plays_df.collect()))
    )
    StarBuild(warehouse, events_df, catalogue_df).run([SONGPLAY])
    stored_df = warehouse.read(SONGPLAY).select("song_id", "location", "user_agent")
    assert stored_df.collect() == [("SO1", location, user_agent)]
    assert max(join_input_sizes) < 300


def test_encoded_join_produces_same_fact_rows_and_rejects(spark, warehouse, configure):
    configure(NO_BROADCAST)
    texts = [None, "", "a", "A", "aa", "1:a", "é", "e\N{COMBINING ACUTE ACCENT}"]
    join_keys = list(itertools.product(texts, texts, [None, 0.0, -0.0, 218.93179]))
    plays = [
        make_event(
            artist=a, song=t, length=d, location=t, useragent=a, ts=n if n % 7 else None
        )
        for n, (a, t, d) in enumerate(join_keys)
    ]
    songs = [
        song(artist_name=a, title=t, duration=d, song_id=f"{a}/{t}/{d}")
        for a, t, d in join_keys
    ]
    events_df = make_events_df(spark, *plays, *plays[::5])
    catalogue_df = materialize(
        make_catalogue_df(spark, *songs[::3], *songs[::9]), as_table=True
    )
    StarBuild(warehouse, events_df, catalogue_df).run([SONGPLAY])
    valid_rows, rejected_rows = (
        df.collect() for df in star.songplay(events_df, catalogue_df)
    )
    assert valid_rows and rejected_rows
    assert_same_rows(warehouse.read(SONGPLAY).drop(SONGPLAY.key).collect(), valid_rows)
    assert_same_rows(warehouse.read(quarantine_of(SONGPLAY)).collect(), rejected_rows)


@pytest.mark.parametrize("size", [0, 1, 10])
def test_strings_missing_from_codebook_round_trip_losslessly(spark, size):
    values = [
        (value,)
        for value in (b"often", b"often", b"rare", b"", None, b"\xff", b"w" * 600)
    ]
    df = create_local_df(spark, values, "raw binary").select(col("raw").cast("string"))
    codebook = Codebook.of(df, ["raw"], size)
    decoded_df = codebook.decode(codebook.encode(df).repartition(2))
    assert len(codebook.texts) == min(size, 4)
    assert_same_rows(decoded_df.select(col("raw").cast("binary")).collect(), values)
