"""Tests for the number of event scans in a star schema build. All rows are synthetic."""

from __future__ import annotations

import pytest

from playmart.operators.coding import Codebook
from playmart.plans import star
from playmart.plans.build import StarBuild
from playmart.plans.queries import rerun_appends
from playmart.registry import load_sql
from playmart.schemas import SONGPLAY, USERS, quarantine_of
from playmart.session import materialize
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_catalogue_df, make_event, make_events_df, song
from tests.test_plans import NO_BROADCAST
from tests.volume.spies import counted, spy_on


def test_users_and_rejects_are_built_in_one_scan(spark, warehouse):
    null_key_events = [
        make_event(userid=None),
        make_event(userid=None, ts=None, level=None),
    ]
    events = [
        make_event(),
        make_event(),
        make_event(ts=2000, level="paid"),
        make_event(userid=""),
        *null_key_events,
    ]
    events_df = make_events_df(spark, *events)
    tracked_df, rows_computed = counted(events_df)
    StarBuild(warehouse, tracked_df, make_catalogue_df(spark)).run([USERS])

    valid_rows, rejected_rows = (df.collect() for df in star.users(events_df))
    assert (len(valid_rows), len(rejected_rows)) == (2, 1)
    assert_same_rows(warehouse.read(USERS).collect(), valid_rows)
    assert_same_rows(warehouse.read(quarantine_of(USERS)).collect(), rejected_rows)
    assert rows_computed.value == len(events)


def test_rerun_does_not_rebuild_codebook(spark, awkward_dir, configure, monkeypatch):
    configure(NO_BROADCAST)
    codebook_builds = spy_on(monkeypatch, Codebook, "of", lambda *_: True)
    assert_matches_sql(
        rerun_appends(spark, awkward_dir), awkward_dir, load_sql("rerun_appends")
    )
    assert len(codebook_builds) == 1


@pytest.mark.parametrize(
    "history, texts", [([make_event()], {"X"}), ([], {"X", "new", ""})]
)
def test_strings_missing_from_previous_codebook_are_preserved(
    spark, warehouse, configure, history, texts
):
    configure(NO_BROADCAST)
    new_events = [
        make_event(location=text, useragent=text)
        for text in ("X", "new", "new", "", None)
    ]
    events_df = make_events_df(
        spark, *history, *new_events, make_event(location="new", userid=None)
    )
    catalogue_df = materialize(make_catalogue_df(spark, song()), as_table=True)
    previous_builder = StarBuild(
        warehouse, make_events_df(spark, *history), catalogue_df
    )
    builder = StarBuild(warehouse, events_df, catalogue_df, previous_builder)
    builder.run([SONGPLAY])

    valid_rows, rejected_rows = (
        df.collect() for df in star.songplay(events_df, catalogue_df)
    )
    assert_same_rows(warehouse.read(SONGPLAY).drop(SONGPLAY.key).collect(), valid_rows)
    assert_same_rows(warehouse.read(quarantine_of(SONGPLAY)).collect(), rejected_rows)
    assert set(builder.codebook.texts) == texts
