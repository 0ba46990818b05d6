from __future__ import annotations

import pytest

from playmart.maintenance import queries
from playmart.maintenance.copies import deduplicate_plays
from playmart.maintenance.queries import dedupe_plays
from playmart.operators.coding import Codebook
from playmart.plans.build import StarBuild
from playmart.registry import load_sql
from playmart.schemas import SONGPLAY
from playmart.sources import warehouse as storage
from tests.compare import assert_matches_sql
from tests.rows import make_catalogue_df, make_event, make_events_df, song
from tests.test_plans import NO_BROADCAST, plan_of
from tests.volume.spies import spy_on


def test_deduplicated_plays_are_joined_to_counts_without_sort(
    spark, awkward_dir, configure
):
    configure(NO_BROADCAST)
    plan = plan_of(dedupe_plays(spark, awkward_dir))
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_codebook_is_built_once_and_existing_keys_are_scanned_once(
    spark, awkward_dir, configure, monkeypatch
):
    configure(NO_BROADCAST)
    codebook_builds = spy_on(monkeypatch, Codebook, "of", lambda *_: True)
    key_scans = [
        spy_on(
            monkeypatch,
            module,
            "next_surrogate_key",
            lambda stored_df, _: not stored_df.isEmpty(),
        )
        for module in (queries, storage)
    ]
    plays_df = dedupe_plays(spark, awkward_dir)
    assert_matches_sql(
        plays_df.drop(SONGPLAY.key),
        awkward_dir,
        load_sql("distinct_plays_of_both_runs"),
    )
    assert plays_df.select(SONGPLAY.key).distinct().count() == plays_df.count()
    assert (len(codebook_builds), sum(map(sum, key_scans))) == (1, 1)


@pytest.mark.parametrize("copies, removed", [(0, []), (1, []), (3, [2])])
def test_fact_table_is_rewritten_only_when_it_has_duplicates(
    spark, warehouse, monkeypatch, copies, removed
):
    events_df = make_events_df(spark, *[make_event(level=None, location=None)] * copies)
    StarBuild(warehouse, events_df, make_catalogue_df(spark, song())).run([SONGPLAY])
    rewrites = spy_on(monkeypatch, warehouse, "rewrite", lambda *_: True)
    assert [row.removed for row in deduplicate_plays(warehouse).collect()] == removed
    assert len(rewrites) == len(removed)
    assert warehouse.read(SONGPLAY).count() == min(copies, 1)
