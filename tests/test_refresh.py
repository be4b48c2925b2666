"""Rebuilding the stored rows of single matches."""

from __future__ import annotations

from conftest import sf_dir
from touchline.plans import alignment
from touchline.sources import tables


def counts(df):
    return {r.match_id: (r.master_rows, r.labelled_rows) for r in df.collect()}


def test_match_that_lost_its_events_loses_its_stored_rows(spark, scratch_dir):
    source, changed, out = sf_dir("sf0.001"), f"{scratch_dir}/fewer-events", f"{scratch_dir}/refreshed"
    before = counts(alignment.refresh_match_outputs(spark, source, output_dir=out))
    paired = sorted(m for m, (rows, _) in before.items() if rows)
    lost, kept = paired[0], paired[1]
    for name in (tables.TRACKING_FRAMES, tables.TRACKING_HEADERS, tables.MATCH_EVENTS):
        rows = tables.read_table(spark, source, name)
        if name == tables.MATCH_EVENTS:
            rows = rows.where(rows.match_id != lost)
        rows.write.parquet(tables.table_path(changed, name))

    assert counts(alignment.refresh_match_outputs(spark, changed, [lost, kept], out)) == {
        lost: (0, 0), kept: before[kept]}
    stored = {r.match_id for r in alignment.stored_master(spark, out).select("match_id").distinct().collect()}
    assert stored == set(paired) - {lost}
