"""Jobs that store their result return it, and a second run replaces it."""

import pytest

from contrail.plans import bookings, catalog, revenue, stored


@pytest.mark.parametrize("job, plain", [(stored.stage_clients, revenue.stage_clients), (stored.untyped_feed_lines, bookings.untyped_feed_lines),
                                        (stored.new_catalog_snapshots, catalog.new_catalog_snapshots)])
def test_second_run_replaces_the_first(spark, data_dir, job, plain):
    root = f"{data_dir}/sf0.001"
    expected = sorted(map(str, plain(spark, root).collect()))
    for _ in range(2):
        assert sorted(map(str, job(spark, root).collect())) == expected


def test_recording_the_same_uploads_again_adds_nothing(spark, data_dir, scratch):
    files = catalog.catalog_files(spark, f"{data_dir}/sf0.001")
    recorded = [catalog.record_new_snapshots(spark, files, f"{scratch}/history").count() for _ in range(2)]
    assert recorded[0] > 0 and recorded[1] == 0
