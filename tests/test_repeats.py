"""Rows that may occur more than once are set apart; the others stay where they are.  All rows are made up for the tests."""

import glob

import pytest

from logbeam.operators.quality import dedup_logs
from logbeam.sources import layers
from tests.rows import extended_logs

PAIRS = [(i, f"v{i}") for i in range(500)] + [(7, "v7"), (None, None), (None, None), (8, None), (None, "v8")] + [(9, "v9")] * 40


def requests(spark, n=200):
    return extended_logs(spark, [("10.1.0.7", "2025-03-04 21:15:40", f"/{i}", 200, 1, "Lynx/2.9") for i in range(n)])


@pytest.mark.parametrize("keep", [dedup_logs])
def test_rows_with_an_id_of_their_own_stay_in_their_partition(spark, keep):
    """Each partition of the table comes back as it was, so none of its rows was sent or sorted."""
    rows = requests(spark).repartition(4).localCheckpoint()
    before = [[r.log_id for r in part] for part in rows.rdd.glom().collect()]
    after = [[r.log_id for r in part] for part in keep(rows).rdd.glom().collect()]
    assert [part for part in after if part] == before


def test_raw_layer_is_written_by_the_tasks_that_read_it(spark, tmp_path):
    before = spark.conf.get(layers.OPEN_FILES)
    layers.write_bronze(requests(spark).repartition(4), str(tmp_path / "bronze"))
    assert len(glob.glob(f"{tmp_path}/bronze/country=ES/*.parquet")) == 4
    assert layers.read_bronze(spark, str(tmp_path / "bronze")).count() == 200
    assert spark.conf.get(layers.OPEN_FILES) == before
