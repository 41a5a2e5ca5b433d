"""Numbered loss files as a stream: any order, any batching, stops in the middle."""

import random

import pytest

from sylva import schemas
from sylva.sources.versions import VersionedTable
from sylva.streaming import loss_files as lf
from tests.support import assert_matches_sql, same_rows, sf_dir, spark_rows


def test_job_matches_its_sql(spark):
    source = sf_dir("sf0.01")
    assert_matches_sql(lf.loss_files_stream(spark, source), source, lf.LOSS_FILES_STREAM_SQL)


def made_up_deliveries():
    """Rows of six files, some sent again with other districts, other areas or no dense cover at all."""
    rng = random.Random(2)
    rows = [(f, s, "XAA", 1, rng.choice([1, 2, 3, None]), 2001, rng.choice([10, 30, 80, None]), rng.choice([None, 1.5, 2.25]), 1.0)
            for f in range(6) for s in range(1, 1 + f % 3 + 1) for _ in range(8)]
    return rows + [(0, 2, "XAA", 1, 1, 2001, 5, 1.0, 1.0)] + rows[:1]


def expected(rows):
    last = {f: max(s for g, s, *_ in rows if g == f) for f, *_ in rows}
    sums = {}
    for f, s, iso, a1, a2, year, density, area, gas in rows:
        for t in (10, 50) if s == last[f] and density else ():
            if density > t:
                old = sums.get((iso, a1, a2, year, t), (None, None))
                sums[iso, a1, a2, year, t] = tuple(
                    x if y is None else y if x is None else x + y for x, y in zip(old, (area, gas)))
    return [(*k, *v) for k, v in sums.items()]


def test_order_batches_and_a_stop_do_not_matter(spark, tmp_path, monkeypatch):
    rows = made_up_deliveries()
    random.Random(4).shuffle(rows)
    batches = [spark.createDataFrame(rows[i::3], schemas.LOSS_FILES) for i in range(3)]
    out = str(tmp_path / "sums")
    publish = VersionedTable.replace
    for number, batch in enumerate(batches):
        stop_at = {1: "table", 2: "files"}.get(number)

        def stopping(self, *args, **kwargs):
            if stop_at and self.path.endswith(stop_at):
                raise KeyboardInterrupt
            return publish(self, *args, **kwargs)
        if stop_at:
            with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
                patch.setattr(VersionedTable, "replace", stopping)
                lf.FileSums(spark, out, (10, 50), buckets=3).absorb(batch, number)
        lf.FileSums(spark, out, (10, 50), buckets=3 + number).absorb(batch, number)
    ok, msg = same_rows(spark_rows(lf.FileSums(spark, out, (10, 50)).read())[1], expected(rows))
    assert ok, msg
    with pytest.raises(ValueError):
        lf.FileSums(spark, out, (10,))
