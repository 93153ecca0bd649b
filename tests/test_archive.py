"""The archive of a stream over many invented batches, with repeated landings, a late field and restarts."""

from __future__ import annotations

import datetime

from leaguelens.sources.tables import schema_of
from leaguelens.streaming.archive import DAY, MERGED, Archive

DAYS = [datetime.date(2025, 9, 1), datetime.date(2025, 9, 2), None]


def batch(spark, offsets, shots=None):
    rows = [(o, 0, datetime.datetime(2025, 9, 3), f"m{o % 4}", "A", "B", 0.1, 0.0, 50.0, shots, None, "", DAYS[o % 3]) for o in offsets]
    return spark.createDataFrame(rows, f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in schema_of('match_events'))}, {DAY} date").coalesce(1)


def test_many_batches_stay_complete_and_in_few_files(spark, tmp_path):
    schema, batches = schema_of("match_events"), 3 * MERGED
    archive = Archive(spark, str(tmp_path), schema, "msg_offset")
    optional = ("shots", "shots_on_target")
    archive.add(batch(spark, [0, 1, 1]), 0, optional)
    assert "shots" not in archive.read().columns
    reader = archive.read()  # opened before the next batch
    for number in range(1, batches):
        shots = 2 if number == 5 else None
        archive.add(batch(spark, [number, number + 1], shots), number, optional)  # the first has landed before
        if number == 1:
            assert reader.count() == 2
    archive.add(batch(spark, [999]), batches - 1, optional)  # the same batch again, after a failure
    restarted = Archive(spark, str(tmp_path), schema, "msg_offset")
    rows = restarted.read().collect()
    assert sorted(r.msg_offset for r in rows) == list(range(batches + 1))
    assert {r.msg_offset: r.shots for r in rows if r.shots} == {6: 2} and "shots_on_target" not in rows[0].asDict()
    assert all(r[DAY] == DAYS[r.msg_offset % 3] for r in rows)
    assert len(restarted.current().folders) < MERGED + 3
    assert len(list((tmp_path / "rows").iterdir())) < 2 * MERGED + 3 and len(list((tmp_path / "versions").iterdir())) <= 2
    restarted.add(batch(spark, [5, 999]), batches, optional)
    assert restarted.read().count() == batches + 2
