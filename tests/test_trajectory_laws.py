"""Round trips between the trajectory forms: lines, vertices and summaries agree."""

from __future__ import annotations

import datetime as dt

from seatrack.plans import jobs

EPOCH = dt.datetime(1970, 1, 1)


def test_vertices_in_order_give_back_each_line(spark, odd):
    lines = {r.mmsi: [tuple(p) for p in r.trajectory] for r in jobs.vessel_trajectory_table(spark, odd).collect()}
    rebuilt: dict[int, list] = {}
    for r in sorted(jobs.trajectory_vertices(spark, odd).collect(), key=lambda r: (r.mmsi, r.vertex_no)):
        assert r.vertex_no == len(rebuilt.setdefault(r.mmsi, []))
        rebuilt[r.mmsi].append((r.x, r.y, r.m))
    assert {m: v for m, v in lines.items() if v} == rebuilt


def test_summary_agrees_with_lines(spark, odd):
    lines = {r.mmsi: r.trajectory for r in jobs.vessel_trajectory_table(spark, odd).collect()}
    for r in jobs.trajectory_summary(spark, odd).collect():
        line = lines[r.mmsi]
        assert r.vertex_count == len(line)
        if line:
            assert r.first_time == EPOCH + dt.timedelta(seconds=line[0].m)
            assert r.last_time == EPOCH + dt.timedelta(seconds=line[-1].m)
        else:
            assert r.first_time is None and r.last_time is None
