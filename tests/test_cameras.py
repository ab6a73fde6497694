"""Camera reports against plain Python, with one camera that sends most detections."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from sightline.operators import cameras
from tests.helpers import detections

DAY = 86400


def _rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    busy = [(1, 7, k, rng.choice(["car", "bike", None, "Car"]), rng.randrange(5 * DAY) // 60 * 60) for k in range(3000)]
    others = [(1, rng.choice([1, 2, 3, None]), k, rng.choice(["car", "bike"]), rng.randrange(-DAY, 9 * DAY)) for k in range(200)]
    return busy + others + [(1, 8, 1, "car", 50), (1, 8, 2, "car", 50), (1, 9, 1, "car", 2), (1, 9, 2, "dog", DAY + 1), (1, 9, 3, "dog", 2 * DAY)]


def test_outages(spark):
    rows, times = _rows(1), defaultdict(list)
    for _, camera, _, _, at in rows:
        times[camera].append(at)
    newest, want = max(max(t) for t in times.values()), []
    for camera, seen in times.items():
        if camera is not None:
            seen.sort()
            gaps = [(b - a, -a) for a, b in zip(seen, seen[1:]) if b > a]
            gap, start = max(gaps, default=(None, None))
            want.append((camera, len(seen), seen[0], seen[-1], gap, None if start is None else -start, newest - seen[-1]))
    assert sorted(map(tuple, cameras.outages(detections(spark, rows)).collect())) == sorted(want)


def test_mix_shift(spark):
    rows, days = _rows(2), defaultdict(Counter)
    for _, camera, _, item, at in rows:
        days[camera, at // DAY][item] += 1
    want = {}
    for (camera, day), now in days.items():
        earlier = [d for c, d in days if c == camera and d < day]
        if earlier:
            before = days[camera, max(earlier)]
            shares = [abs(now[i] / now.total() - before[i] / before.total()) for i in now | before]
            want[camera, day] = round(sum(shares) / 2, 12), now.total(), before.total(), max(earlier)
    number = lambda date: date.toordinal() - 719163
    got = {
        (r.video_camera_oid, number(r.event_date)): (round(r.shift, 12), r.detections, r.previous_detections, number(r.previous_date))
        for r in cameras.mix_shift(detections(spark, rows)).collect()
    }
    assert got == want and got[9, 1][0] == 1 and got[9, 2][0] == 0


def test_no_detections(spark):
    assert cameras.outages(detections(spark, [])).collect() == []
    assert cameras.mix_shift(detections(spark, [])).collect() == []
