"""More streams: watermarked hourly windows and the landing-folder file loader."""

from __future__ import annotations

import datetime as dt
import json


def test_intervals_merge():
    import numpy as np

    from ordertide.streaming.landing import new_offsets

    none = np.empty(0, dtype=np.int64)
    new, starts, ends = new_offsets(none, none, np.array([5, 1, 2, 9]))
    assert new.all() and starts.tolist() == [1, 5, 9] and ends.tolist() == [3, 6, 10]
    new, starts, ends = new_offsets(starts, ends, np.array([2, 3, 4, 7]))
    assert new.tolist() == [False, True, True, True] and starts.tolist() == [1, 7, 9] and ends.tolist() == [6, 8, 10]
    assert new_offsets(none, none, none)[0].size == 0
