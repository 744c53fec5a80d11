"""What Python workers remember between tasks, and chunk encoders that run out of room."""

import random

import numpy as np
import pyarrow as pa

from forecheck.llm import rows
from forecheck.llm.chunks import ChunkEncoder


def test_a_worker_keeps_one_object_until_other_work_comes():
    made = []
    first = rows.held_by_worker(lambda x: made.append(x) or [x], 1)
    assert rows.held_by_worker(lambda x: made.append(x) or [x], 1) is first and made == [1]
    rows.held_by_worker(lambda x: made.append(x) or [x], 2)
    assert len(rows._held) == 1
    rows.free_worker()
    assert not rows._held


def test_encoders_with_little_room_give_the_same_ids():
    def lengths(chunks):
        return [np.array([len(c), ord(c[0])], "<u4").tobytes() for c in chunks]
    rng = random.Random(1)
    texts = [" ".join("x" * rng.randint(1, 900) + rng.choice(["", ".", "!"]) for _ in range(20)) for _ in range(60)]
    small, large = ChunkEncoder(lengths, room=20_000), ChunkEncoder(lengths)
    for i in range(0, 60, 10):
        a, b = (e(pa.array(texts[i:i + 10])) for e in (small, large))
        assert np.array_equal(a[0], b[0]) and np.array_equal(a[1], b[1])
    assert sum(map(len, small.known)) < 20_000 < sum(map(len, large.known))
