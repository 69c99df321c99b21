"""The search for bins against a plain scan of all bins."""

from __future__ import annotations

import random

from aerolens.llm.packing import Bins


def test_each_piece_goes_to_the_tightest_compatible_bin():
    r = random.Random(11)
    for capacity, kinds in ((30, 3), (100, 12), (8, 1)):
        bins, plain = Bins(capacity), []
        for _ in range(600):
            size, source, cluster = r.randint(1, capacity), 1 << r.randrange(kinds), r.choice([0, 0, 1 << r.randrange(5)])
            fits = [room for room, sources, clusters in plain if room >= size and not sources & source and not clusters & cluster]
            number, place = bins.place(size, source, cluster)
            if number == len(plain):
                assert not fits
                plain.append((capacity, 0, 0))
            room, sources, clusters = plain[number]
            assert place == capacity - room and not sources & source and not clusters & cluster
            assert not fits or room == min(fits)
            plain[number] = room - size, sources | source, clusters | cluster
