"""A small set of input tables made up for the tests, with the same content as plain Python values."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from pathlib import Path

from wordcast.sources import schemas

FIRST = dt.date(2024, 6, 1)
DAYS = [FIRST + dt.timedelta(i) for i in range(140)]
WORDS = [f"word{i}" for i in range(14)] + ["naïve", "don't"]
SELECTED = ["word3", "word0", "absent", "word7", "don't"]


class Made:
    """``values``: (state, day) to its figure; ``counts``: distinct (batch, term, n, day); ``posts``: id to (day, words)."""

    def __init__(self, seed: int = 11):
        rng = random.Random(seed)
        self.values = {
            (state, d): rng.randrange(50, 900) + 4 * i for state in ("ALL", "AA") for i, d in enumerate(DAYS) if rng.random() < 0.95
        }
        self.counts, self.raw_counts = set(), []
        for batch, day in enumerate(sorted(DAYS * 2)):
            for term in WORDS:
                if rng.random() < 0.7:
                    lead = self.values.get(("ALL", day + dt.timedelta(1)), 0) // 60 if term in ("word3", "word9") else 0
                    n = rng.randrange(1, 9) + lead
                    self.counts.add((batch, term, n, day))
                    self.raw_counts += [(term, f" {n}", f"{day}T06:00:00Z", batch)] * rng.choice([1, 1, 1, 2])
        self.raw_counts += [("word1", "1,000", f"{FIRST}T06:00:00Z", 0), (None, "5", f"{FIRST}T06:00:00Z", 0), ("word1", "5", None, 0)]
        self.posts = {}
        for post_id in range(1500):
            day = rng.choice(DAYS[:-20] if post_id % 3 else DAYS)
            self.posts[post_id] = (day, [rng.choice(WORDS[:6] if post_id % 2 else WORDS) for _ in range(rng.randrange(0, 25))])

    def write(self, spark, folder: Path) -> str:
        noon = lambda d: dt.datetime.combine(d, dt.time(12))
        cases = [(int(d.strftime("%Y%m%d")), s, None, v, None, 0, None, noon(d)) for (s, d), v in self.values.items()]
        posts = [
            (i, "u", None, 1, False, f"{d} 10:00:00", " ".join(["The", *own, "!"]), None, None, False, noon(d))
            for i, (d, own) in self.posts.items()
        ]
        posts.append((5000, "u", None, 1, False, "someday", "word0 " * 40, None, None, False, noon(FIRST)))
        lists = [("selected", i, t) for i, t in enumerate(SELECTED)] + [("candidates", i, t) for i, t in enumerate([*WORDS, "absent"])]
        tables = {
            "daily_cases": cases, "posts": posts, "term_counts": self.raw_counts, "term_lists": lists, "stop_words": [("en", "The ")]
        }
        for name, rows in tables.items():
            spark.createDataFrame(rows, schemas.BY_NAME[name]).repartition(3).write.parquet(str(folder / f"{name}.parquet"))
        return str(folder)

    def labelled(self, state: str = "ALL") -> dict[dt.date, tuple[int, int]]:
        """Each day's value and the next day's."""
        own = {d: v for (s, d), v in self.values.items() if s == state}
        return {d: (v, own[d + dt.timedelta(1)]) for d, v in own.items() if d + dt.timedelta(1) in own}

    def daily_totals(self, rows=None) -> dict[dt.date, Counter]:
        totals = defaultdict(Counter)
        for _, term, n, day in self.counts if rows is None else rows:
            totals[day][term] += n
        return totals

    def daily_words(self, keep=lambda post_id: True) -> dict[dt.date, Counter]:
        """Word counts of the posts per day; a day whose posts have no words has an empty one."""
        totals = defaultdict(Counter)
        for post_id, (day, own) in self.posts.items():
            if keep(post_id):
                totals[day].update(own)
        return totals
