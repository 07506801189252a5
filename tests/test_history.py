"""The title history against a plain walk over all dates, for dates that land in any order, late and again."""

from __future__ import annotations

import random
import tempfile
from datetime import date, timedelta

from lakekit.plans.media.history import COLUMNS, read_history, update_history
from lakekit.plans.media.jobs import API_DOC_SCHEMA

DAYS = [date(2024, 3, 1) + timedelta(days=n) for n in range(7)]


def _doc(kind: str, key: int | None, day: date, file: int, name: str | None, votes: int | None) -> dict:
    title = {"title": name, "release_date": date(2001, 1, 1)} if kind == "movie" else {"name": name, "first_air_date": None}
    return {"source_file": f"raw/{kind}/{day:%Y/%m/%d}/{file}.json", "kind": kind, "id": key, "vote_count": votes, "vote_average": 5.0, **title}


def _made_up(seed: int) -> list[dict]:
    """Documents invented for the test: few names and vote counts, so that states repeat and return."""
    draw = random.Random(seed)
    docs = []
    for kind, key in [("movie", 1), ("series", 1), ("movie", 2), ("series", None)]:
        for day in DAYS:
            for file in range(draw.choice([0, 1, 1, 2])):
                docs.append(_doc(kind, key, day, file, draw.choice(["A", "A", "a", None]), draw.choice([None, 3, 3, 4])))
    return docs + docs[::5]


def _walk(docs: list[dict]) -> list[tuple]:
    out = []
    for title in {(d["kind"], d["id"]) for d in docs}:
        mine, states = [d for d in docs if (d["kind"], d["id"]) == title], []
        for day in DAYS:
            landed = [d for d in mine if f"{day:%Y/%m/%d}" in d["source_file"]]
            if landed:
                d = min(landed, key=lambda d: (d["vote_count"] is None, -(d["vote_count"] or 0), d["source_file"]))
                state = (d.get("title") or d.get("name"), d.get("release_date"), d["vote_average"], d["vote_count"])
                if not states or states[-1][1] != state:
                    states.append((day, state))
        for n, (day, state) in enumerate(states):
            before = states[n - 1][1][3] if n else None
            gained = None if before is None or state[3] is None else state[3] - before
            out.append((*title, day, states[n + 1][0] if n + 1 < len(states) else None, *state, gained))
    return sorted(out, key=str)


def _history(spark, path: str) -> list[tuple]:
    rows = read_history(spark, path)
    assert rows.columns == COLUMNS
    return sorted(map(tuple, rows.collect()), key=str)


def test_dates_may_land_in_any_order_late_and_again(spark):
    for seed in range(3):
        docs, path = _made_up(seed), tempfile.mkdtemp(prefix="history-")
        rows, order = spark.createDataFrame(docs, API_DOC_SCHEMA), random.Random(seed).sample(DAYS, len(DAYS))
        for arrived in (order[:2], order[2:3], order[3:6], order[1:2], order[6:]):
            update_history(spark, rows, path, arrived)
        assert _history(spark, path) == _walk(docs)


def test_a_date_that_lost_its_documents_leaves_the_history(spark):
    docs, path = _made_up(7), f"{tempfile.mkdtemp(prefix='history-')}/new"
    assert _history(spark, path) == []
    update_history(spark, spark.createDataFrame(docs, API_DOC_SCHEMA), path, DAYS)
    left = [d for d in docs if f"{DAYS[3]:%Y/%m/%d}" not in d["source_file"]]
    update_history(spark, spark.createDataFrame(left, API_DOC_SCHEMA), path, [DAYS[3]])
    assert _history(spark, path) == _walk(left)
    update_history(spark, spark.createDataFrame([], API_DOC_SCHEMA), path, DAYS)
    assert _history(spark, path) == []
