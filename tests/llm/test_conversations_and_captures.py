"""Role repair against all possible repairs, and revisits of a small made-up crawl."""

import itertools
import re
from datetime import datetime

from trendhouse.llm import revisits, role_repair


def cheapest(roles):
    """Lowest cost over every choice of steps."""
    best = {"start": 0}
    for role in roles:
        after = {}
        for state, cost in best.items():
            for step, _, _, reached in role_repair._steps(state, role):
                after[reached] = min(after.get(reached, 10**6), cost + step)
        best = after
    return min(cost + role_repair._END[state] for state, cost in best.items())


def test_repaired_roles_are_legal_and_cheapest(spark):
    # Invented turns: every sequence of up to four roles, one of them unknown.
    sequences = [s for n in (1, 2, 3, 4) for s in itertools.product(["system", "user", "assistant", None], repeat=n)]
    rows = [(c, t, role, f"{c}-{t}") for c, roles in enumerate(sequences) for t, role in enumerate(roles)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {}
    for r in role_repair.repair_roles(turns).orderBy("row.conv_id", "position").collect():
        found.setdefault(r.row.conv_id, []).append(r)
    for c, roles in enumerate(sequences):
        text = "".join(r.rendered for r in found[c])
        written = re.findall(r"<\|(\w+)\|>\n(?!<)", text.replace("<|end|>", "|end|"))
        assert re.fullmatch("s?(ua)*", "".join(w[0] for w in written)), (roles, text)
        assert sum(r.cost for r in found[c]) == cheapest(roles), roles
        assert all(f"{c}-{t}" in text for t in range(len(roles)))
    assert role_repair.repair_roles(turns.limit(0)).collect() == []


def test_revisits_take_the_latest_earlier_response(spark):
    def at(day, hour):
        return datetime(2024, 1, day, hour)

    rows = [("a", "http://www.X.org/p/", at(1, 1), 200, {"ETag": "1", "Age": "5"}, "old"),
            ("b", "https://x.org/p#top", at(2, 1), 200, {"ETag": "2", "Age": "6", "Date": "then"}, "new"),
            ("c", "https://x.org/p", at(1, 5), 304, {"etag": "1"}, None), ("d", "https://x.org/p", at(4, 0), 304, {"Date": "now", "Age": "0"}, None),
            ("e", "https://x.org/p", at(4, 1), 304, {"ETag": "3"}, None), ("f", "https://x.org/q", at(4, 1), 304, None, None),
            ("g", None, None, 304, None, None)]
    captures = spark.createDataFrame(rows, "record_id string, url string, captured_at timestamp, status int, headers map<string,string>, body string")
    found = {r.record_id: (r.outcome, r.original_id, r.body) for r in revisits.resolve_revisits(captures).collect()}
    assert found == {"c": ("resolved", "a", "old"), "d": ("resolved", "b", "new"), "e": ("changed", "b", None),
                     "f": ("no_earlier_response", None, None), "g": ("no_earlier_response", None, None)}
    merged = revisits.resolve_revisits(captures).where("record_id = 'd'").first().headers
    assert merged == {"etag": "2", "age": "6", "date": "now"}
