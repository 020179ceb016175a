"""Repair of conversations against a search over all edits. All turns are made up."""

import hashlib
import itertools
import random
from functools import cache

from skylag.llm import turn_repair

FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def searched(rows):
    """Cost and audit of the best repair of (role initial, fault) pairs, by trying every edit."""

    @cache
    def best(at, last, put_in):
        found = [(0, "")] if at == len(rows) and last in ("", "a") else []

        def edit(cost, letter, *then):
            if (rest := best(*then)) is not None:
                found.append((cost + rest[0], letter + rest[1]))

        for role in "ua":
            if put_in < 2 and (last, role) in FOLLOWS:
                edit(5, "I", at, role, put_in + 1)
        if at < len(rows):
            role, fault = rows[at]
            edit(2, "D", at + 1, last, 0)
            if fault not in ("blank", "duplicate"):
                more = 5 * (fault == "truncated")
                if (last, role) in FOLLOWS:
                    edit(more, "K", at + 1, role, 0)
                for other in "ua":
                    if (last, other) in FOLLOWS:
                        edit(more + 1, "R", at + 1, other, 0)
        return min(found, default=None)

    return best(0, "", 0)


def test_cheapest_equals_search():
    rng = random.Random(5)
    for _ in range(400):
        rows = []
        for _ in range(rng.randint(0, 6)):
            rows += [(rng.choice("suaauo"), rng.choice([*turn_repair.FAULTS, "none", "none"]))] * rng.choice([1, 1, 2, 7])
        runs = [(key, len(list(group))) for key, group in itertools.groupby(rows)]
        symbols = [4 * "suao".index(role) + turn_repair.FAULTS.index(fault) for (role, fault), _ in runs]
        assert turn_repair.cheapest(symbols, [size for _, size in runs]) == searched(rows)


def test_long_runs_cost_little():
    cost, audit = turn_repair.cheapest([4, 8], [1_000_001, 1])
    assert (cost, len(audit)) == (500_000, 1_000_002) and audit.endswith("K")


def test_summary(spark):
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 4, "user", "Hi."), (1, 5, "assistant", "cut of"),
        (2, None, None, None), (2, 7, "user", " \t"), (2, 7, "user", " \t"),
        (3, 2, "user", "A?"), (3, 1, "system", "Be brief."), (3, 3, "user", "B."),
        (None, 0, "assistant", "x."), (5, 0, "user", "Why?"),
    ]
    rows = spark.createDataFrame([(*turn, 0) for turn in turns], "conv_id long, turn long, role string, text string, at int").repartition(5)
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (5,), (None,)], "conv_id long")
    found = {row.conv_id: tuple(row)[1:] for row in turn_repair.summary(rows.drop("at"), ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (2, 0, 1, 1, 0, 4, "KKDD", sha("user:Hi.\nassistant:Hello!")),
        2: (0, 3, 0, 0, 2, 6, "DDD", sha("")),
        3: (0, 0, 0, 0, 1, 1, "KKR", sha("system:Be brief.\nuser:A?\nassistant:B.")),
        4: (0, 0, 0, 0, 0, 0, "", sha("")),
        5: (0, 0, 0, 0, 0, 2, "D", sha("")),
        None: (0, 0, 0, 0, 0, 2, "D", sha("")),
    }
    empty = turn_repair.summary(rows.drop("at").limit(0), ids.limit(0))
    assert empty.count() == 0
