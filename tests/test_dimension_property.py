"""Dimension upserts against a plain-Python reading of the type-1 rules, on random members."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starloom.plans.dimensions import incoming_members, upsert_dimension
from starloom.schema import BRANCH

KEYS = st.sampled_from(["B1", "B2", "b1", "B10", " B1", "Ä", "B0"])
NAMES = st.one_of(st.none(), st.sampled_from(["North", "north", "South", "  East ", "Ö"]))
DATES = st.sampled_from(["DT001", "DT002", "DT010"])


def expected(stored, silver):
    latest = {}
    for key, name, date in silver:
        if key is None:
            continue
        rank = (date is not None, date or "", name is not None, name or "")
        if key not in latest or rank > latest[key][0]:
            latest[key] = (rank, name)
    out = []
    for key, name, sk in stored:
        out.append((key, latest[key][1] if key in latest else name, sk))
    known = {k for k, _, _ in stored if k is not None}
    m = max([sk for _, _, sk in stored], default=0)
    new = sorted((k for k in latest if k not in known), key=lambda s: s.encode("utf-8"))
    out += [(k, latest[k][1], m + i + 1) for i, k in enumerate(new)]
    return sorted(out, key=repr)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(stored_keys=st.lists(st.one_of(st.none(), KEYS), max_size=4, unique=True),
       gaps=st.lists(st.integers(1, 2 ** 34), min_size=4, max_size=4),
       names=st.lists(NAMES, min_size=4, max_size=4),
       silver=st.lists(st.tuples(st.one_of(st.none(), KEYS), NAMES, DATES), max_size=25))
def test_upsert_matches_rules(spark, stored_keys, gaps, names, silver):
    keys, running = [], 0
    for g in gaps[: len(stored_keys)]:
        running += g
        keys.append(running)
    stored = [(k, names[i], keys[i]) for i, k in enumerate(stored_keys)]
    stored_df = spark.createDataFrame(stored, "Branch_ID string, BranchName string, dim_branch_key long")
    silver_df = spark.createDataFrame(silver, "Branch_ID string, BranchName string, Date_ID string")
    got = upsert_dimension(stored_df, incoming_members(silver_df, BRANCH), BRANCH)
    assert sorted((tuple(r) for r in got.collect()), key=repr) == expected(stored, silver)
