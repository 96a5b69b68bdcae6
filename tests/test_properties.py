"""The one-pass replay against a plain Python fold of the same rules, on random feeds."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from histlake.plans import common, history, state

import scenario

KEYS = ("C1", "C2", "C3")
CITIES = ("delhi", "pune")

row = st.tuples(
    st.integers(1, 3),  # batch
    st.sampled_from(KEYS),
    st.integers(1, 4),  # day of updated_at
    st.sampled_from(CITIES),
    st.booleans(),  # valid
)


def feed_rows(rows):
    out = []
    for b, key, day, city, valid in rows:
        email = "u@x.io" if valid else "bad"
        out.append((f"b{b}", key, "N", email, city, "gold", "false", f"2025-01-0{day} 00:00:00"))
    return out


def fold(rows):
    """Apply batches in order with the guard; returns (state, versions)."""
    current, versions = {}, []
    for b in (1, 2, 3):
        valid = [(k, day, city) for bb, k, day, city, ok in rows if bb == b and ok]
        by_time = {}
        for k, day, city in valid:
            by_time.setdefault((k, day), set()).add(city)
        if any(len(cities) > 1 for cities in by_time.values()):
            break
        newest = {}
        for k, day, city in valid:
            if k not in newest or day > newest[k][0]:
                newest[k] = (day, city)
        if any(k in current and (d < current[k][0] or (d == current[k][0] and c != current[k][1])) for k, (d, c) in newest.items()):
            break
        for k, (d, c) in newest.items():
            if k not in current or d > current[k][0]:
                current[k] = (d, c, f"b{b}")
                versions.append((k, d, c))
    return current, versions


def day(ts):
    return ts.day


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(row, min_size=1, max_size=10))
def test_replay_equals_fold(spark, tmp_path_factory, rows):
    folder = str(tmp_path_factory.mktemp("prop"))
    batches = [(f"b{i}", i, dt.datetime(2025, 1, i), dt.datetime(2025, 1, i + 1), dt.datetime(2025, 1, i + 1)) for i in (1, 2, 3)]
    scenario.write_tables(spark, folder, customers=feed_rows(rows), orders=[], products=[], batches=batches)
    want_state, want_versions = fold(rows)
    got_state = {r.customer_id: (day(r.updated_at), r.city.lower(), r.batch_id) for r in state.silver_customers(spark, folder).collect()}
    assert got_state == want_state
    hist = history.history_backfill(spark, folder).collect()
    assert sorted((r.customer_id, day(r.valid_from), r.city.lower()) for r in hist) == sorted(want_versions)
    ends = {(r.customer_id, day(r.valid_from)): r.valid_to for r in hist}
    for k in KEYS:
        starts = sorted(d for kk, d, _ in want_versions if kk == k)
        for a, b in zip(starts, starts[1:] + [None]):
            assert (ends[(k, a)].day if ends[(k, a)] else None) == b


line_lists = st.lists(st.text(alphabet="ab\"\\\t{}é", max_size=4), min_size=0, max_size=12)


@settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
@given(line_lists, st.randoms(use_true_random=False), st.integers(1, 5), st.text(alphabet="abc", max_size=3))
def test_digest_depends_only_on_the_multiset(spark, values, rnd, parts, extra):
    from histlake.functions.encoding import grid_digests

    grid = spark.createDataFrame([("b", "e")], "batch_id string, entity string")

    def digest(vals, n):
        df = spark.createDataFrame([("b", "e", v) for v in vals], "batch_id string, entity string, line string")
        return grid_digests(df.repartition(n), grid).first().digest

    shuffled = list(values)
    rnd.shuffle(shuffled)
    base = digest(values, 1)
    assert digest(shuffled, parts) == base
    assert digest(values + [extra], parts) != base
