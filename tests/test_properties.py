"""Operators against plain-Python brute force on random small tables.

The generated rows draw from tiny domains so that repeated keys, repeated
rows, NULL keys, NULL measures and densities on the thresholds all occur.
"""

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sylva import schemas
from sylva.operators import quality as q
from sylva.operators import thresholds as th
from tests.support import same_rows, spark_rows

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])



def maybe(strategy):
    return st.one_of(st.none(), strategy)


loss_row = st.tuples(
    st.sampled_from(["XAA", "XAB", "xaa"]), maybe(st.integers(1, 2)), maybe(st.integers(1, 2)),
    maybe(st.integers(2001, 2002)), maybe(st.sampled_from([0, 1, 10, 15, 20, 30, 75, 100, 255])),
    maybe(st.sampled_from([-1.0, 0.0, 1.5, 2.0, 8.25])), maybe(st.sampled_from([0.0, 3.0, 10.5])))
thresholds = st.lists(st.sampled_from([10, 15, 20, 25, 30, 50, 75]), min_size=1, max_size=5)


def brute_threshold_sums(rows, ts, inclusive):
    out = []
    groups = defaultdict(list)
    for r in rows:
        groups[r[:4]].append(r)
    for key, members in groups.items():
        for t in sorted(set(ts)):
            passing = [m for m in members
                       if m[4] is not None and (m[4] >= t if inclusive else m[4] > t)]
            if not passing:
                continue
            sums = []
            for i in (5, 6):
                vals = [m[i] for m in passing if m[i] is not None]
                sums.append(sum(vals) if vals else None)
            out.append(key + (t,) + tuple(sums))
    return out


@SETTINGS
@given(rows=st.lists(loss_row, max_size=25), ts=thresholds, inclusive=st.booleans())
def test_threshold_sums_match_brute_force(spark, rows, ts, inclusive):
    df = spark.createDataFrame(rows, "iso string, adm1 int, adm2 int, year int, thresh int, "
                                     "area_raw double, emissions_raw double")
    got = th.threshold_sums(df, th.LOSS_KEYS, "thresh", th.LOSS_MEASURES, ts, inclusive)
    ok, msg = same_rows(spark_rows(got)[1], brute_threshold_sums(rows, ts, inclusive))
    assert ok, msg


def _rank(v):
    return (v is not None, v if v is not None else 0)


@SETTINGS
@given(rows=st.lists(st.tuples(loss_row, st.integers(0, 3), st.sampled_from(["a", "b"])),
                     max_size=25))
def test_latest_per_cell_matches_brute_force(spark, rows):
    import datetime as dt
    full = [r[:5] + r[5:7] + (tile, dt.datetime(2015, 1, 1 + day))
            for r, day, tile in rows]
    df = spark.createDataFrame(full, schemas.RAW_LOSS)
    best = {}
    for r in full:
        key = r[:5]
        rank = (r[8], _rank(r[5]), _rank(r[6]), r[7])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    got = spark_rows(q.latest_per_cell(df))[1]
    ok, msg = same_rows(got, [v[1] for v in best.values()])
    assert ok, msg


key_val = st.tuples(maybe(st.sampled_from(["a", "b"])), maybe(st.integers(1, 2)),
                    maybe(st.sampled_from([0.0, 1.0, 2.5])))


@SETTINGS
@given(target=st.lists(key_val, max_size=12),
       source=st.lists(key_val, max_size=8, unique_by=lambda r: (r[0], r[1])))
def test_update_join_matches_brute_force(spark, target, source):
    from sylva.operators.joins import update_from
    t = spark.createDataFrame(target, "k string, j int, v double")
    s = spark.createDataFrame(source, "k string, j int, v double")
    lookup = {(k, j): v for k, j, v in source if k is not None and j is not None}
    want = [(k, j, lookup[(k, j)] if (k, j) in lookup else v) for k, j, v in target]
    ok, msg = same_rows(spark_rows(update_from(t, s, ["k", "j"], ["v"]))[1], want)
    assert ok, msg


name_row = st.tuples(st.sampled_from(["XAA", "XAB", "XAC"]),
                     maybe(st.sampled_from(["Alder", " Alder", "Alder  ", "Birch", "alder"])))


@SETTINGS
@given(rows=st.lists(name_row, min_size=1, max_size=12))
def test_country_cleanup_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, schemas.COUNTRIES)
    want = []
    for iso in sorted({r[0] for r in rows}):
        names = [r[1].strip() if r[1] is not None else None for r in rows if r[0] == iso]
        distinct = set(names)
        if len(distinct) == 1:
            want.append((iso, names[0], len(names), "ok" if len(names) == 1 else "repeated"))
        else:
            want.append((iso, None, len(names), "conflict"))
    ok, msg = same_rows(spark_rows(q.clean_country_list(df))[1], want)
    assert ok, msg


store_row = st.tuples(st.sampled_from([2001, 2002, 2003]), maybe(st.sampled_from([1.0, 2.0])))
