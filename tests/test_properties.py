"""Property tests: distributed operators against brute-force Python versions on generated input."""

import datetime as dt
import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quarry.functions.dates import completed_years
from quarry.operators import cells as C
from quarry.operators.ids import assign_dense_ids

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def walk_ids(requests, start=1):
    c, out = start - 1, []
    for r in requests:
        if r is None or r == 0:
            c += 1
            out.append(c)
        else:
            out.append(r)
            c = max(c, r)
    return out


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.just(0), st.integers(1, 60)), min_size=1, max_size=40),
       st.integers(1, 6), st.integers(1, 5))
def test_dense_ids_equal_the_sequential_walk(spark, requests, buckets, start):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(requests)], "k int, req bigint")
    got = [r.id for r in assign_dense_ids(df, [F.col("k")], "req", start=start, buckets=buckets).orderBy("k").collect()]
    assert got == walk_ids(requests, start)


def replay(events):
    """Brute-force replay: events of each row in (ts, seq) order, exact repeats once."""
    state = {}
    for rk, fam, q, ts, seq, op, val in sorted(set(events), key=lambda e: (e[0], e[3], e[4])):
        if op == "delete_row":
            for cell in [c for c in state if c[0] == rk]:
                del state[cell]
        elif op == "delete_cell":
            state.pop((rk, fam, q), None)
        elif op == "put":
            if val is None:
                state.pop((rk, fam, q), None)
            else:
                state[(rk, fam, q)] = (val, ts)
        elif op == "append":
            old = state.get((rk, fam, q), ("", None))[0]
            state[(rk, fam, q)] = (old + (val or ""), ts)
    return state


event = st.tuples(
    st.sampled_from(["r1", "r2"]), st.sampled_from(["f", "g"]), st.sampled_from(["a", "b"]),
    st.integers(0, 5), st.sampled_from(["put", "put", "append", "append", "delete_cell", "delete_row"]),
    st.sampled_from(["x", "y", "zz"]),
)


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25), st.integers(0, 3))
def test_cell_replay_equals_brute_force(spark, raw, repeats):
    events = []
    for i, (rk, fam, q, ts, op, val) in enumerate(raw):
        if op == "delete_row":
            events.append((rk, None, None, ts, i, op, None))
        else:
            events.append((rk, fam, q, ts, i, op, None if op == "delete_cell" else val))
    events += events[:repeats]  # exact repeats of the first events
    df = spark.createDataFrame(events, "row_key string, family string, qualifier string, ts bigint, seq bigint, "
                                       "op string, value string")
    got = {(r.row_key, r.family, r.qualifier): (r.value, r.ts) for r in C.current_state(C.clean_events(df)).collect()}
    assert got == replay(events)


@SETTINGS
@given(st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)),
                          st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31))), min_size=1, max_size=30))
def test_completed_years_equal_calendar_arithmetic(spark, pairs):
    def whole_years(a, b):
        y = b.year - a.year
        if y > 0 and (b.month, b.day) < (a.month, a.day):
            y -= 1
        if y < 0 and (b.month, b.day) > (a.month, a.day):
            y += 1
        return y

    df = spark.createDataFrame(pairs, "a date, b date")
    got = [r[0] for r in df.select(completed_years("a", "b")).collect()]
    assert got == [whole_years(a, b) for a, b in pairs]


def versions(events, limits):
    """Brute-force versions: every put or append adds one, a delete drops the cell's (or row's) earlier ones."""
    cur, vers = {}, {}
    for rk, fam, q, ts, seq, op, val in sorted(set(events), key=lambda e: (e[0], e[3], e[4])):
        if op == "delete_row":
            for cell in [c for c in list(cur) + list(vers) if c[0] == rk]:
                cur.pop(cell, None)
                vers.pop(cell, None)
        elif op == "delete_cell":
            cur.pop((rk, fam, q), None)
            vers.pop((rk, fam, q), None)
        else:
            cell = (rk, fam, q)
            cur[cell] = val if op == "put" else cur.get(cell, "") + (val or "")
            vers.setdefault(cell, []).append((ts, seq, cur[cell]))
    out = {}
    for cell, vs in vers.items():
        for n, (ts, seq, v) in enumerate(reversed(vs), start=1):
            if n <= limits.get(cell[1], 1):
                out[(*cell, n)] = (ts, seq, v)
    return out


@SETTINGS
@given(st.lists(event, min_size=1, max_size=25), st.integers(0, 3))
def test_versions_equal_brute_force(spark, raw, repeats):
    events = []
    for i, (rk, fam, q, ts, op, val) in enumerate(raw):
        if op == "delete_row":
            events.append((rk, None, None, ts, i, op, None))
        else:
            events.append((rk, fam, q, ts, i, op, None if op == "delete_cell" else val))
    events += events[:repeats]  # exact repeats of the first events
    df = spark.createDataFrame(events, "row_key string, family string, qualifier string, ts bigint, seq bigint, "
                                       "op string, value string")
    limits = {"f": 3, "g": 1}
    got = {(r.row_key, r.family, r.qualifier, r.version): (r.ts, r.seq, r.value)
           for r in C.keep_versions(C.clean_events(df), limits).collect()}
    assert got == versions(events, limits)


def chain(mgr_of, start):
    seen, cur, steps = {start}, start, 0
    while mgr_of.get(cur) is not None and mgr_of[cur] in mgr_of:
        cur = mgr_of[cur]
        steps += 1
        if cur in seen:
            return None, None
        seen.add(cur)
    return cur, steps


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.integers(1, 25)), min_size=1, max_size=25))
def test_chain_tops_equal_brute_force(spark, managers):
    from quarry.operators.hierarchy import chain_tops

    rows = [(i + 1, m) for i, m in enumerate(managers)]  # managers above len(rows) name no one
    mgr_of = dict(rows)
    df = spark.createDataFrame(rows, "empno bigint, mgr bigint")
    got = {r.empno: (r.top_empno, r.depth) for r in chain_tops(df, "empno", "mgr").collect()}
    assert got == {e: chain(mgr_of, e) for e in mgr_of}


@SETTINGS
@given(st.lists(st.integers(0, 7200), min_size=1, max_size=8), st.lists(st.integers(0, 7200), min_size=1, max_size=8))
def test_window_join_slide_ends_equal_enumeration(spark, actions, events):
    from quarry.streaming.jobs import window_join_counts, window_join_report

    base = dt.datetime(2026, 3, 1)
    a, b = ([base + dt.timedelta(seconds=s) for s in times] for times in (actions, events))
    rows = [("k", "user-actions", t) for t in a] + [("k", "page-events", t) for t in b]
    got = {r.window_end: r.pairs for r in window_join_report(window_join_counts(
        spark.createDataFrame(rows, "key string, topic string, timestamp timestamp"))).collect()}
    want = {}
    for ta, tb in itertools.product(a, b):
        e = base
        while e <= base + dt.timedelta(hours=4):
            if max(ta, tb) < e <= min(ta + dt.timedelta(minutes=20), tb + dt.timedelta(minutes=60)):
                want[e] = want.get(e, 0) + 1
            e += dt.timedelta(minutes=10)
    assert got == want


quoted = st.text(alphabet=st.characters(blacklist_characters='"\n\r', blacklist_categories=["Cs"]), max_size=6)
bare = st.text(alphabet=st.sampled_from(list('ab-"é')), max_size=4)


@SETTINGS
@given(st.lists(st.tuples(quoted, quoted, quoted, quoted, st.text(alphabet="0123456789x", max_size=3),
                          st.text(alphabet="0123456789", min_size=0, max_size=3), bare, quoted, quoted, bare, quoted,
                          st.booleans()), min_size=1, max_size=15))
def test_log_split_agrees_with_pattern(spark, specs):
    from quarry.functions.logs import ACCESS_LOG_PATTERN
    from quarry.plans.weblog import parse_access_log

    lines = []
    for n, (a, b, c, d, e, f, g, h, i, j, k, double_space) in enumerate(specs):
        sep = "  " if double_space else " "
        lines.append((n, f'"{a}" "{b}" "{c}" "{d}" "{e}" "{f}"{sep}{g} "{h}" "{i}" {j} "{k}"'))
    df = spark.createDataFrame(lines, "line_no bigint, line string").withColumn("file_name", F.lit("f"))
    clean, rejects, _ = parse_access_log(df)
    ok = {r.line_no for r in df.where(F.col("line").rlike(ACCESS_LOG_PATTERN)).collect()}
    assert {r.line_no for r in clean.collect()} == ok
    assert {r.line_no for r in rejects.collect()} == {n for n, _ in lines} - ok
    fields = {r.line_no: r for r in clean.collect()}
    for n, spec in enumerate(specs):
        if n in ok:
            g = spec[6]
            assert fields[n].request_body == (g if g.strip() else None)
