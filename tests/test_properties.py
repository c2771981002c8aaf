"""Property tests: bucketed and aggregate forms equal their plain definitions."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shoplytics.operators.features import forward_fill
from shoplytics.operators.rankings import first_per_key, top_k

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

values = st.one_of(st.none(), st.integers(-5, 5))
rows_strategy = st.lists(st.tuples(values, values), min_size=1, max_size=40)


@SETTINGS
@given(rows=rows_strategy, gaps=st.lists(st.integers(1, 50), min_size=40, max_size=40),
       buckets=st.integers(1, 9), parts=st.integers(1, 5))
def test_forward_fill_equals_sequential_fill(spark, rows, gaps, buckets, parts):
    seqs, s = [], 0
    for g in gaps[:len(rows)]:
        s += g
        seqs.append(s)
    data = [(q, a, b) for q, (a, b) in zip(seqs, rows)]
    df = spark.createDataFrame(data, "seq long, a int, b int").repartition(parts)
    got = {r.seq: (r.a, r.b) for r in forward_fill(df, ["a", "b"], "seq", buckets=buckets).collect()}
    last = [None, None]
    for q, a, b in data:
        last = [a if a is not None else last[0], b if b is not None else last[1]]
        assert got[q] == tuple(last)


@SETTINGS
@given(rows=st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4), st.integers(0, 3)),
                     min_size=1, max_size=60),
       parts=st.integers(1, 6))
def test_first_per_key_and_top_k(spark, rows, parts):
    data = [(i, u, it, a) for i, (u, it, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "log_seq long, user_id long, item_id long, action_type int").repartition(parts)
    got = {(r.user_id, r.item_id): r.action_type
           for r in first_per_key(df, ["user_id", "item_id"], columns=["action_type"]).collect()}
    want = {}
    for _, u, it, a in data:
        want.setdefault((u, it), a)
    assert got == want
    scores = {}
    for (_, it), a in want.items():
        scores[it] = scores.get(it, 0) + a
    ranked = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
    sdf = spark.createDataFrame(list(scores.items()), "item_id long, score long").repartition(parts)
    assert [(r.item_id, r.score) for r in top_k(sdf, "score", "item_id", 3).orderBy("rank").collect()] == ranked
