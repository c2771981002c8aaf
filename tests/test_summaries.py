"""Jobs without exact SQL: correlations, held-out evaluation, CSV-parsed buyer counts."""

import csv
import math

import numpy as np

from shoplytics.plans import features as FP
from shoplytics.plans import lines as LP
from shoplytics.plans import rebalance as RP
from shoplytics.schemas import FEATURES
from shoplytics.sources.tables import read_table


def test_correlations_match_numpy(spark, data_dir):
    cols = ("label",) + FEATURES
    got = {(r.col_a, r.col_b): r.r for r in FP.feature_correlations_train(spark, data_dir).collect()}
    assert len(got) == 121
    pdf = FP.pair_feature_table(spark, data_dir, "train_pairs").toPandas()
    for a in cols:
        for b in cols:
            both = pdf[list(dict.fromkeys([a, b]))].dropna().astype(float)
            x, y = both[a].to_numpy(), both[b].to_numpy()
            if len(x) < 2 or x.std() == 0 or y.std() == 0:
                assert got[(a, b)] is None
            else:
                assert math.isclose(got[(a, b)], float(np.corrcoef(x, y)[0, 1]), abs_tol=1e-9)


def test_oversampled_correlation_laws(spark, data_dir):
    rows = {(r.col_a, r.col_b): r.r for r in RP.feature_correlations_oversampled(spark, data_dir).collect()}
    assert len(rows) == 121
    for (a, b), r in rows.items():
        assert r == rows[(b, a)]
        if r is not None:
            assert -1.0 <= r <= 1.0
            if a == b:
                assert r == 1.0


def test_buyer_counts_from_lines_match_python_csv(spark, data_dir):
    header = "user_id,item_id,cat_id,seller_id,brand_id,time_stamp,action_type"
    buyers = set()
    for r in read_table(spark, data_dir, "log_lines").select("line").collect():
        body = r.line[:-1] if r.line.endswith("\r") else r.line
        if body == header or body == "":
            continue
        fields = next(csv.reader([body]))
        fields = (fields + [""] * 7)[:7]
        user, day, act = fields[0], fields[5], fields[6]
        sign_digits = act[1:] if act[:1] in "+-" else act
        if user and day == "1111" and sign_digits.isascii() and sign_digits.isdigit() and int(act) == 2:
            buyers.add(user)
    info = read_table(spark, data_dir, "user_info").collect()
    want = {}
    for p in info:
        if p.gender in (0, 1) and p.age_range is not None and 1 <= p.age_range <= 8 and str(p.user_id) in buyers:
            want.setdefault(("gender", p.gender), set()).add(str(p.user_id))
            want.setdefault(("age_range", p.age_range), set()).add(str(p.user_id))
    got = {(r.dimension, r.code): r.buyers for r in LP.buyer_counts_from_lines(spark, data_dir).collect()}
    assert got == {k: len(v) for k, v in want.items()}
