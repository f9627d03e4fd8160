"""Compare two result tables by key with a relative tolerance on floating-point columns.

Sums over many hours depend on the order Spark adds them in, so results computed by different
plans agree to rounding, not bit for bit."""

import math


def assert_same_rows(got, want, key, rel=1e-9, abs_tol=1e-6):
    g = {tuple(r[k] for k in key): r.asDict() for r in got.collect()}
    w = {tuple(r[k] for k in key): r.asDict() for r in want.collect()}
    assert len(g) == got.count() and len(w) == want.count(), "duplicate keys"
    assert g.keys() == w.keys(), (sorted(g.keys() - w.keys())[:5], sorted(w.keys() - g.keys())[:5])
    for k, row in g.items():
        for col, a in row.items():
            b = w[k][col]
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (k, col, a, b)
                elif math.isnan(a) or math.isnan(b):
                    assert math.isnan(a) and math.isnan(b), (k, col, a, b)
                else:
                    assert math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol), (k, col, a, b)
            else:
                assert a == b, (k, col, a, b)
