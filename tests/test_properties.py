"""Property tests of combining over generated filings (hypothesis).

Each example builds several made-up filings with random lines, loads them
in one Spark run and checks the combined trades against exact arithmetic.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from filing_text import filing, run, txn

LINE = st.tuples(
    st.sampled_from(["2024-01-02", "2024-01-03", None]),  # trade date (None: undated)
    st.sampled_from(["P", "S", "M"]),                    # transaction code
    st.sampled_from(["A", "D", ""]),                     # acquired / disposed
    st.integers(min_value=-5, max_value=3_000_000_000),  # shares
    st.decimals(min_value=0, max_value=1000, places=4, allow_nan=False, allow_infinity=False),
)
FILINGS = st.lists(st.lists(LINE, min_size=1, max_size=6), min_size=1, max_size=5)


def cents(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), ROUND_HALF_UP)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(FILINGS)
def test_combining_is_exact(spark, filings):
    bodies = {}
    expected = {}
    for i, lines in enumerate(filings):
        acc = f"p{i}"
        bodies[acc] = filing(lines=[txn(date=d, code=c, ad=x, shares=str(n), price=str(p)) for d, c, x, n, p in lines])
        groups = {}
        for d, c, x, n, p in lines:
            if d is None:
                continue
            sign = -1 if x == "D" else 1
            g = groups.setdefault((x, d, c), [0, Decimal(0), Decimal(0), 0])
            g[0] += sign * n
            g[1] += sign * n * p
            g[2] += p
            g[3] += 1
        for (x, d, c), (q, v, ps, k) in groups.items():
            price = cents(abs(v) / abs(Decimal(q))) if q != 0 else cents(abs(ps) / k)
            expected[(acc, x, d, c)] = (q, cents(v), price)
    combined, checked, _ = run(spark, bodies)
    got = {(r.accession_number, r.x, r.trade_date.isoformat(), r.trade_type): (r.qty, r.value, r.price)
           for r in combined}
    assert got == expected
    for acc in bodies:
        assert checked[acc].outcome == ("loaded" if any(k[0] == acc for k in expected) else "empty")
