"""Parent chains, corporate groups, near-duplicate names and approximate
summaries, each checked against a brute-force computation in plain Python."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from dealbook.plans import cleaning, estimates, hierarchy, snapshot
from dealbook.sources.tables import RAW_SCHEMAS


def _accounts(spark, pairs):
    rows = [(a, "x", "1990", "1", "1", "c", p) for a, p in pairs]
    return cleaning.clean_accounts(spark.createDataFrame(rows, RAW_SCHEMAS["accounts"]))


def brute_ultimate(pairs):
    parent = {}
    for a, p in pairs:
        if a is None:
            continue
        parent.setdefault(a, None)
        if p is not None and (parent[a] is None or p < parent[a]):
            parent[a] = p
    out = {}
    for a in parent:
        seen, cur, steps = {a}, a, 0
        while True:
            nxt = parent.get(cur)
            if cur not in parent:
                out[a] = (cur, steps, False, False)
                break
            if nxt is None:
                out[a] = (cur, steps, True, False)
                break
            if nxt in seen:
                out[a] = (None, None, False, True)
                break
            seen.add(nxt)
            cur, steps = nxt, steps + 1
    return out


CHAIN_PAIRS = [
    ("A", None), ("B", "A"), ("C", "B"), ("D", "C"), ("E", "D"), ("F", "E"), ("G", "F"),
    ("H", "G"), ("I", "H"), ("J", "I"),          # a chain of nine steps
    ("K", "Outside Co"), ("L", "K"),             # ends at an unknown parent
    ("M", "N"), ("N", "M"), ("O", "M"),          # a two-cycle and a node leading into it
    ("P", "P"),                                  # its own parent
    ("Q", "Zed"), ("Q", "A"),                    # two parents: the smaller name counts
    ("R", None), ("R", None),
]


def test_ultimate_parent_matches_brute_force(spark):
    got = {r.account: (r.ultimate_parent, r.depth, r.parent_known, r.in_cycle)
           for r in hierarchy.ultimate_parents(_accounts(spark, CHAIN_PAIRS)).collect()}
    assert got == brute_ultimate(CHAIN_PAIRS)


def test_ultimate_parent_on_sample(spark, sf001):
    acc = cleaning.cleaned(spark, sf001, "accounts")
    pairs = [(r.account, r.subsidiary_of) for r in acc.collect()]
    got = {r.account: (r.ultimate_parent, r.depth, r.parent_known, r.in_cycle)
           for r in hierarchy.ultimate_parents(acc).collect()}
    assert got == brute_ultimate(pairs)


def brute_components(pairs):
    nodes = {a for a, _ in pairs if a is not None} | {p for _, p in pairs if p is not None}
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    for a, p in pairs:
        if a is not None and p is not None:
            ra, rp = find(a), find(p)
            if ra != rp:
                root[max(ra, rp)] = min(ra, rp)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    accounts = {a for a, _ in pairs if a is not None}
    out = {}
    for group in members.values():
        for n in group:
            out[n] = (min(group), len(group), n in accounts)
    return out


def test_corporate_groups_match_union_find(spark):
    got = {r.name: (r.group_id, r.group_size, r.is_account)
           for r in hierarchy.corporate_groups(_accounts(spark, CHAIN_PAIRS)).collect()}
    assert got == brute_components(CHAIN_PAIRS)


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def brute_pairs(names, k=2):
    names = sorted(set(n for n in names if n is not None))
    out = {}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            d = levenshtein(a.lower(), b.lower())
            if d <= k:
                out[(a, b)] = d
    return out


def test_duplicate_candidates_match_all_pairs(spark, sf001):
    # Made-up company names for the test, with one- and two-edit variants.
    names = ["Acme Labs", "Acme Lab", "acme labs", "Acme Lbas", "Acne Lbs", "Bolt", "Blot", "Bo",
             "B", "", "Ölberg AG", "Olberg AG", "Zeta Works", "Zeta Works Group"]
    got = {(r.name_a, r.name_b): r.distance
           for r in hierarchy.account_duplicate_candidates(_accounts(spark, [(n, None) for n in names])).collect()}
    assert got == brute_pairs([n for n in names if n != ""])
    acc = cleaning.cleaned(spark, sf001, "accounts")
    got = {(r.name_a, r.name_b): r.distance for r in hierarchy.account_duplicate_candidates(acc).collect()}
    assert got == brute_pairs([r.account for r in acc.collect()])


def test_group_rollup_adds_member_revenue(spark, sf001):
    parents = hierarchy.ultimate_parents(cleaning.cleaned(spark, sf001, "accounts"))
    snap = snapshot.current(spark, sf001)
    roll = hierarchy.group_revenue_rollup(parents, snap).toPandas()
    p = parents.toPandas()
    s = snap.toPandas()
    won = s[(s.deal_stage == "Won") & s.account.notna()]
    merged = won.merge(p[p.ultimate_parent.notna()], on="account")
    expect = merged.groupby("ultimate_parent").size()
    got = roll.set_index("ultimate_parent").won_opportunities
    assert (got[got > 0].sort_index() == expect.sort_index()).all()
    assert roll.member_accounts.sum() == p.ultimate_parent.notna().sum()


def test_approximate_summaries_within_bounds(spark, sf01):
    snap = snapshot.current(spark, sf01)
    pdf = snap.toPandas()
    exact = pdf.groupby("sales_agent", dropna=False).account.nunique()
    approx = estimates.approx_distinct_accounts_per_agent(snap).toPandas().set_index("sales_agent").approx_accounts
    assert len(approx) == len(exact)
    rel = [(abs(approx[a] - e) / e if e else approx[a]) for a, e in exact.items()]
    assert max(rel) <= 0.10 and sum(r <= 0.05 for r in rel) >= 0.95 * len(rel)

    closed = pdf[pdf.deal_stage.isin(["Won", "Lost"]) & pdf.engage_date.notna() & pdf.close_date.notna()].copy()
    closed["days"] = [(c - e).days for c, e in zip(closed.close_date, closed.engage_date)]
    q = estimates.approx_days_to_close_quantiles(snap).toPandas()
    for prod, grp in closed.groupby("product", dropna=False):
        days = sorted(grp.days)
        n = len(days)
        for _, row in q[(q["product"] == prod) if isinstance(prod, str) else q["product"].isna()].iterrows():
            positions = [i + 1 for i, v in enumerate(days) if v == row.approx_days]
            assert any(abs(r - row["quantile"] * n) <= 0.01 * n + 1 for r in positions)

    heavy = estimates.heavy_accounts(snap).toPandas().set_index("account").approx_rows
    counts = pdf.account.value_counts()
    n = len(pdf)
    assert set(counts[counts >= 0.01 * n].index) <= set(heavy.index)
    assert all(counts[a] >= 0.009 * n and abs(heavy[a] - counts[a]) <= 0.001 * n for a in heavy.index)


def test_month_end_open_book_matches_brute_force(spark, sf001):
    from dealbook.plans import trends
    hist = snapshot.stage_history(cleaning.cleaned(spark, sf001, "opportunities"))
    got = {r.month_end: (r.opportunities, r.open_opportunities, r.won_opportunities)
           for r in trends.month_end_open_book(hist).collect()}
    h = hist.toPandas()
    h["vf"] = pd.to_datetime(h.valid_from, utc=True)
    h["vt"] = pd.to_datetime(h.valid_to, utc=True)
    lo, hi = h.vf.min(), h.vf.max()
    months = pd.period_range(lo.strftime("%Y-%m"), hi.strftime("%Y-%m"), freq="M")
    for m in months:
        end = m.end_time.date()
        t = pd.Timestamp(end + dt.timedelta(days=1), tz="UTC")
        live = h[(h.vf < t) & (h.vt.isna() | (h.vt >= t))]
        expect = (live.opportunity_id.nunique(),
                  int(live.deal_stage.isin(["Prospecting", "Engaging"]).sum()),
                  int((live.deal_stage == "Won").sum()))
        assert got[end] == expect
    assert len(got) == len(months)
