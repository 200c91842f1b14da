"""Frequent code sets, level changes and maintained totals against plain recounts."""

from __future__ import annotations

from itertools import combinations

import duckdb
import numpy as np
from pyspark.sql import functions as F

from ticketyard.plans import monthly, patterns
from ticketyard.plans.warehouse import read_inputs
from ticketyard.session import scratch_path


def test_code_sets_equal_counted_pairs_and_triples(spark, odd):
    con = duckdb.connect()
    for t in ("parking_tickets", "fine_schedule"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    found = {r.codes: (r.size, r.vehicles, round(r.lift, 9)) for r in patterns.codes_fined_together(spark, odd).collect()}
    counted = {c: (k, n, round(lift, 9)) for c, k, n, lift in con.execute(patterns.CODE_PAIRS_AND_TRIPLES_SQL).fetchall()}
    assert {c: v for c, v in found.items() if v[0] <= 3} == counted


def test_code_sets_of_any_size_at_the_exact_share(spark):
    baskets = [[7, 14, 21, 38]] * 7 + [[7, 14]] * 3 + [[5, 46]] * 6 + [[99]] * 684  # 700: seven are one in a hundred
    found = {r.codes: r.vehicles for r in patterns.sets_of_codes(spark.createDataFrame([(b,) for b in baskets], "codes array<int>")).collect()}
    sets = [",".join(map(str, c)) for k in (2, 3, 4) for c in combinations((7, 14, 21, 38), k)]
    assert found == {s: 10 if s == "7,14" else 7 for s in sets}


def test_level_segments_equal_exhaustive_search():
    rng = np.random.default_rng(2)
    for _ in range(60):
        x = np.repeat(rng.integers(0, 30, 3), 3) + rng.integers(0, 3, 9)
        n = len(x)

        def cost(cuts):
            edges = [0, *cuts, n]
            return sum(((x[a:b] - x[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + 3 * x.mean() * np.log(n) * (len(cuts) + 1)

        every = [c for k in range(n) for c in combinations(range(1, n), k)]
        best = min(every, key=lambda c: (round(cost(c), 6), len(c), c))
        assert [a for a, _ in patterns.level_segments(x)] == [0, *best]


def test_constant_and_planted_levels():
    assert patterns.level_segments(np.zeros(30, int)) == [(0, 29)]
    assert patterns.level_segments(np.repeat([5, 50, 5], 40)) == [(0, 39), (40, 79), (80, 119)]


def test_breaks_cover_every_day_and_ticket(spark, small):
    rows = patterns.precinct_trend_breaks(spark, small).toPandas().sort_values(["violation_precinct", "first_day"])
    assert len(rows) and rows["tickets"].sum() > 0
    assert rows.groupby("violation_precinct")["first_day"].min().nunique() == rows.groupby("violation_precinct")["last_day"].max().nunique() == 1


def test_monthly_totals_do_not_depend_on_the_runs(spark, small):
    raw, lookup = read_inputs(spark, small)
    files = sorted(r[0] for r in raw.select("source_file").distinct().collect())
    totals = monthly.MonthlyTotals(spark, scratch_path(spark, "totals_test"))
    late = F.col("summons_number") % 5 == 0
    early = raw.where(F.col("source_file") <= files[20])
    for part in (early.where(~late), early, early, raw.where(F.col("source_file") > files[20]), raw):
        totals.apply(part, lookup)  # late rows of old files, files applied twice
    whole = monthly.restated_months(monthly.ticket_months(raw, lookup))
    assert sorted(totals.restatements().collect()) == sorted(whole.collect())
    newest = {(r.year, r.month): r for r in sorted(whole.collect())}
    assert {(r.year, r.month): r.tickets for r in totals.current().collect()} == {k: r.tickets for k, r in newest.items()}
