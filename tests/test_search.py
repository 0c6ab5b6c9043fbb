"""Job-search, history, privacy and order-statistic operators against worked examples and plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from tracerlens import codebook as cb
from tracerlens.functions import typed_months
from tracerlens.operators import privacy, quality, search, selection


@pytest.mark.parametrize("text,months", [
    ("1/2 tahun, seblum lulus", 6), ("1.3 tahun", 15.6), ("0,8 = 8 bulan", 8), ("1tahun", 12), ("1 tahun 6 bulan", 18), ("2,5", 2.5), ("-", None),
    (None, None), ("", None), (" 3\t", 3), ("1/0 tahun", None), ("1/0", None), ("2 TAHUN 1/2 Bulan lagi", 24.5), ("1 tahun, 6 bulan", 12),
    ("tahun 2020 2 bulan", 2), ("3 minggu", None), ("6 bulan 1 tahun", 6), ("1.5.2", None), ("١ bulan", None)])
def test_typed_months(spark, text, months):
    found = spark.createDataFrame([(text,)], "t string").select(typed_months("t")).first()[0]
    assert found == (None if months is None else pytest.approx(months))


@pytest.mark.parametrize("seed", range(4))
def test_order_statistics_at_any_size(spark, seed):
    """Few rows may be read at once, so all but the last steps are taken by counting."""
    rnd = random.Random(seed)
    kind = [lambda: rnd.random(), lambda: float(rnd.randrange(5)), lambda: rnd.choice([0.0, 1e300, -1e-300, rnd.gauss(0, 1)]), lambda: 7.0][seed]
    values = [kind() for _ in range(20_000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double").repartition(7)
    ranks = [0, 1, 4_999, 5_000, 10_000, 15_000, 19_999]
    want = sorted(values)
    assert selection.order_statistics(df, "x", ranks, len(values), most_rows=3) == {r: want[r] for r in ranks}


def test_summary_of_few_values(spark):
    row = lambda values: tuple(quality.numeric_summary(spark.createDataFrame([(v,) for v in values], "x double"), "x").first())
    assert row([]) == row([None]) == (0, None, None, None, None, None, None, None)
    assert row([4.0]) == (1, 4.0, None, 4.0, 4.0, 4.0, 4.0, 4.0)
    assert row([1.0, 2.0, None, 4.0])[4:7] == (1.5, 2.0, 3.0)


def test_wide_summary_needs_no_large_task(spark, sf001):
    """Nearly every wait in the register is distinct; counting must give what sorting gives."""
    waits = spark.read.parquet(f"{sf001}/placements.parquet").selectExpr("timestampdiff(SECOND, graduated_at, started_at) / 1.0 AS x")
    small, all_at_once = (quality.numeric_summary(waits, "x", n).first() for n in (10, 10**9))
    assert small == all_at_once


def test_channels_and_funnel_of_nothing(spark):
    cleaned = spark.createDataFrame([], "department string, search_channels string, status string, wait_months string, "
                                        "n_applied string, n_replied string, n_interviews string")
    assert {tuple(r)[1:] for r in search.channel_outcomes(cleaned).collect()} == {(0, None, None, None)}
    assert search.channel_outcomes(cleaned).count() == len(cb.SEARCH_CHANNELS)
    assert [tuple(r) for r in search.application_funnel(cleaned).collect()] == [(None, True, 0, 0.0, 0.0, 0.0, None, None)]


def test_overlapping_channels(spark):
    """Made-up answers: a channel with commas, one chosen twice, one unknown."""
    both = f"{cb.SEARCH_CHANNELS[0]}, {cb.SEARCH_CHANNELS[5]}, {cb.SEARCH_CHANNELS[5]}"
    rows = [(both, cb.EMPLOYED, "4"), (cb.SEARCH_CHANNELS[5], "Mencari kerja", "9"), ("lainnya", cb.EMPLOYED, "1"), (None, cb.EMPLOYED, "2")]
    found = {r.channel: tuple(r)[1:] for r in search.channel_outcomes(
        spark.createDataFrame(rows, "search_channels string, status string, wait_months string")).collect()}
    assert found[cb.SEARCH_CHANNELS[5]] == (2, pytest.approx(200 / 3), 50.0, 4.0)
    assert found[cb.SEARCH_CHANNELS[0]] == (1, pytest.approx(100 / 3), 100.0, 4.0)
    assert found["Lainnya"] == (0, 0.0, None, None)


def test_transitions_with_equal_times(spark):
    """Rows of one time follow each other by falling id, so the smallest id is the newest."""
    t = lambda day: dt.datetime(2024, 1, day)
    rows = [(5, "a", "seeking", t(1)), (4, "a", " employed", t(1)), (1, "a", "employed\t", t(4)), (2, "b", "seeking", t(1)), (3, "b", "employed", t(2)),
            (6, None, "seeking", t(1)), (7, "b", None, t(3)), (8, "b", "seeking", None), (9, "3200000000", "seeking", t(1)), (10, "3200000000", "employed", t(2))]
    found = search.status_transitions(spark.createDataFrame(rows, "response_id long, student_id string, status string, ts timestamp_ntz"))
    assert sorted(map(tuple, found.collect())) == [("employed", "employed", 1, 1, 100.0, 3.0), ("seeking", "employed", 2, 2, 100.0, 0.5)]


def test_everyone_started_gives_the_share_with_longer_waits(spark):
    start = dt.datetime(2020, 2, 29)
    waits = [0, 5, 5, 86_399, 86_400, 86_401, 3_000_000]
    rows = [(start, start + dt.timedelta(seconds=w)) for w in waits] + [(start, start - dt.timedelta(days=3)), (None, start)]
    found = search.time_to_first_job(spark.createDataFrame(rows, "graduated_at timestamp_ntz, started_at timestamp_ntz")).collect()
    for cohort in (2020, None):
        got = {r.wait: r.searching for r in found if r.cohort == cohort}
        assert got == {w: pytest.approx(sum(x > w for x in [0, *waits]) / 8) for w in waits}
    assert search.time_to_first_job(spark.createDataFrame([], "graduated_at timestamp_ntz, started_at timestamp_ntz")).count() == 0


def release(rows, k):
    """Rounds over single rows: ``rows`` maps an id to its six values."""
    left, out = dict(rows), {}
    for r in range(7):
        groups = defaultdict(list)
        for i, values in left.items():
            groups[values[:6 - r]].append(i)
        for shown, ids in groups.items():
            if len(ids) >= k:
                out |= {i: (*shown, *[None] * r, r) for i in ids}
                for i in ids:
                    del left[i]
    return out


@pytest.mark.parametrize("k,n", [(1, 60), (3, 200), (5, 200), (5, 4), (5, 0)])
def test_shareable_rows(spark, k, n):
    rnd = random.Random(k)
    rows = {i: tuple(rnd.choice([None, "a", "a", "a", f"b{c}"]) for c in range(6)) for i in range(n)}
    padded = [(i, *[f" {v} " if v and i % 2 else v for v in values], "x") for i, values in rows.items()]
    cleaned = spark.createDataFrame(padded, "response_id long, " + ", ".join(f"{c} string" for c in privacy.IDENTIFYING) + ", status string")
    found = privacy.shareable(cleaned, k)
    assert found.columns == [*cleaned.columns, "withheld"]
    got = {r[0]: (*r[1:7], r.withheld) for r in found.collect()}
    assert got == release(rows, k)
    assert all(size >= k for size in Counter(got.values()).values())
    risky = privacy.small_groups(cleaned, k).collect()
    assert sum(r.n for r in risky) == sum(size for size in Counter(rows.values()).values() if size < k)


def test_stored_sketches_stand_for_their_batches(spark):
    """Made-up answers in two batches that share some values; one column is empty, one has an empty text."""
    batches = [spark.range(lo, hi).selectExpr("id", "cast(id as string) a", "cast(id % 90 as string) b", "if(id % 2 = 0, '', 'x') c", "cast(null as string) d")
               for lo, hi in ((0, 6_000), (4_000, 10_000))]
    sketches = [quality.distinct_sketches(b) for b in batches]
    found = dict(map(tuple, quality.distinct_estimates(sketches[0].union(sketches[1])).collect()))
    assert abs(found.pop("a") - 10_000) < 500 and found == {"b": 90, "c": 2, "d": 0}
    assert dict(map(tuple, quality.approx_distinct(batches[0].limit(0)).collect())) == dict.fromkeys("abcd", 0)
