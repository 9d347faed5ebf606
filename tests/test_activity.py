"""Account activity jobs against plain loops, over made-up records and any cut into batches."""

import datetime as dt
import json
import random
from collections import Counter

import pytest

from rivulet.operators.activity import accepted, activities, rejected
from rivulet.plans.activity import (
    account_retention,
    account_sessions,
    daily_account_spend,
    refund_chains,
    silent_accounts,
)
from rivulet.plans.counts import busiest_keys
from rivulet.sources.topics import RECORD_SCHEMA
from tests.helpers import BASE, rows


def record(offset, seconds, account="a", action="view", amount=None, value=None, partition=0):
    if value is None:
        value = json.dumps({"account": account, "action": action, "amount": amount}).encode()
    return (None, value, "app.activity", partition, offset, BASE + dt.timedelta(seconds=seconds), 0)


def made_up_records(seed=3):
    """Made-up activity: a busy account, pauses of exactly the gap, odd payloads and repeats."""
    rng = random.Random(seed)
    out, clock = [], dict.fromkeys("abcd", 0)
    for k in range(300):
        account = rng.choice("aaabcd")
        clock[account] += rng.choice([0, 60, 1799.999999, 1800, 4000])
        action = rng.choice(["purchase", "PURCHASE", "refund", "view"])
        out.append(record(k, clock[account], account, action, rng.choice([None, 2, 3.5])))
    odd = [b"", b"{", b"[1]", b'{"account": "a", "act', b'{"account": 5, "action": "view"}', b'{"account": "\xff", "action": "view"}']
    odd += [b'{"account": null, "action": "view"}', b'{"account": "a", "action": "purchase", "amount": "9"}', None]
    out += [(None, v, "app.activity", 1, k, BASE, 0) for k, v in enumerate(odd)]
    out += out[::7]
    out.append((None, b"1", "rate.ticks", 0, 0, BASE, 1))
    rng.shuffle(out)
    return out


def usable(records):
    """``(time, account, action, amount)`` of each different record with a usable payload."""
    found = {}
    for _, value, topic, partition, offset, time, _ in records:
        try:
            body = json.loads(value.decode()) if topic == "app.activity" and value else None
        except ValueError:
            continue
        if isinstance(body, dict) and isinstance(body["account"], str) and isinstance(body["action"], str):
            amount = body.get("amount")
            amount = amount if isinstance(amount, (int, float)) else None
            found[partition, offset] = (time.replace(tzinfo=None), body["account"], body["action"].lower(), amount)
    return [found[k] for k in sorted(found, key=lambda k: (found[k][0], k))]


def test_unusable_records_are_kept_as_received(spark):
    records = [r for r in made_up_records() if r[2] == "app.activity"]
    split = activities(spark.createDataFrame(records, RECORD_SCHEMA))
    assert accepted(split).dropDuplicates(["partition", "offset"]).count() == len(usable(records))
    left = rejected(split)
    assert left.columns == spark.createDataFrame([], RECORD_SCHEMA).columns
    assert left.count() + accepted(split).count() == len(records)
    assert {r.offset for r in left.collect()} == {0, 1, 2, 3, 4, 5, 6, 8}


@pytest.mark.parametrize("slices", [1, 2, 5])
def test_visits_do_not_depend_on_the_cut(spark, scratch, slices):
    records = made_up_records()
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(f"{scratch}/topic_records.parquet")
    want = []
    for account in "abcd":
        last = None
        for time, _, action, _ in (r for r in usable(records) if r[1] == account):
            if last is None or time - last >= dt.timedelta(minutes=30):
                want.append([account, time, time, 0, 0])
            visit, last = want[-1], time
            visit[2], visit[3], visit[4] = time, visit[3] + 1, visit[4] + (action == "purchase")
    got = account_sessions(spark, scratch, slices=slices)
    assert rows(got) == sorted(map(tuple, want), key=repr)


def daily(records):
    days = {}
    for time, account, action, amount in usable(records):
        day = days.setdefault((account, time.date()), [0, 0.0, 0.0])
        day[0] += 1
        day[1] += (amount or 0) * (action == "purchase")
        day[2] += (amount or 0) * (action == "refund")
    return sorted(((*k, *v) for k, v in days.items()), key=repr)


def test_totals_go_on_from_session_to_session(spark, scratch):
    records = made_up_records()
    table, folder = f"{scratch}/topic_records.parquet", f"{scratch}/run"
    for end in (100, 100, len(records)):  # the second session finds nothing new
        new = records[:100] if end == 100 else records[100:]
        if end > 100 or not rows_in(spark, table):
            spark.createDataFrame(new, RECORD_SCHEMA).coalesce(2).write.mode("append").parquet(table)
        totals = daily_account_spend(spark, scratch, folder=folder)
        assert rows(totals) == daily(records[:end])
    batches = spark.read.parquet(f"{folder}/tables/daily_account_spend").select("batch").distinct().count()
    assert batches == 2
    assert rows(daily_account_spend(spark, scratch)) == daily(records)


def rows_in(spark, table):
    try:
        return spark.read.parquet(table).count()
    except Exception:
        return 0


@pytest.mark.parametrize("slices", [1, 3])
def test_silences_and_refunds_do_not_depend_on_the_cut(spark, scratch, slices):
    records = made_up_records(slices)
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(f"{scratch}/topic_records.parquet")
    limit = dt.timedelta(seconds=4000)  # one of the made-up pauses is exactly as long
    until = max(r[5] for r in records if r[2] == "app.activity").replace(tzinfo=None)
    quiet, chains = [], []
    for account in "abcd":
        own = [r for r in usable(records) if r[1] == account]
        times = [r[0] for r in own]
        for time, later in zip(times, [*times[1:], None]):
            if (later or until) - time > limit:
                quiet.append((account, time, later))
        spent = [r for r in own if r[2] in ("purchase", "refund")]
        for (bought, _, one, paid), (back, _, two, amount) in zip(spent, spent[1:]):
            if (one, two) == ("purchase", "refund") and back - bought <= limit:
                chains.append((account, bought, back, paid, amount))
    assert rows(silent_accounts(spark, scratch, limit="4000 seconds", slices=slices)) == sorted(quiet, key=repr)
    got = refund_chains(spark, scratch, limit="4000 seconds", slices=slices)
    assert rows(got.drop("partition", "offset")) == sorted(chains, key=repr)


def test_refunds_of_many_accounts_share_few_groups(spark, scratch):
    """Made-up accounts that each buy something and get it back a minute later."""
    data = [record(2 * k + n, k + 60 * n, f"a{k}", action) for k in range(3000) for n, action in enumerate(["purchase", "refund"])]
    spark.createDataFrame(data, RECORD_SCHEMA).write.parquet(f"{scratch}/topic_records.parquet")
    chains = refund_chains(spark, scratch, folder=f"{scratch}/run")
    assert {(r.account, r.offset) for r in chains.collect()} == {(f"a{k}", 2 * k + 1) for k in range(3000)}
    state = spark.read.format("statestore").load(f"{scratch}/run/checkpoints/refund_chains")
    assert 0 < state.count() <= 512


def test_returning_accounts(spark, scratch):
    records = made_up_records()
    spark.createDataFrame(records, RECORD_SCHEMA).write.parquet(f"{scratch}/topic_records.parquet")
    days = {(account, time.date()) for time, account, _, _ in usable(records)}
    first = {a: min(d for b, d in days if a == b) for a in "abcd"}
    want = Counter((first[a], (d - first[a]).days) for a, d in days)
    assert rows(account_retention(spark, scratch)) == sorted(((*k, n) for k, n in want.items()), key=repr)


def test_every_busy_key_is_found_and_counted_within_the_error(spark, scratch):
    """Made-up keys: a few busy ones among tens of thousands that come once or twice."""
    rng = random.Random(2)
    keys = [b"busy%d" % k for k in range(5) for _ in range(400 * (k + 1))]
    keys += [b"rare%d" % rng.randint(0, 60_000) for _ in range(50_000)] + [None] * 9000
    rng.shuffle(keys)
    data = [(k, None, "t", 0, n, BASE, 0) for n, k in enumerate(keys)]
    spark.createDataFrame(data, RECORD_SCHEMA).repartition(6).write.parquet(f"{scratch}/topic_records.parquet")
    true, total = Counter(k for k in keys if k), sum(k is not None for k in keys)
    got = {bytes(r.key): r for r in busiest_keys(spark, scratch, share=0.02, error=0.005).collect()}
    assert {k for k, n in true.items() if n >= 0.02 * total} <= set(got)
    for key, row in got.items():
        assert row.total == total and true[key] >= 0.015 * total
        assert abs(row.records - true[key]) <= 0.005 * total
