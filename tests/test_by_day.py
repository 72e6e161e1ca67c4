"""Quotes dealt out by day once serve every comparison between bases."""

from ratehouse.operators import graph, landing
from ratehouse.operators.snapshots import judge_snapshots, loaded_by_day, parse_snapshots, snapshot_quotes
from tests import golden
from tests.test_schedule import stored


def moves(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def quotes_by_day(spark):
    return snapshot_quotes(loaded_by_day(parse_snapshots(golden.landed(spark)), stored(spark)[0]), 0)


def test_loaded_by_day_are_those_that_judging_loads(spark):
    parsed, dim = parse_snapshots(golden.landed(spark).union(golden.landed(spark))), stored(spark)[0]
    want = judge_snapshots(parsed.dropDuplicates(["snapshot_id"]), dim).where("status = 'loaded'")
    ids = lambda df: sorted(r.snapshot_id for r in df.select("snapshot_id").collect())
    assert ids(loaded_by_day(parsed, dim)) == ids(want) != []


def test_bases_are_compared_where_their_quotes_are(spark):
    # Once for the other bases and once for the reference.
    assert moves(landing.cross_base_consistency(quotes_by_day(spark))) == 2


def test_round_trips_are_walked_where_the_quotes_of_their_day_are(spark):
    assert moves(graph.arbitrage_cycles(quotes_by_day(spark))) == 1
