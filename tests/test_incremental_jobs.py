"""Jobs that keep tables: stopping, resuming and repeating them must change nothing."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.ahead import computed_ahead
from tests.builders import at, create_df, squares_deviation, make_quadratic_series
from tests.comparison import assert_same_rows, run_sql
from tests.stops import inject_commit_failure
from tickloom.defaults import REPORT_HOURS, SCHEDULED_HOURS, STATE_CUTOFF
from tickloom.functions.arrival import is_late
from tickloom.functions.times import HOUR, timestamp_literal
from tickloom.operators.grid import Grid
from tickloom.operators.lookup import BROADCAST_BYTES
from tickloom.plans import (
    loads,
    restatement,
    rule_tables,
    saved_state,
    snapshot_table,
    sql,
)
from tickloom.plans.daily_conversion import load_deliveries
from tickloom.plans.hourly_schedule import HourlyScheduler
from tickloom.sources.readers import read_fx, read_snaps, read_table, read_tables
from tickloom.sources.sizes import SMALL_INPUT_BYTES
from tickloom.sources.store import QUARANTINE, RESULTS, TableStore
from tickloom.volatility.hourly import (
    compute_hourly_deviations,
    compute_hourly_mid_windows,
)


def reopen_store(store):
    return TableStore(store.spark, store.folder)


def daily_loads_resume_after_a_stop(spark, folder, store):
    feeds = read_fx(spark, folder)
    load_deliveries(store, *feeds, through=date(2021, 11, 19))
    assert store.notes["finished_loads"] == ["2021-11-19"]
    with pytest.raises(InterruptedError):
        load_deliveries(inject_commit_failure(store, 2), *feeds)

    store = reopen_store(store)
    assert store.notes["finished_loads"] == ["2021-11-19", "2021-11-20"]
    table = load_deliveries(store, *feeds)
    assert_same_rows(table, run_sql(folder, sql.CONVERTED_PRICE_TABLE))
    assert (
        load_deliveries(reopen_store(store), *feeds).inputFiles() == table.inputFiles()
    )

    store.notes["finished_loads"].remove("2021-11-20")
    store.notes["load_sizes"]["2021-11-20"] = 0
    assert_same_rows(load_deliveries(store, *feeds), table)


def hourly_runs_resume_after_a_stop(spark, folder, store):
    snaps = read_snaps(spark, folder)
    with pytest.raises(InterruptedError):
        HourlyScheduler(inject_commit_failure(store, 3)).publish(snaps, SCHEDULED_HOURS)

    schedule = HourlyScheduler(reopen_store(store))
    assert schedule.last_hour == SCHEDULED_HOURS.start + HOUR
    table = schedule.publish(snaps, SCHEDULED_HOURS)
    assert_same_rows(table, run_sql(folder, sql.SCHEDULED_DEVIATIONS))
    assert (
        schedule.publish(snaps.limit(0), SCHEDULED_HOURS).inputFiles()
        == table.inputFiles()
    )
    with pytest.raises(ValueError, match="length=20"):
        HourlyScheduler(reopen_store(store), length=5).publish(snaps, SCHEDULED_HOURS)


def states_chain_without_the_history(spark, folder, store):
    snaps = read_snaps(spark, folder)
    saved_state.save_state(store, snaps.limit(5), STATE_CUTOFF)
    saved_state.save_state(store, snaps, STATE_CUTOFF)
    with pytest.raises(InterruptedError):
        saved_state.save_state(
            inject_commit_failure(reopen_store(store), 1), snaps.limit(5), STATE_CUTOFF
        )

    first = Grid(STATE_CUTOFF, at(42))
    second = Grid(at(43), at(90))
    for hours in (first, first, second):
        newer = snaps.where(F.col("snap_time") >= timestamp_literal(hours.start))
        resumed = saved_state.resume_deviations(reopen_store(store), newer, hours)
        assert_same_rows(resumed, compute_hourly_deviations(snaps, hours))
    with pytest.raises(LookupError):
        saved_state.resume_deviations(store, snaps, Grid(at(1), at(2)))


def corrections_merge_in_any_order_and_any_number_of_times(spark, folder, store):
    snaps, corrections = read_tables(spark, folder, "price_snaps", "snap_corrections")
    snapshot_table.store_snapshots(store, snaps)
    before = snapshot_table.read_snapshots(store)
    with pytest.raises(InterruptedError):
        snapshot_table.merge_corrections(inject_commit_failure(store, 1), corrections)
    store = reopen_store(store)
    assert_same_rows(snapshot_table.read_snapshots(store), before)

    dated = corrections.where("issued_at IS NOT NULL")
    undated = corrections.where("issued_at IS NULL")
    for delivery in (dated, undated, undated):
        snapshot_table.merge_corrections(store, delivery)
    assert_same_rows(
        snapshot_table.read_snapshots(store), run_sql(folder, sql.MERGED_SNAPSHOTS)
    )
    refused = [row.correction_id for row in store.read(QUARANTINE).collect()]
    assert 0 < len(refused) == len(set(refused))


def a_repair_leaves_a_fresh_calculation(spark, folder, store):
    snaps = read_snaps(spark, folder)
    for expects_repairs in (True, False):
        restatement.publish_mid_deviations(
            store, snaps.where(~is_late("snap_time")), REPORT_HOURS
        )
        assert (
            restatement.reprocess_late_snapshots(store, snaps, REPORT_HOURS).isEmpty()
            != expects_repairs
        )
        assert_same_rows(
            store.read(RESULTS), compute_hourly_mid_windows(snaps, REPORT_HOURS)
        )


def a_restatement_leaves_other_securities_alone(spark, folder, store):
    snaps, corrections = read_tables(spark, folder, "price_snaps", "snap_corrections")
    is_corrected = F.col("security_id") == "id_44"
    restatement.publish_mid_deviations(store, snaps, REPORT_HOURS)
    tables = [store.read(RESULTS)]
    for _ in range(2):
        restatement.restate_corrected(
            store, snaps, corrections.where(is_corrected), REPORT_HOURS
        )
        tables.append(store.read(RESULTS))
    published, restated, restated_again = tables
    assert not restated.exceptAll(published).isEmpty()
    assert_same_rows(restated.where(~is_corrected), published.where(~is_corrected))
    assert_same_rows(restated_again, restated)


def rule_changes_apply_once(spark, folder, store):
    rules, changes = read_tables(spark, folder, "fx_rules", "fx_rule_changes")
    updated = rule_tables.update_rules(store, rules, changes, REPORT_HOURS.end)
    refused = store.read(QUARANTINE)
    assert {row.problem for row in refused.collect()} == {"no_key", "unknown_kind"}
    assert_same_rows(
        rule_tables.update_rules(store, updated, changes, REPORT_HOURS.end), updated
    )
    assert_same_rows(store.read(QUARANTINE), refused)
    with pytest.raises(ValueError, match="Repeated ccy_pair"):
        rule_tables.update_rules(store, rules.union(rules), changes, REPORT_HOURS.end)


def only_valid_rule_files_are_stored(spark, folder, store):
    lines = read_table(spark, folder, "fx_rule_lines")
    loads.load_rule_lines(store, lines)
    assert [
        row.file_name for row in store.read(loads.DELIVERED_RULES_TABLE).collect()
    ] == ["good"] * 3
    repeats = store.read(QUARANTINE).where("file_name = 'repeat'")
    assert repeats.select("status", "line_text").collect() == [
        ("repeated", "AAAORV,false,")
    ]

    loads.load_rule_lines(store, lines.where("file_name = 'repeat' AND line_no < 4"))
    assert store.read(loads.DELIVERED_RULES_TABLE).count() == 3 + 2
    assert {row.file_name for row in store.read(QUARANTINE).collect()} == {"bad"}


def a_text_feed_loads_once(spark, folder, store):
    feed = read_table(spark, folder, "fx_text_prices")
    assert loads.load_text_feed(store, feed) == loads.load_text_feed(store, feed) == 26
    assert store.read(loads.TYPED_PRICES_TABLE).count() == feed.count() - 26
    assert store.read(QUARANTINE).where("ts_text = '2021-02-29'").count() == 2


def an_open_day_is_loaded_again_as_it_grows(spark, folder, store):
    rules = create_df(spark, "fx_rules", [("AB", True, 10.0)])
    prices = [(hour, at(hour), "AB", 10.0, at(hour)) for hour in (1, 5, 25)]
    spots = [
        (at(hour), "AB", float(hour), at(arrival))
        for hour, arrival in ((1, 1), (5, 23))
    ]
    for price_count, spot_count in ((1, 1), (3, 1), (3, 2)):
        feeds = create_df(spark, "fx_prices", prices[:price_count]), rules
        table = load_deliveries(
            store, *feeds, create_df(spark, "fx_spots", spots[:spot_count])
        )
    assert sorted(table.select("price_id", "new_price").collect()) == [
        (1, 2),
        (5, 6),
        (25, None),
    ]
    assert store.read("spots").count() == 2


def a_backlog_may_lack_a_feed_on_some_days_and_resend_a_price(spark, folder, store):
    rules = create_df(spark, "fx_rules", [("AB", True, 10.0)])
    sent = (1, 10.0, 1), (2, 10.0, 1), (2, 50.0, 49)
    prices = [
        (price_id, at(1), "AB", price, at(arrival)) for price_id, price, arrival in sent
    ]
    spots = create_df(spark, "fx_spots", [(at(1), "AB", 2.0, at(25))])
    table = load_deliveries(store, create_df(spark, "fx_prices", prices), rules, spots)
    assert sorted(table.select("price_id", "new_price").collect()) == [
        (1, 3.0),
        (2, 7.0),
    ]


def create_partitioned_table(store, table, rows, time, column):
    """A table stored by the days of a time, and a way to make its files of one day unreadable."""
    home = f"{store.folder}-source"
    dated = create_df(store.spark, table, rows).withColumn(
        column, F.col(time).cast("date")
    )
    dated.coalesce(1).write.partitionBy(column).parquet(f"{home}/{table}.parquet")

    def spoil(day):
        (file,) = Path(home).glob(f"{table}.parquet/*={day}/part-*")
        file.write_bytes(bytes(file.stat().st_size))

    return read_table(store.spark, home, table, with_days=True), spoil


def an_hourly_run_without_late_rows_opens_no_older_file(spark, folder, store):
    rows = make_quadratic_series({"a": range(-30, 4)})
    sent_ahead = (*rows.pop()[:-1], at(-20))
    snaps, spoil = create_partitioned_table(
        store, "price_snaps", [*rows, sent_ahead], "received_at", "received_date"
    )
    HourlyScheduler(store).publish(snaps, Grid(at(1), at(1)))
    spoil("2021-11-19")
    for hour in (2, 3):
        table = HourlyScheduler(store).publish(snaps, Grid(at(1), at(hour)))
    published = [row.bid_stdev for row in sorted(table.collect())]
    assert published == pytest.approx([squares_deviation(hour) for hour in (1, 2, 3)])


def make_late_arriving_series(completed_at, broken_at):
    """Hours -30 to 3 of two securities. A late row fills the gap of one, and breaks the other."""
    rows = make_quadratic_series(
        {"completed": range(-30, 4), "broken": [*range(-30, 4), -5.5]}
    )
    arrivals = {
        ("completed", at(-5)): at(completed_at),
        ("broken", at(-5.5)): at(broken_at),
    }
    return [(*row[:-1], arrivals.get(row[1:3], row[-1])) for row in rows]


def assert_window_ends(table, **expected):
    for security, ends in expected.items():
        rows = sorted(table.where(F.col("security_id") == security).collect())
        assert [row.bid_stdev for row in rows] == pytest.approx(
            [*map(squares_deviation, ends)]
        )


def late_rows_of_the_open_days_open_no_older_file(spark, folder, store):
    rows = make_late_arriving_series(2, 3)
    snaps, spoil = create_partitioned_table(
        store, "price_snaps", rows, "received_at", "received_date"
    )
    HourlyScheduler(store).publish(snaps, Grid(at(1), at(1)))
    spoil("2021-11-19")
    table = HourlyScheduler(store).publish(snaps, Grid(at(1), at(3)))
    assert_window_ends(table, completed=[-6, 2, 3], broken=[1, 2, -6])


def late_rows_of_settled_days_still_count(spark, folder, store):
    snaps = create_df(spark, "price_snaps", make_late_arriving_series(24, 25))
    for open_days in (0, 1, 2):
        own = TableStore(spark, f"{store.folder}/{open_days}")
        for hours in (Grid(at(23), at(25)), Grid(at(99), at(99))):
            table = HourlyScheduler(own, open_days=open_days).publish(snaps, hours)
        assert_window_ends(table, completed=[-6, 3, 3, 3], broken=[3, 3, -6, -6])


def resuming_opens_no_older_file(spark, folder, store):
    rows = make_quadratic_series({"a": range(-30, 4)})
    snaps, spoil = create_partitioned_table(
        store, "price_snaps", rows, "snap_time", "snap_date"
    )
    saved_state.save_state(store, snaps, at(2))
    spoil("2021-11-19")
    (row,) = saved_state.resume_deviations(store, snaps, Grid(at(2), at(2))).collect()
    assert row.bid_stdev == pytest.approx(squares_deviation(2))


def a_daily_load_opens_no_older_file_and_converts_only_prices_in_reach(
    spark, folder, store
):
    rows = {
        "fx_prices": [(hour, at(hour), "AB", 10.0, at(hour)) for hour in (1, 9, 25)],
        "fx_spots": [
            (at(hour), "AB", 2.0, at(arrival)) for hour, arrival in ((9, 9), (1, 26))
        ],
    }
    (prices, spoil_prices), (spots, spoil_spots) = (
        create_partitioned_table(
            store, table, rows[table], "received_at", "received_date"
        )
        for table in rows
    )
    for day, factor in ((20, 10.0), (21, 1.0)):
        rules = create_df(spark, "fx_rules", [("AB", True, factor)])
        table = load_deliveries(
            store, prices, rules, spots, through=date(2021, 11, day)
        )
        spoil_prices("2021-11-20")
        spoil_spots("2021-11-20")
    assert dict(table.select("price_id", "new_price").collect()) == {
        1: 12.0,
        9: 3.0,
        25: None,
    }


def a_repair_too_large_to_broadcast_keeps_earlier_restatements(spark, folder, store):
    spark = spark.newSession()
    spark.conf.set(SMALL_INPUT_BYTES, -1)
    spark.conf.set(BROADCAST_BYTES, 0)
    store = TableStore(spark, store.folder)
    hours = Grid(at(0), at(0))
    rows = make_quadratic_series({"corrected": range(-19, 1), "late": range(-19, 1)})
    snaps = create_df(spark, "price_snaps", [*rows[:-1], (*rows[-1][:-1], at(9))])
    withdrawal = [(1, "corrected", at(0), "delete", None, None, None, at(1), None)]
    restatement.publish_mid_deviations(store, snaps.where(~is_late("snap_time")), hours)
    restatement.restate_corrected(
        store, snaps, create_df(spark, "snap_corrections", withdrawal), hours
    )
    restatement.reprocess_late_snapshots(store, snaps, hours)
    published = dict(store.read(RESULTS).select("security_id", "mid_stdev").collect())
    assert published == {
        "corrected": None,
        "late": pytest.approx(2 * squares_deviation(0)),
    }


def rule_changes_apply_one_by_one_in_any_order(spark, folder, store):
    changes = [
        (1, "AB", at(5), "upsert", True, 200.0),
        (2, "CD", at(4), "delete", None, None),
        (3, "AB", at(0), "upsert", True, 100.0),
        (4, "CD", at(3), "upsert", False, None),
    ]
    for number, order in enumerate([changes, Random(1).sample(changes, 4)]):
        own = TableStore(spark, f"{store.folder}/{number}")
        rules = create_df(spark, "fx_rules", [("AB", True, 1.0), ("CD", True, 1.0)])
        for change in order:
            delivery = create_df(spark, "fx_rule_changes", [change])
            rules = rule_tables.update_rules(own, rules, delivery, at(9))
        assert rules.collect() == [("AB", True, 200.0, 1)]


def a_resent_entry_exists_once_across_table_and_quarantine(spark, folder, store):
    deliveries = [
        {1: "2021-11-20", 2: "pending", 3: "2021-11-22", 4: "2021-11-20", 5: None},
        {1: "2021-11-21", 2: "2021-11-21", 3: "pending", 5: "2021-11-21"},
    ]
    for texts in deliveries:
        rows = [(entry, text, "AB", 1.0) for entry, text in texts.items()]
        loads.load_text_feed(store, create_df(spark, "fx_text_prices", rows))
    typed = sorted(row[:2] for row in store.read(loads.TYPED_PRICES_TABLE).collect())
    assert typed == [(1, at(24)), (2, at(24)), (4, at(0)), (5, at(24))]
    assert [row.entry_id for row in store.read(QUARANTINE).collect()] == [3]


SCENARIOS = [
    daily_loads_resume_after_a_stop,
    hourly_runs_resume_after_a_stop,
    states_chain_without_the_history,
    corrections_merge_in_any_order_and_any_number_of_times,
    a_repair_leaves_a_fresh_calculation,
    a_restatement_leaves_other_securities_alone,
    rule_changes_apply_once,
    only_valid_rule_files_are_stored,
    a_text_feed_loads_once,
    an_open_day_is_loaded_again_as_it_grows,
    a_backlog_may_lack_a_feed_on_some_days_and_resend_a_price,
    an_hourly_run_without_late_rows_opens_no_older_file,
    late_rows_of_the_open_days_open_no_older_file,
    late_rows_of_settled_days_still_count,
    resuming_opens_no_older_file,
    a_daily_load_opens_no_older_file_and_converts_only_prices_in_reach,
    a_repair_too_large_to_broadcast_keeps_earlier_restatements,
    rule_changes_apply_one_by_one_in_any_order,
    a_resent_entry_exists_once_across_table_and_quarantine,
]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward_folder, tmp_path_factory):
    root = tmp_path_factory.mktemp("stores")

    def play(scenario):
        scenario(spark, awkward_folder, TableStore(spark, root / scenario.__name__))

    with computed_ahead(request, play) as results:
        yield results


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_scenario(request, outcomes, scenario):
    outcomes[request.node.name].result()
