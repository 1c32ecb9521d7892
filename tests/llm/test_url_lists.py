import random
from datetime import date, datetime, timedelta

from fairweather.llm.url_lists import flag_blocked_captures, build_validity_intervals
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import collect_by_id, uses_python_udf, with_clashing_columns

ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, listed_on date, expires_on date"
)
CAPTURE_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"


def day(offset: int) -> date:
    return date(2025, 1, 1) + timedelta(offset)


def end_of_day(offset: int) -> datetime:
    return datetime(2025, 1, 1, 23, 59) + timedelta(offset)


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("spam", "https://A.test./", "block", day(0), None),
        ("spam", "a.test", "remove", day(10), None),
        ("spam", "a.test", "remove", day(20), None),
        ("spam", "a.test", "block", day(20), day(25)),
        ("spam", "a.test", "allow", day(30), None),
        ("spam", "a.test", "allow", day(30), day(31)),
        (None, "a.test/x//y?z", "block", day(5), None),
        ("spam", "b.test", "block", day(9), day(9)),
        ("spam", "b.test", "block", None, None),
        ("spam", "b.test", None, day(1), None),
        ("spam", None, "block", day(1), None),
    ]
    intervals_df = build_validity_intervals(
        spark.createDataFrame(entries * 2, ENTRY_SCHEMA)
    )
    assert collect_sorted_rows(
        intervals_df, "valid_from", "valid_to", "list_name", "scope", "action"
    ) == [
        (day(0), day(10), "spam", "a.test", "block"),
        (day(5), None, None, "a.test/x/y", "block"),
        (day(20), day(25), "spam", "a.test", "block"),
        (day(30), None, "spam", "a.test", "allow"),
    ]


def test_blocked_flags_match_point_in_time_replay(spark):
    rng = random.Random(6)
    hosts = ["a.test", "m.a.test", "ma.test", "b.test"]
    paths = ["", "/x", "/x/y", "/xy"]
    actions = ["remove", "allow", "block"]
    entries = [
        (
            rng.choice("pq"),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(actions),
            day(start),
            end,
        )
        for start in range(-20, 120)
        for end in [rng.choice([None, day(start + 15)])]
    ]
    captures = [
        (host, path, rng.randrange(100))
        for host in hosts
        for path in paths
        for _ in range(30)
    ]
    rows = [
        (n, f"http://me@{host.upper()}:80{path}?q=/x", end_of_day(fetch_day))
        for n, (host, path, fetch_day) in enumerate(captures)
    ]
    flagged_df = flag_blocked_captures(
        spark.createDataFrame(rows, CAPTURE_SCHEMA),
        spark.createDataFrame(entries, ENTRY_SCHEMA),
    )
    results = collect_by_id(flagged_df, "page_id")

    for page_id, (host, path, fetch_day) in enumerate(captures):
        latest_entries = {
            entry[:2]: entry for entry in entries if entry[3] <= day(fetch_day)
        }
        matches = [
            (
                pattern.count("."),
                pattern.count("/"),
                action == "block",
                start,
                list_name,
                pattern,
            )
            for list_name, pattern, action, start, end in latest_entries.values()
            if action != "remove"
            and day(fetch_day) < (end or date.max)
            and f".{pattern}/" in f".{host}{path}/"
        ]
        entry = results[page_id].entry
        actual = entry and (
            results[page_id].blocked,
            entry.valid_from,
            entry.list_name,
            entry.scope,
        )
        assert actual == (max(matches)[2:] if matches else None)
    assert not uses_python_udf(flagged_df)


def test_handles_edge_case_rows(spark):
    long_url = "http://" + "w." * 5000 + "a.test" + "/p" * 5000
    rows = [
        (1, None, end_of_day(1)),
        (2, "", end_of_day(1)),
        (3, "a.test", None),
        (4, "::/", end_of_day(1)),
    ]
    rows += [(5, long_url, end_of_day(1))] + [
        (None, "a.test", datetime(9999, 1, 1))
    ] * 2
    captures_df = with_clashing_columns(spark.createDataFrame(rows, CAPTURE_SCHEMA))
    entries_df = spark.createDataFrame(
        [("spam", "a.test", "block", day(0), None)], ENTRY_SCHEMA
    )
    assert collect_sorted_rows(
        flag_blocked_captures(captures_df, entries_df), "page_id", "blocked"
    ) == [
        (1, False),
        (2, False),
        (3, False),
        (4, False),
        (5, True),
        (None, True),
        (None, True),
    ]
    unmatched_df = flag_blocked_captures(
        captures_df, spark.createDataFrame([], ENTRY_SCHEMA)
    )
    assert collect_sorted_rows(unmatched_df, "blocked", "key") == [(False, "extra")] * 7
    assert flag_blocked_captures(
        spark.createDataFrame([], CAPTURE_SCHEMA), entries_df
    ).isEmpty()
