import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from airledger.llm.url_filters import ACTIONS, flag_blocked_captures, validity_intervals
from tests.support import sort_nulls_first, to_sorted_tuples

CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
FILTER_ENTRIES_SCHEMA = "pattern string, action string, listed_on date"


def day(day_of_month):
    return date(2024, 1, day_of_month)


def test_builds_validity_intervals_from_filter_entries(frame):
    entries = [
        ("a.test", "block", day(1)),
        ("HTTP://A.test./", "block", day(3)),
        ("a.test", "remove", day(5)),
        ("a.test", "allow", day(8)),
        ("a.test", "block", day(8)),
        ("a.test", "block", day(8)),
        ("a.test", "review", day(9)),
        ("a.test", None, day(9)),
        ("a.test", "allow", None),
        (None, "block", day(1)),
        ("", "block", day(1)),
        ("b.test", "remove", day(1)),
    ]
    assert to_sorted_tuples(
        validity_intervals(frame(FILTER_ENTRIES_SCHEMA, entries))
    ) == [
        ("a.test", "block", day(1), day(5)),
        ("a.test", "block", day(8), None),
    ]


def test_blocked_flags_match_brute_force_with_salting(frame, as_if_large):
    rng = random.Random(2)

    def generate_host_and_path(depth):
        host_labels = [*rng.choices("ab", k=rng.randrange(depth)), "test"]
        return ".".join(host_labels), "".join(
            rng.choices(["/x", "/xy"], k=rng.randrange(depth))
        )

    entries = [
        (generate_host_and_path(3), rng.choice(ACTIONS), day(rng.randrange(2, 12)))
        for _ in range(60)
    ]
    fetch_times = [
        datetime(2024, 1, 1) + timedelta(hours=12 * rng.randrange(26))
        for _ in range(400)
    ]
    captures = [
        (k, generate_host_and_path(5), fetched_at)
        for k, fetched_at in enumerate(fetch_times)
    ]

    def is_blocked(host, path, fetched_at):
        actions_by_specificity = {}
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[2], ACTIONS.index(entry[1]))
        )
        for pattern, action, listed_on in sorted_entries:
            domain, path_prefix = pattern
            is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{path_prefix}/"
            )
            if is_match and listed_on <= fetched_at.date():
                actions_by_specificity[tuple(map(len, pattern))] = action
        active_actions = [
            action
            for _, action in sorted(actions_by_specificity.items())
            if action != "remove"
        ]
        return active_actions[-1:] == ["block"]

    flagged_df = flag_blocked_captures(
        frame(
            CAPTURES_SCHEMA,
            [
                (k, f"https://{host}{path}?q=/x#y", fetched_at)
                for k, (host, path), fetched_at in captures
            ],
        ),
        frame(
            FILTER_ENTRIES_SCHEMA,
            [("".join(pattern), *rest) for pattern, *rest in entries],
        ),
    )
    expected = [
        (k, is_blocked(*url_parts, fetched_at)) for k, url_parts, fetched_at in captures
    ]
    assert to_sorted_tuples(flagged_df, "page_id", "blocked") == expected
    assert 20 < sum(blocked for _, blocked in expected) < 380


def test_preserves_rows_and_columns_for_edge_case_captures(frame):
    noon = datetime(2024, 1, 2, 12)
    # The username and password are dummy credentials.
    blocked_urls = [
        " HTTPS://me:pw@WWW.Bad.test.:8080/a",
        "bad.test:80",
        f"//{'x.' * 5000}bad.test{'/y' * 5000}",
    ]
    allowed_urls = [
        None,
        "",
        "::",
        "http://notbad.test",
        "http://bad.test@good.test",
        "http://[::1]/bad.test",
    ]
    rows = [
        *((None, url, noon) for url in [*blocked_urls, *allowed_urls] * 2),
        (1, "http://bad.test", None),
    ]
    captures_df = frame(CAPTURES_SCHEMA, rows).withColumns(
        {name: F.lit(7) for name in ("day", "capture", "blocked")}
    )
    entries_df = frame(
        FILTER_ENTRIES_SCHEMA, [("bad.test", "block", day(2))]
    ).withColumn("valid_from", F.lit(7))
    flagged_df = flag_blocked_captures(captures_df, entries_df)
    assert flagged_df.columns == [
        *captures_df.columns,
        "pattern",
        "valid_from",
        "valid_to",
    ]
    expected = sort_nulls_first((url, url in blocked_urls, 7, 7) for _, url, _ in rows)
    assert to_sorted_tuples(flagged_df, "url", "blocked", "day", "capture") == expected
    assert flag_blocked_captures(captures_df, frame(FILTER_ENTRIES_SCHEMA, [])).filter(
        "NOT blocked"
    ).count() == len(rows)
    assert flag_blocked_captures(frame(CAPTURES_SCHEMA, []), entries_df).count() == 0
