"""Point-in-time matching of web captures against the URL blocklist as of their fetch date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airledger.operators.joins import salted_join
from airledger.storage.scratch import materialize_to_parquet

# In ascending priority, used to break ties between entries for the same pattern and day.
ACTIONS = ("remove", "allow", "block")

# Optional scheme and user, the host without a trailing dot, an optional port, and the path.
_URL = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of ``pattern``, ``action``, ``valid_from`` and ``valid_to``.

    Each entry has a ``pattern`` (a host with an optional path), an ``action`` and a ``listed_on``
    date. It is valid until the pattern's next entry with a different action; ``valid_to`` is
    exclusive, and null if there is none. Entries without a host, a date or a known action are
    dropped. Entries are first deduplicated to one per pattern and day, so each window partition is
    bounded by the number of days.
    """
    host, path = _parse_host_and_path(F.col("pattern"))
    priority = F.array_position(F.lit(list(ACTIONS)), F.col("action"))
    daily_entries = (
        entries.filter(
            (F.size(host) > 0) & (priority > 0) & F.col("listed_on").isNotNull()
        )
        .groupBy(
            _format_address(host, path).alias("pattern"),
            F.to_date("listed_on").alias("valid_from"),
        )
        .agg(F.lit(list(ACTIONS))[F.max(priority) - 1].alias("action"))
    )
    pattern_window = Window.partitionBy("pattern").orderBy("valid_from")
    return (
        daily_entries.withColumn("before", F.lag("action").over(pattern_window))
        .filter("action IS DISTINCT FROM before")
        .select(
            "pattern",
            "action",
            "valid_from",
            F.lead("valid_from").over(pattern_window).alias("valid_to"),
        )
        .filter("action <> 'remove'")
    )


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and the matching entry's ``pattern``, ``valid_from`` and ``valid_to``.

    A pattern matches its host, subdomains and subpaths, on whole host labels and path segments.
    Case, scheme, user, port, query and fragment are ignored. Among the entries that match a
    capture's ``url`` and are active on its ``fetched_at`` date, the longest host takes precedence,
    followed by the longest path.

    Captures with no URL, timestamp or matching entry are not blocked. All input rows, including
    duplicates, are preserved with their columns; existing columns with any of the four output
    names are overwritten.
    """
    intervals = F.sort_array(
        F.collect_list(F.struct("valid_from", "valid_to", "action"))
    )
    histories = (
        validity_intervals(entries).groupBy("pattern").agg(intervals.alias("intervals"))
    )
    host, path = _parse_host_and_path(F.col("pattern"))
    depth_cols = {"labels": F.size(host), "segments": F.size(path)}
    histories = materialize_to_parquet(histories.withColumns(depth_cols), "url-list")
    max_labels, max_segments = (
        depth or 0 for depth in histories.select(*map(F.max, depth_cols)).first()
    )

    # Truncate URLs to the maximum pattern depth, so those that differ only beyond it share a lookup.
    host, path = _parse_host_and_path(F.col("url"))
    address = _format_address(
        F.reverse(F.slice(F.reverse(host), 1, max_labels)),
        F.slice(path, 1, max_segments),
    )
    keyed_captures = captures.select(
        F.struct("*").alias("capture"),
        address.alias("address"),
        F.to_date("fetched_at").alias("day"),
    )
    matches = _as_of_join(keyed_captures.select("address", "day").distinct(), histories)
    salt_hash = F.xxhash64("capture.url", "capture.fetched_at")
    joined = salted_join(
        keyed_captures, matches, ["address", "day"], "left", spread_left=salt_hash
    )
    result = F.col("capture").withField(
        "blocked", F.col("entry.action").eqNullSafe("block")
    )
    for name in ("pattern", "valid_from", "valid_to"):
        result = result.withField(name, F.col("entry")[name])
    return joined.select(result.alias("capture")).select("capture.*")


def _as_of_join(lookups: DataFrame, histories: DataFrame) -> DataFrame:
    """Return the most specific active entry for each address and day.

    Each pattern's intervals are stored in a single row to avoid join fan-out.
    """
    host, path = _parse_host_and_path(F.col("address"))
    candidate_patterns = (
        lookups.withColumns({"host": host, "path": path})
        .withColumn(
            "domain",
            F.expr(
                "explode(transform(host, (_, at) -> slice(host, at + 1, size(host))))"
            ),
        )
        .withColumn("depth", F.expr("explode(sequence(0, size(path)))"))
        .select(
            "address",
            "day",
            _format_address(F.col("domain"), F.expr("slice(path, 1, depth)")).alias(
                "pattern"
            ),
        )
    )
    active_intervals = "filter(intervals, i -> i.valid_from <= day AND (day < i.valid_to) IS NOT FALSE)"
    return (
        salted_join(
            candidate_patterns,
            histories,
            ["pattern"],
            spread_left=F.xxhash64("address", "day"),
        )
        .selectExpr(
            "address",
            "day",
            "labels",
            "segments",
            "pattern",
            f"inline({active_intervals})",
        )
        .groupBy("address", "day")
        .agg(
            F.expr(
                "max(struct(labels, segments, pattern, action, valid_from, valid_to)) AS entry"
            )
        )
    )


def _parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Parse a URL into lowercase arrays of host labels and path segments."""
    return tuple(
        F.array_remove(
            F.split(F.regexp_extract(F.lower(url), _URL, group), separator), ""
        )
        for group, separator in ((1, r"\."), (2, "/"))
    )


def _format_address(host: Column, path: Column) -> Column:
    return F.concat_ws("/", F.array_join(host, "."), path)
