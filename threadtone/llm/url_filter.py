"""Allow and block rules for URLs, matched by a sort-merge range join in built-in expressions.

With its labels reversed, ``www.example.com`` has the key ``com.example.www.``. A host and all its
subdomains are then exactly the keys from ``com.example.`` up to ``com.example/``, since the slash
sorts right after the dot. URLs and interval boundaries are sorted together and swept once.

The sweep keeps a stack of active rules, with one slot per host depth. The start of an interval
pushes its host's rules, the end pops them, and a URL matches the longest rule on the stack whose
path is a prefix of its own. Range partitions are swept in parallel, each seeded with the final
stack of the preceding ones. The rules are never broadcast, and a hot host spans many partitions.

An overflow host, one with too many rules for a slot, pushes only a placeholder. URLs that find it
on the stack are sorted with its rules by path for a second sweep, in which the stack holds the
nested path prefixes.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    get,
    greatest,
    inline,
    isnotnull,
    last,
    left,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    reverse,
    sequence,
    size,
    split,
    startswith,
    struct,
    when,
    xxhash64,
)

from threadtone.llm.columns import ascii_lower
from threadtone.llm.partitioning import (
    repartition_by_range_id,
    with_range_partition_id,
    salted_join,
)
from threadtone.runtime import materialize

RULES_PER_SLOT = 64

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_PAGE_COLUMNS = ["page_id", "host", "path"]

# Sort order of events that share a key.
_CARRIED_OVER, _BOUNDARY, _URL = range(3)


def _host_labels(host_col: str) -> Column:
    return split(host_col, r"\.")


def _host_depth() -> Column:
    return size(_host_labels("host")).alias("depth")


def _reversed_host_key(host_col: str, suffix: str) -> Column:
    return concat(array_join(reverse(_host_labels(host_col)), "."), lit(suffix)).alias(
        "key"
    )


def _url_events(pages: DataFrame) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    parsed = pages.select(
        col("page_id").cast("long"),
        ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    return parsed.select("*", _reversed_host_key("host", "."), lit(_URL).alias("kind"))


def _rule_struct(path: Column, verdict: Column) -> Column:
    """Build a rule struct for ``host``, ordered so that the greatest match takes precedence."""
    return struct(
        F.length(concat("host", path)).alias("length"),
        F.length("host").alias("host_length"),
        verdict.cast("string").alias("verdict"),
        "host",
        path.alias("path"),
    )


def _deduplicate_rules(rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` for each ``host`` and ``path``."""
    valid_rules = rules.where(
        col("host").isNotNull() & col("verdict").isNotNull()
    ).select(
        ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule = _rule_struct(col("path"), F.max("verdict"))
    return valid_rules.groupBy("host", "path").agg(rule.alias("rule"))


def _collect_rules_by_host(
    inline_rules: DataFrame, overflow_hosts: DataFrame
) -> DataFrame:
    """Collect ``rules`` per ``host``. An overflow host gets one placeholder with a null path."""
    null_string = lit(None).cast("string")
    placeholders = overflow_hosts.select(
        "host", array(_rule_struct(null_string, null_string))
    )
    return (
        inline_rules.groupBy("host")
        .agg(collect_list("rule").alias("rules"))
        .union(placeholders)
    )


def _boundary_events(hosts: DataFrame, slots: dict[str, int]) -> DataFrame:
    """Build the start and end events of each host's interval. A null slot means no change."""
    push = struct(_reversed_host_key("host", "."), "rules")
    pop = struct(_reversed_host_key("host", "/"), F.slice("rules", 1, 0).alias("rules"))
    boundaries = hosts.select(_host_depth(), inline(array(push, pop)))
    slot_updates = [
        when(col("depth") == depth, col("rules")).alias(slot)
        for slot, depth in slots.items()
    ]
    return boundaries.select("key", lit(_BOUNDARY).alias("kind"), *slot_updates)


def _sweep_events(
    events: DataFrame, slots: Collection[str], *sort_cols: str
) -> DataFrame:
    """Sweep ``events`` in order and return the URL events with their ``stack`` of active rules."""
    ranged = with_range_partition_id(
        events, *sort_cols, "kind", xxhash64("page_id", "path")
    )
    sort_key = struct(*sort_cols)
    last_updates = ranged.groupBy("range").agg(
        *(max_by(slot, when(isnotnull(slot), sort_key)).alias(slot) for slot in slots)
    )
    # One event per range restores the stack. Its sort key is null, so it sorts first.
    preceding_ranges = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    initial_slots = [
        last(slot, ignorenulls=True).over(preceding_ranges).alias(slot)
        for slot in slots
    ]
    carried_over = last_updates.select(
        "range", lit(_CARRIED_OVER).alias("kind"), *initial_slots
    )
    # This union order puts a projection on the checkpoint; Spark's optimizer can fail without one.
    seeded = repartition_by_range_id(
        carried_over.unionByName(ranged, allowMissingColumns=True)
    )

    sweep_window = Window.partitionBy("range").orderBy(*sort_cols, "kind")
    running_window = sweep_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    active_rules = [last(slot, ignorenulls=True).over(running_window) for slot in slots]
    stack = flatten(array_compact(array(active_rules)))
    return seeded.withColumn("stack", stack).where(col("kind") == _URL)


def _longest_prefix_match() -> Column:
    return array_max(F.filter("stack", lambda rule: startswith("path", rule["path"])))


def _path_events(rules: DataFrame) -> DataFrame:
    """Build the start event of each rule's path interval, with the active rules in ``nested``.

    Their paths are prefixes of the rule's path, so its length bounds their number. No end events
    are needed: a URL past the interval does not start with the rule's path, so it cannot match.
    """
    lengths = rules.groupBy("host").agg(collect_set(F.length("path")).alias("lengths"))
    prefix_length = explode(
        F.filter("lengths", lambda length: length <= F.length("path"))
    )
    paths = salted_join(rules.select("host", "path"), lengths, ["host"], "path")
    prefixes = paths.select("host", "path", prefix_length.alias("length"))
    prefixes = prefixes.select("host", "path", left("path", "length").alias("prefix"))
    rules_by_prefix = rules.withColumnRenamed("path", "prefix")
    enclosing_rules = salted_join(
        materialize(prefixes), rules_by_prefix, ["host", "prefix"], "path"
    )
    starts = enclosing_rules.groupBy(col("host").alias("key"), "path")
    return starts.agg(
        collect_list("rule").alias("nested"), lit(_BOUNDARY).alias("kind")
    )


def _apply_overflow_rules(classified: DataFrame, rules: DataFrame) -> DataFrame:
    """Update each page's ``winner`` using the ``rules`` of the overflow hosts on its stack."""
    overflow_hosts = F.filter("stack", lambda rule: rule["path"].isNull())["host"]
    resolved = classified.where(size(overflow_hosts) == 0).select(
        *_PAGE_COLUMNS, "winner"
    )
    pending = classified.select(
        *_PAGE_COLUMNS,
        "kind",
        "winner",
        posexplode(overflow_hosts).alias("number", "key"),
    )
    events = pending.unionByName(_path_events(rules), allowMissingColumns=True)
    path_match = when(get("stack", 0)["host"] == col("key"), _longest_prefix_match())
    pages = (
        _sweep_events(events, ["nested"], "key", "path")
        .groupBy(_PAGE_COLUMNS)
        .agg(
            F.max(greatest("winner", path_match)).alias("winner"),
            count_if(col("number") == 0).alias("n_rows"),
        )
    )
    with_duplicates = pages.withColumn("repeat", explode(sequence(lit(1), "n_rows")))
    return resolved.union(with_duplicates.select(*_PAGE_COLUMNS, "winner"))


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    rules_per_slot: int = RULES_PER_SLOT,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each page's ``url``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with any port, and has
    A-Z lower-cased. The path follows, up to ``?`` or ``#``. Both are empty if the URL is null or
    has no ``://``.

    A row of ``rules`` (``host``, ``path``, ``verdict``) matches that host and its subdomains if the
    URL's path starts with the rule's. The longest ``host + path`` wins, then the longer host, then
    ``block`` over ``allow``. If none matches, ``rule`` is null and the verdict is ``default``.
    Rules with a null host or verdict are ignored, and a null path matches every path. There may be
    any number of hosts and of rules per host; ``rules_per_slot`` does not change the result.

    Null ids and duplicate rows are classified like any other row, and extra columns are ignored.
    Empty ``pages`` gives an empty result, and empty ``rules`` gives every page the default verdict.
    """
    rules = materialize(_deduplicate_rules(rules))
    rule_counts = rules.groupBy("host").count()
    max_rules_by_depth = dict(rule_counts.groupBy(_host_depth()).max("count").collect())
    slots = {f"slot_{depth}": depth for depth in sorted(max_rules_by_depth) or [1]}
    rules_with_counts = salted_join(rules, rule_counts, ["host"], "path")
    is_overflow = col("count") > rules_per_slot

    hosts = _collect_rules_by_host(
        rules_with_counts.where(~is_overflow), rule_counts.where(is_overflow)
    )
    boundaries = _boundary_events(hosts, slots)
    events = _url_events(pages).unionByName(boundaries, allowMissingColumns=True)
    classified = _sweep_events(events, slots, "key").withColumn(
        "winner", _longest_prefix_match()
    )
    if max(max_rules_by_depth.values(), default=0) > rules_per_slot:
        classified = _apply_overflow_rules(
            classified, materialize(rules_with_counts.where(is_overflow).drop("count"))
        )
    return classified.select(
        *_PAGE_COLUMNS,
        concat("winner.host", "winner.path").alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
    )
