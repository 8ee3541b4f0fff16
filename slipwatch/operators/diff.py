"""Diff exports and pair the old and new versions of each changed line.

The ``stacked`` input is a union of the older export (``side`` 0) and the newer one (``side`` 1).
With ``by`` columns it can hold multiple comparisons. The diff uses two aggregations, both with a
map-side combine, so neither heavy duplication nor the key shared by all rows without an order
number causes task skew. The second aggregation processes only the changed rows.

The ``history_`` functions return the same results for a stored history without building the union,
which would contain most exports twice: once as the newer side and once as the older.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    get,
    lit,
    struct,
    unix_date,
    when,
)

from slipwatch.functions.columns import all_of
from slipwatch.functions.keys import line_key
from slipwatch.operators.calendar import (
    RUN_KEY,
    RUN_SCHEMA,
    Comparison,
    join_days,
    filter_by_days,
)
from slipwatch.operators.dedup import keep_unique
from slipwatch.schema import ORDER_LINE_ROLES, ColumnRoles

OLD, NEW = 0, 1

# Larger blocks need more aggregation columns; smaller ones repeat more exports across blocks.
EXPORTS_PER_BLOCK = 12

_EPOCH = date(1970, 1, 1)


def union_exports(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Union two exports by column name, tagging each row with its ``side``."""
    old = previous.select(lit(OLD).cast("bigint").alias("side"), "*")
    return old.unionByName(current.withColumn("side", lit(NEW).cast("bigint")))


def filter_compared_exports(
    history: DataFrame, runs: Sequence[Comparison]
) -> DataFrame:
    """Filter the history to the exports used by any of the comparisons."""
    return filter_by_days(history, (day for run in runs for day in run))


def union_history_exports(history: DataFrame, runs: Sequence[Comparison]) -> DataFrame:
    """Union the two exports of every comparison in a single scan of the relevant days.

    Each row is emitted once per comparison that uses its export, tagged with that comparison's
    ``snapshot_date`` and ``baseline_date``.
    """
    run_sides = [(run.baseline_date, OLD, *run) for run in runs]
    run_sides += [(run.snapshot_date, NEW, *run) for run in runs]
    exports = filter_compared_exports(history, runs)
    exports = exports.withColumnRenamed("snapshot_date", "_day")
    return join_days(
        exports, run_sides, f"_day date, side bigint, {RUN_SCHEMA}", "_day"
    ).drop("_day")


def difference(
    stacked: DataFrame, by: Sequence[str] = (), roles: ColumnRoles = ORDER_LINE_ROLES
) -> DataFrame:
    """Return the rows that occur exactly once across both exports, with their key ``pk``.

    These are added lines, removed lines and both versions of changed lines. Duplicates within one
    export are all dropped, just like the two rows of an unchanged line.
    """
    df = stacked.select(*by, "side", *roles.position, *roles.fields)
    return keep_unique(df, [*by, *roles.fields]).withColumn("pk", line_key(roles.key))


def history_difference(
    history: DataFrame,
    runs: Sequence[Comparison],
    roles: ColumnRoles = ORDER_LINE_ROLES,
) -> DataFrame:
    """Return each comparison's ``difference`` with its ``snapshot_date`` and ``baseline_date``.

    Comparisons are batched into blocks. Identical rows in a block are aggregated into one row with
    a count and a position per export, so its size is independent of the number of duplicates.
    """
    export_slots, run_slots = _blocks(runs)
    # A date-keyed broadcast allocates a full memory page; an integer join key needs far less.
    exports = filter_compared_exports(history, runs).withColumn(
        "_day", unix_date("snapshot_date")
    )
    slot_lookup = [
        ((day - _EPOCH).days, block, slot) for day, block, slot in export_slots
    ]
    df = join_days(exports, slot_lookup, "_day int, _block int, _slot int", "_day")
    slot_conditions = [
        col("_slot") == slot
        for slot in sorted({0, *(slot for *_, slot in export_slots)})
    ]
    counts = array(*map(count_if, slot_conditions)).alias("_counts")
    positions = [
        array(*(F.min(when(in_slot, col(name))) for in_slot in slot_conditions)).alias(
            name
        )
        for name in roles.position
    ]
    aggregated = df.groupBy("_block", *roles.fields).agg(counts, *positions)

    per_run_df = join_days(
        aggregated, run_slots, f"{RUN_SCHEMA}, _block int, _old int, _new int", "_block"
    )
    n_old, n_new = (get("_counts", col(slot)) for slot in ("_old", "_new"))
    slot = when(n_new == 1, col("_new")).otherwise(col("_old"))
    return per_run_df.filter(n_old + n_new == 1).select(
        *RUN_KEY,
        when(n_new == 1, NEW).otherwise(OLD).cast("bigint").alias("side"),
        *(get(name, slot).alias(name) for name in roles.position),
        *roles.fields,
        line_key(roles.key).alias("pk"),
    )


def _blocks(runs: Sequence[Comparison]) -> tuple[list[tuple], list[tuple]]:
    """Return each export's (day, block, slot), and each comparison with its block and two slots."""
    blocks, run_slots = [{}], []
    for run in sorted(runs):
        if len({*blocks[-1], *run}) > EXPORTS_PER_BLOCK:
            blocks.append({})
        new_slot, old_slot = (
            blocks[-1].setdefault(day, len(blocks[-1])) for day in run
        )
        run_slots.append((*run, len(blocks) - 1, old_slot, new_slot))
    export_slots = [
        (day, block, slot)
        for block, days in enumerate(blocks)
        for day, slot in days.items()
    ]
    return export_slots, run_slots


def key_versions(
    stacked: DataFrame, by: Sequence[str] = (), roles: ColumnRoles = ORDER_LINE_ROLES
) -> DataFrame:
    """Aggregate the diff to one row per key, with its ``row_count`` and first and last rows.

    The ``old`` and ``new`` structs hold these two rows, ordered by side and position. If a key is
    duplicated within an export, both can come from that export.
    """
    return _aggregate_versions(difference(stacked, by, roles), by, roles)


def history_versions(
    history: DataFrame,
    runs: Sequence[Comparison],
    roles: ColumnRoles = ORDER_LINE_ROLES,
) -> DataFrame:
    """Return the ``key_versions`` of every comparison."""
    return _aggregate_versions(history_difference(history, runs, roles), RUN_KEY, roles)


def _aggregate_versions(
    diff_df: DataFrame, by: Sequence[str], roles: ColumnRoles
) -> DataFrame:
    # Group by the key columns instead of ``pk`` so the long leading column is shuffled only once.
    leading_key, *other_keys = roles.key
    key_exprs = [when(col(leading_key).isNotNull(), col(name)) for name in other_keys]
    row = struct(
        "side", *roles.position, *(name for name in roles.fields if name != leading_key)
    )
    versions = diff_df.groupBy(*by, leading_key, *key_exprs).agg(
        count("*").alias("row_count"),
        F.min(row).withField(leading_key, col(leading_key)).alias("old"),
        F.max(row).withField(leading_key, col(leading_key)).alias("new"),
    )
    key = line_key(f"new.{name}" for name in roles.key)
    return versions.select(*by, key.alias("pk"), "row_count", "old", "new")


def is_pair(roles: ColumnRoles = ORDER_LINE_ROLES) -> Column:
    """Check that ``old`` and ``new`` are separate rows with equal key and context (null-safe)."""
    old, new = col("old"), col("new")
    is_match = all_of(
        old[name].eqNullSafe(new[name]) for name in (*roles.key, *roles.context)
    )
    return (col("row_count") > 1) & is_match


def change_pairs(
    stacked: DataFrame, by: Sequence[str] = (), roles: ColumnRoles = ORDER_LINE_ROLES
) -> DataFrame:
    """Return one flat row per changed line: key, context and tracked ``_old``/``_new`` values.

    ``position`` holds the new version's side and position, used as a tiebreaker in reports.
    """
    return _flatten_change_pairs(key_versions(stacked, by, roles), by, roles)


def history_pairs(
    history: DataFrame,
    runs: Sequence[Comparison],
    roles: ColumnRoles = ORDER_LINE_ROLES,
) -> DataFrame:
    """Return the ``change_pairs`` of every comparison."""
    return _flatten_change_pairs(history_versions(history, runs, roles), RUN_KEY, roles)


def _flatten_change_pairs(
    versions: DataFrame, by: Sequence[str], roles: ColumnRoles
) -> DataFrame:
    old, new = col("old"), col("new")
    columns = [new[name].alias(name) for name in (*roles.key, *roles.context)]
    for name in roles.tracked:
        columns += [old[name].alias(f"{name}_old"), new[name].alias(f"{name}_new")]
    position = struct(*(new[name].alias(name) for name in ("side", *roles.position)))
    return versions.filter(is_pair(roles)).select(
        *by, "pk", *columns, position.alias("position")
    )
