"""Validation of master data and order lines.

A validated table contains the typed rows, each with an ``outcome``: the reason code of the first violated
rule, or ``kept``. ``fault_column`` names the failing column for single-column rules. No rows are dropped,
so the kept and rejected counts always add up to the input count.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.text import clean_code
from tallyhouse.operators.lookups import (
    broadcast_if_small,
    flag_matches,
    skew_join,
    screen,
)
from tallyhouse.operators.repeats import point_to_first
from tallyhouse.operators.row_flags import (
    flag_positions,
    build_position_bitmap,
    store_with_positions,
)
from tallyhouse.quality.values import (
    Rule,
    cast_columns,
    violates_any,
    size_rules,
    value_rules,
)
from tallyhouse.session import run_concurrently
from tallyhouse.specs import (
    FEED_SORT_COLUMNS,
    MASTER_TABLES,
    ORDER_FEED,
    Field,
    TableSpec,
)
from tallyhouse.storage.scratch import materialize
from tallyhouse.warehouse.tables import Tables

KEPT = "kept"
DUPLICATE_KEY = "duplicate_key"
ALREADY_LOADED = "already_loaded"
DUPLICATE_ROW = "duplicate_row"
UNKNOWN_REFERENCE = "unknown_reference"

type Judged = Mapping[str, DataFrame]


def validate_master_tables(
    raw_tables: Mapping[str, DataFrame], tables: Tables, run_date: date
) -> dict[str, DataFrame]:
    """Validate raw master data, keyed by table name.

    Rules apply in this order: values, duplicate key, key already loaded, foreign keys, sizes. Parent tables are
    validated first, so a child row can arrive in the same run as its parent, and is rejected if that new parent is.
    """
    validated_tables = {}
    for name, spec in MASTER_TABLES.items():
        if name not in raw_tables:
            continue
        value_checks = value_rules(spec, run_date)
        # Sort valid rows first so deduplication never prefers an invalid row.
        key_window = Window.partitionBy(spec.key).orderBy(
            violates_any(value_checks), *spec.columns[1:]
        )
        df = cast_columns(raw_tables[name], spec).withColumn(
            "_copy", F.row_number().over(key_window)
        )
        # New ids are usually greater than all existing ids, in which case this filter lets the scan skip every file.
        existing_df = tables[name].filter(
            F.col(spec.key) >= raw_tables[name].agg(F.min(spec.key)).scalar()
        )
        # The window already partitioned the rows by key, so a plain join on that key avoids reshuffling them.
        df = df.join(
            existing_df.select(spec.key).distinct().withColumn("_loaded", F.lit(True)),
            spec.key,
            "left",
        )
        df, reference_checks = _check_references(df, spec, tables, validated_tables)
        duplicate_checks = [
            Rule(DUPLICATE_KEY, spec.key, F.col("_copy") > 1),
            Rule(ALREADY_LOADED, spec.key, F.col("_loaded")),
        ]
        validated_tables[name] = df.select(
            *spec.columns,
            *_outcome_columns(
                [*value_checks, *duplicate_checks, *reference_checks, *size_rules(spec)]
            ),
        )
    return validated_tables


def judge_feed(
    feed: DataFrame,
    tables: Tables,
    master: Judged | Callable[[], Judged],
    run_date: date,
    turn: Sequence[str] = (),
) -> DataFrame:
    """Validate raw order lines against the warehouse and the ``master`` data validated in the same run.

    If ``master`` is a callable, it runs concurrently with casting the lines.

    Rules apply in this order: values, order already loaded, duplicate of an earlier line, foreign keys,
    sizes. Lines are validated individually, so an order may be partially accepted. If the feed has
    ``extras``, duplicates must match on those too.

    The optional ``turn`` columns split the feed into ordered batches. The outcomes match those of loading
    the batches sequentially but are computed in a single pass: the only state carried between batches is
    the set of loaded orders, and each order is loaded by the first batch that has a loadable line for it.

    The typed lines are materialized once and stay in their partitions. Each rule that needs a join reads only
    the columns it requires and produces the row positions of the violating lines.
    """
    typed_df = cast_columns(feed, ORDER_FEED)
    match_columns = ORDER_FEED.columns
    if "extras" in feed.columns:
        typed_df = typed_df.withColumn("extras", _serialize_extra_fields())
        match_columns = [*match_columns, "extras"]
    value_checks = value_rules(ORDER_FEED, run_date)
    size_checks = size_rules(ORDER_FEED)

    tasks = {
        "lines": partial(store_with_positions, typed_df),
        "master": master if callable(master) else lambda: master,
    }
    lines, parent_tables = run_concurrently(feed.sparkSession, tasks).values()
    valid_values_df = lines.filter(~violates_any(value_checks))
    reference_checks = []
    bitmaps = {
        "_loaded": build_position_bitmap(
            valid_values_df.join(tables["orders"], "order_no", "left_semi")
        )
    }
    for field in ORDER_FEED.fields:
        if field.parent:
            flag = f"_unknown_{field.name}"
            parent_ids = _known_parent_ids(field, tables, parent_tables)
            bitmaps[flag] = build_position_bitmap(
                valid_values_df.join(
                    broadcast_if_small(parent_ids), field.name, "left_anti"
                )
            )
            reference_checks.append(Rule(UNKNOWN_REFERENCE, field.name, F.col(flag)))
    flagged_df = flag_positions(lines, bitmaps)
    is_loaded = F.col("_loaded")

    # Duplicates share an order number, so lines of already loaded orders can skip the duplicate check.
    candidates = flagged_df.filter(~violates_any(value_checks) & ~is_loaded)
    duplicates = point_to_first(
        candidates, [*turn, *match_columns], FEED_SORT_COLUMNS, "_first"
    ).filter(F.isnotnull("_first"))
    bitmaps = {"_repeated": build_position_bitmap(duplicates)}
    if turn:
        bitmaps["_late"] = _find_lines_of_earlier_orders(
            candidates, turn, ~violates_any([*reference_checks, *size_checks])
        )
        is_loaded |= F.col("_late")
    flagged_df = flag_positions(flagged_df, bitmaps)

    duplicate_checks = [
        Rule(ALREADY_LOADED, "order_no", is_loaded),
        Rule(DUPLICATE_ROW, None, F.col("_repeated")),
    ]
    columns = [name for name in feed.columns if name != "extras"]
    return flagged_df.select(
        *columns,
        *_outcome_columns(
            [*value_checks, *duplicate_checks, *reference_checks, *size_checks]
        ),
    )


def filter_valid_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col("outcome") == KEPT).drop("outcome", "fault_column")


def _find_lines_of_earlier_orders(
    lines: DataFrame, turn: Sequence[str], is_loadable: Column
) -> DataFrame:
    """Return the positions of lines whose order has a loadable line in an earlier batch.

    Most orders appear in a single batch, so their lines are filtered out first.
    """
    batches_per_order = (
        lines.select("order_no", *turn).distinct().groupBy("order_no").count()
    )
    candidates, _ = screen(
        lines, batches_per_order.filter(F.col("count") > 1), ["order_no"]
    )
    positions = materialize(
        build_position_bitmap(
            candidates.withColumn("_loadable", is_loadable),
            "order_no",
            "_loadable",
            *turn,
        )
    )
    first_batches = (
        positions.filter("_loadable")
        .groupBy("order_no")
        .agg(F.min(F.struct(*turn)).alias("_loaded_in"))
    )
    return skew_join(positions, first_batches, ["order_no"]).filter(
        F.struct(*turn) > F.col("_loaded_in")
    )


def _known_parent_ids(field: Field, tables: Tables, master: Judged) -> DataFrame:
    """Return the parent ids that ``field`` may reference: those in the warehouse and those accepted in this run."""
    existing_ids = tables[field.parent].select(field.name)
    return (
        existing_ids.union(filter_valid_rows(master[field.parent]).select(field.name))
        if field.parent in master
        else existing_ids
    )


def _check_references(
    df: DataFrame, spec: TableSpec, tables: Tables, master: Judged
) -> tuple[DataFrame, list[Rule]]:
    """Add a match flag for each foreign key, and return the DataFrame with the rules that check those flags."""
    rules = []
    for field in spec.fields:
        if field.parent:
            df = flag_matches(
                df,
                _known_parent_ids(field, tables, master),
                [field.name],
                f"_known_{field.name}",
            )
            rules.append(
                Rule(UNKNOWN_REFERENCE, field.name, ~F.col(f"_known_{field.name}"))
            )
    return df, rules


def _outcome_columns(rules: Sequence[Rule]) -> list[Column]:
    first, *rest = rules
    outcome = F.when(first.broken, first.reason)
    column = F.when(first.broken, first.column)
    for rule in rest:
        outcome = outcome.when(rule.broken, rule.reason)
        column = column.when(rule.broken, rule.column)
    return [outcome.otherwise(KEPT).alias("outcome"), column.alias("fault_column")]


def _serialize_extra_fields() -> Column:
    """Serialize the cleaned extra fields to JSON, treating null and missing fields as equivalent."""
    cleaned = F.transform(
        "extras", lambda entry: entry.withField("value", clean_code(entry["value"]))
    )
    return F.to_json(F.filter(cleaned, lambda entry: entry["value"].isNotNull()))
