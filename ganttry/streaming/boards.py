"""Running totals per board over a stream of card saves and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from ganttry.common.workspace import checkpoint
from ganttry.operators.cards import clean_cards
from ganttry.sources.releases import Release, get_latest_release
from ganttry.sources.store import BUCKETS, KeyedStore
from ganttry.streaming.runner import start_stream

# Amounts are summed as decimals within bands of nine orders of magnitude. Retracting an amount
# then cancels it exactly, so even a very large one leaves no rounding error in the board total.
_MAGNITUDE_BAND_SQL = (
    "int(floor(log10(least(greatest(abs(field2), 1e-288), 1e308)) / 9))"
)
_BAND_UNIT_SQL = "pow(10, 9 * band)"
_SUM_COLUMNS = ("card_count", "flagged_count", "units", "infinities")


def track_board_totals(
    saves: DataFrame, output: str, interval: str | None = None, buckets: int = BUCKETS
) -> StreamingQuery:
    """Incrementally maintain per-board totals; read them with `board_totals`.

    Each micro-batch retracts the old values of its cards and adds the new ones, so no board is ever
    fully recomputed. Duplicate and stale saves are ignored. Card state is stored in a `KeyedStore`
    with the given number of `buckets`.
    """
    store = KeyedStore(
        saves.sparkSession, output, ["card_id"], ["save_id"], buckets=buckets
    )

    def publish_batch(
        batch: DataFrame, batch_id: int, previous: Release | None
    ) -> Release:
        incoming = checkpoint(
            store.newest(clean_cards(batch).drop("card_json", "is_live"))
        )
        old_state = store.lookup(incoming).selectExpr("card_id", "struct(*) AS old")
        new_state = incoming.selectExpr("card_id", "struct(*) AS new")
        changes = checkpoint(
            new_state.join(old_state, "card_id", "left").filter(
                "old IS NULL OR new.save_id > old.save_id"
            )
        )
        contributions = _compute_deltas(changes, "new", 1).union(
            _compute_deltas(changes, "old", -1)
        )
        if previous:
            contributions = contributions.unionByName(previous.table("totals"))
        sums = [F.sum(name).alias(name) for name in _SUM_COLUMNS]
        totals = (
            contributions.groupBy("board_id", "band")
            .agg(*sums)
            .filter("card_count > 0")
        )
        return store.append(changes.select("new.*"), batch_id, {"totals": totals})

    return start_stream(saves, output, publish_batch, interval)


def board_totals(spark: SparkSession, output: str) -> DataFrame:
    """Return (board_id, card_count, flagged_count, amount) for each board with an active card."""
    infinity_sql = "if(sum(infinities) = 0, 0, sum(infinities) * double('inf'))"
    band_totals = get_latest_release(spark, output).table("totals")
    return band_totals.groupBy("board_id").agg(
        expr("sum(card_count) AS card_count"),
        expr("sum(flagged_count) AS flagged_count"),
        expr(
            f"nvl(sum(double(units) * {_BAND_UNIT_SQL}), 0) + {infinity_sql} AS amount"
        ),
    )


def _compute_deltas(changes: DataFrame, state_col: str, sign: int) -> DataFrame:
    cards = changes.select(f"{state_col}.*").filter("board_id IS NOT NULL")
    return cards.selectExpr("*", f"{_MAGNITUDE_BAND_SQL} AS band").selectExpr(
        "board_id",
        "band",
        f"{sign}L AS card_count",
        f"{sign}L * int(field1) AS flagged_count",
        f"try_cast({sign} * field2 / {_BAND_UNIT_SQL} AS decimal(38, 16)) AS units",
        f"if(abs(field2) = double('inf'), bigint({sign} * signum(field2)), 0) AS infinities",
    )
