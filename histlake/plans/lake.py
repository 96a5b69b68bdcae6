"""End-to-end jobs that write a lake: landing, apply, history, Gold, restart.

Each job takes a SparkSession and the folder holding the feed tables, runs
the batches of feed_batches in seq order into a fresh lake folder under the
session's checkpoint directory, and returns a small report DataFrame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from histlake import session
from histlake.contracts import CONTRACTS, ENTITIES
from histlake.functions.encoding import multiset_digest
from histlake.operators import gold as G
from histlake.operators import landing as L
from histlake.plans import common
from histlake.plans.pipeline import Lake, StopRequested, batch_lines, metric_rows


def _ordered_batches(spark: SparkSession, tables_dir: str) -> list[tuple[str, int]]:
    """(batch_id, seq) in processing order; one row per batch."""
    return [(r.batch_id, r.seq) for r in common.batches(spark, tables_dir).orderBy("seq").collect()]


def _new_lake(spark: SparkSession, name: str, stop_after=None) -> Lake:
    return Lake(spark, session.work_dir(spark, name), stop_after=stop_after)


def land_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every batch with its manifest, in seq order; returns the manifests."""
    feeds = common.feeds(spark, tables_dir)
    lake = _new_lake(spark, "land")
    lake.land_all(_ordered_batches(spark, tables_dir), batch_lines(feeds))
    return L.read_manifests(spark, lake.root).select("batch_id", "entity", "object_key", "rows", "digest")


def verify_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every batch, then check each against its manifest."""
    feeds = common.feeds(spark, tables_dir)
    lake = _new_lake(spark, "verify")
    lake.land_all(_ordered_batches(spark, tables_dir), batch_lines(feeds))
    return verify_lake(spark, lake.root)


def verify_lake(spark: SparkSession, root: str) -> DataFrame:
    """Verification of every batch found in a lake's landing area."""
    return L.verify(spark, root, multiset_digest(L.read_lines(spark, root), ["batch_id", "entity"]))


APPLY_SCHEMA = StructType(
    [
        StructField("batch_id", StringType()),
        StructField("entity", StringType()),
        StructField("status", StringType()),
        StructField("input", LongType()),
        StructField("accepted_unique", LongType()),
        StructField("rejected", LongType()),
        StructField("state_rows", LongType()),
    ]
)


def run_apply(
    lake: Lake, feeds: dict[str, DataFrame], batches: list[tuple[str, int]], snapshot: bool = False, publish: bool = False
) -> list[dict]:
    """Land and apply batches in order until one fails; later ones are not run.

    With `snapshot`, customer history follows every applied batch, with `publish` also
    Gold of the matched orders. All batches are landed first in one pass; if that is refused (an unsafe
    id), they are landed one by one so the refused batch is the one that fails.
    """
    with lake.writing():
        return _apply_in_order(lake, feeds, batches, snapshot, publish)


def _prepared(lake: Lake, feeds: dict[str, DataFrame], batches: list[tuple[str, int]]) -> bool:
    """Lands and conforms all batches in one pass; False if landing refuses one of them."""
    if not batches:
        return True
    ids = [b for b, _ in batches]
    try:
        lake.land_all(batches, batch_lines(feeds), after_data=lambda: [lake.reached(b, "land:data") for b in ids])
    except L.LandingError:
        return False
    lake.conform(ids)
    return True


def _apply_in_order(lake: Lake, feeds: dict[str, DataFrame], batches: list[tuple[str, int]], snapshot: bool, publish: bool) -> list[dict]:
    landed = _prepared(lake, feeds, batches)
    rows: list[dict] = []
    stopped = False
    for b, seq in batches:
        if stopped:
            rows += [{"batch_id": b, "entity": e, "status": "not_run"} for e in ENTITIES]
            continue
        try:
            if not landed:
                lake.land(b, seq, batch_lines(feeds, b))
        except L.LandingError:
            own = {e: feeds[e].filter(F.col("batch_id") == b) for e in ENTITIES}
            rows += [{**r, "status": "failed"} for r in metric_rows(b, own)]
            stopped = True
            continue
        out = lake.apply(b, seq, first_load=not lake.applied())
        rows += out
        if out[0]["status"] != "applied":
            stopped = True
            continue
        if snapshot or publish:
            lake.snapshot(b, seq)
        if publish:
            lake.publish_matched(b, seq)
    return rows


def _apply_frame(spark: SparkSession, rows: list[dict]) -> DataFrame:
    cols = [f.name for f in APPLY_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], APPLY_SCHEMA)


def apply_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze to Silver for every batch in order; one metrics row per batch and entity."""
    feeds = common.feeds(spark, tables_dir)
    lake = _new_lake(spark, "apply")
    return _apply_frame(spark, run_apply(lake, feeds, _ordered_batches(spark, tables_dir)))


def initial_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the state tables from the first batch in an empty lake."""
    feeds = common.feeds(spark, tables_dir)
    lake = _new_lake(spark, "initial")
    first = _ordered_batches(spark, tables_dir)[:1]
    run_apply(lake, feeds, first)
    out = None
    for e in ENTITIES:
        state = lake.state(e)
        if state is None:
            continue
        c = CONTRACTS[e]
        part = state.select(F.lit(e).alias("entity"), F.col(c.key).alias("key"), "updated_at", "batch_id")
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "entity string, key string, updated_at timestamp, batch_id string")
    return out


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type-2 customer history from a snapshot after every applied batch."""
    feeds = common.feeds(spark, tables_dir)
    lake = _new_lake(spark, "history")
    run_apply(lake, feeds, _ordered_batches(spark, tables_dir), snapshot=True)
    return lake.history()


def state_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row that an applied batch inserted or replaced, with the attributes it changed."""
    lake = _new_lake(spark, "changes")
    run_apply(lake, common.feeds(spark, tables_dir), _ordered_batches(spark, tables_dir))
    return lake.change_log()


def state_diff(lake: Lake) -> DataFrame:
    """Keys inserted, replaced, left unchanged and among these sent again, per applied batch and entity, from the commit log."""
    out = []
    for b in lake.applied():
        info = lake.done()[(b, "applied")]
        for r in info["rows"]:
            c = info["changes"][r["entity"]]
            out.append((b, r["entity"], c["insert"], c["replace"], r["state_rows"] - c["insert"] - c["replace"], c["resend"]))
    return lake.spark.createDataFrame(out, "batch_id string, entity string, inserted bigint, replaced bigint, unchanged bigint, resent bigint")


def state_diff_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each applied batch did to the state: the audit trail of the upserts."""
    lake = _new_lake(spark, "diff")
    run_apply(lake, common.feeds(spark, tables_dir), _ordered_batches(spark, tables_dir))
    return state_diff(lake)


MATCHED_SCHEMA = StructType(
    [
        StructField("batch_id", StringType()),
        StructField("published_orders", LongType()),
        StructField("published_revenue", DecimalType(30, 2)),
        StructField("held_orders", LongType()),
        StructField("held_revenue", DecimalType(30, 2)),
        StructField("newly_held", LongType()),
        StructField("released", LongType()),
    ]
)


def publish_matched_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold after every applied batch from the orders that match, and how many are held, newly held and released."""
    lake = _new_lake(spark, "matched")
    run_apply(lake, common.feeds(spark, tables_dir), _ordered_batches(spark, tables_dir), publish=True)
    rows = []
    for b in lake.applied():
        info = lake.done()[(b, "matched")]
        values = [info[f.name] for f in MATCHED_SCHEMA.fields[1:]]
        rows.append((b, *[Decimal(v) if isinstance(v, str) else v for v in values]))
    return spark.createDataFrame(rows, MATCHED_SCHEMA)


GOLD_SCHEMA = StructType(
    [StructField("model", StringType()), StructField("rows", LongType()), StructField("published", BooleanType())]
)


def build_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild Gold from the final state and history, gated by source and model checks."""
    feeds = common.feeds(spark, tables_dir)
    lake = _new_lake(spark, "gold")
    batches = _ordered_batches(spark, tables_dir)
    run_apply(lake, feeds, batches, snapshot=True)
    applied = lake.applied()
    if not applied:
        return spark.createDataFrame([(m, None, False) for m in G_MODELS], GOLD_SCHEMA)
    last = applied[-1]
    seq = dict(batches)[last]
    if lake.source_checks(last, seq):
        return spark.createDataFrame([(m, None, False) for m in G_MODELS], GOLD_SCHEMA)
    info = lake.build_gold(last, seq)
    return spark.createDataFrame([(m, info["rows"][m], info["published"]) for m in G_MODELS], GOLD_SCHEMA)


G_MODELS = ("dim_customer_scd2", "fact_orders", "revenue_by_city")

REFRESH_SCHEMA = StructType(
    [
        StructField("batch_id", StringType()),
        StructField("status", StringType()),
        StructField("failed_checks", ArrayType(StringType())),
        StructField("history_rows", LongType()),
        StructField("fact_rows", LongType()),
        StructField("revenue", DecimalType(30, 2)),
    ]
)


def refresh(lake: Lake, feeds: dict[str, DataFrame], batches: list[tuple[str, int]], take_over: bool = False) -> list[tuple]:
    """Every batch end to end: land, apply, source checks, snapshot, Gold, model checks.

    The run holds the lake; another one is refused until it has finished, unless it takes
    over after a crash.

    A landing, apply or source-check failure fails the batch and stops the
    run; failed model checks only keep that batch's Gold unpublished.
    Steps already in the lake's log are skipped, so this also resumes.
    """
    with lake.writing(take_over):
        return _refresh_in_order(lake, feeds, batches)


def _refresh_in_order(lake: Lake, feeds: dict[str, DataFrame], batches: list[tuple[str, int]]) -> list[tuple]:
    landed = _prepared(lake, feeds, batches)
    out: list[tuple] = []
    stopped = False
    history_rows = 0
    for b, seq in batches:
        if stopped:
            out.append((b, "not_run", None, None, None, None))
            continue
        try:
            if not landed:
                lake.land(b, seq, batch_lines(feeds, b))
        except L.LandingError:
            out.append((b, "failed", [], history_rows, None, None))
            stopped = True
            continue
        applied = lake.apply(b, seq, first_load=not lake.applied())
        if applied[0]["status"] != "applied":
            out.append((b, "failed", [], history_rows, None, None))
            stopped = True
            continue
        failed_source = lake.source_checks(b, seq)
        if failed_source:
            out.append((b, "failed", failed_source, history_rows, None, None))
            stopped = True
            continue
        history_rows += lake.snapshot(b, seq)
        info = lake.build_gold(b, seq)
        status = "published" if info["published"] else "gold_blocked"
        revenue = None if info["revenue"] is None else Decimal(info["revenue"])
        out.append((b, status, info["failed"], history_rows, info["rows"]["fact_orders"], revenue))
    return out


def incremental_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per batch of the end-to-end run."""
    feeds = common.feeds(spark, tables_dir)
    lake = _new_lake(spark, "refresh")
    return spark.createDataFrame(refresh(lake, feeds, _ordered_batches(spark, tables_dir)), REFRESH_SCHEMA)


def resume(lake_root: str, spark: SparkSession, feeds: dict[str, DataFrame], batches: list[tuple[str, int]]) -> list[tuple]:
    """Continue a refresh that was killed in the lake at `lake_root`, in its place."""
    return refresh(Lake(spark, lake_root), feeds, batches, take_over=True)


def resume_after_stop(spark: SparkSession, tables_dir: str, stop_after: tuple[int, str] = (5, "state:customers")) -> DataFrame:
    """A refresh stopped at a point of a batch (by position), then restarted.

    Points are finished steps ("landed", "applied", "source_checks",
    "snapshot", "gold") or places inside one ("land:data", "state:<entity>",
    "gold:<model>"); the default stops between the entity writes of the fifth
    batch's apply. The restart skips the steps the log shows as done and
    redoes the rest from the same inputs; the report equals an uninterrupted
    run's.
    """
    feeds = common.feeds(spark, tables_dir)
    batches = _ordered_batches(spark, tables_dir)
    position, step = stop_after
    target = batches[min(position, len(batches)) - 1][0]
    lake = _new_lake(spark, "resume", stop_after=(target, step))
    try:
        refresh(lake, feeds, batches)
    except StopRequested:
        pass
    return spark.createDataFrame(resume(lake.root, spark, feeds, batches), REFRESH_SCHEMA)
