"""The incremental lake: land, apply, check, snapshot and publish, batch by batch.

Every step appends a row to the lake's commit log when it is done. A step whose row is in
the log is done; a step without one is redone from the same inputs, so a run stopped
anywhere resumes to the same tables as an uninterrupted run. One run writes at a time
(see `histlake.plans.writers`).

Layout under the lake root, besides `bronze/` (see `histlake.operators.landing`):

    quarantine/<entity>/batch_id=<b>/   rejected rows of a batch
    clean/<entity>/batch_id=<b>/        conformed rows of a batch, with what they do to the state
    changes/<entity>/<b>-<attempt>/     rows that b inserted or replaced, with what it did
    base/<entity>/<b>-<attempt>/        state after b, compacted
    history/batch_id=<b>/               customer versions opened by b's snapshot
    facts/<b>-<attempt>/                order facts after b and the batches conformed with it, each row once
    gold/batch=<b>/<model>/             dimension and revenue built for b; published when the log says so
    matched/<b>-<attempt>/              the same for the orders that found all they refer to
    _log/                               one JSON row per finished step
    _writers/                           marks of the runs that wrote the lake

State is a log of changes: an applied batch writes only the rows it inserts or replaces,
and the state is each key's newest row among the folders that the log names. Compaction
writes that state down once, so readers start from there; neither it nor a failed or
repeated attempt touches rows written before. History is append-only too: a version's end
is the next version's start, derived when reading, so closing a version rewrites nothing.
"""

from __future__ import annotations

import functools
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructField, StructType, TimestampType

from histlake import session
from histlake.contracts import CONTRACTS, CUSTOMERS, ENTITIES
from histlake.functions.encoding import canonical_line, grid_digests, multiset_digest
from histlake.operators import conform as C
from histlake.operators import gold as G
from histlake.operators import landing as L
from histlake.operators import merge as M
from histlake.operators import temporal as T
from histlake.plans.writers import WriterMarks

LOG_SCHEMA = StructType(
    [StructField("batch_id", StringType()), StructField("step", StringType()), StructField("info", StringType())]
)
CHANGE_LOG = (
    "batch_id string, entity string, key string, operation string, updated_at timestamp, "
    "previous_updated_at timestamp, changed_fields array<string>"
)
MODELS = ("dim_customer_scd2", "fact_orders", "revenue_by_city")

#: Applied batches between two compactions, and so the most change folders a reader merges.
COMPACT_EVERY = 24


def each(items, fn) -> dict:
    """fn(item) for every item as concurrent Spark jobs; results by item.

    The entities of a batch are independent, so their jobs are submitted
    together and share the executors instead of running one after another.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=len(items)) as pool:
        return dict(zip(items, pool.map(fn, items)))


class StopRequested(RuntimeError):
    """Raised by a run told to stop after a given step (for restart drills)."""


class StateExists(RuntimeError):
    """A first load found state that is already there."""


class Lake:
    def __init__(self, spark: SparkSession, root: str, stop_after: tuple[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stop_after = stop_after
        self._log_cache: dict[tuple[str, str], dict] | None = None
        self._fact_logs: dict[str, DataFrame] = {}
        self._marks = WriterMarks(spark, f"{self.root}/_writers")

    @contextmanager
    def writing(self, take_over: bool = False):
        """Holds the lake for one run; a second run is refused meanwhile.

        A run stopped by a drill leaves its mark like one that was killed: the restart
        has to take over.
        """
        self._marks.claim(take_over)
        try:
            yield self
        except StopRequested:
            raise
        except BaseException:
            self._marks.release()
            raise
        self._marks.release()

    # -- commit log ---------------------------------------------------------

    def _log_path(self) -> str:
        return f"{self.root}/_log"

    def done(self) -> dict[tuple[str, str], dict]:
        """Finished steps: (batch_id, step) -> info."""
        if self._log_cache is None:
            log = session.stored(self.spark, self._log_path(), "json", LOG_SCHEMA)
            rows = [] if log is None else log.collect()
            self._log_cache = {(r.batch_id, r.step): json.loads(r.info) for r in rows}
        return self._log_cache

    def record(self, batch_id: str, step: str, **info) -> None:
        self.record_many([(batch_id, step, info)])

    def record_many(self, entries: list[tuple[str, str, dict]]) -> None:
        """Append finished steps to the log in one small write."""
        self._marks.check()
        rows = [(b, step, json.dumps(info, default=str, sort_keys=True)) for b, step, info in entries]
        lines = F.inline(F.array(*[F.struct(*[F.lit(v).alias(f.name) for v, f in zip(r, LOG_SCHEMA.fields)]) for r in rows]))
        self.spark.range(1, numPartitions=1).select(lines).write.mode("append").json(self._log_path())
        for b, step, text in rows:
            self.done()[(b, step)] = json.loads(text)
        for b, step, _ in rows:
            self.reached(b, step)

    def reached(self, batch_id: str, point: str) -> None:
        """A point of a run: a finished step, or a place inside one (for restart drills).

        Points inside steps are "land:data" (data written, manifest not),
        "state:<entity>" (one entity's state written) and "gold:<model>".
        """
        if self.stop_after == (batch_id, point):
            raise StopRequested(f"stopped at {point} of {batch_id}")

    def applied(self) -> list[str]:
        """Applied batches in the order they were applied."""
        rows = [(info["seq"], b) for (b, s), info in self.done().items() if s == "applied" and info["status"] == "applied"]
        return [b for _, b in sorted(rows)]

    def snapshotted(self) -> list[str]:
        return [b for (b, s) in self.done() if s == "snapshot"]

    # -- paths and readers --------------------------------------------------

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def _changes(self, entity: str, batches: list[str]) -> DataFrame | None:
        """Rows that `batches` inserted or replaced, as logged; None if they changed nothing."""
        logged = [self.done()[(b, "applied")]["changes"][entity] for b in batches]
        folders = [c["folder"] for c in logged if c[M.INSERT] + c[M.REPLACE]]
        return self.spark.read.schema(_change_schema(entity)).parquet(*folders) if folders else None

    def _stored(self, entity: str, applied: list[str]) -> DataFrame | None:
        """The rows among which each key's newest one is its state after `applied`; None if there are none.

        They are the latest compacted state up to then and the rows changed since.
        """
        bases = [b for b in applied if (b, "compacted") in self.done()]
        since = applied[applied.index(bases[-1]) + 1 :] if bases else applied
        columns = [*CONTRACTS[entity].columns, "batch_id"]
        changes = self._changes(entity, since)
        rows = None if changes is None else changes.select(columns)
        if not bases:
            return rows
        base = self.spark.read.schema(_state_schema(entity)).parquet(self.done()[(bases[-1], "compacted")]["folders"][entity]).select(columns)
        return base if rows is None else base.unionByName(rows)

    def state(self, entity: str, as_of: str | None = None) -> DataFrame | None:
        """State after the last applied batch (or after `as_of`), or None before any."""
        applied = self.applied()
        if as_of is not None:
            applied = applied[: applied.index(as_of) + 1]
        if not applied:
            return None
        c = CONTRACTS[entity]
        together = len({self.done()[(b, "conformed")]["pass"] for b in applied}) == 1
        if together and not any((b, "compacted") in self.done() for b in applied):
            # Conformed in one pass, each row knows which batch replaces it.
            changes = self._changes(entity, applied)
            newest = None if changes is None else changes.filter(~F.coalesce(F.col("replaced_by").isin(applied), F.lit(False)))
        else:
            stored = self._stored(entity, applied)
            newest = None if stored is None else M.newest_changes(stored, c)
        if newest is None:
            newest = self.spark.createDataFrame([], _change_schema(entity))
        return newest.withColumn("_hash", C.row_hash(c.attributes)).select(*M.state_columns(c))

    def compact(self) -> None:
        """Writes the current state of every entity as the new base; readers see the same rows before and after."""
        last = self.applied()[-1:]
        if last and (last[0], "compacted") not in self.done():
            folders = each(ENTITIES, lambda e: self._attempt("base", e, last[0]))
            each(ENTITIES, lambda e: self.state(e).write.parquet(folders[e]))
            self.record(last[0], "compacted", folders=folders)

    def change_log(self) -> DataFrame:
        """Every row that an applied batch inserted or replaced: batch_id, entity, key, operation and what changed."""
        out = self.spark.createDataFrame([], CHANGE_LOG)
        for e in ENTITIES:
            changes = self._changes(e, self.applied())
            if changes is not None:
                out = out.unionByName(changes.select("batch_id", F.lit(e).alias("entity"), F.col(CONTRACTS[e].key).alias("key"), "updated_at", "operation", "previous_updated_at", "changed_fields"))
        return out

    def _attempt(self, *parts: str) -> str:
        """A new folder for one attempt at a step; only the log makes its rows count."""
        return f"{self.path(*parts)}-{uuid.uuid4().hex[:8]}"

    def versions(self, exclude: str | None = None) -> DataFrame:
        """Customer versions of committed snapshots (fields, valid_from, batch_id)."""
        batches = [b for b in self.snapshotted() if b != exclude]
        schema = StructType([*_typed_schema(CUSTOMERS).fields, StructField("valid_from", TimestampType()), StructField("batch_id", StringType())])
        if not batches:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path("history")).filter(F.col("batch_id").isin(batches))

    def history(self) -> DataFrame:
        """Type-2 history: customer fields, valid_from, valid_to."""
        return T.with_bounds(self.versions()).select(*CUSTOMERS.fields, "valid_from", "valid_to")

    def published_gold(self, model: str) -> DataFrame | None:
        pub = [(info["seq"], b) for (b, s), info in self.done().items() if s == "gold" and info["published"]]
        if not pub:
            return None
        last = max(pub)[1]
        return self.facts(last) if model == "fact_orders" else self.spark.read.parquet(self.path("gold", f"batch={last}", model))

    def _conformed_with(self, batch_id: str) -> tuple[str | None, list[str]]:
        """The batch applied before those conformed in one pass with `batch_id`, and these in order.

        Only batches that follow each other count. There are none if an applied one took no
        snapshot: history then lacks its versions.
        """
        if set(self.applied()) - set(self.snapshotted()):
            return batch_id, []
        found = {b: info for (b, s), info in self.done().items() if s == "conformed" and not info["refused"]}
        found = {b: info for b, info in found.items() if info["pass"] == found[batch_id]["pass"]}
        follower = {info["follows"]: b for b, info in found.items()}
        order = [batch_id]
        while found[order[0]]["follows"] in found:
            order.insert(0, found[order[0]]["follows"])
        while order[-1] in follower:
            order.append(follower[order[-1]])
        return found[order[0]]["follows"], order

    def facts(self, batch_id: str) -> DataFrame:
        """The order fact after `batch_id`: every current order with its product and its customer version.

        Orders are joined once for all batches conformed in one pass, from the state before
        them, the history and what each changes; the rows say for which batches they hold.
        """
        before, order = self._conformed_with(batch_id)
        key = (order[0] if order else batch_id, "facts")
        if self.done().get(key, {}).get("batches") != order:
            folder = self._attempt("facts", key[0])
            G.fact_log(*self._fact_inputs(before, order)).write.parquet(folder, compression="zstd")
            self.record(*key, folder=folder, batches=order)
        folder = self.done()[key]["folder"]
        if folder not in self._fact_logs:
            self._fact_logs[folder] = self.spark.read.parquet(folder)
        place = order.index(batch_id) + 1 if order else 0
        return self._fact_logs[folder].filter((F.col("since") <= place) & (F.col("until") > place)).select(*G.FACT_COLUMNS)

    def _fact_inputs(self, before: str | None, order: list[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Orders, products and customer versions for `gold.fact_log`: those after `before`, and what `order` brings."""
        place = lambda c: F.array_position(F.lit(order), F.col(c)).cast("int") if order else F.lit(0)

        def changes(e: str) -> DataFrame:
            rows = self._written("clean", e, _change_schema(e)).filter(F.col("batch_id").isin(order) & F.col("operation").isin(M.INSERT, M.REPLACE))
            return rows.withColumn("since", place("batch_id"))

        def stored(e: str) -> DataFrame | None:
            return None if before is None else self.state(e, before).withColumn("since", F.lit(0))

        def both(old: DataFrame | None, new: DataFrame) -> DataFrame:
            return new if old is None else old.select(new.columns).unionByName(new)

        replaced = F.col("replaced_by").isNotNull() & F.col("replaced_by").isin(order)
        orders = changes("orders").withColumn("until", F.when(replaced, place("replaced_by")).otherwise(F.lit(G.ENDLESS)))
        columns = [c for c in G.FACT_COLUMNS if c in orders.columns]
        kept = stored("orders")
        if kept is not None:
            first = orders.groupBy("order_id").agg(F.min("since").alias("until"))
            kept = kept.join(first, "order_id", "left").fillna(G.ENDLESS, "until")
        products = changes("products").filter((F.col("operation") == M.INSERT) | (F.size("changed_fields") > 0))
        versions = changes("customers").withColumn("valid_from", F.col(CUSTOMERS.version)).select(*CUSTOMERS.fields, "valid_from", "since")
        if before is not None:
            known = self.versions().filter(~F.col("batch_id").isin(order)).withColumn("since", F.lit(0))
            versions = both(known, versions)
        return (
            both(kept, orders.select(*columns, "since", "until")),
            both(stored("products"), products.select("product_id", "product_name", "category", "since")),
            versions.withColumn("customer_version_key", T.version_key()),
        )

    # -- steps --------------------------------------------------------------

    def land(self, batch_id: str, seq: int, lines: DataFrame) -> None:
        """Land one batch's canonical lines (batch_id, entity, line) and its manifest."""
        self.land_all([(batch_id, seq)], lines, after_data=lambda: self.reached(batch_id, "land:data"))

    def land_all(self, batches: list[tuple[str, int]], lines: DataFrame, after_data=None) -> None:
        """Land many batches at once: one data write for all, then all their manifests.

        Each batch's manifest still follows its data. Batches already landed are
        compared, not rewritten; one with other rows than before is refused.
        """
        ids = [b for b, _ in batches]
        L.check_batch_ids(ids)
        grid = self.spark.createDataFrame([(b, e) for b in ids for e in ENTITIES], "batch_id string, entity string")
        manifest = grid_digests(lines.filter(F.col("batch_id").isin(ids)), grid).withColumn(
            "object_key", F.concat(F.lit("bronze/data/batch_id="), "batch_id", F.lit("/entity="), "entity")
        )
        L.land(self.spark, self.root, lines, ids, manifest, after_data)
        new = [(b, "landed", {"seq": s}) for b, s in batches if (b, "landed") not in self.done()]
        if new:
            self.record_many(new)

    def _landed(self, batches: list[str]) -> DataFrame:
        lines = L.read_lines(self.spark, self.root, batches[0] if len(batches) == 1 else None)
        return lines.filter(F.col("batch_id").isin(batches))

    def verify(self, batches: list[str]) -> DataFrame:
        return L.verify(self.spark, self.root, multiset_digest(self._landed(batches), ["batch_id", "entity"]), batches)

    def read_batches(self, batches: list[str]) -> dict[str, DataFrame]:
        """The landed rows of some batches per entity, all-string contract fields."""
        lines = self._landed(batches)
        out = {}
        for e in ENTITIES:
            c = CONTRACTS[e]
            out[e] = lines.filter(F.col("entity") == e).select(
                "batch_id", F.from_json("line", c.raw_schema).alias("_r")
            ).select("batch_id", *[F.col(f"_r.{f}").alias(f) for f in c.fields])
        return out

    def conform(self, batches: list[str], feeds: dict[str, DataFrame] | None = None, again: bool = False) -> None:
        """Verifies, quarantines, cleans and counts landed batches, all that wait in one pass for each entity.

        The same pass finds what each batch does to the state when those before it are
        applied: a key's rows of all batches, and its stored ones, meet in one shuffle.
        Which batches then change the state is decided by `apply`, in their order.
        """
        waiting = [b for b in batches if again or (b, "conformed") not in self.done()]
        if not waiting:
            return
        refused: dict[str, str] = {}
        for r in self.verify(waiting).filter(F.col("status") != "ok").collect():
            refused.setdefault(r.batch_id, f"verify: {r.reason}")
        feeds = feeds or self.read_batches(waiting)
        usable = [b for b in waiting if b not in refused]
        landed = {(r.batch, r.entity): r.rows for r in L.read_manifests(self.spark, self.root).filter(F.col("batch").isin(usable)).collect()}

        def prepare(e: str) -> dict[str, dict]:
            """Each usable batch's counts: the rows rejected, those by operation, and whether versions conflict."""
            c = CONTRACTS[e]
            flagged = C.flag_rows(feeds[e].filter(F.col("batch_id").isin(usable)), c)
            _write_partition(C.quarantine(flagged, c), self.path("quarantine", e))
            rows = flagged.filter("_valid").select("batch_id", *c.columns)
            stored = self._stored(e, self.applied())
            if stored is not None:
                rows = rows.unionByName(stored.select(F.lit(None).cast("string").alias("batch_id"), *c.columns))
            place = F.coalesce(F.array_position(F.lit(usable), F.col("batch_id")), F.lit(0))
            newest = C.newest_and_conflicts(rows.repartition(c.key).withColumn("_place", place), c, ("_place",))
            rows = M.with_successor(M.classified(newest, c, "_place"), c, "_place").filter("_place > 0").drop("_place")
            _write_partition(rows, self.path("clean", e))
            counts = {b: {"rejected": 0, "conflict": False, "operations": {}} for b in usable}
            for r in self._written("quarantine", e, "batch_id string").filter(F.col("batch_id").isin(usable)).groupBy("batch_id").count().collect():
                counts[r.batch_id]["rejected"] = r["count"]
            clean = self._written("clean", e, "conflict boolean, operation string, batch_id string").filter(F.col("batch_id").isin(usable))
            for r in clean.groupBy("batch_id", "operation").agg(F.count("*").alias("n"), F.max("conflict").alias("conflict")).collect():
                counts[r.batch_id]["operations"][r.operation] = r.n
                counts[r.batch_id]["conflict"] |= r.conflict
            return counts

        found = each(ENTITIES, prepare) if usable else {}
        entries, run = [], uuid.uuid4().hex
        before = self.applied()[-1] if self.applied() else None
        for b in waiting:
            if b in refused:
                rows, effects = metric_rows(b, {e: feeds[e].filter(F.col("batch_id") == b) for e in ENTITIES}), {}
            else:
                own = {e: found[e][b] for e in ENTITIES}
                effects = {e: n["operations"] for e, n in own.items()}
                counts = {e: {"input": landed[(b, e)], "accepted_unique": sum(effects[e].values()), "rejected": n["rejected"]} for e, n in own.items()}
                rows = [metric_row(b, e, m) for e, m in counts.items()]
                if any(n["conflict"] for n in own.values()):
                    refused[b] = "same-time conflict"
            entries.append((b, "conformed", {"refused": refused.get(b), "rows": rows, "effects": effects, "follows": before, "pass": run}))
            before = b
        self.record_many(entries)

    def _written(self, folder: str, entity: str, schema: str) -> DataFrame:
        """Some columns of the rows that conforming wrote, none if it has written nothing."""
        found = session.stored(self.spark, self.path(folder, entity), schema=schema)
        return self.spark.createDataFrame([], schema) if found is None else found

    def apply(
        self, batch_id: str, seq: int, first_load: bool = False, feeds: dict[str, DataFrame] | None = None
    ) -> list[dict]:
        """Bronze to Silver for one batch; returns one metrics row per entity.

        The stale-update guard sees the rows of every entity before any change is
        written. A failing batch leaves the state as it was.
        """
        key = (batch_id, "applied")
        if first_load and self.applied():
            raise StateExists("state tables already hold rows; a first load would overwrite them")
        if key in self.done():
            return self.done()[key]["rows"]
        self.conform([batch_id], feeds)
        last = self.applied()[-1:]
        if [self.done()[(batch_id, "conformed")]["follows"]] != (last or [None]):
            # Conformed for another state than the one it now meets.
            self.conform([batch_id], feeds, again=True)
        found = self.done()[(batch_id, "conformed")]
        rows = [dict(r) for r in found["rows"]]
        if found["refused"]:
            return self._fail(batch_id, seq, rows, reason=found["refused"])
        if any(counts.get(kind) for counts in found["effects"].values() for kind in (M.OLDER, M.SAME_TIME_CHANGED)):
            return self._fail(batch_id, seq, rows, reason="stale update")
        known = {r["entity"]: r["state_rows"] for b in last for r in self.done()[(b, "applied")]["rows"]}

        def write(e: str) -> dict:
            counts = found["effects"][e]
            folder = self._attempt("changes", e, batch_id)
            if counts.get(M.INSERT) or counts.get(M.REPLACE):
                clean = self.spark.read.schema(_change_schema(e)).option("basePath", self.path("clean", e)).parquet(self.path("clean", e, f"batch_id={batch_id}"))
                clean.filter(F.col("operation") != M.RESEND).write.parquet(folder, compression="zstd")
            self.reached(batch_id, f"state:{e}")
            return {"folder": folder, **{kind: counts.get(kind, 0) for kind in (M.INSERT, M.REPLACE, M.RESEND)}}

        written = each(ENTITIES, write)
        for r in rows:
            r["state_rows"] = known.get(r["entity"], 0) + written[r["entity"]][M.INSERT]
            r["status"] = "applied"
        self.record(batch_id, "applied", seq=seq, status="applied", rows=rows, changes=written)
        if len(self.applied()) % COMPACT_EVERY == 0:
            self.compact()
        return rows

    def _fail(self, batch_id: str, seq: int, rows: list[dict], reason: str) -> list[dict]:
        for r in rows:
            r["status"] = "failed"
            r["state_rows"] = None
        self.record(batch_id, "applied", seq=seq, status="failed", reason=reason, rows=rows)
        return rows

    def tables(self, models: G.Models | None = None) -> dict[str, DataFrame]:
        out = {e: self.state(e) for e in ENTITIES}
        if models is not None:
            out["dim_customer_scd2"] = models.dim
            out["fact_orders"] = models.fact_orders
        return out

    def source_checks(self, batch_id: str, seq: int) -> list[str]:
        """Names of the failed source checks on the state after `batch_id`."""
        key = (batch_id, "source_checks")
        if key not in self.done():
            rows = G.gate(G.SOURCE_CHECKS, "source", self.tables()).filter(~F.col("passed")).collect()
            self.record(batch_id, "source_checks", seq=seq, failed=sorted(r.check_name for r in rows))
        return self.done()[key]["failed"]

    def snapshot(self, batch_id: str, seq: int) -> int:
        """Append the versions the customer state after `batch_id` opens; once per batch."""
        key = (batch_id, "snapshot")
        if key not in self.done():
            before = self.applied()[: self.applied().index(batch_id)]
            if set(before[-1:]) <= set(self.snapshotted()):
                # Every key has its current row as open version, so just the rows that the batch changed open another.
                changed = self._changes("customers", [batch_id])
                changed = self.spark.createDataFrame([], _change_schema("customers")) if changed is None else changed
                opened = changed.select(*CUSTOMERS.fields, F.col(CUSTOMERS.version).alias("valid_from"))
            else:
                opened = T.snapshot(self.versions(exclude=batch_id), self.state("customers", batch_id))
            _write_partition(opened.withColumn("batch_id", F.lit(batch_id)), self.path("history"))
            n = self.spark.read.parquet(self.path("history")).filter(F.col("batch_id") == batch_id).count()
            self.record(batch_id, "snapshot", seq=seq, opened=n)
        return self.done()[key]["opened"]

    def build_gold(self, batch_id: str, seq: int) -> dict:
        """Rebuild dimension, fact and revenue for `batch_id`; publish if every model check passes."""
        key = (batch_id, "gold")
        if key not in self.done():
            models = self._staged(batch_id, self.path("gold", f"batch={batch_id}"), self.facts(batch_id))
            checks = lambda: G.gate(G.MODEL_CHECKS, "model", self.tables(models)).filter(~F.col("passed")).collect()
            totals = lambda: models.fact.agg(F.count(F.lit(1)).alias("n"), F.sum("order_amount").cast(G.REVENUE).alias("r")).first()
            found = each([checks, totals, models.dim.count, models.revenue_by_city.count], lambda job: job())
            failed, sums, versions, cities = found.values()
            self.record(
                batch_id,
                "gold",
                seq=seq,
                published=not failed,
                failed=sorted(r.check_name for r in failed),
                rows=dict(zip(MODELS, (versions, sums.n, cities))),
                revenue=None if sums.r is None else str(sums.r),
            )
        return self.done()[key]

    def _staged(self, batch_id: str, folder: str, fact: DataFrame) -> G.Models:
        """Writes the dimension after `batch_id` and the revenue of `fact`, which is stored already."""
        models = G.Models(dim=T.dimension(self.history()), fact=fact)

        def write(n: str) -> DataFrame:
            rows = getattr(models, "dim" if n == "dim_customer_scd2" else n)
            if n != "fact_orders":
                rows.write.mode("overwrite").parquet(f"{folder}/{n}", compression="zstd")
                rows = self.spark.read.schema(rows.schema).parquet(f"{folder}/{n}")
            self.reached(batch_id, f"gold:{n}")
            return rows

        return G.Models(dim=each(MODELS, write)["dim_customer_scd2"], fact=fact)

    def publish_matched(self, batch_id: str, seq: int) -> dict:
        """Publishes Gold from the orders that found their customer version and product; the rest are held.

        All orders are tried again after every batch, so a held one is released as soon as
        what it lacks has arrived. Held rows are kept with what each lacks. The model
        checks run before the log publishes the tables.
        """
        key = (batch_id, "matched")
        if key in self.done():
            return self.done()[key]
        folder = self._attempt("matched", batch_id)
        tried = self.facts(batch_id).withColumn("held", F.size(G.lacking()) > 0)
        fact, held = tried.filter(~F.col("held")).select(*G.FACT_COLUMNS), tried.filter("held").select(*G.FACT_COLUMNS)
        tables = {**self.tables(self._staged(batch_id, folder, fact)), "held_orders": held}
        before = self.held_orders()
        before = (held.limit(0) if before is None else before).select("order_id", F.lit(True).alias("was_held"))
        amount = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("order_amount"))), F.lit(0)).cast(G.REVENUE)
        is_held, was_held = F.col("held"), F.col("was_held").isNotNull()
        totals = tried.join(before, "order_id", "left").agg(
            F.count_if(~is_held).alias("published_orders"),
            amount(~is_held).alias("published_revenue"),
            F.count_if(is_held).alias("held_orders"),
            amount(is_held).alias("held_revenue"),
            F.count_if(is_held & ~was_held).alias("newly_held"),
            F.count_if(~is_held & was_held).alias("released"),
        )
        checks = lambda: G.gate(G.MODEL_CHECKS, "model", tables).filter(~F.col("passed")).collect()
        failed, sums = each([checks, totals.first], lambda job: job()).values()
        self.record(batch_id, "matched", seq=seq, folder=folder, published=not failed, failed=sorted(r.check_name for r in failed), **sums.asDict())
        return self.done()[key]

    def held_orders(self) -> DataFrame | None:
        """The orders held after the last batch, with what each lacks; None before any was tried."""
        tried = [(info["seq"], b) for (b, s), info in self.done().items() if s == "matched"]
        return self.facts(max(tried)[1]).withColumn("lacks", G.lacking()).filter(F.size("lacks") > 0) if tried else None


def metric_row(batch_id: str, entity: str, metrics) -> dict:
    """The counts of one batch and entity; `metrics` is None for an entity without rows."""
    counts = ("input", "accepted_unique", "rejected")
    return {"batch_id": batch_id, "entity": entity, **{n: metrics[n] if metrics else 0 for n in counts}}


def metric_rows(batch_id: str, feeds: dict[str, DataFrame]) -> list[dict]:
    """The counts of one batch for every entity, from that batch's rows."""
    found = each(ENTITIES, lambda e: C.batch_metrics(C.flag_rows(feeds[e], CONTRACTS[e]), CONTRACTS[e]).first())
    return [metric_row(batch_id, e, m) for e, m in found.items()]


def _write_partition(df: DataFrame, path: str) -> None:
    """Write `df` into its batch_id partitions, replacing only those partitions."""
    df.write.mode("overwrite").options(partitionOverwriteMode="dynamic", compression="zstd").partitionBy("batch_id").parquet(path)


def _typed_schema(contract) -> StructType:
    types = {"is_deleted": BooleanType(), "updated_at": TimestampType()}
    return StructType([StructField(f, types.get(f, StringType())) for f in contract.fields])


@functools.cache
def _change_schema(entity: str) -> StructType:
    """Columns and types of an entity's change rows, as its contract gives them."""
    c = CONTRACTS[entity]
    empty = SparkSession.active().createDataFrame([], StructType([StructField("batch_id", StringType()), *c.raw_schema.fields]))
    return M.with_successor(M.classified(C.flag_rows(empty, c).select(*c.columns, "batch_id"), c, "batch_id"), c, "batch_id").schema


def _state_schema(entity: str) -> StructType:
    fields = [f for f in _change_schema(entity).fields if f.name not in M.CHANGE_COLUMNS]
    return StructType([*fields, StructField("_hash", BinaryType())])


def batch_lines(feeds: dict[str, DataFrame], batch_id: str | None = None) -> DataFrame:
    """Canonical lines of one batch (or of all) from the feed tables of all entities."""
    L.check_entities(feeds)
    out = None
    for e in ENTITIES:
        rows = feeds[e] if batch_id is None else feeds[e].filter(F.col("batch_id") == batch_id)
        part = (
            rows
            .select("batch_id", F.lit(e).alias("entity"), canonical_line(CONTRACTS[e].fields).alias("line"))
        )
        out = part if out is None else out.unionByName(part)
    return out
