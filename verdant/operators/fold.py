"""Apply command logs through a state machine, refusing illegal moves.

A command is ``(entity_id, seq, ts, role, action)``.  A refused command
leaves the state unchanged, so the result of a command depends on every
earlier one and ``lag`` is not enough: the log must be folded in order.

Folding a whole entity's log in one task would put a hot entity (or one with
a very long log) on a single executor.  Because the status set is finite,
each command is a function ``status -> status``, and functions compose, so
the fold is a parallel prefix scan over a tree of bounded fan-out: commands
get their dense position in the entity's log (numbered per hour, see
``sequencing.number_within``), consecutive runs of ``FANOUT`` commands form
the leaf chunks, each level groups ``FANOUT`` chunks of the level below and
composes their maps, until each entity has one chunk.  Going back down, each
chunk's entering status yields its children's entering statuses, and the
leaves are folded from theirs to report every command.  No array ever holds
more than ``FANOUT`` items, so the work is linear in the log and spread over
as many tasks as there are chunks; the depth grows with the logarithm of the
longest log.  All folds are Spark higher-order functions (``aggregate`` over
``transform``), evaluated in the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from verdant.operators.sequencing import number_within
from verdant.sources.storage import spread, write_snapshot

NONE = ""
"""Status of an entity that does not exist yet (creation commands start here)."""


@dataclass(frozen=True)
class Transition:
    source: str
    action: str
    target: str
    roles: tuple[str, ...]


@dataclass(frozen=True)
class StateMachine:
    name: str
    transitions: tuple[Transition, ...]

    @property
    def statuses(self) -> list[str]:
        seen = [NONE]
        for t in self.transitions:
            for s in (t.source, t.target):
                if s not in seen:
                    seen.append(s)
        return seen

    def by_role(self) -> Column:
        """Map ``'from|action|role' -> to``."""
        keys, values = [], []
        for t in self.transitions:
            for r in t.roles:
                keys.append(F.lit(f"{t.source}|{t.action}|{r}"))
                values.append(F.lit(t.target))
        return F.map_from_arrays(F.array(*keys), F.array(*values))

    def by_action(self) -> Column:
        """Map ``'from|action' -> true`` for moves some role may make."""
        keys = sorted({f"{t.source}|{t.action}" for t in self.transitions})
        return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(True) for _ in keys]))


def _step(machine: StateMachine, status: Column, action: Column, role: Column) -> Column:
    return F.element_at(machine.by_role(), F.concat_ws("|", status, action, role))


def _states(machine: StateMachine) -> Column:
    return F.array(*[F.lit(s) for s in machine.statuses])


def _command_fn(machine: StateMachine, command: Column) -> Column:
    """The command (a struct with ``action`` and ``role``) as a function over
    the machine's statuses.

    Represented as an array aligned with ``machine.statuses``: element ``i``
    is the status after the command when it starts from status ``i``.
    """
    return F.transform(_states(machine),
                       lambda s: F.coalesce(_step(machine, s, command["action"], command["role"]), s))


def _apply_fn(machine: StateMachine, fn: Column, status: Column) -> Column:
    """Status after ``fn`` from ``status``; unknown statuses stay as they are."""
    pos = F.array_position(_states(machine), status)
    return F.when(pos > 0, F.element_at(fn, pos.cast("int"))).otherwise(status)


def _compose(machine: StateMachine, first: Column, then: Column) -> Column:
    return F.transform(first, lambda mid: _apply_fn(machine, then, mid))


FANOUT = 64
"""Commands per leaf chunk and chunks per parent chunk."""


def apply_commands(states: DataFrame, commands: DataFrame, machine: StateMachine,
                   bucket_unit: str = "hour", fanout: int = FANOUT) -> DataFrame:
    """Fold ``commands`` over ``states`` (``entity_id, status``) in ``(ts, seq)`` order.

    Returns one row per command: ``entity_id, seq, ts, role, action,
    status_before, status_after, accepted, reason``; ``reason`` is
    ``forbidden`` when another role could make the move and
    ``illegal_transition`` otherwise.  Entities without a state start from
    ``NONE`` (creation).  Statuses outside the machine refuse every command.
    Commands of one entity with equal ``ts`` and ``seq`` are taken in role
    and action order.
    """
    identity = _states(machine)
    # Commands, numbered commands and leaves are stored, so that no task holds the
    # sorted rows of several of these steps, or of those that made the commands.
    cmd = write_snapshot(commands.select("entity_id", "seq", "ts", "role", "action"), "commands", area="work")
    # Dense positions, so consecutive runs of `fanout` commands form the leaves.
    bucket = F.date_trunc(bucket_unit, "ts")
    cmd = write_snapshot(number_within(spread(cmd, "entity_id", bucket), ["entity_id"], ["ts", "seq", "role", "action"],
                                       bucket, name="_n")
                         .withColumn("_c", F.expr(f"(_n - 1) div {fanout}")).drop("_n"), "numbered_commands", area="work")

    # 1. leaves, each composed into one map
    leaf = write_snapshot(spread(cmd, "entity_id", "_c").groupBy("entity_id", "_c")
                          .agg(F.array_sort(F.collect_list(F.struct("ts", "seq", "role", "action"))).alias("_cmds")),
                          "command_runs", area="work")
    # The tree's depth follows the longest log: one number for the driver.
    chunks = (leaf.agg(F.max("_c")).first()[0] or 0) + 1
    current = leaf.select("entity_id", "_c", F.aggregate(
        "_cmds", identity, lambda acc, c: _compose(machine, acc, _command_fn(machine, c))).alias("_g"))

    # 2. upper levels until each entity has a single chunk
    levels = []
    while chunks > 1:
        up = (current.withColumn("_p", F.expr(f"_c div {fanout}"))
                     .groupBy("entity_id", "_p")
                     .agg(F.array_sort(F.collect_list(F.struct(F.col("_c").alias("_k"), "_g"))).alias("_kids"))
                     .withColumnRenamed("_p", "_c"))
        levels.append(up)
        current = up.select("entity_id", "_c", F.aggregate(
            "_kids", identity, lambda acc, x: _compose(machine, acc, x["_g"])).alias("_g"))
        chunks = -(-chunks // fanout)

    # 3. entering statuses, from the stored status at the top down to the leaves
    init = states.select("entity_id", F.col("status").alias("_init"))
    starts = (current.select("entity_id", "_c").join(init, "entity_id", "left")
                     .select("entity_id", "_c", F.coalesce(F.col("_init"), F.lit(NONE)).alias("_start")))
    seed = F.struct(F.col("_start").alias("status"),
                    F.array().cast("array<struct<_k:bigint,_start:string>>").alias("starts"))

    def advance(acc, x):
        entry = F.struct(x["_k"].cast("bigint").alias("_k"), acc["status"].alias("_start"))
        return F.struct(_apply_fn(machine, x["_g"], acc["status"]).alias("status"),
                        F.concat(acc["starts"], F.array(entry)).alias("starts"))

    for level in reversed(levels):
        starts = (level.join(starts, ["entity_id", "_c"])
                       .select("entity_id", F.explode(F.aggregate("_kids", seed, advance)["starts"]).alias("s"))
                       .select("entity_id", F.col("s._k").alias("_c"), F.col("s._start").alias("_start")))

    # 4. fold each leaf from its entering status, reporting every command
    rows = leaf.join(starts, ["entity_id", "_c"])
    seed2 = F.struct(F.col("_start").alias("status"),
                     F.array().cast("array<struct<seq:bigint,ts:timestamp_ntz,role:string,action:string,"
                                    "status_before:string,status_after:string,accepted:boolean,reason:string>>")
                      .alias("out"))

    def record(acc, c):
        before = acc["status"]
        to = _step(machine, before, c["action"], c["role"])
        ok = to.isNotNull()
        known = F.coalesce(F.element_at(machine.by_action(), F.concat_ws("|", before, c["action"])), F.lit(False))
        reason = F.when(ok, F.lit(None).cast("string")).when(known, F.lit("forbidden")) \
                  .otherwise(F.lit("illegal_transition"))
        after = F.coalesce(to, before)
        item = F.struct(c["seq"].cast("bigint").alias("seq"), c["ts"].cast("timestamp_ntz").alias("ts"),
                        c["role"].alias("role"), c["action"].alias("action"),
                        before.alias("status_before"), after.alias("status_after"),
                        ok.alias("accepted"), reason.alias("reason"))
        return F.struct(after.alias("status"), F.concat(acc["out"], F.array(item)).alias("out"))

    folded = rows.select("entity_id", F.explode(F.aggregate("_cmds", seed2, record)["out"]).alias("r"))
    return folded.select("entity_id", "r.*")


def final_states(states: DataFrame, results: DataFrame) -> DataFrame:
    """Each entity's status after its commands (unchanged when it had none)."""
    last = (results.groupBy("entity_id")
                   .agg(F.max(F.struct("ts", "seq", "status_after")).alias("_l"))
                   .select("entity_id", F.col("_l.status_after").alias("_new")))
    j = states.select("entity_id", "status").join(last, "entity_id", "full_outer")
    return j.select("entity_id", F.col("status").alias("old_status"),
                    F.coalesce(F.col("_new"), F.col("status")).alias("status"))


# ---- the marketplace's state machines ---------------------------------------

STAFF = ("OWNER", "MANAGER", "ADMIN")
OWNER_ADMIN = ("OWNER", "ADMIN")

ORDER_MACHINE = StateMachine("order", (
    Transition(NONE, "create", "PENDING", STAFF + ("BUYER",)),
    Transition("PENDING", "confirm", "CONFIRMED", STAFF),
    Transition("CONFIRMED", "start_loading", "LOADING", STAFF),
    Transition("LOADING", "finish_loading", "LOADED", STAFF),
    Transition("LOADING", "finish_loading_short", "PARTIALLY_FULFILLED", STAFF),
    Transition("LOADED", "complete", "COMPLETED", STAFF),
    Transition("PARTIALLY_FULFILLED", "complete", "COMPLETED", STAFF),
    Transition("PENDING", "cancel", "CANCELLED", STAFF + ("BUYER",)),
    Transition("CONFIRMED", "cancel", "CANCELLED", STAFF),
    Transition("LOADING", "cancel", "CANCELLED", STAFF),
))

QUOTATION_MACHINE = StateMachine("quotation", (
    Transition(NONE, "create_customer", "CUSTOMER_DRAFT", STAFF),
    Transition(NONE, "create_internal", "INTERNAL_DRAFT", STAFF),
    Transition("CUSTOMER_DRAFT", "send", "CUSTOMER_SENT", STAFF),
    Transition("CUSTOMER_DRAFT", "approve", "CUSTOMER_SENT", STAFF),
    Transition("CUSTOMER_SENT", "recall", "CUSTOMER_DRAFT", STAFF),
    Transition("CUSTOMER_SENT", "accept", "CUSTOMER_ACCEPTED", ("BUYER",)),
    Transition("CUSTOMER_SENT", "reject", "CUSTOMER_REJECTED", ("BUYER",)),
    Transition("CUSTOMER_SENT", "expire", "EXPIRED", ("SYSTEM",)),
    Transition("CUSTOMER_ACCEPTED", "convert", "CONVERTED", STAFF),
))

AD_MACHINE = StateMachine("ad", (
    Transition(NONE, "create", "DRAFT", STAFF),
    Transition("DRAFT", "publish", "PUBLISHED", STAFF),
    Transition("PUBLISHED", "pause", "PAUSED", STAFF),
    Transition("PAUSED", "resume", "PUBLISHED", STAFF),
    Transition("PUBLISHED", "expire", "EXPIRED", STAFF + ("SYSTEM",)),
    Transition("PAUSED", "expire", "EXPIRED", STAFF + ("SYSTEM",)),
    Transition("EXPIRED", "renew", "PUBLISHED", STAFF),
) + tuple(Transition(s, "archive", "ARCHIVED", STAFF)
          for s in ("DRAFT", "PUBLISHED", "PAUSED", "EXPIRED")))

SUBSCRIPTION_MACHINE = StateMachine("subscription", (
    Transition(NONE, "create", "ACTIVE", OWNER_ADMIN),
    Transition("ACTIVE", "pause", "PAUSED", ("ADMIN",)),
    Transition("PAUSED", "resume", "ACTIVE", ("ADMIN",)),
    Transition("ACTIVE", "cancel", "CANCELLED", OWNER_ADMIN),
    Transition("PAUSED", "cancel", "CANCELLED", OWNER_ADMIN),
    Transition("ACTIVE", "expire", "EXPIRED", ("SYSTEM", "ADMIN")),
) + tuple(Transition(s, f"force_{t.lower()}", t, ("ADMIN",))
          for s in ("ACTIVE", "PAUSED", "CANCELLED", "EXPIRED")
          for t in ("ACTIVE", "PAUSED", "CANCELLED", "EXPIRED") if s != t))

ENQUIRY_MACHINE = StateMachine("enquiry", (
    Transition(NONE, "create", "NEW", ("OWNER", "MANAGER")),
    Transition("NEW", "engage", "IN_PROGRESS", STAFF),
    Transition("IN_PROGRESS", "link_quotation", "QUOTATION_CREATED", STAFF),
    Transition("NEW", "link_quotation", "QUOTATION_CREATED", STAFF),
) + tuple(Transition(s, "close", "CLOSED", STAFF) for s in ("NEW", "IN_PROGRESS", "QUOTATION_CREATED"))
  + tuple(Transition(s, "cancel", "CANCELLED", STAFF) for s in ("NEW", "IN_PROGRESS", "QUOTATION_CREATED")))

REPORT_MACHINE = StateMachine("report", (
    Transition(NONE, "file", "PENDING", ("OWNER", "MANAGER")),
    Transition("PENDING", "review", "REVIEWED", ("ADMIN",)),
    Transition("PENDING", "dismiss", "DISMISSED", ("ADMIN",)),
))

MACHINES = {m.name: m for m in (ORDER_MACHINE, QUOTATION_MACHINE, AD_MACHINE, SUBSCRIPTION_MACHINE,
                                ENQUIRY_MACHINE, REPORT_MACHINE)}
