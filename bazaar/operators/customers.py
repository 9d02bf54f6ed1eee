"""Customer work list and type 2 customer history.

History is kept per key (customer code, source system). For each delivery k with run date Dk the
customer's candidate tuple (name, gender, age) is compared with the key's active version:

* no active version: open one (start Dk, end 9999-12-31, active);
* a different tuple: if the active version started on Dk it is updated in place, otherwise it
  closes at Dk and a version opens under the same durable id.

Other active rows of the key close at Dk in any case.

``customer_versions`` replays any number of deliveries at once. Per key it collects one candidate
per delivery that brought rows for it (bounded by the number of deliveries) and folds them in
delivery order with Spark's ``aggregate``; the result equals running the load delivery by delivery.
Candidates come from aggregations with map-side combining, so a hot code (the walk-in customer)
shrinks to one row per delivery before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bazaar import schemas as S
from bazaar.functions.parsing import digits_age, utc_date
from bazaar.operators.keys import assign_dense_ids, next_id_base
from bazaar.session import stored

KEY = ["customer_src_id", "source_system"]
EVENT_TYPE = "struct<batch:int,eff:date,name:string,gender:string,age:smallint,inplace:boolean>"
STATE_TYPE = f"struct<has:boolean,name:string,gender:string,age:smallint,start:date,events:array<{EVENT_TYPE}>>"


def work_customers(staged_cards: DataFrame) -> DataFrame:
    """Distinct (code, gender, age, name) of card rows; a nameless tuple survives only when its code
    has no named tuple (an empty name counts as a name)."""
    t = staged_cards.filter(F.col("customer_id").isNotNull()).select("customer_id", "gender", "age", "customer_name").distinct()
    named = t.filter(F.col("customer_name").isNotNull()).select("customer_id").distinct()
    nameless = t.filter(F.col("customer_name").isNull()).join(named, "customer_id", "left_anti")
    return t.filter(F.col("customer_name").isNotNull()).unionByName(nameless)


def _nn(c: str) -> list[Column]:
    """Sort key putting null lowest, then the value."""
    return [F.col(c).isNotNull().alias(f"{c}_nn"), F.col(c)]


def card_candidates(valid_cards: DataFrame) -> DataFrame:
    """Per card code and delivery: the candidate tuple over rows staged up to that delivery.

    The candidate is the greatest row by (has a name, refresh_dt, sale time, name, gender, age),
    nulls lowest; null name and gender become n.a. and a non-digit age becomes -1.
    """
    rank = F.struct(
        F.col("customer_name").isNotNull().alias("named"), F.col(S.REFRESH_DT),
        *_nn("timestamp_text"), *_nn("customer_name"), *_nn("gender"), *_nn("age"),
    )
    per_batch = valid_cards.groupBy("customer_id", S.BATCH_ID).agg(
        F.max(rank).alias("best"), F.min(S.REFRESH_DT).alias("batch_ts")
    )
    upto = Window.partitionBy("customer_id").orderBy(S.BATCH_ID).rowsBetween(Window.unboundedPreceding, 0)
    running = per_batch.withColumn("best", F.max("best").over(upto))
    return running.select(
        F.col("customer_id").alias("customer_src_id"),
        F.lit(S.WORK_SYSTEM).alias("source_system"),
        F.lit(S.WORK_ENTITY).alias("source_entity"),
        S.BATCH_ID,
        utc_date(F.col("batch_ts")).alias("run_dt"),
        F.coalesce(F.col("best.customer_name"), F.lit(S.NA)).alias("name"),
        F.coalesce(F.col("best.gender"), F.lit(S.NA)).alias("gender"),
        digits_age(F.col("best.age")).alias("age"),
    )


def invoice_candidates(valid_invoices: DataFrame) -> DataFrame:
    """Invoice-side customers: each code once, at its first delivery, with unknown attributes."""
    first = valid_invoices.groupBy("customer_id").agg(F.min(F.struct(S.BATCH_ID, S.REFRESH_DT)).alias("f"))
    return first.select(
        F.col("customer_id").alias("customer_src_id"),
        F.lit(S.INVOICE_SYSTEM).alias("source_system"),
        F.lit(S.INVOICE_ENTITY).alias("source_entity"),
        F.col(f"f.{S.BATCH_ID}").alias(S.BATCH_ID),
        utc_date(F.col(f"f.{S.REFRESH_DT}")).alias("run_dt"),
        F.lit(S.NA).alias("name"), F.lit(S.NA).alias("gender"), F.lit(-1).cast("smallint").alias("age"),
    )


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _differs(acc: Column, x: Column, columnwise: bool) -> Column:
    """Whether candidate ``x`` changes the active state ``acc``. Column-wise, a missing name (n.a.)
    never counts as a change."""
    gender_or_age = ~_same(acc["gender"], x["gender"]) | ~_same(acc["age"], x["age"])
    if columnwise:
        return gender_or_age | ((x["name"] != F.lit(S.NA)) & ~_same(acc["name"], x["name"]))
    return gender_or_age | ~_same(acc["name"], x["name"])


def _history_by_key(history: DataFrame) -> DataFrame:
    """Per key, its active row ``A`` with the latest start (ties: larger id, then the rest of the row), and the id that
    new versions take: that row's, or the latest row's of a key without an active one."""
    row = F.struct("start_dt", "customer_id", "customer_name", "customer_gender", "customer_age", "end_dt", "insert_dt",
                   "source_entity", "is_active")
    active = F.max(F.when(F.col("is_active") == "Y", row))
    return history.groupBy(*KEY).agg(active.alias("A"), F.coalesce(active["customer_id"], F.max(row)["customer_id"]).alias("key_id"))


def current_ids(versions: DataFrame) -> DataFrame:
    """The durable ``customer_id`` of each key, which its sales take; see ``_history_by_key``."""
    return _history_by_key(versions).select(*KEY, F.col("key_id").alias("customer_id"))


def _fold(columnwise: bool, lag_days: int):
    def merge(acc: Column, x: Column) -> Column:
        eff = F.date_sub(x["run_dt"], lag_days)
        differs = (~acc["has"]) | _differs(acc, x, columnwise)
        inplace = acc["has"] & F.coalesce(acc["start"] == eff, F.lit(False))
        event = F.struct(
            x["batch_id"].alias("batch"), eff.alias("eff"), x["name"].alias("name"), x["gender"].alias("gender"),
            x["age"].alias("age"), inplace.alias("inplace"),
        )
        return F.struct(
            F.lit(True).alias("has"),
            F.when(differs, x["name"]).otherwise(acc["name"]).alias("name"),
            F.when(differs, x["gender"]).otherwise(acc["gender"]).alias("gender"),
            F.when(differs, x["age"]).otherwise(acc["age"]).alias("age"),
            F.when(differs & ~inplace, eff).otherwise(acc["start"]).alias("start"),
            F.when(differs, F.concat(acc["events"], F.array(event))).otherwise(acc["events"]).alias("events"),
        ).cast(STATE_TYPE)

    return merge


class CustomerHistory:
    """Result of a history load: final ``versions`` (11 columns plus ``open_batch``/``close_batch``,
    the deliveries after which a version became active and stopped being active) and ``events``
    (one row per change applied, with ``inplace`` telling an in-place update from an opened version)."""

    def __init__(self, versions: DataFrame, events: DataFrame):
        self.versions = versions
        self.events = events

    def table(self) -> DataFrame:
        return self.versions.select(*S.CUSTOMER_COLUMNS)

    def opened_per_batch(self) -> DataFrame:
        return self.events.filter(~F.col("inplace")).groupBy(F.col("batch").alias(S.BATCH_ID)).agg(
            F.count(F.lit(1)).alias("versions_opened")
        )


def customer_versions(history: DataFrame, candidates: DataFrame, columnwise: bool = False, lag_days: int = 0,
                      last_id: Column | None = None) -> CustomerHistory:
    """Apply candidates (per key and delivery, see ``card_candidates``/``invoice_candidates``) to history.

    ``columnwise`` ignores a missing name as a change; ``lag_days`` backdates opened versions. New ids continue after
    ``last_id``, which a ``history`` of some keys only must be given (see ``next_id_base``).
    """
    h = history.select(*S.CUSTOMER_COLUMNS).distinct()
    cand = F.struct(S.BATCH_ID, "run_dt", "name", "gender", F.col("age").cast("smallint").alias("age"))
    per_key = candidates.groupBy(*KEY, "source_entity").agg(F.array_sort(F.collect_list(cand)).alias("cands"))
    per_key = per_key.join(_history_by_key(h), KEY, "left")
    init = F.struct(
        F.col("A").isNotNull().alias("has"), F.col("A.customer_name").alias("name"),
        F.col("A.customer_gender").alias("gender"), F.col("A.customer_age").alias("age"),
        F.col("A.start_dt").alias("start"), F.array().cast(f"array<{EVENT_TYPE}>").alias("events"),
    ).cast(STATE_TYPE)
    one = F.get("cands", F.lit(0))
    first = F.struct(one[S.BATCH_ID].alias("batch"), F.date_sub(one["run_dt"], lag_days).alias("eff"))
    folded = stored(per_key.select(
        *KEY, "source_entity", "key_id", "A", first.alias("first"),
        F.aggregate("cands", init, _fold(columnwise, lag_days))["events"].alias("events"),
    ), "customer-changes")
    events = folded.select(*KEY, "source_entity", "key_id", F.posexplode("events").alias("pos", "ev")).select(
        *KEY, "source_entity", "key_id", "pos", "ev.*"
    )

    # Group events: an opened version followed by the in-place updates made to it.
    by_pos = Window.partitionBy(*KEY).orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    grouped = events.withColumn("g", F.sum(F.when(F.col("inplace"), 0).otherwise(1)).over(by_pos))
    groups = grouped.groupBy(*KEY, "source_entity", "key_id", "g").agg(
        F.min(F.struct("pos", "batch", "eff")).alias("o"),
        F.max(F.struct("pos", "name", "gender", "age")).alias("l"),
    )
    nxt = Window.partitionBy(*KEY).orderBy("g")
    groups = groups.withColumn("next_eff", F.lead("o.eff").over(nxt)).withColumn("next_batch", F.lead("o.batch").over(nxt))

    # Per key with a candidate, changed or not: its other active rows close at the first one.
    changes = groups.groupBy(*KEY).agg(
        F.max(F.when(F.col("g") == 0, F.col("l"))).alias("g0"), F.max(F.when(F.col("g") == 1, F.col("o"))).alias("g1"))
    t = h.join(folded.select(*KEY, "A", "first").join(changes, KEY, "left"), KEY, "left")
    is_a = F.coalesce(
        (F.col("is_active") == "Y") & F.col("A").isNotNull()
        & _same(F.col("start_dt"), F.col("A.start_dt")) & _same(F.col("customer_id"), F.col("A.customer_id"))
        & _same(F.col("customer_name"), F.col("A.customer_name")) & _same(F.col("customer_gender"), F.col("A.customer_gender"))
        & _same(F.col("customer_age"), F.col("A.customer_age")) & _same(F.col("end_dt"), F.col("A.end_dt"))
        & _same(F.col("insert_dt"), F.col("A.insert_dt")) & _same(F.col("source_entity"), F.col("A.source_entity")),
        F.lit(False),
    )
    a_closes = is_a & F.col("g1").isNotNull()
    other_closes = ~is_a & (F.col("is_active") == "Y") & F.col("first").isNotNull()
    known_rows = t.select(
        "customer_id", "customer_src_id",
        F.when(is_a & F.col("g0").isNotNull(), F.col("g0.name")).otherwise(F.col("customer_name")).alias("customer_name"),
        F.when(is_a & F.col("g0").isNotNull(), F.col("g0.gender")).otherwise(F.col("customer_gender")).alias("customer_gender"),
        F.when(is_a & F.col("g0").isNotNull(), F.col("g0.age")).otherwise(F.col("customer_age")).alias("customer_age"),
        "start_dt",
        F.when(a_closes, F.col("g1.eff")).when(other_closes, F.col("first.eff")).otherwise(F.col("end_dt")).alias("end_dt"),
        F.when(a_closes | other_closes, F.lit("N")).otherwise(F.col("is_active")).alias("is_active"),
        "insert_dt", "source_system", "source_entity",
        F.lit(0).alias("open_batch"),
        F.when(a_closes, F.col("g1.batch")).when(other_closes, F.col("first.batch"))
        .when(F.col("is_active") == "Y", F.lit(None)).otherwise(F.lit(0)).cast("int").alias("close_batch"),
    )

    opened = groups.filter("g >= 1")
    new_keys = folded.filter(F.col("key_id").isNull()).select(*KEY, F.get("events", F.lit(0))["batch"].alias("fb"))
    new_ids = assign_dense_ids(new_keys, ["fb", "source_system", "customer_src_id"], "new_id", next_id_base(h, "customer_id") if last_id is None else last_id).drop("fb")
    opened_rows = opened.join(new_ids, KEY, "left").select(
        F.coalesce("key_id", "new_id").cast("bigint").alias("customer_id"), "customer_src_id",
        F.col("l.name").alias("customer_name"), F.col("l.gender").alias("customer_gender"),
        F.col("l.age").alias("customer_age"), F.col("o.eff").alias("start_dt"),
        F.coalesce(F.col("next_eff"), F.lit(S.OPEN_END)).alias("end_dt"),
        F.when(F.col("next_eff").isNull(), F.lit("Y")).otherwise(F.lit("N")).alias("is_active"),
        F.col("o.eff").alias("insert_dt"), "source_system", "source_entity",
        F.col("o.batch").cast("int").alias("open_batch"), F.col("next_batch").cast("int").alias("close_batch"),
    )
    versions = known_rows.unionByName(opened_rows)
    return CustomerHistory(versions, events)


def active_now(versions: DataFrame) -> DataFrame:
    """``versions`` as if every delivery came after the last load, so that all sales find the version active today."""
    return versions.withColumns({
        "open_batch": F.lit(0), "close_batch": F.when(F.col("is_active") == "Y", F.lit(None)).otherwise(F.lit(0)).cast("int")})


def active_version_after(versions: DataFrame, keys: DataFrame) -> DataFrame:
    """For (customer_src_id, source_system, batch_id) rows, the version active right after that
    delivery's load: ``customer_id`` and ``version_start_dt`` (latest start when several are active)."""
    v = versions.select(*KEY, "customer_id", "start_dt", "open_batch", "close_batch")
    j = keys.join(v, KEY, "inner").filter(
        (F.col("open_batch") <= F.col(S.BATCH_ID)) & (F.col("close_batch").isNull() | (F.col("close_batch") > F.col(S.BATCH_ID)))
    )
    best = j.groupBy(*KEY, S.BATCH_ID).agg(F.max(F.struct("start_dt", "customer_id")).alias("v"))
    return best.select(*KEY, S.BATCH_ID, F.col("v.customer_id").alias("customer_id"), F.col("v.start_dt").alias("version_start_dt"))
