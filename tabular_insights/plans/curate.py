"""Curation jobs: validated prospects, current spend cells, current
subscriber facts, the prospect change merge and the weekly media panel.

Each job reads the raw tables with their declared schemas, writes its
curated table (and any quarantine) as a new saved run, and returns the
curated table read back from storage, so downstream work starts from
files rather than from the raw lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_insights.functions.text import CHANNELS, PRODUCTS, SEGMENTS, canonical, strip, trimmed_lower
from tabular_insights.operators.dedup import latest_per_key
from tabular_insights.operators.joins import bounded_broadcast
from tabular_insights.sources import store
from tabular_insights.sources.tables import read_table

# ---------------------------------------------------------------- prospects

PROSPECT_COLUMNS = (
    "prospect_id",
    "account_code",
    "market_id",
    "segment",
    "source_type",
    "trial_request",
    "nb_sales_activities",
    "nb_contacts",
    "demo_requests",
    "nb_employees",
    "annual_revenue",
    "created_at",
    "notes",
    "converted",
)


def validate_prospects(prospects: DataFrame, markets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw prospects into (clean, quarantine).

    A row fails when a count is negative, nb_employees is below 1,
    annual_revenue is negative or infinite, converted is not null/0/1, or
    market_id is set but unknown.  Passing rows get trimmed text,
    canonical segment spelling and NaN revenue as null; one row per
    prospect_id survives, and surplus copies of an id are quarantined.
    """
    known = bounded_broadcast(markets.select("market_id").distinct().withColumn("_known", F.lit(True)))
    df = prospects.join(known, "market_id", "left")
    rev = F.col("annual_revenue")
    checks = [
        (F.col("nb_sales_activities") < 0, "negative nb_sales_activities"),
        (F.col("nb_contacts") < 0, "negative nb_contacts"),
        (F.col("demo_requests") < 0, "negative demo_requests"),
        (F.col("nb_employees") < 1, "nb_employees below 1"),
        # NaN compares above every number in Spark, so it is excluded here;
        # it is not a failure and becomes null below.
        (~F.isnan(rev) & ((rev < 0) | (rev == F.lit(float("inf")))), "annual_revenue negative or infinite"),
        (F.col("converted").isNotNull() & ~F.col("converted").isin(0, 1), "converted not 0 or 1"),
        (F.col("market_id").isNotNull() & F.col("_known").isNull(), "unknown market_id"),
    ]
    reason = F.concat_ws("; ", *[F.when(F.coalesce(cond, F.lit(False)), F.lit(msg)) for cond, msg in checks])
    df = df.withColumn("reason", F.when(reason != "", reason)).drop("_known")
    cleaned = df.select(
        "prospect_id",
        strip("account_code").alias("account_code"),
        "market_id",
        canonical("segment", SEGMENTS).alias("segment"),
        strip("source_type").alias("source_type"),
        "trial_request",
        "nb_sales_activities",
        "nb_contacts",
        "demo_requests",
        "nb_employees",
        F.when(F.isnan(rev), F.lit(None).cast("double")).otherwise(rev).alias("annual_revenue"),
        "created_at",
        "notes",
        "converted",
        "reason",
    )
    # Surplus rows of a repeated id go to quarantine; the survivor is chosen
    # by the row's own values, so the choice does not depend on input order.
    ranked = cleaned.withColumn(
        "_rn",
        F.row_number().over(
            Window.partitionBy("prospect_id").orderBy(
                F.col("reason").asc_nulls_first(),
                F.col("created_at").desc(),
                F.xxhash64(*PROSPECT_COLUMNS),
            )
        ),
    )
    ranked = ranked.withColumn(
        "reason",
        F.when(F.col("_rn") > 1, F.coalesce(F.col("reason"), F.lit("duplicate prospect_id"))).otherwise(F.col("reason")),
    )
    checked = ranked.select(*PROSPECT_COLUMNS, "reason")
    clean = checked.filter(F.col("reason").isNull()).select(*PROSPECT_COLUMNS)
    quarantine = checked.filter(F.col("reason").isNotNull())
    return clean, quarantine


def prospect_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate the raw prospects export and write the clean prospects
    table and the quarantine in one pass over the data."""
    prospects = read_table(spark, sf_dir, "prospects")
    markets = read_table(spark, sf_dir, "markets")
    clean, quarantine = validate_prospects(prospects, markets)
    run_id = store.new_run_id()
    store.save_split(
        spark, "prospect_ingest", run_id, {"prospects": clean, "quarantine": quarantine}, store.data_key(sf_dir)
    )
    return store.load_table(spark, run_id, "prospects")


# ------------------------------------------------------------ media spend


def curate_media_spend(media_spend: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current cells, quarantined cells) of the loaded spend files.

    Per (geo_code, week_start, channel), channel trimmed and lower-cased,
    the current row has the latest loaded_at, ties by the largest
    spend_id; exact reloads collapse on the way.  A current row with null
    spend is quarantined.
    """
    df = media_spend.withColumn("channel", trimmed_lower("channel"))
    current = latest_per_key(
        df, ["geo_code", "week_start", "channel"], [F.col("loaded_at").desc(), F.col("spend_id").desc()]
    ).select("geo_code", "week_start", "channel", "market_id", "spend", "impressions", "spend_id", "loaded_at")
    return current.filter(F.col("spend").isNotNull()), current.filter(F.col("spend").isNull())


def media_spend_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    cells, quarantine = curate_media_spend(read_table(spark, sf_dir, "media_spend"))
    run_id = store.new_run_id()
    store.save_split(spark, "media_spend_ingest", run_id, {"spend": cells, "quarantine": quarantine}, store.data_key(sf_dir))
    return store.load_table(spark, run_id, "spend")


def weekly_panel(
    spend_cells: DataFrame, outcomes: DataFrame, channels: tuple[str, ...] = CHANNELS, raw_spend: DataFrame | None = None
) -> DataFrame:
    """One row per geography and Monday between the first and last week of
    either table, with outcome, price, promotion and spend per channel
    (0 where the cell is missing or quarantined).  Geographies and weeks
    are those of the raw spend rows (``raw_spend``, defaulting to the
    curated cells) and the outcomes.

    The calendar is generated per geography with ``sequence``, not by a
    cross join, and spend is pivoted with conditional sums over the known
    channel list so no distinct scan is needed.
    """
    seen = raw_spend if raw_spend is not None else spend_cells
    bounds = (
        seen.select("week_start")
        .unionByName(outcomes.select("week_start"))
        .agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
        .first()
    )
    geos = (
        seen.select("geo_code", "market_id")
        .unionByName(outcomes.select("geo_code", "market_id"))
        .groupBy("geo_code")
        .agg(F.max("market_id").alias("market_id"))
    )
    if bounds["lo"] is None:
        weeks = geos.withColumn("week_start", F.lit(None).cast("date")).limit(0)
    else:
        weeks = geos.withColumn(
            "week_start",
            F.explode(F.sequence(F.lit(bounds["lo"]), F.lit(bounds["hi"]), F.expr("INTERVAL 7 DAYS"))),
        )
    spend = spend_cells.groupBy("geo_code", "week_start").agg(
        *[F.sum(F.when(F.col("channel") == c, F.col("spend"))).alias(c) for c in channels]
    )
    # At most one outcome row per geography and week: a repeated cell keeps
    # the row with the largest outcome_id.
    out = latest_per_key(outcomes, ["geo_code", "week_start"], [F.col("outcome_id").desc()]).select(
        "geo_code", "week_start", "sales", "price_index", "promo"
    )
    panel = weeks.join(out, ["geo_code", "week_start"], "left").join(spend, ["geo_code", "week_start"], "left")
    return panel.select(
        "geo_code",
        "week_start",
        "market_id",
        "sales",
        "price_index",
        "promo",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in channels],
    )


PANEL_INPUTS = ["media_spend", "geo_outcomes"]


def weekly_media_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    raw = read_table(spark, sf_dir, "media_spend")
    cells, _ = curate_media_spend(raw)
    panel = weekly_panel(cells, read_table(spark, sf_dir, "geo_outcomes"), raw_spend=raw)
    base = store.save_tables(
        spark, "weekly_media_panel", store.new_run_id(), {"panel": panel}, store.dataset_key(spark, sf_dir, PANEL_INPUTS)
    )
    return spark.read.parquet(f"{base}/panel")


def load_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The saved panel of ``sf_dir``, built first when none is saved."""
    run = store.latest_run(spark, "weekly_media_panel", store.dataset_key(spark, sf_dir, PANEL_INPUTS))
    if run is None:
        return weekly_media_panel(spark, sf_dir)
    return store.load_table(spark, run["run_id"], "panel")


# ------------------------------------------------------- subscriber facts

FACT_MEASURES = (
    "beginning_balance",
    "gross_connects",
    "disconnects_voluntary",
    "disconnects_involuntary",
    "ending_balance",
)


def curate_subscriber_facts(facts: DataFrame) -> DataFrame:
    """One current row per (account_id, period) with product normalised and
    a balance check: ending = beginning + gross - both disconnects."""
    current = latest_per_key(
        facts, ["account_id", "period"], [F.col("recorded_at").desc(), F.col("fact_id").desc()]
    )
    b, g, v, i, e = (F.col(m) for m in FACT_MEASURES)
    return current.select(
        "account_id",
        "period",
        "market_id",
        canonical("product", PRODUCTS).alias("product"),
        *FACT_MEASURES,
        "fact_id",
        "recorded_at",
        (e == b + g - v - i).alias("balance_ok"),
    )


def subscriber_facts_curate(spark: SparkSession, sf_dir: str) -> DataFrame:
    curated = curate_subscriber_facts(read_table(spark, sf_dir, "subscriber_facts"))
    run_id = store.new_run_id()
    base = store.run_dir(spark, "subscriber_facts_curate", run_id)
    # Rebalancing on the partition column gives each write task rows of few
    # months, sized by adaptive execution (large months split, small ones
    # merged), instead of every task writing a small file for every month.
    curated.hint("rebalance", "period").write.mode("errorifexists").partitionBy("period").parquet(f"{base}/facts")
    saved = spark.read.parquet(f"{base}/facts")
    failing = saved.agg(F.count_if(~F.coalesce(F.col("balance_ok"), F.lit(False))).alias("n_failing_balance"))
    failing.write.mode("errorifexists").parquet(f"{base}/balance_report")
    store.register_run(spark, "subscriber_facts_curate", run_id, store.data_key(sf_dir), ["facts", "balance_report"])
    return saved.select(
        "account_id",
        "period",
        "market_id",
        "product",
        *FACT_MEASURES,
        "fact_id",
        "recorded_at",
        "balance_ok",
    )


# -------------------------------------------------- prospect change merge

CHANGE_FIELDS = ("segment", "nb_contacts", "demo_requests", "converted")


def change_summary(changes: DataFrame) -> DataFrame:
    """Per prospect, the net effect of its changes, as mergeable maxima.

    For every field the value of the last upsert that set it, the order
    of the last change and whether it was a delete, and the latest
    changed_at.  Each part is a max over (changed_at, change_id), so
    summaries of any two slices of the feed combine by taking maxima: a
    repeated delivery or a late change lands in its place.  Hot prospects
    collapse in the map-side partial aggregate before the shuffle.
    """
    op = trimmed_lower("op")
    order = F.struct("changed_at", "change_id")
    aggs = []
    for f in CHANGE_FIELDS:
        aggs.append(F.max(F.when((op == "upsert") & F.col(f).isNotNull(), F.struct(order.alias("o"), F.col(f).alias("v")))).alias(f"_{f}"))
    aggs.append(F.max(F.when(op.isin("upsert", "delete"), F.struct(order.alias("o"), (op == "delete").alias("v")))).alias("_last"))
    aggs.append(F.max(F.when(op.isin("upsert", "delete"), F.col("changed_at"))).alias("last_changed_at"))
    return changes.groupBy("prospect_id").agg(*aggs)


def merge_summaries(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two change summaries field by field (associative, idempotent)."""
    j = a.alias("a").join(b.alias("b"), "prospect_id", "full")
    cols = [F.col("prospect_id")]
    for f in [*(f"_{c}" for c in CHANGE_FIELDS), "_last", "last_changed_at"]:
        cols.append(F.greatest(F.col(f"a.{f}"), F.col(f"b.{f}")).alias(f))
    return j.select(*cols)


def apply_summary(prospects: DataFrame, summary: DataFrame) -> DataFrame:
    """Current state: base values overridden by the summary; deleted ones gone."""
    j = prospects.select("prospect_id", *CHANGE_FIELDS).join(summary, "prospect_id", "left")
    return j.filter(~F.coalesce(F.col("_last.v"), F.lit(False))).select(
        "prospect_id",
        *[F.coalesce(F.col(f"_{f}.v"), F.col(f)).alias(f) for f in CHANGE_FIELDS],
        "last_changed_at",
    )


def unknown_changes(changes: DataFrame, summary: DataFrame, prospects: DataFrame) -> DataFrame:
    """Changes of prospects that do not exist, set aside once each.

    The unknown ids come from the summary (one row per prospect), so only
    that small id set meets the raw feed; adaptive execution broadcasts it
    when its measured size allows.  Hot prospects exist, so they never
    reach the final deduplication.
    """
    ids = summary.select("prospect_id").join(prospects.select("prospect_id"), "prospect_id", "left_anti")
    return changes.join(ids, "prospect_id", "left_semi").dropDuplicates(["change_id"])


def merge_changes(prospects: DataFrame, changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current prospects, set-aside changes) after applying the feed.

    The feed is reduced to one summary row per prospect before any join:
    its parts are maxima, so repeated deliveries of a change_id change
    nothing and need no separate deduplication pass.  A delete marks a
    prospect deleted and a later upsert revives it with its non-null
    fields; summaries of unknown prospects match no row of the left join.
    """
    summary = change_summary(changes)
    return apply_summary(prospects, summary), unknown_changes(changes, summary, prospects)


def prospect_change_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    prospects = read_table(spark, sf_dir, "prospects")
    changes = read_table(spark, sf_dir, "prospect_changes")
    current, unknown = merge_changes(prospects, changes)
    base = store.save_tables(
        spark,
        "prospect_change_merge",
        store.new_run_id(),
        {"prospects": current, "set_aside": unknown},
        store.data_key(sf_dir),
    )
    return spark.read.parquet(f"{base}/prospects")


# ------------------------------------------------------ reference SQL
# DuckDB statements over the raw tables (registered as views under their
# names) stating what the curation jobs return; the tests compare with them.


def strip_sql(col: str) -> str:
    """DuckDB form of :func:`strip`: white space off both ends."""
    return "trim(" + col + ", chr(32) || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"


def _canonical_sql(col: str, spellings: tuple[str, ...]) -> str:
    cases = " ".join(f"when '{v.lower()}' then '{v}'" for v in spellings)
    return f"case lower({strip_sql(col)}) {cases} else {strip_sql(col)} end"


# Prospects that pass validation, with text fields normalised.
PROSPECT_INGEST_SQL = f"""
select prospect_id, {strip_sql("account_code")} as account_code, market_id,
  {_canonical_sql("segment", SEGMENTS)} as segment, {strip_sql("source_type")} as source_type, trial_request,
  nb_sales_activities, nb_contacts, demo_requests, nb_employees,
  case when isnan(annual_revenue) then null else annual_revenue end as annual_revenue,
  created_at, notes, converted
from prospects
where not (coalesce(nb_sales_activities < 0, false) or coalesce(nb_contacts < 0, false)
  or coalesce(demo_requests < 0, false) or coalesce(nb_employees < 1, false)
  or coalesce(not isnan(annual_revenue) and (annual_revenue < 0 or annual_revenue = 'infinity'::double), false)
  or coalesce(converted not in (0, 1), false)
  or (market_id is not null and market_id not in (select market_id from markets)))
"""

CURRENT_SUBSCRIBER_FACTS_SQL = f"""
with r as (
  select *, row_number() over (partition by account_id, period order by recorded_at desc, fact_id desc) as rn
  from subscriber_facts)
select account_id, period, market_id, {_canonical_sql("product", PRODUCTS)} as product,
  beginning_balance, gross_connects, disconnects_voluntary, disconnects_involuntary, ending_balance,
  fact_id, recorded_at,
  ending_balance = beginning_balance + gross_connects - disconnects_voluntary - disconnects_involuntary as balance_ok
from r where rn = 1
"""

CURRENT_SPEND_CELLS_SQL = f"""
with r as (
  select *, lower({strip_sql("channel")}) as ch,
    row_number() over (partition by geo_code, week_start, lower({strip_sql("channel")}) order by loaded_at desc, spend_id desc) as rn
  from media_spend)
select geo_code, week_start, ch as channel, market_id, spend, impressions, spend_id, loaded_at
from r where rn = 1 and spend is not null
"""

WEEKLY_PANEL_SQL = f"""
with cells as ({CURRENT_SPEND_CELLS_SQL}),
o as (select * from (select *, row_number() over (partition by geo_code, week_start order by outcome_id desc) as rn
                     from geo_outcomes) where rn = 1),
b as (select min(w) as lo, max(w) as hi from (select week_start as w from media_spend union all select week_start from geo_outcomes)),
geos as (select geo_code, max(market_id) as market_id
         from (select geo_code, market_id from media_spend union all select geo_code, market_id from geo_outcomes) group by geo_code),
weeks as (select cast(unnest(generate_series(cast(lo as timestamp), cast(hi as timestamp), interval 7 day)) as date) as week_start from b),
s as (select geo_code, week_start,
        {", ".join(f"sum(case when channel = '{c}' then spend end) as {c}" for c in CHANNELS)}
      from cells group by geo_code, week_start)
select g.geo_code, w.week_start, g.market_id, o.sales, o.price_index, o.promo,
  {", ".join(f"coalesce(s.{c}, 0.0) as {c}" for c in CHANNELS)}
from geos g cross join weeks w
left join o on o.geo_code = g.geo_code and o.week_start = w.week_start
left join s on s.geo_code = g.geo_code and s.week_start = w.week_start
"""

CURRENT_PROSPECTS_SQL = f"""
with c as (select distinct * from prospect_changes where prospect_id in (select prospect_id from prospects)),
k as (select *, lower({strip_sql("op")}) as o from c where lower({strip_sql("op")}) in ('upsert', 'delete')),
f as (
  select prospect_id,
    arg_max(segment, struct_pack(a := changed_at, b := change_id)) filter (where o = 'upsert' and segment is not null) as segment,
    arg_max(nb_contacts, struct_pack(a := changed_at, b := change_id)) filter (where o = 'upsert' and nb_contacts is not null) as nb_contacts,
    arg_max(demo_requests, struct_pack(a := changed_at, b := change_id)) filter (where o = 'upsert' and demo_requests is not null) as demo_requests,
    arg_max(converted, struct_pack(a := changed_at, b := change_id)) filter (where o = 'upsert' and converted is not null) as converted,
    arg_max(o = 'delete', struct_pack(a := changed_at, b := change_id)) as deleted,
    max(changed_at) as last_changed_at
  from k group by prospect_id)
select p.prospect_id, coalesce(f.segment, p.segment) as segment, coalesce(f.nb_contacts, p.nb_contacts) as nb_contacts,
  coalesce(f.demo_requests, p.demo_requests) as demo_requests, coalesce(f.converted, p.converted) as converted,
  f.last_changed_at
from prospects p left join f on f.prospect_id = p.prospect_id
where not coalesce(f.deleted, false)
"""
