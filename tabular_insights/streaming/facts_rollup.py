"""Monthly subscriber totals per market and product, maintained from the
fact table read as a stream.

Each micro-batch is compared with the facts kept so far: where an account's
month has a newer fact (latest recorded_at, then largest fact_id), the new
row is saved as an insertion and the one it replaces as a retraction.  These
signed rows are all that is stored, and each is written once.  Folding them
into the previous totals version gives the next, so totals are exact however
the rows are batched, replayed or delayed, and no row is dropped for lateness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_insights.functions.text import PRODUCTS, canonical
from tabular_insights.operators.dedup import latest_per_key
from tabular_insights.plans.curate import CURRENT_SUBSCRIBER_FACTS_SQL, FACT_MEASURES
from tabular_insights.sources import store
from tabular_insights.sources.tables import SCHEMAS
from tabular_insights.streaming.sinks import BatchTable, run_available, table_stream

GROUP = ("period", "market_id", "product")
KEY = ("account_id", "period")


def fact_deltas(batch: DataFrame, kept: DataFrame | None) -> DataFrame:
    """Signed changes of the current facts by a batch: 1 for a row that becomes
    current, -1 for the one of ``kept`` (all earlier changes) that it replaces."""
    latest = [F.desc("recorded_at"), F.desc("fact_id")]
    # A measure that is not a number counts as missing: it could not be taken back from a sum.
    measures = [F.nullif(F.col(m).cast("double"), F.lit(float("nan"))).alias(m) for m in FACT_MEASURES]
    rows = batch.select(*KEY, "recorded_at", "fact_id", "market_id", canonical("product", PRODUCTS).alias("product"), *measures)
    new = latest_per_key(rows, KEY, latest).withColumn("sign", F.lit(1))
    if kept is None:
        return new
    old = latest_per_key(kept.filter("sign = 1"), KEY, latest).select(*new.columns[:-1], F.lit(-1).alias("sign"))
    # At most two rows per key; of equal ones the kept row stays.
    first = F.first("sign").over(Window.partitionBy(*KEY).orderBy(*latest, "sign"))
    return new.unionByName(old).withColumn("_first", first).filter("_first = 1").drop("_first")


def fold(previous: DataFrame | None, deltas: DataFrame) -> DataFrame:
    """New totals version: previous totals plus the batch's signed deltas.
    Null-safe keys keep a null product as its own group."""
    s = F.col("sign")
    d = deltas.groupBy(*GROUP).agg(
        F.sum(s).alias("n_accounts"),
        *[F.sum(F.when(F.col(m).isNotNull(), s * F.col(m))).alias(m) for m in FACT_MEASURES],
        *[F.sum(F.when(F.col(m).isNotNull(), s)).cast("long").alias(f"{m}_n") for m in FACT_MEASURES],
    )
    if previous is None:
        return d
    p = previous.alias("p")
    q = d.alias("d")
    cond = [F.col(f"p.{g}").eqNullSafe(F.col(f"d.{g}")) for g in GROUP]
    j = p.join(q, cond, "full")
    cols = [F.coalesce(F.col(f"p.{g}"), F.col(f"d.{g}")).alias(g) for g in GROUP]
    for c in ["n_accounts", *FACT_MEASURES, *[f"{m}_n" for m in FACT_MEASURES]]:
        cols.append((F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).alias(c))
    return j.select(*cols)


def start_rollup(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str):
    facts, totals = BatchTable(spark, f"{target}/facts"), BatchTable(spark, f"{target}/totals")

    def fold_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        # After a stop between the two tables, the changes are there already.
        if not facts.committed(batch_id):
            facts.write(fact_deltas(batch, facts.read()), batch_id)
        prev = totals.latest()
        return fold(prev[1] if prev else None, facts.latest()[1])

    return run_available(stream.writeStream.foreachBatch(totals.sink(fold_batch)), checkpoint)


def rollup_result(spark: SparkSession, target: str) -> DataFrame:
    latest = BatchTable(spark, f"{target}/totals").latest()
    if latest is None:
        return spark.createDataFrame([], "period date, market_id int, product string, " + ", ".join(f"{m} double" for m in FACT_MEASURES) + ", n_accounts bigint")
    t = latest[1].filter(F.col("n_accounts") > 0)
    return t.select(
        *GROUP,
        *[F.when(F.col(f"{m}_n") > 0, F.col(m)).alias(m) for m in FACT_MEASURES],
        F.col("n_accounts").cast("bigint"),
    )


def subscriber_facts_stream_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = store.run_dir(spark, "subscriber_facts_stream_rollup", store.new_run_id())
    stream = table_stream(spark, sf_dir, "subscriber_facts", SCHEMAS["subscriber_facts"])
    start_rollup(spark, stream, base, f"{base}/checkpoint")
    return rollup_result(spark, base)


# Totals over the current subscriber facts: what the stream converges to,
# whatever the batching, replays or lateness of its input.
MONTHLY_TOTALS_SQL = f"""
with c as ({CURRENT_SUBSCRIBER_FACTS_SQL})
select period, market_id, product,
  sum(beginning_balance) as beginning_balance, sum(gross_connects) as gross_connects,
  sum(disconnects_voluntary) as disconnects_voluntary, sum(disconnects_involuntary) as disconnects_involuntary,
  sum(ending_balance) as ending_balance, count(distinct account_id) as n_accounts
from c group by period, market_id, product
"""
