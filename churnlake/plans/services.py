"""Optional services: what each one does to churn, and which one to offer next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.schema import SERVICE_COLUMNS

ALIKE = ("contract_type", "customer_segment", "internet_service")


def service_effect_on_churn(staging: DataFrame, alike=ALIKE) -> DataFrame:
    """How far churn differs with and without each optional service, one row per service.

    ``plain_difference`` compares all customers with the service to all without it.
    ``adjusted_difference`` compares them only within groups that are equal in the
    columns ``alike``, and averages over the groups by their size. Groups that hold only one kind are
    left out of both. Differences are in percentage points and NULL when no group can be compared.
    Customers whose label is unknown don't count.
    """
    answers = F.explode(F.array(*[F.struct(F.lit(s).alias("service"), F.col(s).alias("has")) for s in SERVICE_COLUMNS]))
    rows = staging.where("churned IS NOT NULL").select("churned", *alike, answers.alias("a")) \
        .select("churned", *alike, "a.*").where("has IN ('Yes', 'No')")

    def share(total: str, churned: str) -> Column:
        return 100.0 * F.col(churned) / F.col(total)

    groups = rows.groupBy("service", *alike).agg(
        F.count_if(F.expr("has = 'Yes'")).alias("n1"), F.count_if(F.expr("has = 'No'")).alias("n0"),
        F.count_if(F.expr("has = 'Yes' AND churned")).alias("c1"), F.count_if(F.expr("has = 'No' AND churned")).alias("c0")) \
        .withColumn("n", F.col("n1") + F.col("n0")).withColumn("kept", F.expr("n1 > 0 AND n0 > 0"))
    kept = lambda c: F.sum(F.when(F.col("kept"), F.col(c) if isinstance(c, str) else c))
    inside = F.when(F.col("kept"), F.col("n") * (F.expr("100D * c1 / n1") - F.expr("100D * c0 / n0")))
    totals = groups.groupBy("service").agg(
        *[kept(c).alias(c) for c in ("n", "n1", "n0", "c1", "c0")],
        F.sum(F.when(~F.col("kept"), F.col("n"))).alias("left_out"), F.sum(inside).alias("inside"))
    names = staging.sparkSession.createDataFrame([(s,) for s in SERVICE_COLUMNS], "service string")
    return names.join(totals, "service", "left").select(
        "service", F.coalesce("n", F.lit(0)).alias("compared_customers"),
        F.coalesce("left_out", F.lit(0)).alias("left_out_customers"),
        (share("n1", "c1") - share("n0", "c0")).alias("plain_difference"),
        (F.col("inside") / F.col("n")).alias("adjusted_difference"))


def next_service_offer(staging: DataFrame) -> DataFrame:
    """For each current internet customer, the missing service that most customers like them take.

    Customers like them take at least the same services. A set of services is a
    number with one bit for each, so there are at most 64 sets to count,
    whatever the number of customers. Ties go to the alphabetically first service. Customers
    without a service answered No get no offer.
    """
    bits = {s: 1 << i for i, s in enumerate(sorted(SERVICE_COLUMNS))}

    def answered(text: str) -> Column:
        return reduce(Column.__add__, [F.when(F.col(s) == text, b).otherwise(0) for s, b in bits.items()])

    customers = staging.where("NOT churned AND internet_service <> 'No'") \
        .select("customer_id", answered("Yes").alias("taken"), answered("No").alias("open"))
    kinds = customers.groupBy("taken", "open").agg(F.count("*").alias("n"))
    subsets = F.expr(f"filter(sequence(0, {(1 << len(bits)) - 1}), s -> s & taken = s)")
    alike = kinds.select(F.explode(subsets).alias("services"), "n").groupBy("services").agg(F.sum("n").alias("customers"))
    options = F.explode(F.array(*[F.struct(F.lit(b).alias("bit"), F.lit(s).alias("name")) for s, b in bits.items()]))
    offers = kinds.select("taken", "open", options.alias("o")).where("open & o.bit > 0") \
        .join(alike.withColumnRenamed("customers", "takers"), F.expr("services = taken | o.bit"), "left") \
        .groupBy("taken", "open").agg(F.max(F.struct(F.coalesce("takers", F.lit(0)).alias("takers"),
                                                     (-F.col("o.bit")).alias("first"), "o.name")).alias("best")) \
        .join(alike, F.col("services") == F.col("taken"))
    return customers.join(F.broadcast(offers), ["taken", "open"]).select(
        "customer_id", F.col("best.name").alias("offered_service"), F.col("customers").alias("similar_customers"),
        (F.col("best.takers") / F.col("customers")).alias("take_share"))
