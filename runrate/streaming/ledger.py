"""Streams over the payment ledger."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lit

from runrate.functions.calendar import is_in_dates, trunc_month, months_within
from runrate.functions.numbers import MONEY_TOTAL_TYPE, sum_money, total
from runrate.operators import billing
from runrate.operators.fx import attach_rate
from runrate.operators.grouping import aggregate_by_wide_keys
from runrate.operators.joins import Lookup
from runrate.operators.ledger import (
    IS_SETTLED,
    TRANSACTION_COLUMNS,
    get_transactions_as_of,
)
from runrate.operators.refunds import match_refunds
from runrate.operators.selection import collect_distinct_dates
from runrate.parallel import run_concurrently
from runrate.plans.inputs import load_monthly_rates
from runrate.storage import ResultTable
from runrate.streaming.base import TableStream, TotalsStream


class CleanLedger(TableStream):
    """Deduplicates transactions across micro-batches, no matter how late a duplicate arrives.

    Rows paid after `config.run_date` are filtered out, so a long-running stream needs a far-future run date.
    """

    columns = ("paid_at", *TRANSACTION_COLUMNS)
    partition_by = "yearmonth"

    def prepare(self, df: DataFrame) -> DataFrame:
        return get_transactions_as_of(df, self.config.run_date)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumn("is_new", lit(True))
        if self.result.exists:
            dates = collect_distinct_dates(batch_df, "transaction_date")
            existing_df = self.result.read({day.replace(day=1) for day in dates}).where(
                is_in_dates("transaction_date", dates)
            )
            flagged_df = flagged_df.union(existing_df.withColumn("is_new", lit(False)))
        new_df = aggregate_by_wide_keys(
            flagged_df, batch_df.columns, expr("every(is_new) AS is_new")
        ).where("is_new")
        self.result.append(new_df.drop("is_new"))


class DailyCash(TotalsStream):
    """Aggregates payments, refunds and month-to-date cash per day, geo and currency."""

    columns = ("paid_at", "geo", "currency", "transaction_status", "local_price")
    measures = ("payments", "payment_amount", "refunds", "refund_amount")

    @cached_property
    def rates(self) -> Lookup:
        """The static exchange rates."""
        return load_monthly_rates(self.sources, self.config)

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.where(f"{IS_SETTLED} AND local_price IS NOT NULL")

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.groupBy(expr("date(paid_at) AS paid_date"), "geo", "currency").agg(
            expr("count_if(local_price >= 0) AS payments"),
            sum_money("greatest(local_price, 0)", "payment_amount"),
            expr("count_if(local_price < 0) AS refunds"),
            sum_money("least(local_price, 0)", "refund_amount"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        month = trunc_month("paid_date")
        mtd_window = Window.partitionBy("geo", "currency", month).orderBy("paid_date")
        mtd_cash = (
            expr("sum(payment_amount + refund_amount)")
            .over(mtd_window)
            .cast(MONEY_TOTAL_TYPE)
        )
        daily_df = attach_rate(
            batch_df.withColumn("month_to_date", mtd_cash),
            self.rates,
            month,
            "currency",
        )
        mtd_gbp_expr = "month_to_date * gbp_conversion AS month_to_date_gbp"
        self.result.replace(
            daily_df.selectExpr("* EXCEPT (gbp_conversion)", mtd_gbp_expr)
        )


class AmortisedRevenue(TotalsStream):
    """Aggregates earned revenue and refunds per geo, package, currency and month.

    The state store holds exact cash totals per billing month and cadence; they are amortised only on output.
    """

    segment = ("geo", "package_type", "currency")
    columns = (
        *segment,
        "paid_at",
        "year_month",
        "transaction_status",
        "local_price",
        "term_cadence",
        "trial_cadence",
        "subscription_trial_end_date",
    )
    measures = ("payments", "refunds")

    def relevant(self, df: DataFrame) -> DataFrame:
        return df.where(
            f"{IS_SETTLED} AND year_month IS NOT NULL AND local_price IS NOT NULL"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return (
            billing.with_relevant_cadence(
                billing.classify_tenure(df), self.config.flash_cadences
            )
            .where(billing.HAS_CADENCE)
            # Refunds are recognised in full in their own month rather than amortised.
            .withColumn(
                "relevant_cadence_months",
                expr("if(local_price < 0, 1, relevant_cadence_months)"),
            )
            .groupBy(
                *self.segment,
                trunc_month("year_month").alias("year_month"),
                "relevant_cadence_months",
            )
            .agg(
                sum_money("greatest(local_price, 0)", "payments"),
                sum_money("least(local_price, 0)", "refunds"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        by_month = billing.build_revenue_schedule(batch_df).groupBy(
            *self.segment, "revenue_month"
        )
        self.result.replace(
            by_month.agg(
                total("earned", "earned_revenue"),
                sum_money("refunded", "refund_amount"),
            )
        )


class RefundMatching(TableStream):
    """Matches each refund to its subscription's latest payment within `window`.

    Payments are partitioned by month. Each micro-batch rematches the months that contain its refunds or could
    contain refunds of its payments, so a payment that arrives after its refund still corrects the match.
    """

    columns = (
        "subscription_id",
        "paid_at",
        "transaction_status",
        "tax_type",
        "local_price",
    )
    partition_by = "month"
    window = timedelta(days=28)

    @property
    def payments(self) -> ResultTable:
        """All payments processed so far. A replayed batch adds duplicates, which do not affect the matches."""
        return self.table("payments", self.partition_by)

    def relevant(self, df: DataFrame) -> DataFrame:
        settled_df = df.where(
            f"{IS_SETTLED} AND subscription_id IS NOT NULL AND local_price IS NOT NULL"
        )
        return settled_df.where(
            "tax_type = 'refund' OR (tax_type = 'payment' AND local_price > 0)"
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(
            "subscription_id",
            "paid_at",
            "local_price",
            trunc_month("paid_at").alias("month"),
            "tax_type",
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        refunds, new_payments = (
            batch_df.where(f"tax_type = '{tax_type}'").drop("tax_type")
            for tax_type in ("refund", "payment")
        )
        affected_months = months_within(
            collect_distinct_dates(batch_df, expr("date(paid_at)")), self.window
        )
        if self.result.exists:
            existing_matches = self.result.read(affected_months)
            refunds = refunds.union(
                existing_matches.select(
                    "subscription_id", "refund_at", "refund_amount", "month"
                )
            )
        payments = new_payments
        if self.payments.exists:
            payments = new_payments.union(
                self.payments.read(months_within(affected_months, -self.window))
            )
        matches = match_refunds(refunds, payments, self.window).withColumn(
            "month", trunc_month("refund_at")
        )
        run_concurrently(
            self.spark,
            lambda: self.payments.append(new_payments),
            lambda: self.result.replace_partitions(matches),
        )
