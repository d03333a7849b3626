"""Loan portfolio analytics: credit quality by vintage, repayment projections and USD yield."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import add_months, expr

from tallyhouse.functions.numbers import percent, usd_sum
from tallyhouse.operators.frames import compute_once
from tallyhouse.operators.lookup import lookup
from tallyhouse.plans import fx
from tallyhouse.plans.schema import ACTIVE_LOAN, NON_PERFORMING_LOAN
from tallyhouse.sources.scratch import stage

# Matches loans whose terms define a valid schedule of equal monthly instalments.
HAS_VALID_TERMS = "principal_usd > 0 AND interest_rate BETWEEN 0 AND 1 AND term_months BETWEEN 1 AND 600"

NEWTON_STEPS = 40
NEWTON_TOLERANCE = 1e-13

# Upper bound on the discount factor: no single discounted cash flow can exceed the principal.
_DISCOUNT_CEILING = (
    "array_min(transform(flows, (flow, index) -> pow(flow, -1 / (index + 1))))"
)


def _annuity_factor_sql(months: str) -> str:
    """Build SQL for the present value of 1 paid monthly for ``months``, numerically stable for near-zero rates."""
    return f"if(monthly_rate = 0, {months}, -expm1(-({months}) * log1p(monthly_rate)) / monthly_rate)"


def vintages(loans: DataFrame) -> DataFrame:
    """Compute the non-performing loan ratio and delinquency buckets by loan country and origination quarter."""
    by_vintage = loans.filter("start_date IS NOT NULL").groupBy(
        "country", expr("trunc(start_date, 'quarter') AS vintage")
    )
    principal = usd_sum("principal_usd")
    npl_principal = usd_sum(expr(f"if({NON_PERFORMING_LOAN}, principal_usd, NULL)"))
    return by_vintage.agg(
        expr("count(*) AS loans"),
        principal.alias("principal_usd"),
        expr(f"count_if({NON_PERFORMING_LOAN}) AS npl_loans"),
        npl_principal.alias("npl_usd"),
        percent(npl_principal, principal).alias("npl_rate_pct"),
        expr("count_if(days_overdue BETWEEN 1 AND 30) AS overdue_1_30"),
        expr("count_if(days_overdue BETWEEN 31 AND 90) AS overdue_31_90"),
        expr("count_if(days_overdue > 90) AS overdue_over_90"),
    )


def repayment_projection(loans: DataFrame) -> DataFrame:
    """Project scheduled interest and principal payments on active loans by country and month.

    A schedule scales linearly with principal, so loans with the same terms are pooled before
    being exploded into instalments.
    """
    pools = (
        loans.filter(f"{ACTIVE_LOAN} AND {HAS_VALID_TERMS}")
        .groupBy(
            "country",
            "term_months",
            expr("trunc(start_date, 'month') AS start_month"),
            expr("interest_rate / 12 AS monthly_rate"),
        )
        .agg(
            expr("count(*) AS loans"),
            expr("CAST(sum(principal_usd) AS DOUBLE) AS principal"),
        )
    )
    schedule = pools.selectExpr("*", "explode(sequence(1, term_months)) AS k")
    payments = schedule.selectExpr(
        "*", f"principal / {_annuity_factor_sql('term_months')} AS payment"
    )
    instalments = payments.selectExpr(
        "*",
        f"monthly_rate * payment * {_annuity_factor_sql('term_months - k + 1')} AS interest",
    )
    return instalments.groupBy(
        "country", expr("add_months(start_month, k) AS month_start")
    ).agg(
        expr("sum(loans) AS instalments"),
        expr("sum(interest) AS interest_usd"),
        expr("sum(payment - interest) AS repaid_usd"),
    )


def usd_yield(loans: DataFrame, rates: DataFrame) -> DataFrame:
    """Compute each loan's internal rate of return (IRR) in USD, expressed as a monthly growth factor.

    Loans with the same currency and start date share an FX rate path, so rates are looked up once
    per cohort. The IRR is then solved per loan with a row-level expression.
    """
    valid_loans = stage(
        loans.filter(HAS_VALID_TERMS).selectExpr(
            "loan_id",
            "currency",
            "start_date",
            "term_months",
            "interest_rate / 12 AS monthly_rate",
        )
    )
    cohort_keys = ["currency", "start_date"]
    months = valid_loans.groupBy(cohort_keys).agg(
        expr("explode(sequence(0, max(term_months))) AS k")
    )
    due_dates = months.withColumn("due", add_months("start_date", "k"))
    rate_paths = (
        fx.with_rate(due_dates, rates, "due")
        .groupBy(cohort_keys)
        .agg(expr("sort_array(collect_list(struct(k, rate))).rate AS path"))
    )
    with_rates = lookup(
        valid_loans, stage(rate_paths), cohort_keys, "inner", ["loan_id"]
    )
    flows_sql = f"transform(slice(path, 2, term_months), rate -> path[0] / rate / {_annuity_factor_sql('term_months')})"
    usd_flows = compute_once(with_rates, {"flows": expr(flows_sql)}).withColumn(
        "ceiling", expr(_DISCOUNT_CEILING)
    )
    discount_factor = _discount_factor_sql(guess="1 / (1 + monthly_rate)")
    return usd_flows.selectExpr(
        "loan_id", "currency", f"1 / {discount_factor} AS monthly_factor"
    )


def _discount_factor_sql(guess: str) -> str:
    """Build SQL that solves ``sum(flow_k * v ^ k) = 1`` over ``flows`` for ``v`` using Newton's method.

    The sum is convex and increasing in ``v``, so the method converges from any initial guess. Horner's rule
    evaluates the sum and its derivative in one pass, and capping ``v`` at ``ceiling`` prevents overflow.
    """
    newton_step_sql = """
        aggregate(
            reverse(flows),
            struct(0D AS value, 0D AS slope),
            (later, flow) -> struct((later.value + flow) * now.v AS value,
                                    later.value + flow + later.slope * now.v AS slope),
            total -> least(now.v - try_divide(total.value - 1, total.slope), ceiling))
    """
    return f"""
        aggregate(
            sequence(1, {NEWTON_STEPS}),
            struct(least({guess}, ceiling) AS v, 0D AS previous),
            (now, step) -> if(abs(now.v - now.previous) <= now.v * {NEWTON_TOLERANCE},
                              now,
                              struct({newton_step_sql} AS v, now.v AS previous)),
            solved -> solved.v)
    """
