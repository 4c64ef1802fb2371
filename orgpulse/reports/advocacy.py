"""Customer selection for case studies, testimonials and advisory boards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from orgpulse.functions.basics import first_match
from orgpulse.functions.scores import HIGHEST_RISK, is_paying
from orgpulse.operators.keys import top_n_per_key
from orgpulse.workspace import ReportWorkspace, Workspace

SHORTLIST_LENGTH = 5
# Tiers below Tier 1, keyed by minimum readiness score. Only a large account can reach 90, and a
# smaller one needs either consistent or broad usage to reach 80.
LOWER_TIERS = {90: "Tier 2", 80: "Tier 3"}
TOP_TIER, NOT_READY = "Tier 1", "Not Ready"
REFERENCE_TIERS = (TOP_TIER, *LOWER_TIERS.values(), NOT_READY)


def build_shortlist(
    readiness: DataFrame, adoption: DataFrame, main_accounts: DataFrame, length: int
) -> DataFrame:
    """Return the top ``length`` candidates per industry, with their adoption tier."""
    candidates = readiness.filter(_is_candidate()).join(
        main_accounts.select("org_id", "industry"), "org_id"
    )
    order_by = [
        *map(desc, ["case_study_ready", "reference_readiness_score", "arr"]),
        "org_id",
    ]
    return (
        top_n_per_key(candidates, ["industry"], order_by, length, "shortlist_rank")
        .join(adoption.select("org_id", "adoption_tier"), "org_id", "left")
        .select(
            "industry",
            col("shortlist_rank").cast("long"),
            "org_id",
            "org_name",
            "arr",
            "reference_readiness_score",
            "case_study_ready",
            "adoption_tier",
        )
    )


def reference_shortlist(
    spark: SparkSession, source_dir: str, length: int = SHORTLIST_LENGTH, **options
) -> DataFrame:
    """Return the top reference candidates per industry among paying customers not at high risk."""
    workspace = ReportWorkspace(spark, source_dir, **options)
    return build_shortlist(
        workspace.readiness(), workspace.adoption(), workspace.main_accounts(), length
    )


def assign_reference_tiers(readiness: DataFrame) -> DataFrame:
    """Assign a ``reference_tier`` to each row of the readiness scorecard."""
    score = col("reference_readiness_score")
    tier_rules = [
        (~_is_candidate(), NOT_READY),
        (col("case_study_ready"), TOP_TIER),
        *((score >= min_score, tier) for min_score, tier in LOWER_TIERS.items()),
    ]
    return readiness.drop("engagement_level", "_loaded_at").withColumn(
        "reference_tier", first_match(tier_rules, NOT_READY)
    )


def reference_tier_assignment(
    spark: SparkSession, source_dir: str, **options
) -> DataFrame:
    """Classify scored organizations into reference tiers.

    Tier 1 is ready for a case study; Tiers 2 and 3 are based on the readiness score. Non-paying
    and high-risk organizations are Not Ready regardless of score.
    """
    return assign_reference_tiers(Workspace(spark, source_dir, **options).readiness())


def _is_candidate() -> Column:
    return is_paying(col("arr")) & (col("retention_risk") != HIGHEST_RISK)
