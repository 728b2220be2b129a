"""Render a query's logical and physical plans as text without executing it."""

from pyspark.sql import DataFrame

# Planning stages in order, mapped to their accessors on Spark's QueryExecution.
STAGES = {
    "parsed": "logical",
    "analyzed": "analyzed",
    "optimized": "optimizedPlan",
    "physical": "executedPlan",
}


def plan_stages(df: DataFrame) -> dict[str, str]:
    """Return the four plans printed by ``explain("extended")``, keyed by stage name."""
    execution = df._jdf.queryExecution()
    return {
        stage: getattr(execution, accessor)().toString()
        for stage, accessor in STAGES.items()
    }


def plan_text(df: DataFrame) -> str:
    """Format all four plans as one string, with a heading for each stage."""
    return "\n".join(
        f"-- {stage} plan\n{plan}" for stage, plan in plan_stages(df).items()
    )
