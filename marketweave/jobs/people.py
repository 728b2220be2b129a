"""Reports on the people table, and their Spark query plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, stack

from marketweave.operators import people
from marketweave.plans.explain import plan_stages, plan_text
from marketweave.sources.tables import read_table


def people_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people by city."""
    return people.count_by_city(read_table(spark, data_dir, "people"))


def people_over_thirty(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the people who are older than thirty."""
    return people.filter_older_than(read_table(spark, data_dir, "people"), 30)


def names_over_thirty(spark: SparkSession, data_dir: str) -> DataFrame:
    """List only the names of the people who are older than thirty."""
    return people_over_thirty(spark, data_dir).select("name")


def explain_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print the three reports' query plans without running them; return one row per plan stage."""
    stack_values = []
    for report in (people_per_city, people_over_thirty, names_over_thirty):
        query = report(spark, data_dir)
        print(f"Plans of {report.__name__}\n{plan_text(query)}")
        for stage_no, (stage, plan) in enumerate(plan_stages(query).items(), start=1):
            stack_values += [report.__name__, stage_no, stage, plan]
    columns = ("report", "stage_no", "stage", "plan")
    rows = stack(lit(len(stack_values) // len(columns)), *map(lit, stack_values))
    return spark.range(1).select(rows.alias(*columns))
