"""Basic reports on the people table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count


def count_by_city(people: DataFrame) -> DataFrame:
    """Count records per city, without normalizing city names."""
    return people.groupBy("city").agg(count("*").alias("cnt"))


def filter_older_than(people: DataFrame, age: Column | int) -> DataFrame:
    """Return the name, age and city of people strictly older than ``age``."""
    return people.filter(col("age") > age).select("name", "age", "city")
