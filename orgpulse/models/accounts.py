"""Organization and CRM enrichment, using one account per organization to avoid join fan-out."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct

from orgpulse.functions.scores import is_paying

# Maps CRM column names to warehouse column names.
ACCOUNT_COLUMNS = {
    "id": "account_id",
    "name": "account_name",
    "industry": "industry",
    "segment__c": "account_segment",
    "seat_tier__c": "seat_tier",
    "current_arr__c": "current_arr",
    "annualrevenue": "annualrevenue",
}


def main_accounts(accounts_df: DataFrame) -> DataFrame:
    """Return each organization's main account (smallest id) and its account count."""
    account_struct = struct(
        *(col(source).alias(target) for source, target in ACCOUNT_COLUMNS.items())
    )
    return (
        accounts_df.filter(col("organization_id__c").isNotNull())
        .groupBy(col("organization_id__c").alias("org_id"))
        .agg(
            min_by(account_struct, "id").alias("main"),
            count("*").alias("account_count"),
        )
        .select(
            "org_id",
            "main.*",
            is_paying(col("main.current_arr")).alias("is_paying_customer"),
            "account_count",
        )
    )


def with_organization(df: DataFrame, organizations_df: DataFrame) -> DataFrame:
    """Add the organization's name, domain and creation time by ``org_id``; null if unmatched."""
    lookup_df = organizations_df.select(
        col("organization_id").alias("org_id"),
        col("name").alias("org_name"),
        col("domain").alias("org_domain"),
        col("created_at").alias("org_created_date"),
    )
    return df.join(lookup_df, "org_id", "left")


def with_account(df: DataFrame, main_accounts_df: DataFrame) -> DataFrame:
    """Add or replace the columns that the marts take from an organization's main account."""
    lookup_df = main_accounts_df.drop(
        "account_id", "account_count", "is_paying_customer"
    ).withColumnRenamed("account_name", "salesforce_account_name")
    cols_to_replace = [name for name in lookup_df.columns if name != "org_id"]
    return (
        df.drop(*cols_to_replace)
        .join(lookup_df, "org_id", "left")
        .withColumn("is_paying_customer", is_paying(col("current_arr")))
    )
