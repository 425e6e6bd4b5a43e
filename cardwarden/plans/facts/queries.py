"""Load the dimensions and staged feeds. Feeds load in two runs: the backlog, then the current business date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from cardwarden.jobs.batches import date_filter, list_partition_dates
from cardwarden.operators.shaping import union_by_name
from cardwarden.plans.calendar import BUSINESS_DATE
from cardwarden.sources.extract import ExtractReader
from cardwarden.storage.warehouse import Warehouse


def _split_backlog(feed: DataFrame, as_of: date) -> list[DataFrame]:
    is_backlog = col("batch_dt") < as_of
    return [feed.where(is_backlog), feed.where(~is_backlog)]
