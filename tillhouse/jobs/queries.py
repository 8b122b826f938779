"""Load jobs exposed as queries. Each runs on a folder of exports and returns a run summary.

If ``target`` is omitted, the job is a dry run that writes to a scratch folder.
"""

from collections.abc import Mapping
from contextlib import nullcontext

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit
from tillhouse.operators.reshape import union_all
from tillhouse.plans.layers import open_layers
from tillhouse.quality.checks import ERROR, WARN
from tillhouse.schemas import DWH
from tillhouse.sources.exports import read_landing_files
from tillhouse.sources.scratch import materialize, create_scratch_folder
from tillhouse.sources.warehouse import Warehouse


def _count_literal(value: int, name: str) -> Column:
    return lit(value).cast("bigint").alias(name)
