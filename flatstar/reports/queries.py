"""Standard report queries on the star schema stored in `data_dir`."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from flatstar.sources.warehouse import Warehouse
from flatstar.star.model import Star
