"""Label sensor readings with the operating state of their unit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from plantseries.operators.catalog import explode_member_points
from plantseries.operators.lookup import lookup
from plantseries.operators.ordered import as_of_join
from plantseries.settings import DEFAULTS, Settings


def with_unit_state(
    readings: DataFrame, catalog: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per reading and associated unit, with the state from an as-of join on that unit's load.

    ``unit_state`` is ``running``, ``stopped`` or, before the first load reading, ``unknown``.
    """
    is_load = bool_or(col("feature") == settings.load).alias("is_load")
    points = explode_member_points(catalog).groupBy("unit_id", "point").agg(is_load)
    unit_readings = lookup(readings.select("point", "date", "value"), points, ["point"])
    loads = (
        unit_readings.where("is_load")
        .groupBy("unit_id", "date")
        .agg(F.max("value").alias("load"))
    )
    load = col("load")
    state = (
        when(load >= settings.min_load, "running")
        .when(load.isNotNull(), "stopped")
        .otherwise("unknown")
    )
    return (
        as_of_join(unit_readings.drop("is_load"), loads, ["unit_id"], on_grid=False)
        .withColumn("unit_state", state)
        .drop("load")
    )
