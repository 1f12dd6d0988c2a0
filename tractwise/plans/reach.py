"""Who lives within a given distance: a distance join on a grid over the sphere.

The sphere is cut into bands of latitude as high as the reach, and each band into
cells at least as wide. A point within reach lies in one of a few cells around, so
the join is by cell; only points of those cells are measured. Near the poles a band
has few cells, in the end one, and cells wrap around at 180 degrees.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tractwise.plans.loaders import center_rows
from tractwise.sources.tables import read_table

#: Mean radius of the earth, and ten miles.
EARTH_KM = 6371.0088
TEN_MILES_KM = 16.09344


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance; precise for near points as well."""
    across = F.pow(F.sin(F.radians(lat2 - lat1) / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(across, F.lit(1.0))))


class SphereGrid:
    """Cells such that all points within ``reach_km`` of a point lie in a few of them."""

    def __init__(self, reach_km: float):
        self.reach = math.degrees(reach_km / EARTH_KM)
        self.height = self.reach * (1 + 1e-6)  # a bit more, so that rounding loses no neighbour
        self.bands = math.ceil(180 / self.height)

    def band(self, lat: Column) -> Column:
        return F.least(F.floor((lat + 90) / self.height), F.lit(self.bands - 1)).cast("int")

    def cells_in(self, band: Column) -> Column:
        """How many cells a band has: as many as fit where it is shortest."""
        edge = F.least(F.greatest(F.abs(band * self.height - 90), F.abs((band + 1) * self.height - 90)), F.lit(90.0))
        return F.greatest(F.floor(360 * F.cos(F.radians(edge)) / self.height), F.lit(1)).cast("int")

    @staticmethod
    def place(lon: Column, cells: Column) -> Column:
        """Cell number before it is wrapped around."""
        return F.floor((lon + 180) / 360 * cells).cast("int")

    def own_cell(self, lat: Column, lon: Column) -> list[Column]:
        """``band`` and ``cell`` of a point."""
        band = self.band(lat)
        return [band.alias("band"), F.pmod(self.place(lon, self.cells_in(band)), self.cells_in(band)).alias("cell")]

    def with_cells_in_reach(self, points: DataFrame) -> DataFrame:
        """``points`` (``latitude``, ``longitude``) once for each ``band`` and ``cell``
        where a point within reach can lie."""
        lat, lon = F.col("latitude"), F.col("longitude")
        near = points.withColumn("band", F.explode(F.sequence(F.greatest(self.band(lat) - 1, F.lit(0)), F.least(self.band(lat) + 1, F.lit(self.bands - 1)))))
        sine = math.sin(math.radians(self.reach)) / F.cos(F.radians(lat))
        wide = F.when(F.abs(lat) + self.height < 90, F.degrees(F.asin(F.least(sine, F.lit(1.0)))) * (1 + 1e-6) + 1e-9).otherwise(180.0)
        cells = self.cells_in(F.col("band"))
        first = self.place(lon - wide, cells)
        last = F.least(self.place(lon + wide, cells), first + cells - 1)
        return near.withColumn("cell", F.explode(F.sequence(first, last))).withColumn("cell", F.pmod("cell", cells))


def within_reach(places: DataFrame, people: DataFrame, reach_km: float) -> DataFrame:
    """``places`` with ``n_within`` and ``population_within``: the rows of ``people``
    (``latitude``, ``longitude``, ``population``) at most ``reach_km`` away, and their sum.

    Rows at one and the same point are put together before the join.
    """
    grid = SphereGrid(reach_km)
    at = ("latitude", "longitude")
    crowd = people.groupBy(*at).agg(F.count("*").alias("rows"), F.sum("population").alias("people"))
    crowd = crowd.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "rows", "people", *grid.own_cell(F.col("latitude"), F.col("longitude")))
    near = grid.with_cells_in_reach(places.select(*at).distinct()).join(crowd, ["band", "cell"])
    near = near.where(distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon")) <= reach_km)
    counts = near.groupBy(*at).agg(F.sum("rows").alias("n_within"), F.sum("people").alias("population_within"))
    return places.join(counts, list(at), "left").fillna(0, ["n_within", "population_within"])


def tract_reach(pop_centers: DataFrame, reach_km: float = TEN_MILES_KM) -> DataFrame:
    """Per tract center: the block groups whose centers lie within reach, and their population.
    Rows without a coordinate are left out."""
    rows = center_rows(pop_centers).where("latitude is not null and longitude is not null")
    found = within_reach(rows.where("level = 'tr'"), rows.where("level = 'bg'"), reach_km)
    return found.select("fips", "population", "latitude", "longitude", F.col("n_within").alias("n_block_groups"), "population_within")


def population_within_ten_miles(spark: SparkSession, base_dir: str) -> DataFrame:
    """People living within ten miles of each census tract."""
    return tract_reach(read_table(spark, base_dir, "pop_centers"))
