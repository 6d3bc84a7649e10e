"""Resolve postal codes to gazetteer places, tolerating case and spacing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isobar.functions import normalise_country, normalise_postal_code


def gazetteer_places(gazetteer: DataFrame) -> DataFrame:
    """Gazetteer rows with their normalised code and country."""
    return gazetteer.select(
        "place_id",
        F.col("postal_code").alias("canonical_code"),
        F.col("country_code").alias("place_country"),
        normalise_postal_code("postal_code").alias("place_code_norm"),
        normalise_country("country_code").alias("place_country_norm"),
        "lat",
        "lon",
        "accuracy",
    )


def best_place_order() -> list:
    """Highest accuracy first (NULL lowest), then the smallest place_id."""
    return [F.col("accuracy").desc_nulls_last(), F.col("place_id").asc()]


def resolve(codes: DataFrame, gazetteer: DataFrame, id_cols: list[str]) -> DataFrame:
    """Attach the chosen gazetteer place to each row of ``codes``.

    ``codes`` carries ``code_norm`` and ``country_norm`` (NULL for any
    country) and the identifying ``id_cols``. Candidates share the
    normalised code and, when given, the country; the best candidate wins.
    Rows without a candidate keep NULL place columns and ``resolved`` false.
    The join is an equi-join on the code; Spark broadcasts the gazetteer
    when its measured size allows and otherwise shuffles both sides.
    """
    places = gazetteer_places(gazetteer)
    cond = (codes["code_norm"] == places["place_code_norm"]) & (
        codes["country_norm"].isNull() | (codes["country_norm"] == places["place_country_norm"])
    )
    cand = codes.join(places, cond, "left")
    w = Window.partitionBy(*id_cols).orderBy(*best_place_order())
    best = cand.withColumn("_n", F.row_number().over(w)).filter(F.col("_n") == 1).drop("_n")
    return best.withColumn("resolved", F.col("place_id").isNotNull())
