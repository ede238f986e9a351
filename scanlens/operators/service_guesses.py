"""Learn from ports whose service was identified which service runs behind the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanlens.operators import models as M
from scanlens.operators.encoding import service_training_table

UNKNOWN = "UNKNOWN"


def labelled_pairs(obs: DataFrame, code_maps: DataFrame) -> DataFrame:
    """The training table with label 0 for every (host, port) that no row names a service for.

    Null, empty and ``UNKNOWN`` services name nothing. Other pairs get the code of their
    smallest named service: 1 if the dictionary does not list it, else 2 or more.
    """
    named = F.when(~F.col("service").isin("", UNKNOWN), F.col("service"))
    return service_training_table(obs.withColumn("service", named), code_maps.where("field <> 'service_names' OR code > 1"))


def guess_services(model: M.ServiceModel | None, pairs: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Rows (host_ip, port, guessed_service, probability) with the most probable service of each pair; null without a model."""
    if model is None:
        return pairs.select("host_ip", "port", F.lit(None).cast("string").alias("guessed_service"), F.lit(None).cast("double").alias("probability"))
    names = (code_maps.where("field = 'service_names' AND code > 1")
             .groupBy(F.col("code").alias("prediction")).agg(F.min("value").alias("guessed_service")))
    scored = M.predict_services(model, pairs, keep=("host_ip", "port"))
    return scored.join(F.broadcast(names), "prediction").select(
        "host_ip", "port", "guessed_service", F.array_max(F.transform("probabilities", lambda e: e["p"])).alias("probability"))
