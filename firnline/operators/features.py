"""Six-number slope feature vectors.

First generation (flat catalogue): ``[drop/MD, length/ML, duration/MU,
difficulty/3, colour/4, 0]`` with maxima over every catalogue row.
Second generation (JSON catalogue): ``[height_difference/MH, length/ML,
duration/MU, difficulty/7.5, colour/10, 0]`` with maxima over valid slopes.
Division is by the signed maximum; a zero maximum fails the job (ANSI mode).
The maxima are one global aggregate, joined back as a one-row broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firnline.functions.codes import colour_code, difficulty_code

DIM = 6
V1_DIVISORS = (3.0, 4.0)
V2_DIVISORS = (7.5, 10.0)


def flat_maxima(typed_catalog: DataFrame) -> DataFrame:
    """Maxima of drop, length and duration over all flat rows (NULLs ignored)."""
    return typed_catalog.agg(
        F.max(F.col("altitude_from") - F.col("altitude_to")).alias("max_drop"),
        F.max("length").alias("max_length"),
        F.max("duration").alias("max_duration"),
    )


def slope_maxima(valid_slopes: DataFrame) -> DataFrame:
    """Maxima of height difference, length and duration over valid slopes."""
    return valid_slopes.agg(
        F.max("height_difference").alias("max_drop"),
        F.max("length").alias("max_length"),
        F.max("duration").alias("max_duration"),
    )


def _vector(drop, length, duration, difficulty, colour, divisors) -> F.Column:
    d_div, c_div = divisors
    return F.array(
        drop.cast("double") / F.col("max_drop").cast("double"),
        length.cast("double") / F.col("max_length").cast("double"),
        duration.cast("double") / F.col("max_duration").cast("double"),
        difficulty_code(difficulty).cast("double") / F.lit(d_div),
        colour_code(colour).cast("double") / F.lit(c_div),
        F.lit(0.0),
    )


def flat_item_vectors(valid_items: DataFrame, typed_catalog: DataFrame) -> DataFrame:
    """``(rid, vector)`` for valid flat items, scaled by catalogue-wide maxima."""
    m = F.broadcast(flat_maxima(typed_catalog))
    return valid_items.crossJoin(m).select(
        "rid",
        _vector(F.col("altitude_from") - F.col("altitude_to"), F.col("length"),
                F.col("duration"), F.col("slope_cat"), F.col("slopeType"),
                V1_DIVISORS).alias("vector"),
    )


def slope_vectors(valid_slopes: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``(pid, metric_data, *keep)`` for valid slopes, scaled by maxima over them."""
    m = F.broadcast(slope_maxima(valid_slopes))
    return valid_slopes.crossJoin(m).select(
        "pid",
        _vector(F.col("height_difference"), F.col("length"), F.col("duration"),
                F.col("difficulty"), F.col("slope_type"), V2_DIVISORS).alias("metric_data"),
        *(keep or []),
    )


def slope_vector_sql_body(maxima: dict[str, int | None]) -> str:
    """SQL expression of the slope vector over named arguments, maxima inlined."""
    from firnline.functions.codes import colour_code_sql, difficulty_code_sql

    def lit(v):
        return "CAST(NULL AS DOUBLE)" if v is None else f"CAST({int(v)} AS DOUBLE)"

    return (
        "array("
        f"CAST(height_difference AS DOUBLE) / {lit(maxima['max_drop'])}, "
        f"CAST(length AS DOUBLE) / {lit(maxima['max_length'])}, "
        f"CAST(duration AS DOUBLE) / {lit(maxima['max_duration'])}, "
        f"CAST({difficulty_code_sql('difficulty')} AS DOUBLE) / {V2_DIVISORS[0]}, "
        f"CAST({colour_code_sql('slope_type')} AS DOUBLE) / {V2_DIVISORS[1]}, "
        "CAST(0 AS DOUBLE))"
    )
