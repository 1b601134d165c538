"""Passenger jobs: projections, cleaning, ordering and profiles of the passenger feed.

Each job is a function of ``(spark, tables_dir)`` returning a DataFrame.
Jobs over *current* passengers first collapse the feed to the latest load
per passenger (one aggregation on passenger_id, reading only the columns the
job needs); everything after that is projections and small aggregations.

Each ``*_SQL`` constant states the same result in DuckDB SQL over views named
after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.context import job_dir, materialize
from keelson.operators.clean import drop_sparse_columns, fill_constant, fit_medians, fit_modes, impute
from keelson.operators.history import version_history
from keelson.operators.ordering import rank_rows, top_rows
from keelson.operators.profile import (
    column_modes,
    column_profile,
    describe_stats,
    null_counts,
    pivot_counts,
    schema_profile,
    value_counts,
)
from keelson.operators.quantiles import approx_quantiles, exact_lower_quantiles, grouped_approx_quantiles
from keelson.plans.tables import current_passengers, passengers
from keelson.sources.sink import ResultSink

# Latest load per passenger, as a DuckDB common table expression.
CURRENT_PASSENGERS_SQL = """
current AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY loaded_at DESC) AS rn FROM passengers
  ) WHERE rn = 1
)"""

PREVIEW_COLUMNS = ["pclass", "sex", "age", "fare", "survived"]
IDENTIFYING_COLUMNS = ["cabin", "passenger_id", "name", "ticket"]
NUMERIC_COLUMNS = ["pclass", "age", "sibsp", "parch", "fare"]
QUARTILES = [0.25, 0.5, 0.75]


def select_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The passenger columns shown in a prediction preview, in preview order, every row kept."""
    return passengers(spark, tables_dir).select(*PREVIEW_COLUMNS)


SELECT_COLUMNS_SQL = "SELECT pclass, sex, age, fare, survived FROM passengers"


def drop_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers without the sparse cabin column and the identifying columns."""
    return passengers(spark, tables_dir).drop(*IDENTIFYING_COLUMNS)


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (cabin, passenger_id, name, ticket) FROM passengers"


def drop_sparse_passenger_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers without the columns that are more than 70% null."""
    return drop_sparse_columns(passengers(spark, tables_dir), 0.7)


def filter_known_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passenger rows whose port of embarkation is known (the filter reaches the Parquet scan)."""
    return passengers(spark, tables_dir).where(F.col("embarked").isNotNull())


FILTER_KNOWN_PORT_SQL = "SELECT * FROM passengers WHERE embarked IS NOT NULL"


def impute_median_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current passengers with missing (null or NaN) ages filled by the approximate median age."""
    cur = materialize(current_passengers(spark, tables_dir, ["age"]))
    fills = fit_medians(cur, ["age"], exact=False)
    return impute(cur, fills).select("passenger_id", "age")


def impute_mode_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current passengers with missing ports filled by the most frequent port."""
    cur = materialize(current_passengers(spark, tables_dir, ["embarked"]))
    fills = fit_modes(cur, ["embarked"])
    return impute(cur, fills).select("passenger_id", "embarked")


IMPUTE_MODE_PORT_SQL = f"""
WITH {CURRENT_PASSENGERS_SQL},
mode AS (
  SELECT embarked AS m FROM current WHERE embarked IS NOT NULL
  GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1
)
SELECT passenger_id, coalesce(embarked, (SELECT m FROM mode)) AS embarked FROM current
"""


def fill_age_fare_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current passengers with null or NaN age and fare replaced by 0.0."""
    cur = current_passengers(spark, tables_dir, ["age", "fare"])
    return fill_constant(cur, ["age", "fare"], 0.0).select("passenger_id", "age", "fare")


FILL_AGE_FARE_ZERO_SQL = f"""
WITH {CURRENT_PASSENGERS_SQL}
SELECT passenger_id,
       CASE WHEN age IS NULL OR isnan(age) THEN 0.0 ELSE age END AS age,
       CASE WHEN fare IS NULL OR isnan(fare) THEN 0.0 ELSE fare END AS fare
FROM current
"""


def clean_passenger_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready passengers: median-filled age, mode-filled port, identifying and sparse columns removed."""
    kept = ["survived", "pclass", "sex", "age", "sibsp", "parch", "fare", "embarked"]
    cur = materialize(current_passengers(spark, tables_dir, kept))
    fills = {**fit_medians(cur, ["age"], exact=False), **fit_modes(cur, ["embarked"])}
    return impute(cur, fills).select(*kept)


def fare_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current passenger ranked by fare, highest first, null fares last, ties by passenger_id."""
    cur = current_passengers(spark, tables_dir, ["fare"])
    ranked = rank_rows(cur, [F.col("fare").desc_nulls_last(), F.col("passenger_id").asc()])
    return ranked.select("rank", "passenger_id", "fare")


FARE_RANKING_SQL = f"""
WITH {CURRENT_PASSENGERS_SQL}
SELECT row_number() OVER (ORDER BY fare DESC NULLS LAST, passenger_id) AS rank, passenger_id, fare FROM current
"""


def top_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten current passengers with the highest fares, ranked 1 to 10."""
    cur = current_passengers(spark, tables_dir, ["name", "pclass", "fare"])
    top = top_rows(cur, [F.col("fare").desc_nulls_last(), F.col("passenger_id").asc()], 10)
    return top.select("rank", "passenger_id", "name", "pclass", "fare")


TOP_FARES_SQL = f"""
WITH {CURRENT_PASSENGERS_SQL}
SELECT CAST(row_number() OVER (ORDER BY fare DESC NULLS LAST, passenger_id) AS INTEGER) AS rank,
       passenger_id, name, pclass, fare
FROM current ORDER BY fare DESC NULLS LAST, passenger_id LIMIT 10
"""


def current_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per passenger: its latest load with every column, plus n_loads (all stored rows)."""
    return current_passengers(spark, tables_dir, count_as="n_loads")


CURRENT_STATE_SQL = f"""
WITH {CURRENT_PASSENGERS_SQL},
loads AS (SELECT passenger_id, count(*) AS n_loads FROM passengers GROUP BY passenger_id)
SELECT current.*, loads.n_loads FROM current JOIN loads USING (passenger_id)
"""


EDA_COLUMNS = ["position", "column_name", "data_type", "n_null", "n_nonnull", "mean", "stddev", "min_text", "max_text"]


def eda_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile of every stored passenger column: type, nulls, non-nulls, mean, deviation, min and max."""
    return column_profile(passengers(spark, tables_dir)).select(*EDA_COLUMNS)


def eda_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the passenger profile as the first section of this run's report and return the report.

    The report folder is overwritten at the start of each run; further
    sections of a run are added with ``ResultSink.append``.
    """
    sink = ResultSink(spark, job_dir(spark, "passenger_eda_report", tables_dir))
    sink.start(eda_profile(spark, tables_dir))
    return sink.read().select(*EDA_COLUMNS)


def passenger_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position, name, type and nullability of each passenger column; reads no rows."""
    return schema_profile(passengers(spark, tables_dir))


def passenger_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed describe of the numeric and text passenger columns."""
    return describe_stats(passengers(spark, tables_dir))


def passenger_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nulls in every passenger column, counted in one pass."""
    return null_counts(passengers(spark, tables_dir))


NULL_COUNTS_SQL = """
UNPIVOT (
  SELECT count(*) - count(passenger_id) AS passenger_id, count(*) - count(voyage_id) AS voyage_id,
         count(*) - count(survived) AS survived, count(*) - count(pclass) AS pclass,
         count(*) - count(name) AS name, count(*) - count(sex) AS sex, count(*) - count(age) AS age,
         count(*) - count(sibsp) AS sibsp, count(*) - count(parch) AS parch,
         count(*) - count(ticket) AS ticket, count(*) - count(fare) AS fare,
         count(*) - count(cabin) AS cabin, count(*) - count(embarked) AS embarked,
         count(*) - count(boarded_at) AS boarded_at, count(*) - count(loaded_at) AS loaded_at
  FROM passengers
) ON COLUMNS(*) INTO NAME column_name VALUE null_count
"""


def age_fare_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quartiles of the stored ages and fares (rank error 1/10000)."""
    return approx_quantiles(passengers(spark, tables_dir), ["age", "fare"], QUARTILES)


def numeric_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact lower median and value count of each numeric column over current passengers."""
    cur = materialize(current_passengers(spark, tables_dir, NUMERIC_COLUMNS))
    return exact_lower_quantiles(cur, NUMERIC_COLUMNS, 0.5).withColumnRenamed("value", "median")


NUMERIC_MEDIANS_SQL = """
WITH {current},
long AS (
  SELECT * FROM (UNPIVOT (SELECT CAST(pclass AS DOUBLE) AS pclass, age, CAST(sibsp AS DOUBLE) AS sibsp,
                                 CAST(parch AS DOUBLE) AS parch, fare FROM current)
                 ON COLUMNS(*) INTO NAME column_name VALUE v)
  WHERE NOT isnan(v)
),
names AS (SELECT unnest(['pclass', 'age', 'sibsp', 'parch', 'fare']) AS column_name)
SELECT names.column_name, count(long.v) AS n, quantile_disc(long.v, 0.5) AS median
FROM names LEFT JOIN long USING (column_name) GROUP BY names.column_name
""".replace("{current}", CURRENT_PASSENGERS_SQL)


def fare_quartiles_per_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate fare quartiles per ticket class over current passengers, with exact fare counts."""
    cur = current_passengers(spark, tables_dir, ["pclass", "fare"])
    return grouped_approx_quantiles(cur, "pclass", "fare", QUARTILES)


def port_and_sex_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored rows per exact value of sex and of embarked; null is its own group."""
    return value_counts(passengers(spark, tables_dir), ["sex", "embarked"])


VALUE_COUNTS_SQL = """
SELECT 'sex' AS column_name, sex AS value, count(*) AS n FROM passengers GROUP BY sex
UNION ALL
SELECT 'embarked', embarked, count(*) FROM passengers GROUP BY embarked
"""


def categorical_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most frequent non-null sex, embarked and cabin over current passengers, with its count."""
    cur = current_passengers(spark, tables_dir, ["sex", "embarked", "cabin"])
    return column_modes(cur, ["sex", "embarked", "cabin"])


COLUMN_MODES_SQL = """
WITH {current},
long AS (SELECT * FROM (UNPIVOT (SELECT sex, embarked, cabin FROM current)
                        ON COLUMNS(*) INTO NAME column_name VALUE v)),
counts AS (SELECT column_name, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY ALL),
best AS (SELECT column_name, v, n, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v) AS r FROM counts),
names AS (SELECT unnest(['sex', 'embarked', 'cabin']) AS column_name)
SELECT names.column_name, best.v AS mode, coalesce(best.n, 0) AS n
FROM names LEFT JOIN best ON best.column_name = names.column_name AND best.r = 1
""".replace("{current}", CURRENT_PASSENGERS_SQL)


def class_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current passengers counted by ticket class against outcome 0 and 1; empty cells null."""
    cur = current_passengers(spark, tables_dir, ["pclass", "survived"])
    return pivot_counts(cur, "pclass", "survived", [0, 1], ["survived_0", "survived_1"])


PIVOT_COUNTS_SQL = f"""
WITH {CURRENT_PASSENGERS_SQL}
SELECT pclass,
       CASE WHEN count_if(survived = 0) > 0 THEN count_if(survived = 0) END AS survived_0,
       CASE WHEN count_if(survived = 1) > 0 THEN count_if(survived = 1) END AS survived_1
FROM current GROUP BY pclass
"""


def survival_by_class_and_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Survival counts and rate per (ticket class, sex), sex spellings merged (trimmed, lower-cased)."""
    cur = current_passengers(spark, tables_dir, ["pclass", "sex", "survived"])
    return (
        cur.groupBy("pclass", F.lower(F.regexp_replace("sex", r"^\s+|\s+$", "")).alias("sex"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("survived") == 1).alias("n_survived"))
        .withColumn("survival_rate", F.col("n_survived") / F.col("n"))
    )


SURVIVAL_RATE_SQL = f"""
WITH {CURRENT_PASSENGERS_SQL}
SELECT pclass, lower(regexp_replace(sex, '^\\s+|\\s+$', '', 'g')) AS sex, count(*) AS n, count_if(survived = 1) AS n_survived,
       count_if(survived = 1) / count(*) AS survival_rate
FROM current GROUP BY ALL
"""


def voyage_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per voyage over current passengers: passengers, survivors, missing ages, first boarding, mean fare."""
    cur = current_passengers(spark, tables_dir, ["voyage_id", "survived", "age", "boarded_at", "fare"])
    return cur.groupBy("voyage_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("survived") == 1).alias("n_survived"),
        F.count_if(F.col("age").isNull() | F.isnan("age")).alias("n_age_missing"),
        F.min("boarded_at").alias("first_boarded_at"),
        F.avg("fare").alias("mean_fare"),
    )


VOYAGE_SUMMARY_SQL = f"""
WITH {CURRENT_PASSENGERS_SQL}
SELECT voyage_id, count(*) AS n, count_if(survived = 1) AS n_survived,
       count_if(age IS NULL OR isnan(age)) AS n_age_missing, min(boarded_at) AS first_boarded_at,
       avg(fare) AS mean_fare
FROM current GROUP BY voyage_id
"""


def change_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every version of each passenger's record with the time span in which it held, and return it.

    The written table is replaced by each run.
    """
    sink = ResultSink(spark, job_dir(spark, "passenger_history", tables_dir))
    sink.start(version_history(passengers(spark, tables_dir), "passenger_id", "loaded_at"))
    return sink.read()


def derived_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(passenger_id, title, deck, family_size, party_size) from columns that the survival model drops or uses singly.

    A party shares voyage and ticket.  Blank tickets say nothing, so these
    passengers are spread by their id and travel alone.
    """
    cur = current_passengers(spark, tables_dir, ["name", "cabin", "sibsp", "parch", "voyage_id", "ticket"])
    titled = r"^[^,]*,([^.]*)\."
    deck = F.substring(F.ltrim("cabin"), 1, 1)
    alone = F.when(F.trim("ticket") == "", F.col("passenger_id"))
    party = Window.partitionBy("voyage_id", "ticket", alone)
    return cur.select(
        "passenger_id",
        F.when(F.col("name").rlike(titled), F.trim(F.regexp_extract("name", titled, 1))).alias("title"),
        F.when(deck != "", deck).alias("deck"),
        (F.col("sibsp") + F.col("parch") + 1).alias("family_size"),
        F.count("*").over(party).alias("party_size"),
    )


DERIVED_FEATURES_SQL = f"""
WITH {CURRENT_PASSENGERS_SQL}
SELECT passenger_id,
       CASE WHEN regexp_matches(name, '^[^,]*,[^.]*\\.') THEN trim(regexp_extract(name, '^[^,]*,([^.]*)\\.', 1)) END AS title,
       nullif(substr(ltrim(cabin), 1, 1), '') AS deck, sibsp + parch + 1 AS family_size,
       CASE WHEN trim(ticket) = '' THEN 1 ELSE count(*) OVER (PARTITION BY voyage_id, ticket) END AS party_size
FROM current
"""
